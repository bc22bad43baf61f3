"""Chat transcripts from logs that record a conversation again after every turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.llm.stages import Stages


def complete_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                           text_column: str = "text") -> DataFrame:
    """Renders each conversation that is not merely the beginning of a longer one.

    Returns (id, n_turns, text) with every turn as ``<|role|>``, a line break,
    its text and a line break. Turns follow their number; those of equal number
    come in an order that depends on role and text alone, so that the same turns
    begin alike everywhere, and exact repeats of a turn count once. A null text is
    empty, a null role ``unknown``. Conversations that are equal throughout are
    all kept, as neither is longer. Turns with a null id form one conversation. Other columns are ignored.

    Each turn gets a hash of all turns up to it, as a running total over the
    hashes of (position, turn). A conversation whose last total is also an
    inner total of another one is its prefix. Only these hashes are compared;
    texts move once, for the conversations that remain."""
    stages = Stages(turns.sparkSession, "chat-snapshots")
    # Within a struct, null ids equal each other in joins too.
    said = turns.select(F.struct(F.col(id_column).alias("value")).alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(F.col(role_column).cast("string"), F.lit("unknown")).alias("role"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("id").orderBy("turn", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "text", "role").alias("h2")
    marked = said.select("id", "turn", *hashes)
    repeat = F.struct("turn", "h1", "h2").eqNullSafe(F.lag(F.struct("turn", "h1", "h2")).over(order))
    rolling = (marked.withColumn("repeat", repeat).where(~F.col("repeat"))
               .withColumn("position", F.row_number().over(order))
               .select("id", "position", F.bit_xor(F.xxhash64("position", "h1", "h2")).over(so_far).alias("p1"),
                       F.bit_xor(F.xxhash64("h2", "h1", "position")).over(so_far).alias("p2"),
                       F.lead("position").over(order).isNull().alias("last")))
    prefixes = stages.put(rolling, "prefixes")
    inner = stages.put(prefixes.where(~F.col("last")).select("position", "p1", "p2").distinct(), "inner")
    longest = stages.put(prefixes.where("last").join(inner, ["position", "p1", "p2"], "left_anti").select("id"), "longest")
    return (said.join(longest, "id", "left_semi")
            .groupBy("id").agg(F.array_sort(F.array_distinct(F.collect_list(F.struct("turn", *hashes, "role", "text")))).alias("turns"))
            .select(F.col("id.value").alias(id_column), F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(
                        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n"))), "").alias("text")))
