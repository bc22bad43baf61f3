"""Language identification of documents, learned from the labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ironledger.llm.batches import flat_bytes, slices
from ironledger.llm.byte_network import WINDOW, ByteNetwork, text_windows, trained

UNKNOWN = "und"


def learned_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
                      per_language: int = 1000, excerpts: int = 4, most_documents: int = 200_000) -> ByteNetwork | None:
    """Trains the classifier on a bounded sample of labelled documents.

    Takes about ``per_language`` documents for each label, or fewer where all
    labels would give over ``most_documents``, but one at least. They are picked
    by a hash of their id, or of their text if that is null, and give
    ``excerpts`` windows each, spread over the text. Repeated rows count once.
    Rows without a label or letters are left out; None if nothing is left."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                           F.col(label_column).cast("string").alias("label")).where("label is not null and text rlike '\\\\p{L}'")
    chance = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("count"), F.min(chance).alias("least")).toArrow()
    if not sizes.num_rows:
        return None
    share = min(per_language, most_documents / sizes.num_rows)
    span = F.greatest(F.length("text") - WINDOW, F.lit(0))
    cuts = F.array(*(F.substring("text", (span * k / max(1, excerpts - 1)).cast("int") + 1, F.lit(WINDOW)) for k in range(excerpts)))
    picked = (rows.join(F.broadcast(labelled.sparkSession.createDataFrame(sizes)), "label")
              .where((chance * F.col("count") < share) | (chance == F.col("least")))
              .select("id", "label", F.explode(F.array_distinct(cuts)).alias("cut")).distinct().toArrow().sort_by([("id", "ascending"), ("cut", "ascending")]))
    raw, offsets = flat_bytes(picked.column("cut").combine_chunks())
    windows, count = text_windows(raw, offsets)
    first = np.cumsum(count) - count
    return trained(windows[first], picked.column("label").to_pylist())


def _predicted(network: ByteNetwork | None, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known = np.array([network is not None and any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()])
            names, scores = np.full(len(known), UNKNOWN, dtype=object), np.zeros(len(known))
            if known.any():
                raw, offsets = flat_bytes(batch.column("text").filter(pa.array(known)))
                windows, count = text_windows(raw, offsets)
                each = np.concatenate([network.probabilities(windows[at:at + 64]) for at in range(0, len(windows), 64)])
                # A last window that is mostly filling says less.
                weight = np.count_nonzero(windows, axis=1) + 1e-9
                first = np.cumsum(count) - count
                mean = np.add.reduceat(each * weight[:, None], first) / np.add.reduceat(weight, first)[:, None]
                names[known] = np.array(network.labels, dtype=object)[mean.argmax(axis=1)]
                scores[known] = np.clip(mean.max(axis=1), 0, 1)
            columns = {"carried": batch.column("carried"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)}
            yield pa.record_batch(columns | ({"text": batch.column("text")} if with_text else {}))
    return run


def identified_languages(documents: DataFrame, network: ByteNetwork | None, carry: list[str] | None = None,
                         text_column: str = "text") -> DataFrame:
    """Predicts the language of every whole text, from its bytes alone.

    Returns per row the columns in ``carry`` (by default the first one), then
    ``lang_pred`` and ``score``, the mean probability of that language over the
    text's windows. Null texts, and those without a letter, are ``und`` with
    score 0, as is everything if nothing was learned. Nothing is shuffled."""
    carry = carry or documents.columns[:1]
    others = [c for c in carry if c != text_column]
    # Texts fill most of a worker's memory, so one that is carried goes there and back once, not beside a copy.
    with_text = 0 < len(others) < len(carry) and documents.schema[text_column].dataType == StringType()
    carried = F.struct(*(F.col(f"`{c}`") for c in (others if with_text else carry))).alias("carried")
    rows = documents.select(F.col(text_column).cast("string").alias("text"), carried)
    shape = StructType([rows.schema["carried"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        *([rows.schema["text"]] if with_text else [])])
    values = [F.col("text").alias(c) if with_text and c == text_column else F.col("carried")[c].alias(c) for c in carry]
    return rows.mapInArrow(_predicted(network, with_text), shape).select(*values, "lang_pred", "score")
