"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.llm.language_id import UNKNOWN, identified_languages, learned_languages
from ironledger.llm.near_dup_text import near_duplicate_documents
from ironledger.llm.packing import packed_documents
from ironledger.llm.repeated_passages import without_repeated_passages
from ironledger.llm.stages import Stages


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that have letters, and labels those that had no label.

    Where no document with letters has a label, nothing can be learned, and
    lang stays null."""
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    network = learned_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(columns)
    found = identified_languages(docs, network, [c for c in docs.columns if c not in ("lang_pred", "score")])
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``key``: the doc_id or, where that is null, a number of 2**62 or more made from the text."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), from_text))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Rows of a repeated doc_id are one document, of which the row with the last
    text in order stays. Rows without a doc_id are documents of their own, and
    give way to near duplicates that have one."""
    keyed = _keyed(docs)
    kept = near_duplicate_documents(keyed, "key").where("kept").select("key")
    return (keyed.join(kept, "key", "left_semi").groupBy("key").agg(F.max(F.struct(*docs.columns)).alias("row"))
            .select("row.*"))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of over 50 words that occur more than once, and documents that consist of nothing else.

    Passages of 400 bytes count however few their words are, as some scripts do
    without spaces; those under 150 bytes are too short to be looked for. Where a
    cut splits a character, its other bytes go too. A null text becomes an empty one."""
    keyed = _keyed(docs)
    cut = without_repeated_passages(keyed, "key", length=150, gram=64, least_words=51, characters=True).where(
        "n_bytes = 0 or length(kept) > 0").select("key", F.size("removed").alias("cuts"), F.col("kept").cast("string").alias("text"))
    return keyed.select("key", "doc_id", "lang", "source", "n_chars").join(cut, "key").select(
        "doc_id", "text", "lang", "source", F.when(F.col("cuts") == 0, F.col("n_chars")).otherwise(F.length("text")).alias("n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 1024 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", with_language), ("near_duplicates", without_near_duplicates),
          ("repeated_passages", without_shared_passages), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents; each reads what the one before has written."""
    stages = Stages(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stages.put(stage(spark, docs, sf_dir), name)
    return docs
