"""The operators applied to whole tables, with results as comparable columns.

Each function takes the session and the folder of the tables. Tokenizer files
come from ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.llm.chat_snapshots import complete_conversations
from ironledger.llm.language_id import identified_languages, learned_languages
from ironledger.llm.near_dup_text import near_duplicate_documents
from ironledger.llm.near_dup_vectors import near_duplicate_vectors
from ironledger.llm.packing import packed_documents
from ironledger.llm.repeated_passages import without_repeated_passages
from ironledger.llm.token_counts import token_counts
from ironledger.llm.top_scores import finite_vectors, top_scores
from ironledger.llm.warc_archives import read_archives, write_archives
from ironledger.llm.word_codec import encoded_and_decoded
from ironledger.session import new_work_dir

CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _file(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rendered conversations, without those that a longer one begins with."""
    return complete_conversations(_table(spark, sf_dir, "conversations"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, whatever their labels."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def packed_pieces(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packed_documents(_table(spark, sf_dir, "documents"), _file(tokenizers, "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def codec_digests(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = encoded_and_decoded(_table(spark, sf_dir, "documents"), _file(tokenizers, "word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all, by the product of whole-number components."""
    rows = finite_vectors(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding").select(
        "id", F.transform("vector", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    return top_scores(rows, rows.where("id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written to deduplicated archives and read back; digests of stored payloads are taken anew."""
    folder = new_work_dir(spark, "archives")
    write_archives(_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        F.col("id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_documents(_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which of them exceed a context of 4096."""
    counts = token_counts(_table(spark, sf_dir, "documents"), _file(tokenizers, "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document once repeated passages of 400 bytes or more are gone."""
    cut = without_repeated_passages(_table(spark, sf_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; those without an id are not held out."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = learned_languages(documents.where(~held_out))
    return identified_languages(documents, network, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
