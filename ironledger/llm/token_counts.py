"""Token counts of documents, without their token ids."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.batches import slices
from ironledger.llm.fragments import Known, shared_file

SPACE = "▁"
#: A word with the spaces before it, one line break, or spaces at an end.
PRE_TOKENS = re.compile(f"[ {SPACE}]*[^ {SPACE}\n]+|\n|[ {SPACE}]+")


@lru_cache(maxsize=2)
def piece_model(content: bytes):
    """(processor that adds no leading space, whether the model adds one, whether its pieces respect pre-tokens)."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    model.ParseFromString(content)
    rules = model.normalizer_spec
    leads = rules.add_dummy_prefix
    # Without rewriting, a text can be cut wherever no piece has what lies on both sides.
    apart = (rules.name == "identity" and not rules.remove_extra_whitespaces and rules.escape_whitespaces
             and not any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in model.pieces))
    if apart:
        rules.add_dummy_prefix = False
    return SentencePieceProcessor(model_proto=model.SerializeToString()), leads, apart


def _counter(file):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, leads, apart = piece_model(file.value)
        known = Known(lambda new: [len(ids) for ids in processor.encode(new, num_threads=1)])
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if apart:
                parts = [PRE_TOKENS.findall(" " + t if leads and t else t) for t in texts]
            else:
                parts = [[t] for t in texts]
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            names = pa.array([x for p in parts for x in p], pa.string()).dictionary_encode()
            each = np.array(known.of(names.dictionary.to_pylist()), dtype=np.int64)
            totals = np.bincount(owner, weights=each[names.indices.to_numpy()] if len(owner) else None, minlength=len(parts))
            yield pa.record_batch([batch.column("id"), pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                                   pa.array(totals.astype(np.int64))], names=["id", "n_bytes", "n_tokens"])
    return run


def token_counts(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts each document's tokens under a sentencepiece model, without begin and end.

    Returns per row the id, ``n_bytes`` (UTF-8) and ``n_tokens``; null counts
    as empty and has no tokens. Other columns are ignored. A slice of texts is
    broken into pre-tokens, each distinct one is encoded once, and its count is
    joined back to where it occurs. This happens within a task, since the
    pre-tokens of a corpus are as large as the corpus."""
    file = shared_file(documents.sparkSession, model_path)
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_counter(file), "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_column))
