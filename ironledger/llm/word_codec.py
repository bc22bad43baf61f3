"""Encoding and decoding with a byte-pair vocabulary that marks word ends."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.batches import slices
from ironledger.llm.fragments import WHITE_SPACE, Known, shared_file, tokenizer

WORDS = re.compile(f"[^{WHITE_SPACE}]+")
#: How printable ASCII words split once they are in lower case; these characters stand for themselves as bytes.
ASCII_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: The byte-level alphabet ends below this character.
ALPHABET = 512


class WordEncoder:
    """Encodes words fragment by fragment, cutting where no token of the vocabulary reaches across.

    Merging only ever makes tokens of the vocabulary. Two neighbouring bytes
    that no token holds side by side are therefore never merged, and what lies
    before and behind them can be encoded apart."""

    def __init__(self, content: bytes):
        from tokenizers import models

        self.whole = tokenizer(content)
        rules = json.loads(content)
        model = rules["model"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix or None)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.special = [t["content"] for t in rules["added_tokens"]]
        self.joined = np.zeros((ALPHABET, ALPHABET), dtype=bool)
        for token in model["vocab"]:
            codes = np.frombuffer(token.removesuffix(suffix).encode("utf-32-le"), dtype=np.uint32)
            self.joined[codes[:-1], codes[1:]] = True
        size = 1 + max([*model["vocab"].values(), *(t["id"] for t in rules["added_tokens"])])
        self.numbers = [str(n) for n in range(size)]
        self.tokens = [self.whole.id_to_token(n) for n in range(size)]
        self.fragments: dict[tuple[str, bool], list[int]] = {}

    def pieces(self, word: str) -> list[str]:
        """The pre-tokens of a word, in the byte-level alphabet."""
        if word.isascii() and word.isprintable():
            return ASCII_PIECES.findall(word.lower())
        return [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(word))]

    def encode(self, words: list[str]) -> list[list[int]]:
        if len(self.fragments) > 300_000:
            self.fragments = {}
        special = [any(s in word for s in self.special) if "<" in word else False for word in words]
        parts = [[] if odd else self.pieces(word) for word, odd in zip(words, special, strict=True)]
        flat = [piece for part in parts for piece in part]
        codes = np.frombuffer("".join(flat).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(piece) for piece in flat], dtype=np.int64)
        cuts = ~self.joined[codes[:-1], codes[1:]]
        cuts[ends[:-1] - 1] = False
        cuts = np.flatnonzero(cuts) + 1
        of = np.searchsorted(ends, cuts, side="right")
        inside: dict[int, list[int]] = {}
        for piece, cut in zip(of.tolist(), cuts.tolist(), strict=True):
            inside.setdefault(piece, []).append(cut - int(ends[piece]) + len(flat[piece]))
        out, at = [], 0
        for word, odd, part in zip(words, special, parts, strict=True):
            ids: list[int] = self.whole.encode(word, add_special_tokens=False).ids if odd else []
            for piece in part:
                start = 0
                for cut in inside.get(at, ()):
                    ids = ids + self._fragment(piece[start:cut], False)
                    start = cut
                ids = ids + self._fragment(piece[start:], True)
                at += 1
            out.append(ids)
        return out

    def _fragment(self, text: str, last: bool) -> list[int]:
        found = self.fragments.get((text, last))
        if found is None:
            found = [t.id for t in (self.last if last else self.inner).tokenize(text)]
            self.fragments[text, last] = found
        return found


@lru_cache(maxsize=2)
def word_encoder(content: bytes) -> WordEncoder:
    return WordEncoder(content)


def _coder(file):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(file.value)
        number, token = encoder.numbers.__getitem__, encoder.tokens.__getitem__
        known = Known(lambda new: [(len(ids), " ".join(map(number, ids)), " ".join(map(token, ids))) for ids in encoder.encode(new)],
                      most_chars=8_000_000)
        for batch in slices(batches, "text"):
            counts, ids, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                found = [x for x in known.of(WORDS.findall(text or "")) if x[0]]
                counts.append(sum(x[0] for x in found))
                ids.append(" ".join([x[1] for x in found]))
                decoded.append(" ".join([x[2] for x in found]))
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                   pa.array(decoded, pa.string())], names=["id", "n_tokens", "ids", "decoded"])
    return run


def encoded_and_decoded(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Encodes every text with a word-end byte-pair vocabulary, and decodes the ids again.

    Returns per row the id, ``n_tokens``, ``ids`` (decimal, joined by one
    space) and ``decoded``: the tokens joined by spaces, as the tokenizer file
    names no decoder. Null counts as empty. Strings of special tokens in a text
    become these tokens. Other columns are ignored."""
    file = shared_file(documents.sparkSession, tokenizer_path)
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_coder(file), "id long, n_tokens long, ids string, decoded string").withColumnRenamed("id", id_column))
