"""Encoding texts through their distinct fragments.

A text is cut where no token can reach across, each distinct fragment is
encoded once, and results are put together again. Words follow a long tail, so
most of a text is found among the fragments that the task has seen already.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Unicode's white space, which is what the tokenizer files mean by it.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"


class Known:
    """What each fragment encodes to; forgets all when it holds too many fragments or long ones."""

    def __init__(self, encode: Callable[[list[str]], list[Any]], most_chars: int = 6_000_000):
        self.encode = encode
        self.most_chars = most_chars
        self.found: dict[str, Any] = {}
        self.chars = 0

    def of(self, fragments: list[str]) -> list[Any]:
        new = list(set(fragments).difference(self.found))
        if new:
            if self.chars > self.most_chars:
                self.found, self.chars = {}, 0
                new = list(set(fragments))
            self.found.update(zip(new, self.encode(new), strict=True))
            self.chars += sum(map(len, new)) + 4 * len(new)
        return list(map(self.found.__getitem__, fragments))


def shared_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """A tokenizer file (a few MB whatever the data) for all executors; ``path`` is read on the driver."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def tokenizer(content: bytes):
    """The tokenizers library's object, encoding without truncation and padding."""
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(content.decode())
    made.no_truncation()
    made.no_padding()
    return made
