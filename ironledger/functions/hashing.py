"""Content fingerprints of result rows.

A row has no key; its identity is its content. ``row_hash`` is the lower-case
hex SHA-256 of the 42 source values in file order joined by ``:``, with NULL
taken as the empty string. So NULL and ``""`` hash alike, and ``("a:b", "c")``
equals ``("a", "b:c")``; the hash is a visible value, so these properties are
kept rather than fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 over ``columns`` joined by ':' with NULL as ''.

    ``concat_ws`` skips NULLs, so each value is coalesced first; otherwise a
    NULL would drop its separator and shift the text.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(":", *parts), 256)


def unambiguous_row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the values as a JSON array: tells NULL from '' and keeps
    separators inside values apart. Offered for new tables; the default
    ``row_hash`` stays for compatibility with stored hashes."""
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in columns])), 256)

