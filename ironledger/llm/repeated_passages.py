"""Removal of long byte passages that occur more than once in a corpus.

Every window of ``length`` bytes elects an anchor: the position in it whose
gram (a shorter run of bytes) has the smallest hash. Equal windows elect the
same anchor, so it is enough to sort the suffixes that start at anchors, about
one byte position in 137, and of these only the ones whose gram occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.batches import flat_bytes, list_column, slices
from ironledger.llm.shingles import mix, prefix_hashes
from ironledger.llm.stages import Stages
from ironledger.llm.suffix_runs import front_coded, merged

LENGTH = 400
GRAM = 128
#: Bytes of contexts that a task holds before it sorts and sends them as one run.
RUN_BYTES = 16 << 20
#: Bytes whose windows are compared at once; working memory is about a hundred times as much.
COMPARED_BYTES = 1 << 20


def anchors(raw: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, position, low, high, gram hash) per anchor; the windows starting in low..high elected it."""
    span = length - gram + 1
    rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(0, np.diff(offsets) - length + 1))
    if not len(rows):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    per_row = np.maximum(0, np.diff(offsets) - length + 1)
    begins = np.concatenate([[0], np.cumsum(per_row)[:-1]])
    starts = np.arange(len(rows)) - np.repeat(begins - offsets[:-1], per_row)
    grams = prefix_hashes(raw, gram)
    place = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    keys = (mix(grams) >> bits << bits) | place
    blocks = -(-len(keys) // span) + 1
    padded = np.full(blocks * span, np.uint64(2**64 - 1))
    padded[:len(keys)] = keys
    ahead = np.minimum.accumulate(padded.reshape(blocks, span), axis=1).reshape(-1)
    behind = np.minimum.accumulate(padded.reshape(blocks, span)[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[starts], ahead[starts + span - 1])
    elected = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(elected), dtype=bool)
    new[1:] = (elected[1:] != elected[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(elected)) - 1
    base = offsets[:-1][rows[at]]
    return rows[at], elected[at] - base, starts[at] - base, starts[last] - base, grams[elected[at]]


def _anchored(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, at, low, high, grams = anchors(*flat_bytes(batch.column("text")), length, gram)
            ids = batch.column("id").take(pa.array(rows))
            yield pa.record_batch([ids, pa.array(at, pa.int32()), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
                                   pa.array(mix(grams).view(np.int64))], names=["id", "at", "low", "high", "gram"])
    return run


def _sorted_runs(length: int, gram: int, parts: int):
    """Cuts the context of each anchor, and sends sorted, front-coded runs of distinct contexts."""
    schema = pa.schema([("part", pa.int32()), ("id", pa.int64()), ("low", pa.int32()), ("context", pa.binary()),
                        ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("left", pa.list_(pa.binary())),
                        ("copies", pa.list_(pa.int64())), ("contexts", pa.list_(pa.binary()))])

    def flush(held: dict[bytes, list]) -> pa.RecordBatch:
        by_part: dict[int, list[tuple[bytes, bytes, int, bytes]]] = {}
        for name, (text, left, copies) in held.items():
            suffix = text[left:]
            part = int.from_bytes(blake2b(suffix[:gram], digest_size=4).digest(), "little") % parts
            by_part.setdefault(part, []).append((suffix, text[:left], copies, name))
        rows = []
        for part, entries in by_part.items():
            entries.sort()
            shared, rest = front_coded([e[0] for e in entries])
            rows.append({"part": part, "shared": shared, "rest": rest, "left": [e[1] for e in entries],
                         "copies": [e[2] for e in entries], "contexts": [e[3] for e in entries]})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list] = {}
        size = 0
        for batch in slices(batches, "raw"):
            seen = {"id": [], "low": [], "context": []}
            for key, text, spots in zip(batch.column("id").to_pylist(), batch.column("raw").to_pylist(),
                                        batch.column("spots").to_pylist(), strict=True):
                for spot in spots:
                    cut = text[spot["low"]:spot["high"] + length]
                    left = spot["at"] - spot["low"]
                    name = blake2b(cut, digest_size=16, salt=left.to_bytes(8, "little")).digest()
                    seen["id"].append(key)
                    seen["low"].append(spot["low"])
                    seen["context"].append(name)
                    if name in held:
                        held[name][2] += 1
                    else:
                        held[name] = [cut, left, 1]
                        size += len(cut) + 200
            yield pa.RecordBatch.from_pydict(
                {f.name: pa.array(seen.get(f.name, [None] * len(seen["id"])), f.type) for f in schema}, schema=schema)
            if size > RUN_BYTES:
                yield flush(held)
                held, size = {}, 0
        if held:
            yield flush(held)
    return run


def _repeats(length: int, gram: int):
    """Merges the runs of a part and finds the repeated windows of each context."""
    def found(entries: list[tuple[bytes, int, int, bytes, int]]) -> Iterator[tuple[bytes, int, int]]:
        raw = np.frombuffer(b"".join(e[0] for e in entries), dtype=np.uint8)
        sizes = np.array([len(e[0]) for e in entries])
        first = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(entries)), windows)
        begins = np.cumsum(windows) - windows
        start = np.arange(len(owner)) - np.repeat(begins - first, windows)
        group = np.array([e[4] for e in entries], dtype=np.uint64)
        keys = mix(prefix_hashes(raw, length)[start] + mix(group)[owner])
        order = np.argsort(keys)
        new = np.append(np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])), len(order))
        copies = np.array([e[2] for e in entries])[owner[order]]
        total = np.add.reduceat(copies, new[:-1])
        again = np.zeros(len(order) + 2, dtype=bool)
        again[1:-1][order] = np.repeat(total > 1, np.diff(new))
        # Runs of repeated windows end where the context does.
        fresh = np.zeros(len(order) + 1, dtype=bool)
        fresh[begins] = True
        opens = np.flatnonzero(again[1:-1] & (~again[:-2] | fresh[:-1]))
        fresh[-1] = True
        closes = np.flatnonzero(again[1:-1] & (~again[2:] | fresh[1:]))
        for a, b in zip(opens, closes, strict=True):
            yield entries[owner[a]][3], int(a - begins[owner[a]]), int(b - begins[owner[a]]) + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_part(batches):
            out: list[tuple[bytes, int, int]] = []
            waiting: list[tuple[bytes, int, int, bytes, int]] = []
            ready: list[tuple[bytes, int, int, bytes, int]] = []
            group = size = 0
            for shared, suffix, run_at, index in merged([(r["shared"], r["rest"]) for r in rows]):
                if shared < gram:
                    if len(waiting) > 1 or waiting and waiting[0][2] > 1:
                        ready += waiting
                        size += sum(len(e[0]) for e in waiting)
                    waiting, group = [], group + 1
                    if size > COMPARED_BYTES:
                        out += found(ready)
                        ready, size = [], 0
                r = rows[run_at]
                waiting.append((r["left"][index] + suffix, 0, r["copies"][index], r["contexts"][index], group))
            if len(waiting) > 1 or waiting and waiting[0][2] > 1:
                ready += waiting
            if ready:
                out += found(ready)
            spans = sorted(set(out))
            yield pa.record_batch([pa.array([s[0] for s in spans], pa.binary()), pa.array([s[1] for s in spans], pa.int32()),
                                   pa.array([s[2] for s in spans], pa.int32())], names=["context", "start", "stop"])
    return run


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["part"] != row["part"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def joined_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as maximal ones, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, extended to the ends of characters that they split."""
    def inside(at: int) -> bool:
        return at < len(text) and text[at] & 0xC0 == 0x80

    wider = []
    for start, stop in spans:
        while inside(start):
            start -= 1
        while inside(stop):
            stop += 1
        wider.append({"start": start, "stop": stop})
    return joined_spans(wider)


def _cut(least_words: int, characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "raw"):
            kept, removed = [], []
            for text, spans in zip(batch.column("raw").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                gone = [(a, b) for a, b in joined_spans(spans or []) if b - a >= LENGTH or len(text[a:b].split()) >= least_words]
                if characters:
                    gone = whole_characters(text, gone)
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if gone else text)
                removed.append([{"start": a, "stop": b} for a, b in gone])
            yield pa.record_batch([batch.column("id"), pa.array([len(t) for t in batch.column("raw").to_pylist()], pa.int64()),
                                   pa.array(kept, pa.binary()),
                                   pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                                  names=["id", "n_bytes", "kept", "removed"])
    return run


def without_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              length: int = LENGTH, gram: int = GRAM, least_words: int = 0, characters: bool = False) -> DataFrame:
    """Removes each byte covered by a ``length``-byte string that starts anywhere else in the corpus too.

    Texts are taken as UTF-8 bytes, null as empty; a match never spans two
    documents, but both places may lie in one and may overlap. All places are
    judged on the input and all are removed. Returns per row the id,
    ``n_bytes``, ``kept`` (the remaining bytes, which may begin or end inside a
    character) and ``removed`` (maximal spans of removed bytes, in order). Ids
    must be unique; other columns are ignored.

    With ``least_words``, maximal spans of under 400 bytes stay if they have
    fewer words than that, split at white space. With ``characters``, a character
    that a span splits goes as a whole, so what remains is text.

    Tasks sort the suffixes at their anchors and exchange them front-coded, by
    gram; equal contexts travel once per run with their number, so a passage
    that a third of all documents share is no hot spot."""
    stages = Stages(documents.sparkSession, "repeated-passages")
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    places = stages.put(texts.mapInArrow(_anchored(length, gram), "id long, at int, low int, high int, gram long"), "anchors")
    again = stages.put(places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeated_grams")
    spots = (places.join(again, "gram").groupBy("id").agg(F.collect_list(F.struct("at", "low", "high")).alias("spots")))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    raw = F.col("text").cast("binary").alias("raw")
    runs = stages.put(texts.join(spots, "id").select("id", raw, "spots").mapInArrow(
        _sorted_runs(length, gram, parts),
        "part int, id long, low int, context binary, shared array<int>, rest array<binary>, left array<binary>, "
        "copies array<long>, contexts array<binary>"), "runs")
    repeats = stages.put(runs.where("part is not null").select("part", "shared", "rest", "left", "copies", "contexts")
                         .repartition("part").sortWithinPartitions("part")
                         .mapInArrow(_repeats(length, gram), "context binary, start int, stop int"), "repeats")
    spans = (runs.where("part is null").select("id", "low", "context").join(repeats, "context")
             .select("id", F.struct((F.col("low") + F.col("start")).alias("start"), (F.col("low") + F.col("stop")).alias("stop")).alias("span"))
             .groupBy("id").agg(F.collect_list("span").alias("spans")))
    spans = stages.put(spans, "spans")
    stages.drop_all_but("spans")
    return (texts.join(spans, "id", "left").select("id", raw, "spans")
            .mapInArrow(_cut(least_words, characters), "id long, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>")
            .withColumnRenamed("id", id_column))
