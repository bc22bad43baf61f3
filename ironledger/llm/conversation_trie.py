"""The prefix tree of conversations: what they begin with in common, and what that saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.llm.links import whole_groups
from ironledger.llm.stages import Stages

#: Bytes per turn in a path: four with the length of the text, twelve with a hash of role and text.
TURN = 16
#: Containers whose conversations have more turns burst, unless they hold only one sequence.
MOST_TURNS = 1 << 16
#: The ids of equal conversations are listed in ranges of so many.
ID_RANGE = 1 << 16
_CONTAINER = ["top", "head"]
_ITEM = ["path", "n", "least", "ends", "children", "leaves", "saved"]
_NODE = ("top int, path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def turn_path(turns: Column) -> Column:
    """A conversation as bytes, so that one begins with another exactly if their bytes do; null has no turns."""
    def code(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name].cast("string"), F.lit("")) for name in ("role", "text"))
        content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.substring(content, 1, 2 * TURN - 8))
    return F.coalesce(F.unhex(F.array_join(F.transform(turns, code), "")), F.lit(b""))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its ranges of ids in order, with a hash of all of them."""
    path, count, least, ids = None, 0, 0, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([path], pa.binary()), pa.array([count]), pa.array([least]), pa.array([ids.hexdigest()])],
                               names=["path", "n", "least", "ends"])

    for batch in batches:
        finished = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    finished.append(done())
                path, count, least, ids = row["path"], 0, row["least"], hashlib.sha256()
            ids.update(("," if count else "").encode() + row["ids"].encode())
            count += row["n"]
        if finished:
            yield from pa.Table.from_batches(finished).combine_chunks().to_batches()
    if path is not None:
        yield done()


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """(path, n, least, ends) for each distinct sequence of turns: its conversations, the smallest id, a hash of the ids."""
    ranges = (conversations.where("conv_id is not null")
              .select(F.col("conv_id").cast("long").alias("conv_id"), turn_path(F.col("turns")).alias("path"))
              .groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.sort_array(F.collect_set("conv_id")).alias("found")))
    listed = ranges.select("path", "range", F.size("found").cast("long").alias("n"), F.element_at("found", 1).alias("least"),
                           F.array_join(F.col("found").cast("array<string>"), ",").alias("ids"))
    return listed.repartition("path").sortWithinPartitions("path", "range").mapInArrow(_listed, "path binary, n long, least long, ends string")


def swept(items: list[tuple], top: int) -> list[list]:
    """The nodes from depth ``top`` on of one container, whose items are sorted by path.

    Each node is [depth, place of its parent in the list, conversations, smallest
    id, children, leaves, saved bytes, hash of the ids that end there, path]. A path
    opens the nodes that the one before did not have; totals then run from the
    last node back to the first."""
    nodes: list[list] = []
    open_nodes: list[int] = []
    before = b""
    for path, n, least, ends, children, leaves, saved in items:
        depth, same = len(path) // TURN, top if nodes else top - 1
        while nodes and same < depth and path[TURN * same:TURN * (same + 1)] == before[TURN * same:TURN * (same + 1)]:
            same += 1
        del open_nodes[same - top + 1:]
        for level in range(same + 1, depth + 1):
            nodes.append([level, open_nodes[-1] if open_nodes else -1, 0, least, 0, 0, 0, None, path])
            open_nodes.append(len(nodes) - 1)
        node = nodes[open_nodes[-1]]
        node[2:8] = n, min(least, node[3]), children, leaves, saved, ends
        before = path
    for node in reversed(nodes):
        level, parent, n, least, children, leaves, _, _, path = node
        node[5] = leaves if children else 1
        if level:
            node[6] += (n - 1) * int.from_bytes(path[TURN * (level - 1):TURN * (level - 1) + 4])
        if parent >= 0:
            above = nodes[parent]
            above[2:7] = above[2] + n, min(above[3], least), above[4] + 1, above[5] + node[5], above[6] + node[6]
    return nodes


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = hashlib.sha256(b"").hexdigest()
    names = [field.split()[0] for field in _NODE.split(", ")]
    types = [pa.int32(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    for table, starts in whole_groups(batches, _CONTAINER):
        for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            part = table.slice(start, stop - start)
            top, above = part["top"][0].as_py(), part["above"][0].as_py()
            nodes = swept(list(zip(*(part[c].to_pylist() for c in _ITEM), strict=True)), top)
            rows = [(top if level == top else None, path[:TURN * top] if level == top else None, least, level, nodes[parent][3] if parent >= 0 else above,
                     n, children, leaves, saved, ends or nothing) for level, parent, n, least, children, leaves, saved, ends, path in nodes]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _first_turns(path: str, turns: str) -> Column:
    return F.substring(path, F.lit(1), F.col(turns) * TURN)


def _overfull(rows: DataFrame) -> DataFrame:
    """Containers to burst, with ``fork``, the turns that all their paths share, and ``knot``, the path so far."""
    sizes = rows.groupBy(*_CONTAINER).agg(
        F.count(F.lit(1)).alias("paths"), F.sum(F.octet_length("path") / TURN - F.col("top")).alias("turns"), F.min("path").alias("low"),
        F.max("path").alias("high"), F.min("least").alias("least"), F.min("above").alias("above")).where((F.col("turns") > MOST_TURNS) & (F.col("paths") > 1))
    turns = F.floor(F.octet_length("low") / TURN).cast("int")
    differs = F.array_position(F.transform(F.sequence(F.col("top") + 1, turns), lambda k: F.substring("low", k * TURN - TURN + 1, F.lit(TURN)) == F.substring(
        "high", k * TURN - TURN + 1, F.lit(TURN))), False).cast("int")
    fork = F.when(turns <= F.col("top"), turns).when(differs == 0, turns).otherwise(F.col("top") + differs - 1)
    return sizes.withColumn("fork", fork).select(*_CONTAINER, "above", "least", "fork", _first_turns("low", "fork").alias("knot"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix tree over conversations (conv_id, turns), where turns is an array of (role, text).

    A node stands for a distinct beginning; the root, without turns, is that of
    all. Per node: ``conv_id``, the smallest of its conversations; ``depth``, its
    turns; the parent's conv_id; the numbers of conversations, of children and
    of leaves below it; ``saved_tokens``, the bytes of text that storing each
    turn once saves from here on; and a SHA-256 of the ids that end here.

    Null roles and texts are empty and null turns are none. Equal rows count
    once, rows of one id with different turns count as conversations of their
    own, and those without an id are left out. Without conversations there is no root.

    All conversations start in one container. Containers too large for a task
    burst: their conversations move to one container per next turn. The rest are
    sorted and swept into nodes, whose totals then go up to where they came from.
    The turns of one conversation, at 16 bytes each, have to fit into a row."""
    stages = Stages(conversations.sparkSession, "trie")
    found = stages.put(distinct_sequences(conversations), "sequences")
    rows = found.select(F.lit(0).alias("top"), F.lit(None).cast("long").alias("above"), "path", "n", "least", "ends")
    burst: list[tuple[DataFrame, DataFrame, DataFrame]] = []
    while True:
        rows = rows.withColumn("head", _first_turns("path", "top"))
        large = stages.put(_overfull(rows), f"overfull_{len(burst)}")
        if large.isEmpty():
            break
        inside = rows.join(large.select(*_CONTAINER, "fork", "knot", F.col("least").alias("first")), _CONTAINER)
        ended = inside.where("path = knot").select("knot", "n", "least", "ends")
        burst.append((rows.join(large, _CONTAINER, "left_anti"), large, ended))
        rows = stages.put(inside.where("path <> knot").select(
            (F.col("fork") + 1).alias("top"), F.col("first").alias("above"), "path", "n", "least", "ends"), f"moved_{len(burst)}")

    def sweep(items: DataFrame) -> DataFrame:
        nodes = items.repartition(*_CONTAINER).sortWithinPartitions(*_CONTAINER, "path").mapInArrow(_nodes, _NODE)
        return stages.put(nodes, f"nodes_{len(levels)}")

    def plain(items: DataFrame) -> DataFrame:
        none = F.lit(0).cast("long")
        return items.select(*_CONTAINER, "above", "path", "n", "least", "ends", none.alias("children"), none.alias("leaves"), none.alias("saved"))

    levels: list[DataFrame] = []
    levels.append(sweep(plain(rows)))
    for calm, large, ended in reversed(burst):
        below = levels[-1].where("top is not null").select(
            F.substring("path", F.lit(1), F.octet_length("path") - TURN).alias("knot"), F.col("n_convs").alias("n"), F.col("conv_id").alias("least"),
            F.lit(None).cast("string").alias("ends"), F.lit(1).alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
        totals = below.unionByName(ended, allowMissingColumns=True).groupBy("knot").agg(
            F.sum("n").alias("n"), F.min("least").alias("least"), F.max("ends").alias("ends"), F.sum("children").alias("children"),
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        knots = totals.join(large.select(*_CONTAINER, "above", "knot"), "knot").withColumnRenamed("knot", "path")
        levels.append(sweep(plain(calm).unionByName(knots)))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    return nodes.drop("top", "path")
