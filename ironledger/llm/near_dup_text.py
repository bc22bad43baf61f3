"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.bag_signatures import bag_signatures, band_hashes, sketches
from ironledger.llm.batches import flat_bytes, list_column, slices
from ironledger.llm.links import EDGE, bucket_links, components, edge_batch, facing, in_blocks, spanning_links, whole_groups
from ironledger.llm.shingles import counted, mix, shingle_hashes
from ironledger.llm.stages import FILTER_JOINS, Stages

SIMILARITY = 0.8
BAND_ROWS = 6
#: Of 128 sketch bits, texts at the threshold differ in 13, give or take 3.4.
SKETCH_RADIUS = 28


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, counts, first = counted(*shingle_hashes(*flat_bytes(batch.column("text"))))
        signatures = bag_signatures(hashes, counts, first)
        bands = band_hashes(signatures, BAND_ROWS)
        sketch = sketches(signatures)
        # Sums over (shingle, count) tell equal bags from different ones.
        each = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ mix(counts.astype(np.uint64) + np.uint64(k))))]) for k in (1, 2)]
        content = [(x[first[1:]] - x[first[:-1]]).view(np.int64) for x in each]
        some = np.diff(first) > 0
        yield pa.record_batch([
            batch.column("id"), batch.column("doc"), *(pa.array(x, mask=~some) for x in content),
            list_column(pa.array(bands.reshape(-1).view(np.int64)), np.arange(len(bands) + 1) * bands.shape[1]),
            *(pa.array(sketch[:, k].view(np.int64)) for k in (0, 1))],
            names=["id", "doc", "content1", "content2", "bands", "code1", "code2"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links texts of a candidate group whose bags overlap enough, counted exactly."""
    for table, starts in whole_groups(batches, ["component", "p", "q"]):
        ids, side, p, q = (table.column(c).to_numpy() for c in ("id", "side", "p", "q"))
        codes = np.column_stack([table.column(c).to_numpy().view(np.uint64) for c in ("code1", "code2")])
        found = []
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            hashes, counts, first = counted(*shingle_hashes(*flat_bytes(table.column("text").slice(start, stop - start).combine_chunks())))
            own = codes[start:stop]
            far = sum(np.bitwise_count(own[:, None, k] ^ own[None, :, k]).astype(np.int16) for k in (0, 1))
            maybe = (far <= SKETCH_RADIUS) & facing(side[start:stop], p[start], q[start])
            found.append(ids[start:stop][spanning_links(similar_bags(hashes, counts, first, maybe))])
        links = np.concatenate(found)
        if len(links):
            yield edge_batch(links[:, 0], links[:, 1])


def similar_bags(hashes: np.ndarray, counts: np.ndarray, first: np.ndarray, maybe: np.ndarray,
                 least: float = SIMILARITY) -> np.ndarray:
    """The symmetric matrix of pairs in ``maybe`` whose bags have at least the given similarity."""
    texts = len(first) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    total = np.bincount(owner, weights=counts, minlength=texts)
    names, index = np.unique(hashes, return_inverse=True)
    held = np.zeros(len(names), dtype=np.int64)
    near = np.zeros((texts, texts), dtype=bool)
    for row in range(texts):
        others = np.flatnonzero(maybe[row, row + 1:]) + row + 1
        if not len(others):
            continue
        mine = slice(first[row], first[row + 1])
        held[index[mine]] = counts[mine]
        shared = np.minimum(held[index[first[row + 1]:]], counts[first[row + 1]:])
        common = np.bincount(owner[first[row + 1]:], weights=shared, minlength=texts)[others]
        held[index[mine]] = 0
        hits = others[common >= least * (total[row] + total[others] - common)]
        near[row, hits] = near[hits, row] = True
    return near


def _same_document(signed: DataFrame, first_of: DataFrame) -> DataFrame:
    """Links between the different texts of a repeated id."""
    several = (signed.where("doc is not null and content1 is not null").groupBy("doc")
               .agg(F.min("content1").alias("low"), F.max("content1").alias("high")).where("low < high").select("doc"))
    texts = signed.join(several, "doc").select("doc", "content1", "content2").join(first_of, ["content1", "content2"])
    return texts.join(texts.groupBy("doc").agg(F.min("first_id").alias("a")), "doc").select("a", F.col("first_id").alias("b"))


def near_duplicate_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups documents whose bags of five-word shingles have a weighted Jaccard similarity of 0.8 or more.

    Returns one row per document: the id, ``group_id`` (the smallest id
    reachable over such links), and ``kept`` (true for that one document).
    Letter case of ASCII letters and the kind of white space do not matter. A
    text under five words is one shingle; null, empty and blank texts resemble
    nothing and stay alone. Rows of a repeated id count as one document, which
    resembles whatever any of its texts resembles; rows without an id share one
    row of the result. Other columns are ignored.

    Equal bags are collapsed first, so a group of exact copies costs one
    comparison however large it is. Signatures then band the distinct texts
    into buckets, and texts linked through buckets are compared in full."""
    stages = Stages(documents.sparkSession, "near-dup-text")
    doc, text = F.col(id_column).cast("long"), F.col(text_column).cast("string")
    texts = documents.select(F.xxhash64(doc, text).alias("id"), doc.alias("doc"), text.alias("text"))
    signed = stages.put(texts.mapInArrow(
        _signed, "id long, doc long, content1 long, content2 long, bands array<long>, code1 long, code2 long"), "signatures")
    content = ["content1", "content2"]
    first_of = stages.put(signed.where("content1 is not null").groupBy(*content).agg(F.min("id").alias("first_id"), F.min("doc").alias("least")), "contents")
    distinct = signed.join(first_of.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    candidates = bucket_links(stages, distinct.select(F.explode("bands").alias("bucket"), "id", "code1", "code2"), SKETCH_RADIUS)
    groups = components(stages, candidates, "candidates")
    sized = stages.put(groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
                       .join(signed.select("id", "code1", "code2").dropDuplicates(["id"]), "id"), "candidate_groups")
    # Every group has two members or more; saying so lets Spark keep the texts of all other documents in place.
    compared = in_blocks(sized.where("members > 1").join(texts.drop("doc"), "id"), ["component"], "members", size=256)
    similar = stages.put(compared.mapInArrow(_verified, EDGE), "similar", FILTER_JOINS)
    linked = components(stages, similar.union(_same_document(signed, first_of)), "links")
    grouped = first_of.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("group_id"))
    named = stages.put(grouped.join(smallest, "component").select(*content, "group_id"), "groups")
    stages.drop_all_but("signatures", "groups")
    return (signed.select("doc", *content).join(named, content, "left")
            .groupBy("doc").agg(F.min(F.coalesce("group_id", "doc")).alias("group_id"))
            .select(F.col("doc").alias(id_column), "group_id", F.col("doc").eqNullSafe(F.col("group_id")).alias("kept")))
