"""Near duplicates by SimHash fingerprints, found with a pigeonring filter.

A fingerprint of 64 bits sums up a text's word shingles; similar texts differ in
few bits. To find all pairs within ``d`` bits without comparing all, the bits
are cut into ``m`` segments that form a ring. If two fingerprints differ in at
most ``d`` bits, some segment starts a chain in which the first ``l`` segments
together differ in at most ``l * d / m`` bits, for every ``l``. While that budget
is below one, the chain's segments must be equal: those are the join key. The
next segments' budgets discard most remaining candidates before the full count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import cut, have, read
from canopy.llm.components import components

BITS = 64
SEGMENTS = 5
# A bucket with more fingerprints than this is split by further bits.
BUCKET_MAX = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: bit i is set if over half of its shingles' hashes have it.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), 42) for run in runs])
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 20):  # bounds the memory a very long text takes
        part = np.frombuffer(hashes, np.uint8, min(1 << 20, len(hashes) - at), at).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row; ``bits`` holds the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, bits long")


def _rings(distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Per chain start: the mask of bits that must be equal, then (mask, budget) of each longer chain."""
    edges = [round(i * BITS / SEGMENTS) for i in range(SEGMENTS + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(SEGMENTS)]
    out = []
    for start in range(SEGMENTS):
        chain, key, checks = 0, 0, []
        for length in range(1, SEGMENTS + 1):
            chain |= parts[(start + length - 1) % SEGMENTS]
            if budget := length * distance // SEGMENTS:
                checks.append((chain, budget))
            else:
                key = chain
        out.append((key, checks or [(chain, 0)]))
    return out


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shares(mask: int, parts: int) -> list[int]:
    """The bits outside ``mask`` in ``parts`` even shares."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [sum(1 << i for i in free[k::parts]) for k in range(parts)]


def _spanning_links(bits: np.ndarray, checks: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links within one bucket that join all fingerprints its close pairs join, without listing all pairs."""
    left, links = bits.view(np.uint64), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            differ = left ^ one
            near = np.ones(len(left), bool)
            for mask, budget in checks:
                near[near] = np.bitwise_count(differ[near] & np.uint64(mask)) <= budget
            links += [(int(one), int(x)) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def close_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints connected by pairs within ``distance`` bits.

    ``prints`` has distinct fingerprints in ``bits``. A bucket of the join key
    that holds too many of them is split again: the bits outside its key still
    differ in at most ``distance`` places, so one of ``distance + 1`` shares of
    them is equal. Each split widens the key, until no bucket can be large.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")
    rows, found = prints.select("bits", F.lit(0).alias("parent")), None
    groups = [_rings(distance)]  # the kinds of bucket that follow on each kind of the level before
    while True:
        kinds, keys = [], []
        for group in groups:
            keys.append(F.array(*[
                F.struct(F.lit(len(kinds) + i).alias("kind"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("value"))
                for i, (mask, _) in enumerate(group)
            ]))
            kinds += group
        rows = rows.select("bits", F.explode(F.element_at(F.array(*keys), F.col("parent") + 1)).alias("k"))
        rows = rows.select("bits", "k.kind", "k.value")
        sizes = rows.groupBy("kind", "value").agg(F.count("*").alias("n")).where("n > 1")
        sizes = cut(sizes)
        small = rows.join(sizes.where(F.col("n") <= BUCKET_MAX).drop("n"), ["kind", "value"])
        small = small.groupBy("kind", "value").agg(F.collect_list("bits").alias("bits")).select("kind", "bits")
        links = small.mapInArrow(_linker([checks for _, checks in kinds]), "a long, b long")
        found = links if found is None else found.unionByName(links)
        large = sizes.where(F.col("n") > BUCKET_MAX).drop("n")
        if large.isEmpty():
            return found
        rows = rows.join(large, ["kind", "value"]).select("bits", F.col("kind").alias("parent"))
        groups = [[(mask | share, checks) for share in _shares(mask, distance + 1)] for mask, checks in kinds]


def _linker(checks: list[list[tuple[int, int]]]):
    """A scan over buckets that gives each one's links; ``checks`` by the bucket's kind."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                pair
                for kind, bits in zip(batch["kind"].to_pylist(), batch["bits"], strict=True)
                for pair in _spanning_links(bits.values.to_numpy(), checks[kind])
            ]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return scan


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, bits, component_id)`` per row of ``docs``.

    Texts link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links, its own included.
    Null and empty texts have fingerprint 0 and link like any other. Rows that
    share a doc_id are judged by their own texts; a null doc_id is never a
    ``component_id`` unless its whole component lacks one. Other columns are ignored.
    """
    have(docs, "doc_id", "text")
    prints = cut(fingerprints(docs, shingle))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(close_links(distinct, distance), "a", "b")
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows that share a doc_id stay or go together with the first of them.
    """
    groups = near_duplicates(docs, shingle, distance)
    later = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(later.withColumnRenamed("doc_id", "later_id"), F.col("doc_id").eqNullSafe(F.col("later_id")), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint in hex and component of each."""
    groups = near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
