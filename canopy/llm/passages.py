"""Remove long passages that occur more than once, to the byte.

A family of tables of suffix hashes finds them, and lasts for one run. Texts are sampled at suffixes that
their own content selects, so equal passages are sampled at equal places. Each
batch of documents gets a table of its suffixes, which is merged against those of
all earlier batches to find common ones; then tables of equal size merge, so that
there are few and each suffix is rewritten a logarithmic number of times.

A sampled suffix stands for a range of nearby places where a passage may start.
Ranges whose suffix occurs once hold no repeat. If the passages at both ends of a
range are repeated, all bytes between are. Only other ranges, at the edges of
repeats, are looked at again with denser samples, and at last place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import Tables, cut, have, read, written

LENGTH = 400
# Places of which one is sampled, from coarse to every place.
SPANS = (256, 16, 1)
BATCHES = 4
GRAM = 8
# Places handled at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(BLOCK + LENGTH + 1, _BASE, np.uint64))
_INVERSE = np.multiply.accumulate(np.full(BLOCK + LENGTH + 1, pow(_BASE, -1, 2**64), np.uint64))
_CODES = np.random.default_rng(0).integers(1, 2**63, 256, np.uint64)


def sample(text: bytes, first: int, last: int, span: int, length: int = LENGTH) -> np.ndarray:
    """Cut the places ``first`` to ``last`` into ranges that share a sampled suffix.

    Gives rows of first and last place, hash of the suffix's start, and hashes of
    the ``length`` bytes at both places. The sample of a place is the least of the
    ``span`` byte groups that follow it; the part of it that lies within ``length``
    bytes of all its places is hashed.
    """
    part = np.frombuffer(text, np.uint8, last - first + length, first)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[part] * _POWERS[: len(part)], dtype=np.uint64)])

    def hashed(at: np.ndarray, size: int) -> np.ndarray:
        value = (sums[at + size] - sums[at]) * _INVERSE[at]
        return (value ^ value >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)

    count = last - first + 1
    if span == 1:
        starts = ends = np.arange(count)
        keys = hashed(starts, length)
    else:
        grams = np.ndarray((len(part) - GRAM + 1,), "<u8", part.tobytes(), strides=(1,)) * np.uint64(_BASE)
        least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
        step = 1
        while step < span:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        chosen = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
        ends = np.concatenate([starts[1:], [count]]) - 1
        keys = hashed(chosen[starts], length - span)
    return np.stack([starts + first, ends + first, *(x.view(np.int64) for x in (keys, hashed(starts, length), hashed(ends, length)))])


def _scan(span: int, length: int):
    """A scan of ``(doc, text, parts)`` for samples; ``parts`` lists first and last places, null for all."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, docs, found = batch.slice(at, 500), [], [np.empty((5, 0), np.int64)]
                for doc, text, parts in zip(rows["doc"].to_pylist(), rows["text"], rows["parts"].to_pylist(), strict=True):
                    text = text.as_buffer().to_pybytes() if text.is_valid else b""
                    for part in parts if parts is not None else [{"first": 0, "last": len(text) - length}]:
                        for first in range(part["first"], part["last"] + 1, BLOCK):
                            found.append(sample(text, first, min(part["last"], first + BLOCK - 1), span, length))
                            docs.append((doc, found[-1].shape[1]))
                doc = np.repeat(np.array([d for d, _ in docs], np.int64), [n for _, n in docs])
                first, last, *hashes = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (doc, first.astype(np.int32), last.astype(np.int32), *hashes))], ["doc", "first", "last", "suffix", "a", "b"])

    return scan


class SuffixTables:
    """A family of suffix tables that grows batch by batch; ``files`` holds them."""

    def __init__(self, files: Tables):
        self.files = files
        self.tables: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Put a batch's suffixes into the family; gives those that it or an earlier batch also has."""
        counted = self.files.store(batch.groupBy("suffix").agg(F.count("*").alias("n")))
        found, table, size = counted.where("n > 1").select("suffix"), counted.select("suffix"), 1
        for _, other in self.tables:
            found = found.unionByName(table.join(other, "suffix"))
        while self.tables and self.tables[-1][0] == size:
            table, size = table.unionByName(self.tables.pop()[1]), 2 * size
        self.tables.append((size, self.files.store(table.distinct()) if size > 1 else table))
        return found


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """Find all bytes in a string of ``length`` bytes that starts at two places or more.

    ``docs`` has ``(doc, text)``. Gives ``(doc, start, stop)``, ranges of such bytes
    that may overlap, and the rows of ``docs`` that can have any.
    """
    todo, found = docs.withColumn("parts", F.lit(None).cast("array<struct<first: int, last: int>>")), None
    for span in SPANS:
        kinds = "doc long, first int, last int, suffix long, a long, b long"
        with Tables() as files:
            rows = files.store(todo.select("doc", "text", "parts").mapInArrow(_scan(span, length), kinds))
            family = SuffixTables(files)
            common = family.add(rows.where(F.pmod("doc", F.lit(BATCHES)) == 0))
            for i in range(1, BATCHES):
                common = common.unionByName(family.add(rows.where(F.pmod("doc", F.lit(BATCHES)) == i)))
            near = cut(rows.join(common.distinct(), "suffix"))
        if span == 1:
            return found.unionByName(near.select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))), docs
        ends = F.array_distinct(F.array(F.struct(F.col("first").alias("at"), F.col("a").alias("h")), F.struct(F.col("last").alias("at"), F.col("b").alias("h"))))
        twice = near.select(F.explode(ends).alias("end")).groupBy("end.h").agg(F.count("*").alias("n")).where("n > 1").select("h")
        twice = cut(twice)
        near = near.join(twice.select(F.col("h").alias("a"), F.lit(True).alias("a_twice")), "a", "left")
        near = cut(near.join(twice.select(F.col("h").alias("b"), F.lit(True).alias("b_twice")), "b", "left").withColumn("whole", F.col("a_twice") & F.col("b_twice")))
        whole = near.where("whole").select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
        found = whole if found is None else found.unionByName(whole)
        # Places to look at again: the other ranges, and one of each kind of whole range that shares their suffix.
        part = near.where("whole is null")
        again = near.where("whole").join(part.select("suffix").distinct(), "suffix", "left_semi")
        again = again.groupBy("suffix", "a", "b", (F.col("last") - F.col("first")).alias("size")).agg(F.min(F.struct("doc", "first", "last")).alias("one"))
        places = part.select("doc", "first", "last").unionByName(again.select("one.*"))
        if span == SPANS[0]:
            docs = written(docs.join(near.select("doc").distinct(), "doc", "left_semi"))
        todo = docs.join(places.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("parts")), "doc")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, kept, spans)`` of the documents that lose bytes.

    ``docs`` has ``(doc, text)``, where ``doc`` is a long that differs between texts.
    Every copy of a repeated passage goes. ``kept`` holds the remaining bytes, which
    may end within a character; ``spans`` lists start and stop of each removed run.
    """
    ranges, docs = repeated_ranges(docs, length)
    ranges = ranges.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, parts in zip(batch["text"], batch["ranges"], strict=True):
                text, own, end, rest = text.as_buffer().to_pybytes(), [], 0, []
                for part in parts.as_py():
                    if own and part["start"] <= own[-1]["stop"]:
                        own[-1]["stop"] = max(own[-1]["stop"], part["stop"])
                    else:
                        own.append(part)
                for span in own:
                    rest.append(text[end : span["start"]])
                    end = span["stop"]
                kept.append(b"".join([*rest, text[end:]]))
                spans.append(own)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc", "kept", "spans"])

    rows = docs.join(ranges, "doc").select("doc", "text", "ranges")
    return rows.mapInArrow(remove, "doc long, kept binary, spans array<struct<start: int, stop: int>>")


def remove_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` per row of ``docs``.

    A text counts as its UTF-8 bytes, a null text as none. Equal rows are separate
    documents, each a repeat of the other. Other columns are ignored.
    """
    have(docs, "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("doc"))
    changed = without_repeats(rows.where(F.octet_length("text") >= length).select("doc", "text"), length)
    changed = changed.select("doc", F.octet_length("kept").alias("left"), F.size("spans").alias("spans"), F.sha2("kept", 256).alias("sha")).dropDuplicates(["doc"])
    rows = cut(rows.select("doc_id", "doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole")))
    return rows.join(changed, "doc", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return remove_passages(read(spark, folder, "documents"))
