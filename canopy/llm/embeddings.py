"""Near duplicates among embeddings, found with spherical-cap filters.

A filter is a direction; a vector belongs to it if it lies within a cap around it.
Directions are all combinations of two codes, each for half of the dimensions, so
a vector's filters are decoded from two short lists of products instead of from
all directions. Close vectors share a filter almost surely; only vectors that
share one are compared, exactly.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import cut, have, read
from canopy.llm.components import components

CODES = 64
# Least product with a filter's direction, in standard deviations of a random vector's.
CAP = 2.5
# A vector belongs to so many nearest filters even if their caps don't hold it.
NEAREST = 8
# A filter with more vectors is compared in blocks of this size, pair by pair of blocks.
BLOCK = 1000


@functools.lru_cache
def _codes(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors for either half of the dimensions, the same in every run."""
    rng = np.random.default_rng(dims)
    both = rng.standard_normal((CODES, dims - dims // 2)), rng.standard_normal((CODES, max(1, dims // 2)))
    return tuple(c / np.linalg.norm(c, axis=1, keepdims=True) for c in both)


def filters_of(vector: np.ndarray) -> np.ndarray:
    """The filters whose cap holds the vector, and always the ``NEAREST`` ones, in ascending order."""
    first, second = _codes(len(vector))
    unit, half = vector / np.linalg.norm(vector), len(vector) - len(vector) // 2
    a, b = first @ unit[:half], second[:, : len(vector) - half] @ unit[half:]
    least = CAP * np.sqrt(2 / len(vector))
    order = np.argsort(-b)
    # The largest sums are made of the largest products of either code.
    top, low = np.argsort(-a)[:NEAREST], order[:NEAREST]
    nearest = (top[:, None] * CODES + low).ravel()[np.argsort(-(a[top][:, None] + b[low]).ravel())[:NEAREST]]
    fits = np.searchsorted(-b[order], a - least, side="right")  # how many second codes do for each first one
    return np.unique(np.concatenate([nearest, *(i * CODES + order[:n] for i, n in enumerate(fits))])).astype(np.int32)


def compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links among the vectors of one filter, or between two blocks of them.

    Gives ``(node, links, root)``: links to other vectors counted here, and the
    smallest vector reachable here. A pair that shares several filters counts in
    the first of them, and one within a block only where the block meets itself.
    """
    units = np.stack(rows["embedding"]).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= least
    np.fill_diagonal(close, False)
    counted = close.copy()
    if rows["i"].iat[0] != rows["j"].iat[0]:
        side = rows["block"].to_numpy()
        counted &= side[:, None] != side
    lower = [f[f < rows["filter"].iat[0]] for f in rows["filters"]]
    kinds, at = np.unique(np.concatenate(lower), return_inverse=True)
    if len(kinds):
        member = np.zeros((len(rows), len(kinds)), np.float32)
        member[np.repeat(np.arange(len(rows)), [len(x) for x in lower]), at] = 1
        counted &= member @ member.T == 0
    node = rows["node"].to_numpy()
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(close, root, np.iinfo(np.int64).max).min(axis=1))
    links = counted @ rows["copies"].to_numpy()
    some = (links > 0) | (root != node)
    return pd.DataFrame({"node": node[some], "links": links[some], "root": root[some]})


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row.

    Vectors of one ``label`` link if their cosine, in double precision, is at least
    ``least``. ``component_id`` is the smallest vec_id reachable over links, its own
    included. Vectors that are null, empty or zero or that hold null or non-finite
    numbers, and those without a label, link with nothing; so do vectors of
    different lengths. Equal vectors are compared once and count as many times as
    they occur. Other columns are ignored.
    """
    have(vectors, "vec_id", "embedding", "label")
    fine = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    usable = F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    # One node for all copies of a vector, numbered by hash of label and content.
    node = F.xxhash64("label", "embedding")
    ids = rows.select("vec_id", F.when(F.col("embedding").isNotNull(), node).alias("node"))
    nodes = rows.where("embedding is not null").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = nodes.withColumn("node", node)

    @F.pandas_udf("array<int>")
    def caps(embedding: pd.Series) -> pd.Series:
        return embedding.map(lambda v: filters_of(np.asarray(v, np.float64)))

    nodes = cut(nodes.withColumn("filters", caps("embedding")))
    bucket = ["label", "dims", "filter"]
    members = nodes.select("label", F.size("embedding").alias("dims"), "node", "copies", "embedding", "filters", F.explode("filters").alias("filter"))
    sizes = members.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, bucket).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = members.withColumn("block", F.pmod("node", F.col("blocks")).cast("int"))
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("i"), F.greatest("block", o).alias("j"))))
    members = members.withColumn("meets", meets).select(*bucket, "meets.*", "block", "node", "copies", "embedding", "filters")
    found = members.groupBy(*bucket, "i", "j").applyInPandas(lambda rows: compare(rows, least), "node long, links long, root long")
    found = cut(found)
    roots = components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    whole = nodes.select("node", "copies", "first").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least_id = whole.groupBy("root").agg(F.min("first").alias("component_id"))
    whole = whole.join(least_id, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return ids.join(whole, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of a group is kept."""
    groups = near_duplicates(read(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
