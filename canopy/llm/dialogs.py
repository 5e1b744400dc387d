"""The tree of conversation beginnings: which turns many conversations share, and what storing them once saves.

A burst trie. All conversations start in one container under the root. A container
with too many different ones bursts: its head moves down to the last turn that all of
them share, and each next turn gets a container of its own. The containers that
remain are dealt over tasks, where their conversations are sorted and swept into
nodes in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import cut, have, word_count

# A container with more different conversations than this bursts.
CONTAINER_MAX = 5_000
# Conversation IDs are joined for a digest in ranges of this many.
ID_RANGE = 4096

COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_conv_id"]


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: each conversation as its turns in order, each one as ``(turn_id, n_words)``.

    Turns are equal, and get the same ID, if role and text are; null counts as empty.
    They are ordered by ``turn``, null first, then by ID. ``conversations`` may name
    further ``conv_id`` that have no turns. A conversation's turns, 16 bytes each and the
    number of words, must fit into a task's memory. Rows without ``conv_id`` are left out.
    """
    have(turns, "conv_id", "turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", name.alias("turn_id"), word_count(text).cast("int").alias("n_words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    path = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t.turn_id.alias("turn_id"), t.n_words.alias("n_words")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


class _Node:
    """A node on the way from a container's head to the conversation read last."""

    def __init__(self):
        self.first, self.n, self.children, self.leaves, self.saved, self.ends, self.below = None, 0, 0, 0, 0, None, []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose conversations come in order; a container's top node carries the heads above it."""
    box, path, out = None, None, []
    stack: list[_Node] = []

    def close(down_to: int) -> None:
        """Finish the nodes deeper than ``down_to``, and the container's top node if that is above it."""
        while len(stack) > max(down_to - box["depth"] + 1, 0):
            node, depth = stack.pop(), box["depth"] + len(stack)
            saved = node.saved + (node.n - 1) * (path[depth - 1]["n_words"] if depth else 0)
            leaves = node.leaves or 1
            out.extend((*row[:2], node.first, *row[3:]) for row in node.below)
            row = (node.first, depth, box["parent"], node.n, node.children, leaves, saved, node.ends, None)
            if not stack:
                out.append((*row[:-1], box["heads"]))
                continue
            above = stack[-1]
            above.below.append(row)
            above.first = node.first if above.first is None else min(above.first, node.first)
            above.n, above.children = above.n + node.n, above.children + 1
            above.leaves, above.saved = above.leaves + leaves, above.saved + saved

    def table() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[]] * (len(COUNTS) + 1)
        out.clear()
        counts = [pa.array(c, pa.int64()) for c in columns[:-1]]
        return pa.RecordBatch.from_arrays([*counts, pa.array(columns[-1], pa.list_(pa.string()))], [*COUNTS, "heads"])

    for batch in batches:
        for row in batch.to_pylist():
            if box is None or row["box"] != box["box"]:
                if box:
                    close(-1)
                box, shared = row, row["depth"] - 1
            else:
                shared = box["depth"]
                while shared < min(len(path), len(row["path"])) and path[shared]["turn_id"] == row["path"][shared]["turn_id"]:
                    shared += 1
                close(shared)
            path = row["path"]
            stack.extend(_Node() for _ in range(len(path) - shared))
            end = stack[-1]
            end.first, end.ends, end.n = row["first"], row["first"], row["n"]
        yield table()
    if box:
        close(-1)
        yield table()


def _burst(rows: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes that a burst of the ``large`` containers settles, and their conversations in new containers.

    The first and the last conversation in order share what all of a container share.
    """
    rows = rows.join(large.select("box"), "box")
    ends = rows.groupBy("box").agg(
        F.min(F.struct("path", "first")).alias("lo"),
        F.max("path").alias("hi"),
        F.min("first").alias("conv_id"),
        F.sum("n").alias("n_convs"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first("heads").alias("heads"),
    )
    differ = F.array_position(F.zip_with("lo.path", "hi", lambda a, b: a.eqNullSafe(b)), False)
    ends = cut(ends.withColumn("last", (differ - 1).cast("int")))
    saved = F.expr("""aggregate(slice(lo.path, greatest(at, 1), last - greatest(at, 1) + 1), 0L,
        (sum, turn) -> sum + (n_convs - 1) * turn.n_words)""")
    nodes = ends.withColumn("at", F.explode(F.sequence("depth", "last"))).select(
        "box",
        "conv_id",
        F.col("at").alias("depth"),
        F.when(F.col("at") == F.col("depth"), F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        (F.col("at") == F.col("last")).alias("is_last"),
        F.when(F.col("last") > 0, saved).otherwise(0).alias("saved_tokens"),
        F.when((F.col("at") == F.col("last")) & (F.size("lo.path") == F.col("last")), F.col("lo.first")).alias("ends_conv_id"),
        F.when(F.col("at") == F.col("depth"), F.col("heads")).alias("heads"),
    )
    key = F.md5(F.concat(F.unhex("box"), F.expr("path[last].turn_id")))
    below = rows.drop("depth", "parent", "heads").join(ends.select("box", "conv_id", "last", "heads"), "box").where(F.size("path") > F.col("last"))
    below = below.select(
        key.alias("box"), (F.col("last") + 1).alias("depth"), F.col("conv_id").alias("parent"),
        F.concat("heads", F.array("box")).alias("heads"), "first", "n", "path",
    )
    return nodes, below


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations ``(conv_id, path)``, the empty one included.

    ``conv_id`` (the smallest conversation that begins so) and ``depth`` (its turns) name
    a node; ``parent_conv_id`` is null for the root. ``n_convs`` counts the conversations
    that begin so, ``n_children`` the different next turns, ``n_leaves`` the nodes without
    a next turn from here on. ``saved_tokens`` is the number of words not stored again, from
    here on, if every node's last turn is stored once. ``ends_conv_id`` is the smallest
    conversation that has no further turn, if any. Without conversations there are no nodes.
    """
    rows = paths.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    rows = rows.select(
        F.lit("").alias("box"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent"),
        F.array().cast("array<string>").alias("heads"), "first", "n", "path",
    )
    schema, swept, heads = ", ".join(f"{c} long" for c in COUNTS) + ", heads array<string>", None, None
    while True:
        rows = cut(rows)
        large = cut(rows.groupBy("box").count().where(F.col("count") > CONTAINER_MAX))
        small = rows.join(large, "box", "left_anti").repartition("box").sortWithinPartitions("box", "path")
        nodes = small.mapInArrow(_sweep, schema)
        swept = nodes if swept is None else swept.unionByName(nodes)
        if large.isEmpty():
            break
        nodes, rows = _burst(rows, large)
        heads = nodes if heads is None else heads.unionByName(nodes)
    if heads is None:
        return swept.drop("heads")
    swept, heads = cut(swept), cut(heads)
    tops = swept.select("heads", "n_leaves", "saved_tokens").unionByName(heads.select("heads", F.lit(0).alias("n_leaves"), "saved_tokens"))
    above = tops.where("heads is not null").select("n_leaves", "saved_tokens", F.size("heads").alias("level"), F.posexplode("heads").alias("at", "box"))
    below = above.groupBy("box").agg(
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.count_if(F.col("at") == F.col("level") - 1).alias("children")
    )
    heads = heads.join(below, "box").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.when(F.col("is_last"), F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), "ends_conv_id",
    )
    return swept.drop("heads").unionByName(heads)


def copies_digests(paths: DataFrame) -> DataFrame:
    """``(conv_id, ids_sha256)`` per different conversation: its smallest ID, and a digest of the IDs of all its copies.

    The digest is the SHA-256, in hex, of the decimal IDs in ascending order, joined by
    commas. IDs are joined range by range, so that even a conversation with very many
    copies passes through memory in parts.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = paths.groupBy(F.sha2(F.to_json("path"), 256).alias("copies"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
    parts = parts.agg(F.min("conv_id").alias("first"), ids.alias("ids")).repartition("copies").sortWithinPartitions("copies", "range")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, []
        for batch in batches:
            for copies, first, ids in zip(*(batch[c].to_pylist() for c in ("copies", "first", "ids")), strict=True):
                if copies == last:
                    found[-1][1].update(b"," + ids.encode())
                else:
                    found.append((first, sha256(ids.encode())))
                    last = copies
            done, found = found[:-1], found[-1:]
            yield table(done)
        yield table(found)

    def table(found: list) -> pa.RecordBatch:
        columns = [pa.array([f for f, _ in found], pa.int64()), pa.array([d.hexdigest() for _, d in found], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "ids_sha256"])

    return parts.mapInArrow(digest, "conv_id long, ids_sha256 string")


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of ``turn_paths(turns, conversations)`` with ``ends_sha256``: a digest of the conversations that end at a node.

    A node at which none ends has the digest of the empty string.
    """
    paths = cut(turn_paths(turns, conversations))
    digests = copies_digests(paths).withColumnRenamed("conv_id", "ends_conv_id")
    nodes = prefix_tree(paths).join(digests, "ends_conv_id", "left")
    return nodes.select(*COUNTS[:-1], F.coalesce("ids_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
