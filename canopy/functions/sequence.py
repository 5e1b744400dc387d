"""Ordered computations that stay spread across tasks when one key is hot.

A plain window partitioned by a device key puts all of that device's history in
one task. These helpers cut each key's timeline into UTC days, work inside a
(key, day) slice, and carry the one value a slice needs from its neighbours
through a small per-(key, day) summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import shared_dir


def neighbour_times(df: DataFrame, keys: list[str], time_col: str = "time") -> DataFrame:
    """Add ``prev_time`` and ``next_time``: the neighbouring times of the same key.

    ``df`` must hold distinct (keys, time) rows with non-null keys. Work per task
    is bounded by one key's rows in one day; the cross-day links come from a
    summary with one row per key and day.
    """
    t = F.col(time_col)
    d = df.withColumn("_day", F.date_trunc("day", t))
    in_day = Window.partitionBy(*keys, "_day").orderBy(time_col)
    d = d.withColumns({"prev_time": F.lag(t).over(in_day), "next_time": F.lead(t).over(in_day)})
    days = d.groupBy(*keys, "_day").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    by_key = Window.partitionBy(*keys).orderBy("_day")
    links = days.select(
        *keys,
        "_day",
        F.lag("_last").over(by_key).alias("_prev_last"),
        F.lead("_first").over(by_key).alias("_next_first"),
    )
    return (
        d.join(links, [*keys, "_day"], "left")
        .withColumn("prev_time", F.coalesce("prev_time", "_prev_last"))
        .withColumn("next_time", F.coalesce("next_time", "_next_first"))
        .drop("_day", "_prev_last", "_next_first")
    )


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a total ``order`` without a single-task window.

    The sorted data is checkpointed so that its range partitions are fixed; each
    row's position is its partition's offset (from a per-partition count) plus
    its index inside the partition.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local_index + 1).cast("int"))
        .drop("_pid", "_mid", "_n", "_off")
    )


def rank_within_key(
    df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str]
) -> DataFrame:
    """Add ``_rank``: the 1-based position of each row in its key's time order.

    Rows are numbered inside (key, UTC day) slices and shifted by the row count
    of the key's earlier days, taken from a per-(key, day) summary.
    """
    d = df.withColumn("_day", F.date_trunc("day", F.col(time_col)))
    local = Window.partitionBy(*keys, "_day").orderBy(time_col, *tiebreak)
    d = d.withColumn("_local", F.row_number().over(local))
    counts = d.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *keys,
        "_day",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        d.join(offsets, [*keys, "_day"])
        .withColumn("_rank", F.col("_off") + F.col("_local"))
        .drop("_day", "_local", "_off")
    )


def with_trailing_context(
    ranked: DataFrame, keys: list[str], lookback: int, block_rows: int = 100_000
) -> DataFrame:
    """Group ranked rows into blocks of ``block_rows`` and copy each block's last
    ``lookback`` rows into the next block as context (``_own`` false).

    A rows-frame window over ``(keys, _blk)`` ordered by ``_rank`` then sees every
    row's ``lookback`` predecessors while each task holds at most one block.
    """
    block = max(block_rows, lookback + 1)
    blk = F.floor((F.col("_rank") - 1) / F.lit(block))
    own = ranked.withColumns({"_blk": blk, "_own": F.lit(True)})
    tail = own.where(F.pmod(F.col("_rank") - 1, F.lit(block)) >= block - lookback).withColumns(
        {"_blk": F.col("_blk") + 1, "_own": F.lit(False)}
    )
    return own.unionByName(tail)


def sessionize(df: DataFrame, keys: list[str], time_col: str, gap_us: int) -> DataFrame:
    """Add ``_session``: per key, a number that starts anew after a silence longer than ``gap_us``.

    Rows at most ``gap_us`` after the previous distinct time of their key join
    its session. Session starts come from ``neighbour_times``; their running
    count is taken inside (key, day) slices plus the starts of earlier days, so
    no key's whole history lands in one task. Keys must be non-null.
    """
    t = F.col(time_col)
    times = df.select(*keys, time_col).distinct()
    linked = neighbour_times(times, keys, time_col)
    start = F.col("prev_time").isNull() | (F.unix_micros(time_col) - F.unix_micros("prev_time") > gap_us)
    d = linked.withColumns({"_start": start.cast("long"), "_day": F.date_trunc("day", t)})
    running = Window.partitionBy(*keys, "_day").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_run", F.sum("_start").over(running))
    per_day = d.groupBy(*keys, "_day").agg(F.sum("_start").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*keys, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = d.join(offsets, [*keys, "_day"]).select(
        *keys, time_col, (F.col("_off") + F.col("_run")).alias("_session")
    )
    return df.join(numbered, [*keys, time_col])
