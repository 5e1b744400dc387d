"""Ordered helpers agree with plain single-window versions on multi-partition input."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.functions.sequence import neighbour_times, rank_within_key, sessionize, with_position
from canopy.functions.timeexpr import plus_seconds, ts


def _events(spark, n=20000):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return (
        spark.range(n)
        .select(
            (F.col("id") % 7).cast("string").alias("k"),
            F.timestamp_micros(F.lit(int(base.timestamp() * 1e6)) + (F.col("id") * 7919 % 5003) * 37_000_000).alias("t"),
            F.col("id").alias("v"),
        )
        .repartition(8)
    )


def test_position_matches_row_number(spark):
    df = _events(spark)
    got = with_position(df, [F.col("k"), F.col("t"), F.col("v")]).select("k", "t", "v", "position")
    want = df.withColumn("position", F.row_number().over(Window.orderBy("k", "t", "v")))
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_neighbours_rank_and_sessions_match_windows(spark):
    df = _events(spark)
    times = df.select("k", "t").distinct()
    w = Window.partitionBy("k").orderBy("t")
    want = times.select("k", "t", F.lag("t").over(w).alias("prev_time"), F.lead("t").over(w).alias("next_time"))
    got = neighbour_times(times, ["k"], "t").select("k", "t", "prev_time", "next_time")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    ranked = rank_within_key(df, ["k"], "t", ["v"]).select("k", "v", "_rank")
    want_rank = df.select("k", "v", F.row_number().over(Window.partitionBy("k").orderBy("t", "v")).alias("_rank"))
    assert ranked.exceptAll(want_rank).count() == 0
    gap = 3 * 3600 * 1_000_000
    sess = sessionize(df, ["k"], "t", gap).groupBy("k", "_session").agg(F.count("*").alias("n"))
    start = (F.unix_micros("t") - F.unix_micros(F.lag("t").over(w)) > gap) | F.lag("t").over(w).isNull()
    starts = times.withColumn("s", start.cast("int")).withColumn("sid", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want_sess = df.join(starts, ["k", "t"]).groupBy("k", F.col("sid").alias("_session")).agg(F.count("*").alias("n"))
    assert sess.exceptAll(want_sess).count() == 0 and sess.count() == want_sess.count()


def test_shifts_by_more_than_an_hour(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    start = ts(at)
    row = spark.range(1).select(plus_seconds(start, 90_000).alias("a"), plus_seconds(start, F.lit(-7200)).alias("b"), plus_seconds(start, 0.25).alias("c"))
    got = row.select(*[(F.unix_micros(c) - F.unix_micros(start)).alias(c) for c in "abc"]).first()
    assert tuple(got) == (90_000_000_000, -7_200_000_000, 250_000)
