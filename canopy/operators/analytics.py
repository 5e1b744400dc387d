"""History, downsampling, period statistics and zone health over readings.

The fleet is answered at once: node, zone or sensor become grouping keys and
their IDs optional filters. Time ranges are inclusive at both ends unless
stated; every filter is a plain predicate, so Catalyst pushes it into the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.measures import mean, mean_where, one_row_join
from canopy.functions.timeexpr import (
    DOWNSAMPLE_RESOLUTIONS,
    HISTORY_INTERVALS,
    as_datetime,
    bucket,
    in_time_range,
)
from canopy.functions.vocab import SENSOR_TYPES

AGGREGATIONS = ["avg", "min", "max", "sum", "count"]
PERIOD_WIDTH = {"hourly": "1h", "daily": "1d", "weekly": "1w"}
ENTITY_WIDTH = {"minutely": "1m", "hourly": "1h", "daily": "1d", "weekly": "1w"}


def parse_fields(fields: str | None) -> list[str] | None:
    """Split a comma-separated type list, trimming items and dropping empty ones."""
    if fields is None:
        return None
    return [f.strip() for f in fields.split(",") if f.strip()]


def filter_series(
    readings: DataFrame,
    start="2026-03-29T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    node_id: str | None = None,
    zone_id: str | None = None,
    fields: str | None = None,
    quality: str | None = None,
) -> DataFrame:
    """Readings in ``[start, end]`` with optional exact node, zone, type-list and quality filters."""
    out = in_time_range(readings, start, end)
    for name, value in (("node_id", node_id), ("zone_id", zone_id), ("quality", quality)):
        if value is not None:
            out = out.where(F.col(name) == value)
    types = parse_fields(fields)
    if types is not None:
        out = out.where(F.col("sensor_type").isin(types))
    return out


def _aggregate(name: str) -> Column:
    v = F.col("value")
    if name == "avg":
        return mean(v)
    if name == "min":
        return F.min(v).cast("double")
    if name == "max":
        return F.max(v).cast("double")
    if name == "sum":
        return F.sum(v).cast("double")
    return F.count(v).cast("double")


def sensor_history(
    readings: DataFrame,
    start="2026-03-29T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    fields: str | None = None,
    interval: str = "1h",
    zone_id: str | None = None,
    aggregation: str = "avg",
) -> DataFrame:
    """Bucketed history per node, bucket and type with a chosen aggregate, ordered."""
    if interval not in HISTORY_INTERVALS:
        raise ValueError(f"interval must be one of {HISTORY_INTERVALS}")
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"aggregation must be one of {AGGREGATIONS}")
    rows = filter_series(readings, start, end, zone_id=zone_id, fields=fields)
    return (
        rows.groupBy("node_id", bucket("time", interval).alias("time_bucket"), "sensor_type")
        .agg(_aggregate(aggregation).alias("value"), F.count(F.lit(1)).alias("data_points"))
        .orderBy("node_id", "time_bucket", "sensor_type")
    )


def metric_period_stats(
    readings: DataFrame,
    metric: str = "temperature",
    zone_id: str | None = None,
    period: str = "hourly",
    days: int = 7,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Hourly, daily or weekly (Monday) statistics of one type per node before ``as_of``."""
    if period not in PERIOD_WIDTH:
        raise ValueError(f"period must be one of {list(PERIOD_WIDTH)}")
    end = as_datetime(as_of)
    rows = in_time_range(readings, end - dt.timedelta(days=days), end).where(
        F.col("sensor_type") == metric
    )
    if zone_id is not None:
        rows = rows.where(F.col("zone_id") == zone_id)
    return rows.groupBy("node_id", bucket("time", PERIOD_WIDTH[period]).alias("time_bucket")).agg(
        mean("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev"),
    )


def _downsample_rows(readings, start, end, metric, zone_id):
    rows = in_time_range(readings, start, end)
    if zone_id is not None:
        rows = rows.where(F.col("zone_id") == zone_id)
    if metric != "all":
        rows = rows.where(F.col("sensor_type") == metric)
    return rows


def downsample(
    readings: DataFrame,
    start="2026-03-23T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    metric: str = "all",
    zone_id: str | None = None,
    resolution: str = "1h",
) -> DataFrame:
    """One wide row per node and bucket with the mean of each sensor type.

    The pivot is a fixed list of conditional means in a single aggregate, so it
    costs one shuffle and no extra pass to discover the pivot values.
    """
    if resolution not in DOWNSAMPLE_RESOLUTIONS:
        raise ValueError(f"resolution must be one of {DOWNSAMPLE_RESOLUTIONS}")
    rows = _downsample_rows(readings, start, end, metric, zone_id)
    return rows.groupBy("node_id", bucket("time", resolution).alias("time_bucket")).agg(
        *[mean_where(F.col("sensor_type") == t, "value").alias(f"{t}_avg") for t in SENSOR_TYPES],
        F.count(F.lit(1)).alias("data_points_count"),
    )


def downsample_summary(
    readings: DataFrame,
    start="2026-03-23T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    metric: str = "all",
    zone_id: str | None = None,
    resolution: str = "1h",
) -> DataFrame:
    """Original points, downsampled rows and the truncated compression percentage."""
    wide = downsample(readings, start, end, metric, zone_id, resolution)
    totals = wide.agg(
        F.coalesce(F.sum("data_points_count"), F.lit(0)).cast("bigint").alias("original_points"),
        F.count(F.lit(1)).alias("compressed_points"),
    )
    ratio = F.floor(
        (F.lit(1.0) - F.col("compressed_points") / F.col("original_points")) * F.lit(100.0)
    )
    return totals.select(
        "original_points",
        "compressed_points",
        F.when(F.col("original_points") == 0, F.lit("0%"))
        .otherwise(F.concat(ratio.cast("bigint").cast("string"), F.lit("%")))
        .alias("compression_ratio"),
    )


def zone_statistics(
    readings: DataFrame,
    zone_id: str | None = None,
    days: int = 7,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Per zone and type, across nodes, over ``[as_of - days, as_of]``."""
    end = as_datetime(as_of)
    rows = in_time_range(readings, end - dt.timedelta(days=days), end).where(
        F.col("zone_id").isNotNull()
    )
    if zone_id is not None:
        rows = rows.where(F.col("zone_id") == zone_id)
    return rows.groupBy("zone_id", "sensor_type").agg(
        mean("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def health_score(mean_temperature: Column, mean_humidity: Column) -> Column:
    """85, minus 15 for a mean temperature outside 18..30 and 10 for humidity outside 40..80.

    A null mean costs nothing; a mean of zero is a value.
    """
    t_pen = F.when((mean_temperature < 18) | (mean_temperature > 30), 15).otherwise(0)
    h_pen = F.when((mean_humidity < 40) | (mean_humidity > 80), 10).otherwise(0)
    return (F.lit(85) - t_pen - h_pen).cast("int")


def plant_health(
    zones: DataFrame,
    readings: DataFrame,
    zone_id: str | None = None,
    days: int = 7,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Health score per zone from mean temperature and humidity over the last days."""
    end = as_datetime(as_of)
    rows = in_time_range(readings, end - dt.timedelta(days=days), end).where(
        F.col("zone_id").isNotNull()
    )
    if zone_id is not None:
        rows = rows.where(F.col("zone_id") == zone_id)
        zones = zones.where(F.col("zone_id") == zone_id)
    means = rows.groupBy("zone_id").agg(
        mean_where(F.col("sensor_type") == "temperature", "value").alias("mean_temperature"),
        mean_where(F.col("sensor_type") == "humidity", "value").alias("mean_humidity"),
        F.count(F.lit(1)).alias("total_readings"),
    )
    return (
        zones.select("zone_id")
        .join(means, "zone_id", "left")
        .select(
            "zone_id",
            "mean_temperature",
            "mean_humidity",
            health_score(F.col("mean_temperature"), F.col("mean_humidity")).alias("health_score"),
            F.coalesce("total_readings", F.lit(0)).cast("bigint").alias("total_readings"),
        )
    )


def entity_series(
    readings: DataFrame,
    entity: str = "sensor",
    ids: list[str] | None = None,
    start="2026-03-23T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    aggregation: str = "hourly",
    include_stats: bool = True,
) -> DataFrame:
    """Series per sensor or zone and type, plus whole-range summary rows (null bucket).

    Both levels come from one aggregate over grouping sets, so the input is
    scanned and shuffled once.
    """
    if entity not in ("sensor", "zone"):
        raise ValueError("entity must be sensor or zone")
    if aggregation not in ENTITY_WIDTH:
        raise ValueError(f"aggregation must be one of {list(ENTITY_WIDTH)}")
    if as_datetime(end) <= as_datetime(start):
        raise ValueError("end must follow start")
    col = f"{entity}_id"
    rows = in_time_range(readings, start, end).where(F.col(col).isNotNull())
    if ids is not None:
        rows = rows.where(F.col(col).isin(list(ids)))
    rows = rows.select(
        F.col(col).alias("entity_id"),
        "sensor_type",
        bucket("time", ENTITY_WIDTH[aggregation]).alias("time_bucket"),
        "value",
    )
    measures = [
        mean("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("data_points"),
    ]
    if not include_stats:
        return rows.groupBy("entity_id", "sensor_type", "time_bucket").agg(*measures)
    grouped = rows.groupingSets(
        [["entity_id", "sensor_type", "time_bucket"], ["entity_id", "sensor_type"]],
        "entity_id",
        "sensor_type",
        "time_bucket",
    )
    return grouped.agg(*measures)


def export_series_json(
    readings: DataFrame,
    start="2026-03-29T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    fields: str | None = None,
    interval: str = "1h",
    zone_id: str | None = None,
    aggregation: str = "avg",
) -> DataFrame:
    """One JSON document of bucketed points per node and UTC day, ordered by bucket and type.

    Documents are split by day so that no row grows with the length of the range.
    """
    hist = sensor_history(readings, start, end, fields, interval, zone_id, aggregation)
    point = F.struct(
        F.col("time_bucket").alias("_b"),
        F.col("sensor_type").alias("_t"),
        F.date_format("time_bucket", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        F.col("value"),
        F.col("data_points"),
    )
    docs = hist.groupBy("node_id", F.to_date("time_bucket").alias("day")).agg(
        F.sort_array(F.collect_list(point)).alias("_points")
    )
    shaped = F.transform(
        "_points",
        lambda p: F.struct(
            p["timestamp"].alias("timestamp"),
            p["_t"].alias("sensor_type"),
            p["value"].alias("value"),
            p["data_points"].alias("data_points"),
        ),
    )
    return docs.select(
        "node_id",
        "day",
        F.to_json(shaped).alias("points"),
        F.size("_points").alias("total_points"),
    )


def readings_page(
    readings: DataFrame,
    page: int = 1,
    size: int = 20,
    start="2026-03-29T00:00:00Z",
    end="2026-03-30T00:00:00Z",
    node_id: str | None = None,
    zone_id: str | None = None,
    fields: str | None = None,
    quality: str | None = None,
) -> DataFrame:
    """One page of matching readings newest first, with the total and the page count.

    The page is a bounded top-k (``offset + limit`` on a sort plans as
    ``TakeOrderedAndProject``); the total is a separate global count.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= size <= 100:
        raise ValueError("size must be within 1..100")
    rows = filter_series(readings, start, end, node_id, zone_id, fields, quality)
    order = [F.col("time").desc()] + [
        F.col(c).asc_nulls_last()
        for c in ("node_id", "zone_id", "sensor_type", "sensor_id", "value", "unit", "quality", "metadata")
    ]
    cols = ["time", "node_id", "zone_id", "sensor_id", "sensor_type", "value", "quality"]
    page_rows = rows.orderBy(*order).offset((page - 1) * size).limit(size)
    totals = rows.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("pages")
    )
    return one_row_join(page_rows.select(*cols), totals).select(*cols, "total", "pages")


def daily_overview(readings: DataFrame, day="2026-03-29") -> DataFrame:
    """Per type for one UTC day: count, mean, extremes, least-squares slope and trend."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    rows = in_time_range(readings, start, start + dt.timedelta(days=1), closed="left")
    hours = (F.unix_micros("time") - F.lit(int(start.timestamp()) * 1_000_000)) / F.lit(3.6e9)
    stats = rows.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("reading_count"),
        mean("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.regr_slope(F.col("value").cast("double"), hours).alias("slope"),
    )
    change = F.col("slope") * 24
    band = F.lit(0.05) * F.abs(F.col("avg_value"))
    return stats.withColumn(
        "trend",
        F.when(change > band, "rising").when(change < -band, "falling").otherwise("stable"),
    )


def recent_zone_averages(readings: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Counts and means rounded to 2 places per zone, type and unit over ``(as_of - 1h, as_of]``."""
    end = as_datetime(as_of)
    rows = in_time_range(readings, end - dt.timedelta(hours=1), end, closed="right")
    return rows.groupBy("zone_id", "sensor_type", "unit").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.round(F.avg("value"), 2).cast("decimal(16,2)").alias("avg_value"),
    )
