"""The seven time-bucket rollups and the zone aggregate table.

Each rollup is one ``groupBy`` over a bucket column and entity keys, so Spark
plans a partial aggregate before the shuffle and a hot node costs no more than
its partial state. Null grouping values form their own groups, and empty
buckets produce no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.measures import mean, mean_where
from canopy.functions.timeexpr import bucket


def _good(col: str = "quality") -> Column:
    return F.col(col).isNull() | (F.col(col) == "good")


def hourly_sensor_stats(readings: DataFrame) -> DataFrame:
    """Per UTC hour, node, zone and sensor type: mean, extremes, spread and quality counts."""
    return (
        readings.groupBy(
            bucket("time", "1h").alias("time_bucket"), "node_id", "zone_id", "sensor_type"
        )
        .agg(
            mean("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.count(F.lit(1)).alias("data_points"),
            F.count_if(_good()).alias("good_data_points"),
            F.count_if(F.col("quality") == "bad").alias("bad_data_points"),
        )
    )


def daily_sensor_stats(readings: DataFrame) -> DataFrame:
    """Per UTC day, node, zone and sensor type: mean, extremes, spread and exact quartiles.

    Exact percentiles need every value of a group in one place. Counting each
    distinct value first bounds that state by the number of distinct values in a
    group, not its rows, and spreads a hot group over many tasks in the first
    shuffle. The spread is the two-pass form over the same counted values.
    """
    keys = ["time_bucket", "node_id", "zone_id", "sensor_type"]
    counted = (
        readings.select(bucket("time", "1d").alias("time_bucket"), *keys[1:], "value")
        .groupBy(*keys, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy(*keys)
    centred = counted.withColumn(
        "group_mean",
        F.sum(F.col("value") * F.col("n")).over(group).cast("double") / F.sum("n").over(group),
    )
    v = F.col("value").cast("double")
    return (
        centred.groupBy(*keys)
        .agg(
            F.sum("n").alias("data_points"),
            F.sum(F.col("value") * F.col("n")).cast("double").alias("_sum"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.col("n") * F.pow(v - F.col("group_mean"), 2)).alias("_ss"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("_q"),
        )
        .select(
            *keys,
            (F.col("_sum") / F.col("data_points")).alias("avg_value"),
            "min_value",
            "max_value",
            F.when(
                F.col("data_points") > 1, F.sqrt(F.col("_ss") / (F.col("data_points") - 1))
            ).alias("stddev_value"),
            "data_points",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q75"),
        )
    )


def _type_is(name: str) -> Column:
    return F.col("sensor_type") == name


def zone_summary_15min(readings: DataFrame) -> DataFrame:
    """Quarter-hour climate summary per zone: type means, readings and reporting nodes."""
    return (
        readings.where(F.col("zone_id").isNotNull())
        .groupBy(bucket("time", "15m").alias("time_bucket"), "zone_id")
        .agg(
            mean_where(_type_is("temperature"), "value").alias("avg_temperature"),
            mean_where(_type_is("humidity"), "value").alias("avg_humidity"),
            mean_where(_type_is("soil_moisture"), "value").alias("avg_soil_moisture"),
            mean_where(_type_is("light"), "value").alias("avg_light"),
            F.count(F.lit(1)).alias("total_readings"),
            F.count_distinct("node_id").alias("active_nodes"),
        )
    )


def _climate_extremes(name: str) -> list[Column]:
    v = F.when(_type_is(name), F.col("value"))
    return [
        mean(v).alias(f"avg_{name}"),
        F.min(v).alias(f"min_{name}"),
        F.max(v).alias(f"max_{name}"),
    ]


def zone_summary_hourly(readings: DataFrame) -> DataFrame:
    """Hourly climate summary per zone with means and extremes of the climate types."""
    return (
        readings.where(F.col("zone_id").isNotNull())
        .groupBy(bucket("time", "1h").alias("time_bucket"), "zone_id")
        .agg(
            *_climate_extremes("temperature"),
            *_climate_extremes("humidity"),
            *_climate_extremes("soil_moisture"),
            mean_where(_type_is("light"), "value").alias("avg_light"),
            F.count(F.lit(1)).alias("total_readings"),
            F.count_distinct("sensor_id").alias("active_sensors"),
        )
    )


def node_health_hourly(heartbeats: DataFrame) -> DataFrame:
    """Hourly device health per node from heartbeats."""
    return (
        heartbeats.groupBy(bucket("time", "1h").alias("time_bucket"), "node_id")
        .agg(
            mean("memory_usage_mb").alias("avg_memory_usage"),
            F.max("memory_usage_mb").alias("max_memory_usage"),
            mean("cpu_usage_percent").alias("avg_cpu_usage"),
            F.max("cpu_usage_percent").alias("max_cpu_usage"),
            mean("signal_strength").alias("avg_signal_strength"),
            F.count(F.lit(1)).alias("heartbeat_count"),
            F.count_if(F.col("status") == "active").alias("active_count"),
            F.count_if(F.col("status") == "error").alias("error_count"),
        )
    )


def actuator_usage_daily(events: DataFrame) -> DataFrame:
    """Daily actuator usage: activations, runtime total and mean, on and off counts."""
    return (
        events.groupBy(
            bucket("time", "1d").alias("time_bucket"), "node_id", "zone_id", "actuator_id"
        )
        .agg(
            F.count(F.lit(1)).alias("activation_count"),
            F.sum("duration_seconds").cast("bigint").alias("total_runtime_seconds"),
            mean("duration_seconds").alias("avg_runtime_seconds"),
            F.count_if(F.col("state")).alias("on_count"),
            F.count_if(~F.col("state")).alias("off_count"),
        )
    )


def system_performance_hourly(metrics: DataFrame) -> DataFrame:
    """Hourly statistics of each system metric across all nodes and servers."""
    return (
        metrics.groupBy(bucket("time", "1h").alias("time_bucket"), "metric_name")
        .agg(
            mean("metric_value").alias("avg_value"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
            F.count(F.lit(1)).alias("data_points"),
            F.stddev_samp("metric_value").alias("stddev_value"),
        )
    )


def _round_half_up(col: Column, scale: int, dtype: str) -> Column:
    # Spark's round is half away from zero, on decimals and doubles alike.
    return F.round(col, scale).cast(dtype)


def zone_aggregates(readings: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Rows of the zone aggregate table at any bucket width that divides a day.

    Climate measures are rounded half away from zero to two places, light to a
    whole number, and the plant health score uses the unrounded means.
    """
    if bucket_minutes <= 0 or 1440 % bucket_minutes:
        raise ValueError("bucket_minutes must divide 1440")
    from canopy.operators.analytics import health_score

    def exact_mean(name: str) -> Column:
        # The decimal mean keeps exact ties, so half-away rounding is exact.
        return F.avg(F.when(_type_is(name), F.col("value")))

    rows = (
        readings.where(F.col("zone_id").isNotNull())
        .groupBy(bucket("time", f"{bucket_minutes}m").alias("time"), "zone_id")
        .agg(
            *_climate_extremes("temperature"),
            *_climate_extremes("humidity"),
            *_climate_extremes("soil_moisture"),
            exact_mean("temperature").alias("exact_temperature"),
            exact_mean("humidity").alias("exact_humidity"),
            exact_mean("soil_moisture").alias("exact_soil_moisture"),
            exact_mean("light").alias("exact_light"),
            F.count(F.lit(1)).alias("data_points_count"),
        )
    )
    dec = "decimal(10,2)"
    out = [F.col("time"), F.col("zone_id"), F.lit(bucket_minutes).alias("time_bucket_minutes")]
    for name in ("temperature", "humidity", "soil_moisture"):
        out.append(_round_half_up(F.col(f"exact_{name}"), 2, dec).alias(f"avg_{name}"))
        for m in ("min", "max"):
            out.append(_round_half_up(F.col(f"{m}_{name}"), 2, dec).alias(f"{m}_{name}"))
    out += [
        _round_half_up(F.col("exact_light"), 0, "int").alias("avg_light"),
        health_score(F.col("avg_temperature"), F.col("avg_humidity")).cast(dec).alias(
            "plant_health_score"
        ),
        F.col("data_points_count").cast("int").alias("data_points_count"),
    ]
    return rows.select(*out)


@dataclass(frozen=True)
class RollupView:
    """A stored rollup: its source table, bucket width, definition and refresh policy."""

    name: str
    source: str
    width: str
    build: Callable[[DataFrame], DataFrame]
    start_offset: str
    end_offset: str
    time_column: str = "time"


# Refresh policies: a bucket is recomputed while it starts within
# [as_of - start_offset, as_of - end_offset).
ROLLUP_VIEWS: dict[str, RollupView] = {
    "hourly_sensor_stats": RollupView(
        "hourly_sensor_stats", "sensor_readings", "1h", hourly_sensor_stats, "3h", "1h"
    ),
    "daily_sensor_stats": RollupView(
        "daily_sensor_stats", "sensor_readings", "1d", daily_sensor_stats, "2d", "1d"
    ),
    "zone_summary_15min": RollupView(
        "zone_summary_15min", "sensor_readings", "15m", zone_summary_15min, "1h", "15m"
    ),
    "zone_summary_hourly": RollupView(
        "zone_summary_hourly", "sensor_readings", "1h", zone_summary_hourly, "3h", "1h"
    ),
    "node_health_hourly": RollupView(
        "node_health_hourly", "node_heartbeats", "1h", node_health_hourly, "3h", "1h"
    ),
    "actuator_usage_daily": RollupView(
        "actuator_usage_daily", "actuator_events", "1d", actuator_usage_daily, "2d", "1d"
    ),
    "system_performance_hourly": RollupView(
        "system_performance_hourly",
        "system_metrics",
        "1h",
        system_performance_hourly,
        "3h",
        "1h",
    ),
}
