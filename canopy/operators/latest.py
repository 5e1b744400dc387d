"""Latest-value queries.

"The newest row per key" is a ``min`` over a struct whose fields spell out the
ranking (newest first, then the tie-breakers), not a window: an aggregate
combines partially before the shuffle, so a node with a third of all rows
still ships only one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.timeexpr import as_datetime, ts


def _asc_nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"_{name}_null"), F.col(name).alias(f"_{name}")]


def _filtered(readings, node_id, zone_id, sensor_type):
    out = readings
    for name, value in (("node_id", node_id), ("zone_id", zone_id), ("sensor_type", sensor_type)):
        if value is not None:
            out = out.where(F.col(name) == value)
    return out


LATEST_COLUMNS = ["node_id", "sensor_id", "sensor_type", "time", "zone_id", "value", "unit", "quality"]


def latest_per_sensor(
    readings: DataFrame,
    node_id: str | None = None,
    zone_id: str | None = None,
    sensor_type: str | None = None,
) -> DataFrame:
    """Newest reading per node and sensor (a null sensor is one group per node).

    Ties on time go to the lower sensor type, the larger value, then zone, unit
    and quality ascending with nulls last.
    """
    rows = _filtered(readings, node_id, zone_id, sensor_type)
    rank = F.struct(
        (-F.unix_micros("time")).alias("_t"),
        F.col("sensor_type").isNull().alias("_st_null"),
        F.col("sensor_type").alias("_st"),
        (-F.col("value")).alias("_v"),
        *_asc_nulls_last("zone_id"),
        *_asc_nulls_last("unit"),
        *_asc_nulls_last("quality"),
        F.col("time").alias("time"),
        F.col("value").alias("value"),
    )
    best = rows.groupBy("node_id", "sensor_id").agg(F.min(rank).alias("b"))
    return best.select(
        "node_id",
        "sensor_id",
        F.col("b._st").alias("sensor_type"),
        F.col("b.time").alias("time"),
        F.col("b._zone_id").alias("zone_id"),
        F.col("b.value").alias("value"),
        F.col("b._unit").alias("unit"),
        F.col("b._quality").alias("quality"),
    )


def latest_by_type(
    readings: DataFrame,
    node_id: str | None = None,
    zone_id: str | None = None,
    sensor_type: str | None = None,
) -> DataFrame:
    """Collapse ``latest_per_sensor`` to one row per node and type.

    The newest row wins, then the highest sensor ID (nulls lowest), then the
    larger value. ``reading_count`` counts the node's per-sensor rows. The input
    here is one row per sensor, so the per-node window is registry-sized.
    """
    per_sensor = latest_per_sensor(readings, node_id, zone_id, sensor_type)
    counted = per_sensor.withColumn(
        "reading_count", F.count(F.lit(1)).over(Window.partitionBy("node_id"))
    )
    rank = F.struct(
        F.col("time").alias("time"),
        F.col("sensor_id").isNotNull().alias("_has_id"),
        F.col("sensor_id").alias("sensor_id"),
        F.col("value").alias("value"),
        F.col("zone_id").alias("zone_id"),
        F.col("unit").alias("unit"),
        F.col("quality").alias("quality"),
        F.col("reading_count").alias("reading_count"),
    )
    best = counted.groupBy("node_id", "sensor_type").agg(F.max(rank).alias("b"))
    return best.select(
        "node_id",
        F.col("b.sensor_id").alias("sensor_id"),
        "sensor_type",
        F.col("b.time").alias("time"),
        F.col("b.zone_id").alias("zone_id"),
        F.col("b.value").alias("value"),
        F.col("b.unit").alias("unit"),
        F.col("b.quality").alias("quality"),
        F.col("b.reading_count").alias("reading_count"),
    )


def battery_levels(
    readings: DataFrame,
    min_voltage: float = 3.0,
    max_voltage: float = 4.2,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Each node's latest voltage reading as a battery percentage clamped to 0..100."""
    rows = readings.where(
        (F.col("sensor_type") == "voltage") & (F.col("time") <= ts(as_datetime(as_of)))
    )
    best = rows.groupBy("node_id").agg(
        F.max(F.struct(F.col("time").alias("t"), F.col("value").alias("v"))).alias("b")
    )
    v = F.col("b.v").cast("double")
    pct = (
        F.when(v <= min_voltage, F.lit(0.0))
        .when(v >= max_voltage, F.lit(100.0))
        .otherwise((v - min_voltage) / F.lit(max_voltage - min_voltage) * 100.0)
    )
    return best.select(
        "node_id",
        F.col("b.t").alias("latest_time"),
        F.col("b.v").alias("voltage"),
        pct.alias("battery_percent"),
    )
