"""History, downsampling, latest-value and zone analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import analytics as A
from canopy.operators import latest as L
from canopy.operators import rollups
from canopy.plans.common import load
from canopy.session import scratch_path
from canopy.sources import storage

_DAY_RANGE = (
    "time BETWEEN TIMESTAMPTZ '2026-03-29 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'"
)

SENSOR_HISTORY_SQL = f"""
SELECT node_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, sensor_type,
       sum(value)::DOUBLE / count(value) AS value, count(*) AS data_points
FROM sensor_readings
WHERE {_DAY_RANGE}
GROUP BY ALL
ORDER BY node_id, time_bucket, sensor_type
"""

METRIC_PERIOD_STATS_SQL = """
SELECT node_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket,
       sum(value)::DOUBLE / count(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value::DOUBLE) AS stddev
FROM sensor_readings
WHERE sensor_type = 'temperature'
  AND time BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
GROUP BY ALL
"""

_TYPE_MEAN = """sum(value) FILTER (WHERE sensor_type = '{t}')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = '{t}'), 0) AS {t}_avg"""

DOWNSAMPLE_SQL = f"""
SELECT node_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket,
       {', '.join(_TYPE_MEAN.format(t=t) for t in ['temperature', 'humidity', 'soil_moisture',
       'light', 'ph', 'ec', 'battery_percentage', 'signal_strength', 'voltage'])},
       count(*) AS data_points_count
FROM sensor_readings
WHERE time BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
GROUP BY ALL
"""

DOWNSAMPLE_SUMMARY_SQL = """
WITH sel AS (
  SELECT node_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS b
  FROM sensor_readings
  WHERE time BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
), t AS (
  SELECT (SELECT count(*) FROM sel) AS original_points,
         (SELECT count(*) FROM (SELECT DISTINCT node_id, b FROM sel)) AS compressed_points
)
SELECT original_points, compressed_points,
       CASE WHEN original_points = 0 THEN '0%'
            ELSE CAST(CAST(floor((1 - compressed_points / original_points) * 100) AS BIGINT) AS VARCHAR) || '%'
       END AS compression_ratio
FROM t
"""

ZONE_STATISTICS_SQL = """
SELECT zone_id, sensor_type, sum(value)::DOUBLE / count(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value::DOUBLE) AS stddev_value, count(*) AS reading_count
FROM sensor_readings
WHERE zone_id IS NOT NULL
  AND time BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
GROUP BY ALL
"""

PLANT_HEALTH_SQL = """
WITH m AS (
  SELECT zone_id,
         sum(value) FILTER (WHERE sensor_type = 'temperature')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'temperature'), 0) AS mean_temperature,
         sum(value) FILTER (WHERE sensor_type = 'humidity')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'humidity'), 0) AS mean_humidity,
         count(*) AS total_readings
  FROM sensor_readings
  WHERE time BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
  GROUP BY zone_id
)
SELECT z.zone_id, m.mean_temperature, m.mean_humidity,
       CAST(85 - CASE WHEN m.mean_temperature < 18 OR m.mean_temperature > 30 THEN 15 ELSE 0 END
               - CASE WHEN m.mean_humidity < 40 OR m.mean_humidity > 80 THEN 10 ELSE 0 END AS INTEGER)
         AS health_score,
       coalesce(m.total_readings, 0) AS total_readings
FROM zones z LEFT JOIN m ON z.zone_id = m.zone_id
"""

FILTER_SERIES_SQL = f"""
SELECT time AT TIME ZONE 'UTC' AS time, node_id, zone_id, sensor_id, sensor_type, value, unit,
       quality, metadata
FROM sensor_readings
WHERE {_DAY_RANGE}
"""

LATEST_PER_SENSOR_SQL = """
SELECT node_id, sensor_id, sensor_type, time AT TIME ZONE 'UTC' AS time, zone_id, value, unit, quality
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY node_id, sensor_id
    ORDER BY time DESC, sensor_type ASC NULLS LAST, value DESC, zone_id ASC NULLS LAST,
             unit ASC NULLS LAST, quality ASC NULLS LAST) AS rn
  FROM sensor_readings
)
WHERE rn = 1
"""

LATEST_BY_TYPE_SQL = f"""
WITH per_sensor AS ({LATEST_PER_SENSOR_SQL}),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY node_id) AS reading_count FROM per_sensor
)
SELECT node_id, sensor_id, sensor_type, time, zone_id, value, unit, quality, reading_count
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY node_id, sensor_type
    ORDER BY time DESC, sensor_id DESC NULLS LAST, value DESC) AS rn
  FROM counted
)
WHERE rn = 1
"""

READINGS_PAGE_SQL = f"""
WITH sel AS (SELECT * FROM sensor_readings WHERE {_DAY_RANGE})
SELECT time AT TIME ZONE 'UTC' AS time, node_id, zone_id, sensor_id, sensor_type, value, quality,
       (SELECT count(*) FROM sel) AS total,
       CAST(ceil((SELECT count(*) FROM sel) / 20.0) AS BIGINT) AS pages
FROM sel
ORDER BY time DESC, node_id ASC NULLS LAST, zone_id ASC NULLS LAST, sensor_type ASC NULLS LAST,
         sensor_id ASC NULLS LAST, value ASC NULLS LAST, unit ASC NULLS LAST,
         quality ASC NULLS LAST, metadata ASC NULLS LAST
LIMIT 20 OFFSET 0
"""

ENTITY_SERIES_SQL = """
SELECT sensor_id AS entity_id, sensor_type, date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket,
       sum(value)::DOUBLE / count(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, count(*) AS data_points
FROM sensor_readings
WHERE sensor_id IS NOT NULL
  AND time BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
GROUP BY GROUPING SETS ((entity_id, sensor_type, time_bucket), (entity_id, sensor_type))
"""

DAILY_OVERVIEW_SQL = """
SELECT sensor_type, reading_count, avg_value, min_value, max_value, slope,
       CASE WHEN slope * 24 > 0.05 * abs(avg_value) THEN 'rising'
            WHEN slope * 24 < -0.05 * abs(avg_value) THEN 'falling'
            ELSE 'stable' END AS trend
FROM (
  SELECT sensor_type, count(*) AS reading_count,
         sum(value)::DOUBLE / count(value) AS avg_value, min(value) AS min_value,
         max(value) AS max_value,
         regr_slope(value::DOUBLE,
                    (epoch_us(time) - epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00')) / 3.6e9) AS slope
  FROM sensor_readings
  WHERE time >= TIMESTAMPTZ '2026-03-29 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-30 00:00:00+00'
  GROUP BY sensor_type
)
"""


BATTERY_LEVELS_SQL = """
SELECT node_id, time AT TIME ZONE 'UTC' AS latest_time, value AS voltage,
       CASE WHEN value <= 3.0 THEN 0.0 WHEN value >= 4.2 THEN 100.0
            ELSE (value::DOUBLE - 3.0) / (4.2 - 3.0) * 100.0 END AS battery_percent
FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY time DESC, value DESC) AS rn
  FROM sensor_readings
  WHERE sensor_type = 'voltage' AND time <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
)
WHERE rn = 1
"""

def _half_away(sum_expr: str, count_expr: str, places: int) -> str:
    """SQL for an exact mean of 4-place decimals rounded half away from zero."""
    unit = 10 ** (4 - places)
    s = f"CAST(({sum_expr}) * 10000 AS HUGEINT)"
    n = f"CAST(nullif({count_expr}, 0) AS HUGEINT)"
    return (
        f"(CASE WHEN {s} >= 0 THEN (2 * {s} + {unit} * {n}) // (2 * {unit} * {n}) "
        f"ELSE -((2 * (-{s}) + {unit} * {n}) // (2 * {unit} * {n})) END)"
    )


def _zone_mean(t: str, places: int) -> str:
    return _half_away(
        f"sum(value) FILTER (WHERE sensor_type = '{t}')",
        f"count(value) FILTER (WHERE sensor_type = '{t}')",
        places,
    )


ZONE_AGGREGATES_SQL = f"""
SELECT time, zone_id, 60 AS time_bucket_minutes,
       CAST(r_t / 100 AS DECIMAL(10,2)) AS avg_temperature,
       CAST(min_t AS DECIMAL(10,2)) AS min_temperature, CAST(max_t AS DECIMAL(10,2)) AS max_temperature,
       CAST(r_h / 100 AS DECIMAL(10,2)) AS avg_humidity,
       CAST(min_h AS DECIMAL(10,2)) AS min_humidity, CAST(max_h AS DECIMAL(10,2)) AS max_humidity,
       CAST(r_s / 100 AS DECIMAL(10,2)) AS avg_soil_moisture,
       CAST(min_s AS DECIMAL(10,2)) AS min_soil_moisture, CAST(max_s AS DECIMAL(10,2)) AS max_soil_moisture,
       CAST(r_l AS INTEGER) AS avg_light,
       CAST(85 - CASE WHEN avg_t < 18 OR avg_t > 30 THEN 15 ELSE 0 END
               - CASE WHEN avg_h < 40 OR avg_h > 80 THEN 10 ELSE 0 END AS DECIMAL(10,2)) AS plant_health_score,
       CAST(n AS INTEGER) AS data_points_count
FROM (
  SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time, zone_id,
         sum(value) FILTER (WHERE sensor_type = 'temperature')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'temperature'), 0) AS avg_t,
         sum(value) FILTER (WHERE sensor_type = 'humidity')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'humidity'), 0) AS avg_h,
         {_zone_mean('temperature', 2)} AS r_t,
         {_zone_mean('humidity', 2)} AS r_h,
         {_zone_mean('soil_moisture', 2)} AS r_s,
         {_zone_mean('light', 0)} AS r_l,
         min(value) FILTER (WHERE sensor_type = 'temperature') AS min_t,
         max(value) FILTER (WHERE sensor_type = 'temperature') AS max_t,
         min(value) FILTER (WHERE sensor_type = 'humidity') AS min_h,
         max(value) FILTER (WHERE sensor_type = 'humidity') AS max_h,
         min(value) FILTER (WHERE sensor_type = 'soil_moisture') AS min_s,
         max(value) FILTER (WHERE sensor_type = 'soil_moisture') AS max_s,
         count(*) AS n
  FROM sensor_readings
  WHERE zone_id IS NOT NULL
  GROUP BY ALL
)
"""


RECENT_ZONE_AVERAGES_SQL = f"""
SELECT zone_id, sensor_type, unit, count(*) AS reading_count,
       CAST({_half_away('sum(value)', 'count(value)', 2)} / 100 AS DECIMAL(16,2)) AS avg_value
FROM sensor_readings
WHERE time > TIMESTAMPTZ '2026-03-29 23:00:00+00' AND time <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
GROUP BY ALL
"""


def _readings(spark, base_dir):
    return load(spark, base_dir, "sensor_readings")[0]


def run_sensor_history(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Bucketed history per node and type (see ``analytics.sensor_history``)."""
    return A.sensor_history(_readings(spark, base_dir), **params)


def run_metric_period_stats(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Hourly, daily or weekly statistics of one type per node."""
    return A.metric_period_stats(_readings(spark, base_dir), **params)


def run_downsample(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One wide row per node and bucket."""
    return A.downsample(_readings(spark, base_dir), **params)


def run_downsample_summary(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Compression summary of a downsampling run."""
    return A.downsample_summary(_readings(spark, base_dir), **params)


def run_zone_statistics(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Per zone and type statistics over the last days."""
    return A.zone_statistics(_readings(spark, base_dir), **params)


def run_plant_health(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Plant health score per zone."""
    zones, readings = load(spark, base_dir, "zones", "sensor_readings")
    return A.plant_health(zones, readings, **params)


def run_filter_series(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Stored readings in a time range with optional filters."""
    return A.filter_series(_readings(spark, base_dir), **params)


def run_latest_per_sensor(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Newest reading per node and sensor."""
    return L.latest_per_sensor(_readings(spark, base_dir), **params)


def run_latest_by_type(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Newest reading per node and sensor type."""
    return L.latest_by_type(_readings(spark, base_dir), **params)


def run_readings_page(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One page of readings newest first."""
    return A.readings_page(_readings(spark, base_dir), **params)


def run_entity_series(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Series and summary statistics per sensor or zone."""
    return A.entity_series(_readings(spark, base_dir), **params)


def run_daily_overview(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Per type overview of one UTC day with a trend."""
    return A.daily_overview(_readings(spark, base_dir), **params)


def run_recent_zone_averages(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Last hour's counts and rounded means per zone, type and unit."""
    return A.recent_zone_averages(_readings(spark, base_dir), **params)


def run_battery_levels(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Battery percentage of each node from its latest voltage reading."""
    return L.battery_levels(_readings(spark, base_dir), **params)


def run_zone_aggregates(spark: SparkSession, base_dir: str, bucket_minutes: int = 60) -> DataFrame:
    """Fill a new zone aggregate table at the given bucket width and return its rows."""
    name = storage.new_table_name("zone_aggregates")
    storage.create_timeseries_table(spark, name, "zone_aggregates", scratch_path(spark, name))
    append_zone_aggregates(_readings(spark, base_dir), name, bucket_minutes)
    return spark.table(name).drop("metadata", "day")


def append_zone_aggregates(readings: DataFrame, name: str, bucket_minutes: int = 60) -> None:
    """Append the aggregates of ``readings`` to the day-partitioned zone aggregate table ``name``."""
    rows = rollups.zone_aggregates(readings, bucket_minutes).withColumn("metadata", F.lit("{}"))
    storage.append_timeseries(rows, name, "zone_aggregates")


def write_series_json(docs: DataFrame, out_dir: str) -> str:
    """Write one JSON document per node and day (JSON lines, partitioned by day)."""
    path = f"{out_dir}/series_json"
    docs.write.mode("overwrite").partitionBy("day").json(path)
    return path


def run_export_series_json(spark: SparkSession, base_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Export bucketed history as one JSON document per node and day; return the written documents."""
    path = write_series_json(
        A.export_series_json(_readings(spark, base_dir), **params), out_dir or scratch_path(spark, "series")
    )
    docs = spark.read.schema("node_id string, points string, total_points int, day date").json(path)
    return docs.select("node_id", F.col("day").cast("date").alias("day"), "points", "total_points")
