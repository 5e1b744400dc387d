"""Rollup jobs over the whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import rollups
from canopy.plans.common import load

HOURLY_SENSOR_STATS_SQL = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, node_id, zone_id, sensor_type,
       sum(value)::DOUBLE / count(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value::DOUBLE) AS stddev_value,
       count(*) AS data_points,
       count(*) FILTER (WHERE quality IS NULL OR quality = 'good') AS good_data_points,
       count(*) FILTER (WHERE quality = 'bad') AS bad_data_points
FROM sensor_readings
GROUP BY ALL
"""

DAILY_SENSOR_STATS_SQL = """
SELECT time_bucket, node_id, zone_id, sensor_type, avg_value, min_value, max_value, stddev_value,
       data_points, q[1] AS q25, q[2] AS median, q[3] AS q75
FROM (
  SELECT date_trunc('day', time AT TIME ZONE 'UTC') AS time_bucket, node_id, zone_id, sensor_type,
         sum(value)::DOUBLE / count(value) AS avg_value,
         min(value) AS min_value, max(value) AS max_value,
         stddev_samp(value::DOUBLE) AS stddev_value,
         count(*) AS data_points,
         quantile_cont(value::DOUBLE, [0.25, 0.5, 0.75]) AS q
  FROM sensor_readings
  GROUP BY ALL
)
"""

ZONE_SUMMARY_15MIN_SQL = """
SELECT time_bucket(INTERVAL '15 minutes', time AT TIME ZONE 'UTC') AS time_bucket, zone_id,
       sum(value) FILTER (WHERE sensor_type = 'temperature')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'temperature'), 0) AS avg_temperature,
       sum(value) FILTER (WHERE sensor_type = 'humidity')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'humidity'), 0) AS avg_humidity,
       sum(value) FILTER (WHERE sensor_type = 'soil_moisture')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'soil_moisture'), 0) AS avg_soil_moisture,
       sum(value) FILTER (WHERE sensor_type = 'light')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'light'), 0) AS avg_light,
       count(*) AS total_readings,
       count(DISTINCT node_id) AS active_nodes
FROM sensor_readings
WHERE zone_id IS NOT NULL
GROUP BY ALL
"""

ZONE_SUMMARY_HOURLY_SQL = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, zone_id,
       sum(value) FILTER (WHERE sensor_type = 'temperature')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'temperature'), 0) AS avg_temperature,
       min(value) FILTER (WHERE sensor_type = 'temperature') AS min_temperature,
       max(value) FILTER (WHERE sensor_type = 'temperature') AS max_temperature,
       sum(value) FILTER (WHERE sensor_type = 'humidity')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'humidity'), 0) AS avg_humidity,
       min(value) FILTER (WHERE sensor_type = 'humidity') AS min_humidity,
       max(value) FILTER (WHERE sensor_type = 'humidity') AS max_humidity,
       sum(value) FILTER (WHERE sensor_type = 'soil_moisture')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'soil_moisture'), 0) AS avg_soil_moisture,
       min(value) FILTER (WHERE sensor_type = 'soil_moisture') AS min_soil_moisture,
       max(value) FILTER (WHERE sensor_type = 'soil_moisture') AS max_soil_moisture,
       sum(value) FILTER (WHERE sensor_type = 'light')::DOUBLE
         / nullif(count(value) FILTER (WHERE sensor_type = 'light'), 0) AS avg_light,
       count(*) AS total_readings,
       count(DISTINCT sensor_id) AS active_sensors
FROM sensor_readings
WHERE zone_id IS NOT NULL
GROUP BY ALL
"""

NODE_HEALTH_HOURLY_SQL = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, node_id,
       avg(memory_usage_mb)::DOUBLE AS avg_memory_usage,
       max(memory_usage_mb) AS max_memory_usage,
       sum(cpu_usage_percent)::DOUBLE / nullif(count(cpu_usage_percent), 0) AS avg_cpu_usage,
       max(cpu_usage_percent) AS max_cpu_usage,
       avg(signal_strength)::DOUBLE AS avg_signal_strength,
       count(*) AS heartbeat_count,
       count(*) FILTER (WHERE status = 'active') AS active_count,
       count(*) FILTER (WHERE status = 'error') AS error_count
FROM node_heartbeats
GROUP BY ALL
"""

ACTUATOR_USAGE_DAILY_SQL = """
SELECT date_trunc('day', time AT TIME ZONE 'UTC') AS time_bucket, node_id, zone_id, actuator_id,
       count(*) AS activation_count,
       sum(duration_seconds)::BIGINT AS total_runtime_seconds,
       avg(duration_seconds)::DOUBLE AS avg_runtime_seconds,
       count(*) FILTER (WHERE state) AS on_count,
       count(*) FILTER (WHERE NOT state) AS off_count
FROM actuator_events
GROUP BY ALL
"""

SYSTEM_PERFORMANCE_HOURLY_SQL = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, metric_name,
       sum(metric_value)::DOUBLE / count(metric_value) AS avg_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value,
       count(*) AS data_points,
       stddev_samp(metric_value::DOUBLE) AS stddev_value
FROM system_metrics
GROUP BY ALL
"""


def run_hourly_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly statistics per node, zone and sensor type over all stored readings."""
    (readings,) = load(spark, base_dir, "sensor_readings")
    return rollups.hourly_sensor_stats(readings)


def run_daily_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics with exact quartiles per node, zone and sensor type."""
    (readings,) = load(spark, base_dir, "sensor_readings")
    return rollups.daily_sensor_stats(readings)


def run_zone_summary_15min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-hour climate summary per zone."""
    (readings,) = load(spark, base_dir, "sensor_readings")
    return rollups.zone_summary_15min(readings)


def run_zone_summary_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly climate summary per zone."""
    (readings,) = load(spark, base_dir, "sensor_readings")
    return rollups.zone_summary_hourly(readings)


def run_node_health_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly device health per node from heartbeats."""
    (heartbeats,) = load(spark, base_dir, "node_heartbeats")
    return rollups.node_health_hourly(heartbeats)


def run_actuator_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily actuator usage per actuator."""
    (events,) = load(spark, base_dir, "actuator_events")
    return rollups.actuator_usage_daily(events)


def run_system_performance_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly statistics of each system metric."""
    (metrics,) = load(spark, base_dir, "system_metrics")
    return rollups.system_performance_hourly(metrics)
