"""Declared schemas and typed scans of the telemetry tables.

Every table has one declared schema; scans never infer types. Time series are
append-only with no key; registries hold one row per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark DDL of each stored table, in column order.
TABLE_DDL: dict[str, str] = {
    "sensor_readings": (
        "time TIMESTAMP, node_id STRING, zone_id STRING, sensor_id STRING, sensor_type STRING, "
        "value DECIMAL(10,4), unit STRING, quality STRING, metadata STRING"
    ),
    "actuator_events": (
        "time TIMESTAMP, node_id STRING, zone_id STRING, actuator_id STRING, command STRING, "
        "state BOOLEAN, duration_seconds INT, triggered_by STRING, reason STRING, metadata STRING"
    ),
    "node_heartbeats": (
        "time TIMESTAMP, node_id STRING, status STRING, uptime_seconds BIGINT, memory_usage_mb INT, "
        "cpu_usage_percent DECIMAL(5,2), signal_strength INT, temperature DECIMAL(4,2), "
        "free_storage_mb INT, metadata STRING"
    ),
    "system_metrics": (
        "time TIMESTAMP, metric_name STRING, metric_value DECIMAL(15,4), metric_unit STRING, "
        "node_id STRING, tags STRING"
    ),
    "zone_aggregates": (
        "time TIMESTAMP, zone_id STRING, time_bucket_minutes INT, avg_temperature DECIMAL(10,2), "
        "min_temperature DECIMAL(10,2), max_temperature DECIMAL(10,2), avg_humidity DECIMAL(10,2), "
        "min_humidity DECIMAL(10,2), max_humidity DECIMAL(10,2), avg_soil_moisture DECIMAL(10,2), "
        "min_soil_moisture DECIMAL(10,2), max_soil_moisture DECIMAL(10,2), avg_light INT, "
        "plant_health_score DECIMAL(10,2), data_points_count INT, metadata STRING"
    ),
    "nodes": (
        "node_id STRING, name STRING, location STRING, node_type STRING, api_key STRING, "
        "status STRING, firmware_version STRING, configuration STRING, last_seen TIMESTAMP, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "sensors": (
        "sensor_id STRING, node_id STRING, zone_id STRING, sensor_type STRING, pin_number INT, "
        "calibration_offset DECIMAL(10,4), calibration_multiplier DECIMAL(10,4), unit STRING, "
        "min_value DECIMAL(10,4), max_value DECIMAL(10,4), is_active BOOLEAN, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "actuators": (
        "actuator_id STRING, node_id STRING, zone_id STRING, actuator_type STRING, pin_number INT, "
        "max_runtime_seconds INT, safety_limits STRING, current_state BOOLEAN, is_active BOOLEAN, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "zones": (
        "zone_id STRING, name STRING, row_number INT, column_number INT, plant_type STRING, "
        "planting_date DATE, configuration STRING, target_temperature DECIMAL(4,2), "
        "target_humidity DECIMAL(5,2), target_soil_moisture DECIMAL(5,2), irrigation_schedule STRING, "
        "status STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "app_users": (
        "user_id STRING, username STRING, email STRING, role STRING, is_active BOOLEAN, "
        "last_login TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "permissions": (
        "permission_id STRING, user_id STRING, resource_type STRING, resource_id STRING, "
        "actions ARRAY<STRING>, granted_by STRING, created_at TIMESTAMP, expires_at TIMESTAMP"
    ),
    "api_logs": (
        "log_id STRING, timestamp TIMESTAMP, node_id STRING, user_id STRING, endpoint STRING, "
        "method STRING, status_code INT, response_time_ms INT, request_size INT, response_size INT, "
        "ip_address STRING, user_agent STRING, error_message STRING"
    ),
    "rate_limits": (
        "limit_id STRING, node_id STRING, endpoint STRING, requests_per_minute INT, "
        "burst_limit INT, is_active BOOLEAN, created_at TIMESTAMP"
    ),
    "system_config": (
        "config_key STRING, config_value STRING, description STRING, updated_by STRING, "
        "updated_at TIMESTAMP"
    ),
    "registry_changes": (
        "seq BIGINT, changed_at TIMESTAMP, actor_id STRING, entity_type STRING, entity_id STRING, "
        "op STRING, patch STRING"
    ),
    "device_messages": (
        "message_id STRING, received_at TIMESTAMP, channel STRING, uri_path STRING, "
        "uri_query STRING, header_api_key STRING, payload BINARY"
    ),
}

# The time column of each time-series table.
TIME_COLUMN: dict[str, str] = {
    "sensor_readings": "time",
    "actuator_events": "time",
    "node_heartbeats": "time",
    "system_metrics": "time",
    "zone_aggregates": "time",
    "api_logs": "timestamp",
    "device_messages": "received_at",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a table."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    """Where a table lives under a data folder: a Parquet file or a partitioned folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Typed scan of one table under ``base_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Typed scans of several tables, in the order given."""
    return [read_table(spark, base_dir, n) for n in names]


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """Apply the stored column defaults that a null stands for."""
    if name == "sensor_readings":
        return df.withColumns(
            {
                "quality": F.coalesce("quality", F.lit("good")),
                "metadata": F.coalesce("metadata", F.lit("{}")),
            }
        )
    if name in ("actuator_events", "node_heartbeats", "zone_aggregates"):
        return df.withColumn("metadata", F.coalesce("metadata", F.lit("{}")))
    if name == "system_metrics":
        return df.withColumn("tags", F.coalesce("tags", F.lit("{}")))
    return df
