"""Table upkeep and stored-rollup jobs.

Each ``run_*`` function loads the data folder's tables into new catalog tables
under the shared folder, runs the upkeep job on them and returns the table
afterwards. Production callers use ``canopy.sources.storage`` and
``canopy.operators.rollup_store`` directly on their own tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.timeexpr import as_datetime
from canopy.operators import fleet as Fl
from canopy.operators import rollup_store as RS
from canopy.operators.rollups import ROLLUP_VIEWS
from canopy.plans.common import load
from canopy.session import scratch_path, use_utc
from canopy.sources import storage as S
from canopy.sources.tables import TABLE_DDL, table_path

READING_COLUMNS = [c.split()[0] for c in TABLE_DDL["sensor_readings"].split(", ")]


def _loaded(spark: SparkSession, base_dir: str, table: str, label: str | None = None, defaults: bool = True) -> str:
    use_utc(spark)
    name = S.new_table_name(label or table)
    S.load_time_series(spark, table_path(base_dir, table), name, scratch_path(spark, name), table, defaults)
    return name


def _rows(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop("day", "hour")


def run_load_time_series(spark: SparkSession, base_dir: str, table: str = "sensor_readings") -> DataFrame:
    """Load a table with its declared schema and defaults into a day-partitioned table."""
    name = _loaded(spark, base_dir, table)
    return spark.table(name).drop("hour")


def run_apply_retention(
    spark: SparkSession, base_dir: str, table: str = "sensor_readings", as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Drop chunks past the retention horizon and return the remaining rows."""
    name = _loaded(spark, base_dir, table, defaults=False)
    S.apply_retention(spark, name, table, as_of)
    return _rows(spark, name)


def run_purge_api_logs(spark: SparkSession, base_dir: str, as_of="2026-06-15T00:00:00Z") -> DataFrame:
    """Delete API logs older than 90 days and return the surviving rows' IDs and times.

    The deleted count is appended to a new metrics table of this run.
    """
    logs = _loaded(spark, base_dir, "api_logs")
    metrics = S.new_table_name("system_metrics")
    S.create_timeseries_table(spark, metrics, "system_metrics", scratch_path(spark, metrics))
    S.purge_api_logs(spark, logs, metrics, as_of)
    return spark.table(logs).select("log_id", "timestamp")


def run_compact_partitions(
    spark: SparkSession, base_dir: str, table: str = "sensor_readings", as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Compact old chunks and return the table's rows afterwards."""
    name = _loaded(spark, base_dir, table, defaults=False)
    S.compact_partitions(spark, name, table, as_of, scratch_path(spark, f"{name}_log"))
    return _rows(spark, name)


STATS_TABLES = ["sensor_readings", "actuator_events", "node_heartbeats", "system_metrics", "api_logs"]


def run_storage_stats(spark: SparkSession, base_dir: str, logs: dict[str, str] | None = None) -> DataFrame:
    """Sizes, partitions and compaction shares of the stored time-series tables."""
    return S.storage_stats(spark, {t: table_path(base_dir, t) for t in STATS_TABLES}, logs)


def run_maintenance_report(
    spark: SparkSession, base_dir: str, as_of="2026-03-30T00:00:00Z", logs: dict[str, str] | None = None
) -> DataFrame:
    """One JSON maintenance document: timestamp, storage stats, data age stats and total size."""
    stats = run_storage_stats(spark, base_dir, logs)
    ages = Fl.data_age_stats(*load(spark, base_dir, "sensor_readings", "actuator_events", "node_heartbeats"))
    s = stats.agg(
        F.sort_array(F.collect_list(F.struct(*stats.columns))).alias("storage"),
        F.round(F.sum("total_mb"), 2).alias("total_mb"),
    )
    a = ages.agg(F.sort_array(F.collect_list(F.struct(*ages.columns))).alias("data_age"))
    doc = s.withColumn("_k", F.lit(1)).join(a.withColumn("_k", F.lit(1)), "_k").select(
        F.to_json(
            F.struct(
                F.lit(as_datetime(as_of).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("timestamp"),
                "storage", "data_age", "total_mb",
            )
        ).alias("report")
    )
    return doc


def run_record_job_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily row counts of the time-series tables, appended to a metrics table and returned."""
    readings, events, heartbeats = load(spark, base_dir, "sensor_readings", "actuator_events", "node_heartbeats")
    rows = S.record_job_metrics(readings, events, heartbeats)
    name = S.new_table_name("system_metrics")
    S.create_timeseries_table(spark, name, "system_metrics", scratch_path(spark, name))
    S.append_timeseries(rows.withColumn("tags", F.lit("{}")), name, "system_metrics")
    return _rows(spark, name).drop("tags")


COMPLETION_METRIC = "rollup_refresh_completed"


def _store(spark: SparkSession, view: str, raw: DataFrame) -> str:
    name = S.new_table_name(view)
    RS.create_store(spark, name, ROLLUP_VIEWS[view], raw, scratch_path(spark, name))
    return name


def run_refresh_rollup(
    spark: SparkSession, base_dir: str, view: str = "hourly_sensor_stats", as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Refresh a new stored rollup at ``as_of`` and return it; records a completion metric."""
    (raw,) = load(spark, base_dir, ROLLUP_VIEWS[view].source)
    name = _store(spark, view, raw)
    RS.refresh_rollup(spark, name, view, raw, as_of)
    metrics = S.new_table_name("system_metrics")
    S.create_timeseries_table(spark, metrics, "system_metrics", scratch_path(spark, metrics))
    done = spark.createDataFrame(
        [(as_datetime(as_of), COMPLETION_METRIC, 1, "runs", None, f'{{"view": "{view}"}}')],
        "time timestamp, metric_name string, metric_value int, metric_unit string, node_id string, tags string",
    ).withColumn("metric_value", F.col("metric_value").cast("decimal(15,4)"))
    S.append_timeseries(done, metrics, "system_metrics")
    return spark.table(name).drop("day")


def run_backfill_rollup(
    spark: SparkSession,
    base_dir: str,
    view: str = "hourly_sensor_stats",
    start="2026-03-02T00:00:00Z",
    end="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Backfill a new stored rollup over ``[start, end)`` and return it."""
    (raw,) = load(spark, base_dir, ROLLUP_VIEWS[view].source)
    name = _store(spark, view, raw)
    RS.backfill_rollup(spark, name, view, raw, start, end)
    return spark.table(name).drop("day")


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def run_realtime_rollup(
    spark: SparkSession, base_dir: str, view: str = "hourly_sensor_stats", as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Stored buckets up to the last refresh boundary plus the raw tail aggregated on read.

    The store is brought current by a backfill from the epoch to the refresh
    window's end at ``as_of``; that end is the boundary.
    """
    (raw,) = load(spark, base_dir, ROLLUP_VIEWS[view].source)
    name = _store(spark, view, raw)
    _, boundary = RS.refresh_window(ROLLUP_VIEWS[view], as_of)
    RS.backfill_rollup(spark, name, view, raw, EPOCH, boundary)
    return RS.realtime_rollup(spark.table(name), view, raw, boundary, as_of)


LOAD_TIME_SERIES_SQL = """
SELECT time AT TIME ZONE 'UTC' AS time, node_id, zone_id, sensor_id, sensor_type, value, unit,
       coalesce(quality, 'good') AS quality, coalesce(metadata, '{}') AS metadata,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS day
FROM sensor_readings
"""

APPLY_RETENTION_SQL = """
SELECT time AT TIME ZONE 'UTC' AS time, node_id, zone_id, sensor_id, sensor_type, value, unit,
       quality, metadata
FROM sensor_readings
WHERE date_trunc('day', time AT TIME ZONE 'UTC') + INTERVAL 1 DAY > TIMESTAMP '2025-03-30 00:00:00'
"""

PURGE_API_LOGS_SQL = """
SELECT log_id, timestamp AT TIME ZONE 'UTC' AS timestamp
FROM api_logs
WHERE timestamp IS NULL OR timestamp >= TIMESTAMPTZ '2026-06-15 00:00:00+00' - INTERVAL 90 DAY
"""

COMPACT_PARTITIONS_SQL = """
SELECT time AT TIME ZONE 'UTC' AS time, node_id, zone_id, sensor_id, sensor_type, value, unit,
       quality, metadata
FROM sensor_readings
"""

RECORD_JOB_METRICS_SQL = """
SELECT CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS time, name || '_rows' AS metric_name,
       CAST(n AS DECIMAL(15,4)) AS metric_value, 'rows' AS metric_unit, CAST(NULL AS VARCHAR) AS node_id
FROM (
  SELECT 'sensor_readings' AS name, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM sensor_readings GROUP BY 1, 2
  UNION ALL
  SELECT 'actuator_events', CAST(time AT TIME ZONE 'UTC' AS DATE), count(*) FROM actuator_events GROUP BY 1, 2
  UNION ALL
  SELECT 'node_heartbeats', CAST(time AT TIME ZONE 'UTC' AS DATE), count(*) FROM node_heartbeats GROUP BY 1, 2
)
"""

_HOURLY = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, node_id, zone_id, sensor_type,
       sum(value)::DOUBLE / count(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value::DOUBLE) AS stddev_value, count(*) AS data_points,
       count(*) FILTER (WHERE quality IS NULL OR quality = 'good') AS good_data_points,
       count(*) FILTER (WHERE quality = 'bad') AS bad_data_points
FROM sensor_readings
WHERE {where}
GROUP BY ALL
"""

REFRESH_ROLLUP_SQL = _HOURLY.format(
    where="time >= TIMESTAMPTZ '2026-03-29 21:00:00+00' AND time < TIMESTAMPTZ '2026-03-29 23:00:00+00'"
)
BACKFILL_ROLLUP_SQL = _HOURLY.format(
    where="time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-30 00:00:00+00'"
)
REALTIME_ROLLUP_SQL = _HOURLY.format(where="time < TIMESTAMPTZ '2026-03-30 00:00:00+00'")
