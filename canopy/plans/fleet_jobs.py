"""Fleet health, inventory and registry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.timeexpr import as_datetime, ts
from canopy.operators import fleet as Fl
from canopy.operators import registry as Rg
from canopy.plans.common import load
from canopy.session import scratch_path, use_utc
from canopy.sources.tables import schema_of, table_path

_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"

FLEET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM nodes) AS total_nodes,
       (SELECT count(*) FROM nodes WHERE status = 'active') AS active_nodes,
       (SELECT count(*) FROM nodes WHERE status = 'inactive') AS inactive_nodes,
       (SELECT count(*) FROM nodes WHERE status = 'error') AS error_nodes,
       (SELECT count(*) FROM sensors) AS total_sensors,
       (SELECT count(*) FROM actuators) AS total_actuators
"""

SYSTEM_HEALTH_SQL = f"""
WITH n AS (
  SELECT count(*) AS total_nodes,
         count(*) FILTER (WHERE status = 'active') AS active_nodes,
         count(*) FILTER (WHERE status = 'inactive') AS inactive_nodes,
         count(*) FILTER (WHERE status = 'error') AS error_nodes
  FROM nodes
), s AS (
  SELECT count(*) AS total_sensors, count(*) FILTER (WHERE is_active) AS active_sensors FROM sensors
), r AS (
  SELECT count(*) AS data_points_24h, count(DISTINCT coalesce(sensor_id, chr(0))) AS seen
  FROM sensor_readings
  WHERE time BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
), u AS (
  SELECT *, CASE WHEN total_sensors > 0 THEN seen / total_sensors * 100.0 ELSE 0.0 END AS uptime
  FROM n, s, r
)
SELECT total_nodes, active_nodes, inactive_nodes, error_nodes, total_sensors, active_sensors,
       data_points_24h, round(uptime, 2) AS sensor_uptime_percentage,
       CASE WHEN active_nodes < total_nodes * 0.5 THEN 'critical'
            WHEN active_nodes < total_nodes * 0.8 OR uptime < 70 THEN 'degraded'
            ELSE 'healthy' END AS system_status
FROM u
"""

NODE_CONTACT_STATS_SQL = f"""
SELECT count(*) AS total_nodes,
       count(*) FILTER (WHERE last_seen >= {_AS_OF} - INTERVAL 1 HOUR) AS active_last_hour,
       count(*) FILTER (WHERE last_seen >= {_AS_OF} - INTERVAL 24 HOUR) AS active_last_day,
       coalesce(round(avg((epoch_us({_AS_OF}) - epoch_us(last_seen)) / 6e7), 2), 0.0)
         AS avg_minutes_since_contact
FROM nodes
WHERE last_seen IS NOT NULL
"""

RECENT_ACTIVITY_SQL = f"""
SELECT (SELECT count(*) FROM sensor_readings
        WHERE time BETWEEN {_AS_OF} - INTERVAL 1 HOUR AND {_AS_OF}) AS readings_last_hour,
       (SELECT count(*) FROM actuator_events
        WHERE time BETWEEN {_AS_OF} - INTERVAL 1 HOUR AND {_AS_OF}) AS commands_last_hour
"""

NODE_LIVENESS_SQL = f"""
SELECT n.node_id, h.last_heartbeat AT TIME ZONE 'UTC' AS last_heartbeat,
       CASE WHEN h.last_heartbeat IS NULL THEN 'offline'
            WHEN epoch_us({_AS_OF}) - epoch_us(h.last_heartbeat) < 300e6 THEN 'online'
            WHEN epoch_us({_AS_OF}) - epoch_us(h.last_heartbeat) < 600e6 THEN 'stale'
            ELSE 'offline' END AS liveness
FROM nodes n
LEFT JOIN (SELECT node_id, max(time) AS last_heartbeat FROM node_heartbeats
           WHERE time <= {_AS_OF} GROUP BY node_id) h ON n.node_id = h.node_id
"""

NODE_UPTIME_SQL = f"""
WITH p AS (SELECT epoch_us({_AS_OF} - INTERVAL 7 DAY) AS s, epoch_us({_AS_OF}) AS e),
hb AS (
  SELECT DISTINCT node_id, epoch_us(time) AS t FROM node_heartbeats, p
  WHERE epoch_us(time) >= p.s - 300000000 AND epoch_us(time) < p.e
),
linked AS (SELECT node_id, t, lead(t) OVER (PARTITION BY node_id ORDER BY t) AS nt FROM hb),
cov AS (
  SELECT node_id, sum(greatest(least(t + 300000000, coalesce(nt, p.e), p.e) - greatest(t, p.s), 0)) AS c
  FROM linked, p GROUP BY node_id
),
cnt AS (
  SELECT node_id, count(*) AS m FROM node_heartbeats
  WHERE time >= {_AS_OF} - INTERVAL 24 HOUR AND time < {_AS_OF} GROUP BY node_id
)
SELECT n.node_id, coalesce(cov.c, 0) / (p.e - p.s) * 100.0 AS uptime_percent,
       coalesce(cnt.m, 0) AS message_count_24h
FROM nodes n, p
LEFT JOIN cov ON n.node_id = cov.node_id
LEFT JOIN cnt ON n.node_id = cnt.node_id
"""

NODE_LAST_SEEN_SQL = f"""
WITH ev AS (
  SELECT node_id, max(t) AS newest_event FROM (
    SELECT node_id, time AS t FROM sensor_readings WHERE time <= {_AS_OF}
    UNION ALL
    SELECT node_id, time AS t FROM node_heartbeats WHERE time <= {_AS_OF}
  ) GROUP BY node_id
)
SELECT n.node_id, ev.newest_event AT TIME ZONE 'UTC' AS newest_event,
       (CASE WHEN n.last_seen IS NULL THEN ev.newest_event
             WHEN ev.newest_event IS NULL THEN n.last_seen
             ELSE greatest(n.last_seen, ev.newest_event) END) AT TIME ZONE 'UTC' AS last_seen
FROM nodes n LEFT JOIN ev ON n.node_id = ev.node_id
"""

DEVICE_CATALOG_SQL = """
WITH lr AS (SELECT sensor_id, max(time) AS t FROM sensor_readings GROUP BY sensor_id),
     lc AS (SELECT actuator_id, max(time) AS t FROM actuator_events GROUP BY actuator_id),
     d AS (
  SELECT 'sensor' AS device_kind, s.sensor_id AS device_id, s.sensor_type AS kind, s.node_id,
         s.zone_id, s.is_active, lr.t AS last_activity
  FROM sensors s LEFT JOIN lr ON s.sensor_id = lr.sensor_id
  UNION ALL
  SELECT 'actuator', a.actuator_id, a.actuator_type, a.node_id, a.zone_id, a.is_active, lc.t
  FROM actuators a LEFT JOIN lc ON a.actuator_id = lc.actuator_id
)
SELECT d.device_kind, d.device_id, d.kind, d.node_id, coalesce(n.name, 'Not assigned') AS node_name,
       coalesce(z.name, 'Not assigned') AS zone_name, d.is_active,
       d.last_activity AT TIME ZONE 'UTC' AS last_activity
FROM d LEFT JOIN nodes n ON d.node_id = n.node_id LEFT JOIN zones z ON d.zone_id = z.zone_id
"""

ZONE_OVERVIEW_SQL = f"""
WITH dev AS (
  SELECT zone_id, node_id, sensor_id AS sid, NULL AS aid FROM sensors WHERE is_active AND zone_id IS NOT NULL
  UNION ALL
  SELECT zone_id, node_id, NULL, actuator_id FROM actuators WHERE is_active AND zone_id IS NOT NULL
), lists AS (
  SELECT zone_id, list_sort(list(sid) FILTER (WHERE sid IS NOT NULL)) AS sensor_ids,
         list_sort(list(aid) FILTER (WHERE aid IS NOT NULL)) AS actuator_ids,
         count(DISTINCT node_id) AS node_count
  FROM dev GROUP BY zone_id
), latest AS (
  SELECT zone_id, sensor_type, value FROM (
    SELECT zone_id, sensor_type, value,
           row_number() OVER (PARTITION BY zone_id, sensor_type ORDER BY time DESC, value DESC) AS rn
    FROM sensor_readings
    WHERE time <= {_AS_OF} AND zone_id IS NOT NULL
      AND sensor_type IN ('temperature', 'humidity', 'soil_moisture')
  ) WHERE rn = 1
)
SELECT z.zone_id, z.target_temperature, z.target_humidity, z.target_soil_moisture,
       coalesce(l.sensor_ids, []) AS sensor_ids, coalesce(l.actuator_ids, []) AS actuator_ids,
       coalesce(l.node_count, 0) AS node_count,
       (SELECT value FROM latest x WHERE x.zone_id = z.zone_id AND x.sensor_type = 'temperature') AS latest_temperature,
       (SELECT value FROM latest x WHERE x.zone_id = z.zone_id AND x.sensor_type = 'humidity') AS latest_humidity,
       (SELECT value FROM latest x WHERE x.zone_id = z.zone_id AND x.sensor_type = 'soil_moisture') AS latest_soil_moisture
FROM zones z LEFT JOIN lists l ON z.zone_id = l.zone_id
"""

NODE_COMPONENT_COUNTS_SQL = """
WITH s AS (SELECT node_id, count(*) AS c FROM sensors GROUP BY node_id),
     a AS (SELECT node_id, count(*) AS c FROM actuators GROUP BY node_id)
SELECT n.node_id, coalesce(s.c, 0) AS sensor_count, coalesce(a.c, 0) AS actuator_count,
       n.last_seen AT TIME ZONE 'UTC' AS last_communication,
       coalesce(s.c, 0) = 0 AND coalesce(a.c, 0) = 0 AS deletable
FROM nodes n LEFT JOIN s ON n.node_id = s.node_id LEFT JOIN a ON n.node_id = a.node_id
"""

SENSOR_TARGETS_SQL = """
SELECT s.sensor_id, s.zone_id, s.sensor_type,
       CASE s.sensor_type
         WHEN 'temperature' THEN coalesce(z.target_temperature::DOUBLE, 20.0)
         WHEN 'humidity' THEN coalesce(z.target_humidity::DOUBLE, 65.0)
         WHEN 'soil_moisture' THEN coalesce(z.target_soil_moisture::DOUBLE, 55.0)
         WHEN 'light' THEN 800.0
         ELSE 0.0 END AS target
FROM sensors s LEFT JOIN zones z ON s.zone_id = z.zone_id
WHERE s.is_active
"""

DATA_AGE_STATS_SQL = """
SELECT 'sensor_readings' AS table_name, min(time) AT TIME ZONE 'UTC' AS oldest_data,
       max(time) AT TIME ZONE 'UTC' AS newest_data,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS data_span_seconds, count(*) AS total_rows
FROM sensor_readings
UNION ALL
SELECT 'actuator_events', min(time) AT TIME ZONE 'UTC', max(time) AT TIME ZONE 'UTC',
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6, count(*)
FROM actuator_events
UNION ALL
SELECT 'node_heartbeats', min(time) AT TIME ZONE 'UTC', max(time) AT TIME ZONE 'UTC',
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6, count(*)
FROM node_heartbeats
"""

TABLE_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'nodes', count(*) FROM nodes
UNION ALL SELECT 'zones', count(*) FROM zones
UNION ALL SELECT 'sensors', count(*) FROM sensors
UNION ALL SELECT 'actuators', count(*) FROM actuators
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
"""

FLEET_DAILY_REPORT_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2026-03-02', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
), r AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
         count(DISTINCT node_id) AS reporting_nodes
  FROM sensor_readings GROUP BY 1
), h AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS heartbeats,
         count(*) FILTER (WHERE status = 'error') AS error_heartbeats
  FROM node_heartbeats GROUP BY 1
), e AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS actuator_on_events,
         sum(duration_seconds) AS runtime_seconds
  FROM actuator_events WHERE state GROUP BY 1
), a AS (
  SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS api_requests,
         count(*) FILTER (WHERE status_code >= 500) AS api_errors
  FROM api_logs WHERE timestamp IS NOT NULL GROUP BY 1
)
SELECT days.day, coalesce(readings, 0) AS readings, coalesce(reporting_nodes, 0) AS reporting_nodes,
       coalesce(heartbeats, 0) AS heartbeats, coalesce(error_heartbeats, 0) AS error_heartbeats,
       coalesce(actuator_on_events, 0) AS actuator_on_events,
       CAST(coalesce(runtime_seconds, 0) AS BIGINT) AS runtime_seconds,
       coalesce(api_requests, 0) AS api_requests, coalesce(api_errors, 0) AS api_errors
FROM days LEFT JOIN r USING (day) LEFT JOIN h USING (day) LEFT JOIN e USING (day) LEFT JOIN a USING (day)
"""

FIND_ORPHANS_SQL = """
WITH refs AS (
  SELECT 'sensor_readings' AS child_table, 'sensor_id' AS fk_column, sensor_id AS id, time, 'sensors' AS parent FROM sensor_readings
  UNION ALL SELECT 'sensor_readings', 'node_id', node_id, time, 'nodes' FROM sensor_readings
  UNION ALL SELECT 'sensor_readings', 'zone_id', zone_id, time, 'zones' FROM sensor_readings
  UNION ALL SELECT 'actuator_events', 'actuator_id', actuator_id, time, 'actuators' FROM actuator_events
  UNION ALL SELECT 'actuator_events', 'node_id', node_id, time, 'nodes' FROM actuator_events
  UNION ALL SELECT 'node_heartbeats', 'node_id', node_id, time, 'nodes' FROM node_heartbeats
  UNION ALL SELECT 'sensors', 'node_id', node_id, NULL, 'nodes' FROM sensors
  UNION ALL SELECT 'sensors', 'zone_id', zone_id, NULL, 'zones' FROM sensors
  UNION ALL SELECT 'actuators', 'node_id', node_id, NULL, 'nodes' FROM actuators
  UNION ALL SELECT 'actuators', 'zone_id', zone_id, NULL, 'zones' FROM actuators
), ids AS (
  SELECT 'sensors' AS parent, sensor_id AS id FROM sensors
  UNION ALL SELECT 'actuators', actuator_id FROM actuators
  UNION ALL SELECT 'nodes', node_id FROM nodes
  UNION ALL SELECT 'zones', zone_id FROM zones
)
SELECT child_table, fk_column, id AS missing_id, count(*) AS rows,
       min(time) AT TIME ZONE 'UTC' AS first_time, max(time) AT TIME ZONE 'UTC' AS last_time
FROM refs
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.parent = refs.parent AND ids.id = refs.id)
GROUP BY child_table, fk_column, id
"""

LIST_SENSORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY node_id NULLS LAST, zone_id NULLS LAST, sensor_type NULLS LAST,
                               pin_number NULLS LAST, sensor_id NULLS LAST) AS INTEGER) AS position,
       sensor_id, node_id, zone_id, sensor_type, pin_number, is_active
FROM sensors WHERE is_active
"""

SEARCH_NODES_SQL = """
SELECT node_id, name, location, status FROM nodes
WHERE lower(name) LIKE '%tunnel%' OR lower(location) LIKE '%tunnel%'
"""

SEARCH_USERS_SQL = """
SELECT user_id, username, email, role, is_active FROM app_users
WHERE lower(username) LIKE '%ana%' OR lower(email) LIKE '%ana%'
"""


def run_fleet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node status counts and device totals."""
    return Fl.fleet_counts(*load(spark, base_dir, "nodes", "sensors", "actuators"))


def run_system_health(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One-row fleet health overview."""
    return Fl.system_health(*load(spark, base_dir, "nodes", "sensors", "sensor_readings"), **params)


def run_node_contact_stats(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """How recently nodes have been in contact."""
    return Fl.node_contact_stats(*load(spark, base_dir, "nodes"), **params)


def run_recent_activity(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Readings and commands in the last hour."""
    return Fl.recent_activity(*load(spark, base_dir, "sensor_readings", "actuator_events"), **params)


def run_node_liveness(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Online, stale or offline per node."""
    return Fl.node_liveness(*load(spark, base_dir, "nodes", "node_heartbeats"), **params)


def run_node_uptime(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Heartbeat coverage share and 24-hour message count per node."""
    return Fl.node_uptime(*load(spark, base_dir, "nodes", "node_heartbeats"), **params)


def run_node_last_seen(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Last contact per node from stored readings and heartbeats."""
    return Fl.node_last_seen(
        *load(spark, base_dir, "nodes", "sensor_readings", "node_heartbeats"), **params
    )


def run_device_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device with its node and zone names and latest activity."""
    return Fl.device_catalog(
        *load(spark, base_dir, "sensors", "actuators", "nodes", "zones", "sensor_readings", "actuator_events")
    )


def run_zone_overview(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Per zone targets, devices, node count and latest climate readings."""
    return Fl.zone_overview(
        *load(spark, base_dir, "zones", "sensors", "actuators", "sensor_readings"), **params
    )


def run_node_component_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device counts per node and whether it may be deleted."""
    return Fl.node_component_counts(*load(spark, base_dir, "nodes", "sensors", "actuators"))


def run_sensor_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active sensors with their zone's target."""
    return Fl.sensor_targets(*load(spark, base_dir, "sensors", "zones"))


def run_data_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and size of the main time-series tables."""
    return Fl.data_age_stats(
        *load(spark, base_dir, "sensor_readings", "actuator_events", "node_heartbeats")
    )


def run_table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the registries and readings."""
    users, nodes, zones, sensors, actuators, readings = load(
        spark, base_dir, "app_users", "nodes", "zones", "sensors", "actuators", "sensor_readings"
    )
    return Fl.table_counts(
        users=users, nodes=nodes, zones=zones, sensors=sensors, actuators=actuators,
        sensor_readings=readings,
    )


def run_fleet_daily_report(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One row per day of readings, heartbeats, actuator and API activity."""
    return Fl.fleet_daily_report(
        *load(spark, base_dir, "sensor_readings", "node_heartbeats", "actuator_events", "api_logs"),
        **params,
    )


def run_find_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """References to unknown registry entries."""
    return Fl.find_orphans(
        *load(
            spark, base_dir, "sensor_readings", "actuator_events", "node_heartbeats",
            "sensors", "actuators", "nodes", "zones",
        )
    )


def run_list_sensors(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Sensors in registry order with positions."""
    return Rg.list_sensors(*load(spark, base_dir, "sensors"), **params)


def run_list_nodes(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """A page of the node registry."""
    return Rg.list_nodes(*load(spark, base_dir, "nodes"), **params)


def run_list_users(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """A page of user accounts, newest first."""
    return Rg.list_users(*load(spark, base_dir, "app_users"), **params)


def run_list_actuators(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Active actuators, or all of one node."""
    return Rg.list_actuators(*load(spark, base_dir, "actuators"), **params)


def run_list_zones(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Active zones in grid order."""
    return Rg.list_zones(*load(spark, base_dir, "zones"), **params)


LIST_NODES_SQL = """
SELECT node_id, name, location, node_type, status, firmware_version, last_seen, created_at, updated_at,
       count(*) OVER () AS total, CAST(ceil(count(*) OVER () / 20.0) AS BIGINT) AS pages
FROM nodes ORDER BY node_id LIMIT 20
"""

LIST_USERS_SQL = """
SELECT user_id, username, email, role, is_active, last_login, created_at, updated_at,
       count(*) OVER () AS total, CAST(ceil(count(*) OVER () / 20.0) AS BIGINT) AS pages
FROM app_users ORDER BY created_at DESC NULLS LAST, user_id LIMIT 20
"""

LIST_ACTUATORS_SQL = """
SELECT actuator_id, node_id, zone_id, actuator_type, pin_number, max_runtime_seconds, current_state, is_active
FROM actuators WHERE is_active
"""

LIST_ZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_number, column_number, zone_id) AS INT) AS position, zone_id, name,
       row_number, column_number, plant_type, planting_date, target_temperature, target_humidity,
       target_soil_moisture, irrigation_schedule, status
FROM zones WHERE status = 'active'
"""


def run_search_nodes(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Nodes matching a search by name or location."""
    return Rg.search_nodes(*load(spark, base_dir, "nodes"), **params)


def run_search_users(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Users matching a search by username or email."""
    return Rg.search_users(*load(spark, base_dir, "app_users"), **params)


def run_validate_registry_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraint violations of each requested registry change."""
    from canopy.operators.registry_changes import validate_registry_changes

    return validate_registry_changes(*load(spark, base_dir, "registry_changes"))


def apply_registry_files(spark: SparkSession, changes_path: str, registry_dir: str, out_dir: str, as_of=None) -> dict[str, str]:
    """Apply the changes requested up to ``as_of`` and write outcomes and new snapshots of the five registries.

    ``out_dir`` must not hold any of them yet. Returns each output's path.
    """
    from canopy.operators.registry_changes import ENTITY_TABLE, apply_registry_changes

    use_utc(spark)
    changes = spark.read.schema(schema_of("registry_changes")).parquet(changes_path)
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= ts(as_datetime(as_of)))
    outcomes, snapshots = apply_registry_changes(changes, dict(zip(ENTITY_TABLE, load(spark, registry_dir, *ENTITY_TABLE.values()), strict=True)))
    outputs = {"outcomes": outcomes} | {ENTITY_TABLE[et]: snapshot for et, snapshot in snapshots.items()}
    paths = {name: table_path(out_dir, name) for name in outputs}
    for name, rows in outputs.items():
        rows.write.parquet(paths[name])
    return paths


def run_apply_registry_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply requested registry changes into new snapshots; return each change's outcome."""
    out_dir = out_dir or scratch_path(spark, "registry")
    paths = apply_registry_files(spark, table_path(base_dir, "registry_changes"), base_dir, out_dir)
    return spark.read.parquet(paths["outcomes"])


ZONE_TARGET_DEVIATION_SQL = """
WITH h AS (
  SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket, zone_id,
         sum(value) FILTER (WHERE sensor_type = 'temperature')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'temperature'), 0) AS t,
         sum(value) FILTER (WHERE sensor_type = 'humidity')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'humidity'), 0) AS h,
         sum(value) FILTER (WHERE sensor_type = 'soil_moisture')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'soil_moisture'), 0) AS s
  FROM sensor_readings WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT h.time_bucket, h.zone_id,
       h.t - coalesce(z.target_temperature::DOUBLE, 20.0) AS temperature_deviation,
       h.h - coalesce(z.target_humidity::DOUBLE, 65.0) AS humidity_deviation,
       h.s - coalesce(z.target_soil_moisture::DOUBLE, 55.0) AS soil_moisture_deviation
FROM h JOIN zones z ON h.zone_id = z.zone_id
"""

NODE_ERROR_EPISODES_SQL = """
WITH e AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time > lag(time) OVER w + INTERVAL 15 MINUTE
                 THEN 1 ELSE 0 END AS new_ep
  FROM node_heartbeats WHERE status = 'error'
  WINDOW w AS (PARTITION BY node_id ORDER BY time)
), g AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY node_id ORDER BY time, new_ep DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM e
)
SELECT node_id, min(time) AT TIME ZONE 'UTC' AS episode_start, max(time) AT TIME ZONE 'UTC' AS episode_end,
       count(*) AS error_count, max(memory_usage_mb) AS max_memory_usage, max(temperature) AS max_temperature
FROM g GROUP BY node_id, ep
"""


def run_zone_target_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly deviation of zone climate means from zone targets."""
    return Fl.zone_target_deviation(*load(spark, base_dir, "sensor_readings", "zones"))


def run_node_error_episodes(spark: SparkSession, base_dir: str, gap_minutes: int = 15) -> DataFrame:
    """Runs of error heartbeats per node."""
    return Fl.node_error_episodes(*load(spark, base_dir, "node_heartbeats"), gap_minutes)
