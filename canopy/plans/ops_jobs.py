"""Actuator and API-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import actuators as Ac
from canopy.operators import api as Ap
from canopy.plans.common import load, load_if_stored

_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"

ACTUATOR_RUNTIME_TODAY_SQL = """
WITH t AS (
  SELECT actuator_id, sum(coalesce(duration_seconds, 0)) AS total
  FROM actuator_events
  WHERE state AND time BETWEEN TIMESTAMPTZ '2026-03-29 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 18:00:00+00'
  GROUP BY actuator_id
)
SELECT a.actuator_id, CAST(coalesce(t.total, 0) AS BIGINT) AS total_runtime_today,
       coalesce(a.max_runtime_seconds, 300) AS max_runtime_seconds,
       CAST(greatest(0, coalesce(a.max_runtime_seconds, 300) - coalesce(t.total, 0)) AS BIGINT) AS remaining_runtime
FROM actuators a LEFT JOIN t ON a.actuator_id = t.actuator_id
"""

ACTUATOR_RECENT_EVENTS_SQL = """
SELECT actuator_id, CAST(rank AS INTEGER) AS rank, time AT TIME ZONE 'UTC' AS time, command, state,
       duration_seconds, max(time) OVER (PARTITION BY actuator_id) AT TIME ZONE 'UTC' AS last_activated
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY actuator_id
    ORDER BY time DESC, command ASC NULLS LAST, state ASC NULLS LAST, duration_seconds ASC NULLS LAST,
             triggered_by ASC NULLS LAST, reason ASC NULLS LAST, metadata ASC NULLS LAST) AS rank
  FROM actuator_events
)
WHERE rank <= 5
"""

ACTUATOR_SAFETY_AUDIT_SQL = """
WITH lim AS (
  SELECT actuator_id, coalesce(max_runtime_seconds, 300) AS per_run,
         TRY_CAST(json_extract(try(safety_limits::JSON), '$.max_daily_runtime') AS BIGINT) AS daily,
         TRY_CAST(json_extract(try(safety_limits::JSON), '$.cooldown_seconds') AS BIGINT) AS cool
  FROM actuators
), ev AS (
  SELECT e.actuator_id, e.time, CAST(coalesce(e.duration_seconds, 0) AS INTEGER) AS run_seconds,
         lim.per_run, lim.daily, lim.cool, epoch_us(e.time) AS t,
         date_trunc('day', e.time AT TIME ZONE 'UTC') AS d
  FROM actuator_events e JOIN lim ON e.actuator_id = lim.actuator_id
  WHERE e.state
), flagged AS (
  SELECT ev.*,
         sum(run_seconds) OVER (PARTITION BY actuator_id, d ORDER BY t
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_total,
         max(t + run_seconds * 1000000) OVER (PARTITION BY actuator_id ORDER BY t
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM ev
)
SELECT actuator_id, time AT TIME ZONE 'UTC' AS time, run_seconds, CAST(daily_total AS BIGINT) AS daily_total,
       run_seconds > per_run AS over_run_limit,
       coalesce(daily_total > daily, false) AS over_daily_limit,
       coalesce(prior_end > t - cool * 1000000, false) AS cooldown_violation
FROM flagged
WHERE run_seconds > per_run OR coalesce(daily_total > daily, false)
   OR coalesce(prior_end > t - cool * 1000000, false)
"""

CONTROL_RECOMMENDATIONS_SQL = f"""
WITH s AS (
  SELECT time_bucket(INTERVAL '15 minutes', time AT TIME ZONE 'UTC') AS b, zone_id,
         sum(value) FILTER (WHERE sensor_type = 'temperature')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'temperature'), 0) AS t,
         sum(value) FILTER (WHERE sensor_type = 'humidity')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'humidity'), 0) AS h,
         sum(value) FILTER (WHERE sensor_type = 'soil_moisture')::DOUBLE
           / nullif(count(value) FILTER (WHERE sensor_type = 'soil_moisture'), 0) AS sm
  FROM sensor_readings
  WHERE zone_id IS NOT NULL
  GROUP BY ALL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY b DESC) AS rn
    FROM s WHERE b < {_AS_OF} AT TIME ZONE 'UTC'
  ) WHERE rn = 1
), acts AS (
  SELECT zone_id, 'irrigate' AS action, b, sm AS v FROM latest WHERE sm < 45
  UNION ALL
  SELECT zone_id, 'ventilate', b, CASE WHEN t > 30 THEN t ELSE h END FROM latest WHERE t > 30 OR h > 85
  UNION ALL
  SELECT zone_id, 'heat', b, t FROM latest WHERE t < 10
), dev AS (
  SELECT zone_id,
         CASE WHEN actuator_type IN ('solenoid', 'pump', 'valve') THEN 'irrigate'
              WHEN actuator_type = 'fan' THEN 'ventilate'
              WHEN actuator_type = 'heater' THEN 'heat' END AS action,
         list_sort(list(actuator_id)) AS ids
  FROM actuators
  WHERE is_active AND zone_id IS NOT NULL AND actuator_type IN ('solenoid', 'pump', 'valve', 'fan', 'heater')
  GROUP BY ALL
)
SELECT acts.zone_id, acts.action, acts.b AS time_bucket, acts.v AS trigger_value,
       coalesce(dev.ids, []) AS actuator_ids
FROM acts LEFT JOIN dev ON acts.zone_id = dev.zone_id AND acts.action = dev.action
"""

API_USAGE_DAILY_SQL = """
SELECT node_id, endpoint, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests
FROM api_logs
WHERE node_id IS NOT NULL AND timestamp IS NOT NULL
  AND CAST(timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-24' AND DATE '2026-03-30'
GROUP BY ALL
"""

API_TRAFFIC_SQL = f"""
SELECT count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS error_requests,
       avg(response_time_ms)::DOUBLE AS avg_response_time_ms
FROM api_logs
WHERE timestamp BETWEEN {_AS_OF} - INTERVAL 1 HOUR AND {_AS_OF}
"""

RATE_LIMIT_AUDIT_SQL = """
SELECT log_id, node_id, timestamp AT TIME ZONE 'UTC' AS timestamp, current, current <= 120 AS allowed,
       greatest(120 - current, 0) AS remaining,
       make_timestamp(oldest + 60000000) AS reset_time
FROM (
  SELECT log_id, node_id, timestamp,
         count(*) OVER w AS current, min(epoch_us(timestamp)) OVER w AS oldest
  FROM api_logs
  WHERE node_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY node_id ORDER BY epoch_us(timestamp)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
)
"""

USER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT user_id, timestamp,
         CASE WHEN lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) IS NULL
                OR timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 86400 SECOND
              THEN 1 ELSE 0 END AS new_session
  FROM api_logs WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), g AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY timestamp
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r
), s AS (
  SELECT user_id, min(timestamp) AS st, max(timestamp) + INTERVAL 86400 SECOND AS ex, count(*) AS n
  FROM g GROUP BY user_id, sid
)
SELECT user_id, st AT TIME ZONE 'UTC' AS session_start, ex AT TIME ZONE 'UTC' AS session_expiry,
       n AS request_count, st <= {_AS_OF} AND {_AS_OF} < ex AS active
FROM s
"""


def run_actuator_runtime_today(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """On-time since midnight and remaining runtime per actuator."""
    return Ac.actuator_runtime_today(*load(spark, base_dir, "actuators", "actuator_events"), **params)


def run_actuator_recent_events(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The newest events of each actuator."""
    return Ac.actuator_recent_events(*load(spark, base_dir, "actuator_events"), **params)


def run_actuator_safety_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-events that break run, daily or cooldown limits."""
    return Ac.actuator_safety_audit(*load(spark, base_dir, "actuators", "actuator_events"))


def run_control_recommendations(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Irrigation, ventilation and heating recommendations per zone."""
    return Ac.control_recommendations(*load(spark, base_dir, "sensor_readings", "actuators"), **params)


def run_api_usage_daily(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Requests per node, endpoint and day."""
    return Ap.api_usage_daily(*load(spark, base_dir, "api_logs"), **params)


def run_api_traffic(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Last hour's API volume, errors and latency."""
    return Ap.api_traffic(*load(spark, base_dir, "api_logs"), **params)


def run_rate_limit_audit(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Sliding-window rate limit replayed over logged node requests."""
    return Ap.rate_limit_audit(*load(spark, base_dir, "api_logs"), **params)


def run_user_sessions(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """User sessions reconstructed from API requests."""
    return Ap.user_sessions(*load(spark, base_dir, "api_logs"), **params)


def run_throttle_alerts(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """API errors thinned to one per node and interval."""
    return Ap.throttle_alerts(*load(spark, base_dir, "api_logs"), **params)


def run_audit_access(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Access decision for each logged user request, with the exact grants if the folder has them."""
    tables = load(spark, base_dir, "api_logs", "app_users")
    return Ap.audit_access(*tables, load_if_stored(spark, base_dir, "permissions"), **params)


ACTUATOR_STATE_TIMELINE_SQL = """
WITH i AS (SELECT actuator_id, time, bool_or(state) AS state FROM actuator_events GROUP BY ALL)
SELECT actuator_id, time AT TIME ZONE 'UTC' AS state_start,
       lead(time) OVER w AT TIME ZONE 'UTC' AS state_end, state,
       (epoch_us(lead(time) OVER w) - epoch_us(time)) / 1e6 AS duration_seconds
FROM i
WINDOW w AS (PARTITION BY actuator_id ORDER BY time)
"""


def run_actuator_state_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """On and off intervals per actuator."""
    return Ac.actuator_state_timeline(*load(spark, base_dir, "actuator_events"))


def run_filter_actuator_events(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Stored actuator events in a time range with optional filters."""
    return Ac.filter_actuator_events(*load(spark, base_dir, "actuator_events"), **params)


FILTER_ACTUATOR_EVENTS_SQL = """
SELECT * FROM actuator_events
WHERE time BETWEEN TIMESTAMPTZ '2026-03-29 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
"""
