"""Fleet health, contact and inventory reports.

Registries are snapshot tables; fact tables are aggregated to one row per
entity before they meet a registry, so every join is entity-sized.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.measures import one_row_join
from canopy.functions.sequence import neighbour_times, sessionize
from canopy.functions.timeexpr import as_datetime, in_time_range, ts


def _status_counts(nodes: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_nodes"),
        F.count_if(F.col("status") == "active").alias("active_nodes"),
        F.count_if(F.col("status") == "inactive").alias("inactive_nodes"),
        F.count_if(F.col("status") == "error").alias("error_nodes"),
    ]


def fleet_counts(nodes: DataFrame, sensors: DataFrame, actuators: DataFrame) -> DataFrame:
    """Nodes by exact status, and all sensors and actuators, in one row."""
    n = nodes.agg(*_status_counts(nodes))
    s = sensors.agg(F.count(F.lit(1)).alias("total_sensors"))
    a = actuators.agg(F.count(F.lit(1)).alias("total_actuators"))
    return one_row_join(one_row_join(n, s), a)


def system_health(
    nodes: DataFrame, sensors: DataFrame, readings: DataFrame, as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """One-row health overview with sensor uptime and an overall status (worst wins)."""
    end = as_datetime(as_of)
    n = nodes.agg(*_status_counts(nodes))
    s = sensors.agg(
        F.count(F.lit(1)).alias("total_sensors"),
        F.count_if(F.col("is_active")).alias("active_sensors"),
    )
    recent = in_time_range(readings, end - dt.timedelta(hours=24), end)
    r = recent.agg(
        F.count(F.lit(1)).alias("data_points_24h"),
        (
            F.count_distinct("sensor_id")
            + F.max(F.when(F.col("sensor_id").isNull(), 1).otherwise(0))
        ).alias("_seen"),
    )
    both = one_row_join(one_row_join(n, s), r)
    uptime = F.when(
        F.col("total_sensors") > 0,
        F.coalesce(F.col("_seen"), F.lit(0)) / F.col("total_sensors") * 100.0,
    ).otherwise(F.lit(0.0))
    status = (
        F.when(F.col("active_nodes") < F.col("total_nodes") * 0.5, "critical")
        .when(
            (F.col("active_nodes") < F.col("total_nodes") * 0.8) | (F.col("_uptime") < 70),
            "degraded",
        )
        .otherwise("healthy")
    )
    return (
        both.withColumn("_uptime", uptime)
        .select(
            "total_nodes",
            "active_nodes",
            "inactive_nodes",
            "error_nodes",
            "total_sensors",
            "active_sensors",
            "data_points_24h",
            F.round("_uptime", 2).alias("sensor_uptime_percentage"),
            status.alias("system_status"),
        )
    )


def node_contact_stats(nodes: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Counts of nodes seen within the last hour and day, and mean minutes since contact."""
    end = as_datetime(as_of)
    seen = nodes.where(F.col("last_seen").isNotNull())
    minutes = (F.lit(int(end.timestamp() * 1_000_000)) - F.unix_micros("last_seen")) / F.lit(6e7)
    return seen.agg(
        F.count(F.lit(1)).alias("total_nodes"),
        F.count_if(F.col("last_seen") >= ts(end - dt.timedelta(hours=1))).alias("active_last_hour"),
        F.count_if(F.col("last_seen") >= ts(end - dt.timedelta(hours=24))).alias("active_last_day"),
        F.coalesce(F.round(F.avg(minutes), 2), F.lit(0.0)).alias("avg_minutes_since_contact"),
    )


def recent_activity(
    readings: DataFrame, events: DataFrame, as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Readings and actuator commands in ``[as_of - 1h, as_of]``."""
    end = as_datetime(as_of)
    start = end - dt.timedelta(hours=1)
    r = in_time_range(readings, start, end).agg(F.count(F.lit(1)).alias("readings_last_hour"))
    e = in_time_range(events, start, end).agg(F.count(F.lit(1)).alias("commands_last_hour"))
    return one_row_join(r, e)


def node_liveness(
    nodes: DataFrame,
    heartbeats: DataFrame,
    ttl: int = 300,
    stale_after: int = 600,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Online, stale or offline per node from the age of its latest heartbeat."""
    end = as_datetime(as_of)
    latest = (
        in_time_range(heartbeats, end=end)
        .groupBy("node_id")
        .agg(F.max("time").alias("last_heartbeat"))
    )
    age = (F.lit(int(end.timestamp() * 1_000_000)) - F.unix_micros("last_heartbeat")) / F.lit(1e6)
    return (
        nodes.select("node_id")
        .join(latest, "node_id", "left")
        .select(
            "node_id",
            "last_heartbeat",
            F.when(F.col("last_heartbeat").isNull(), "offline")
            .when(age < ttl, "online")
            .when(age < stale_after, "stale")
            .otherwise("offline")
            .alias("liveness"),
        )
    )


HEARTBEAT_COVER = dt.timedelta(minutes=5)


def node_uptime(
    nodes: DataFrame, heartbeats: DataFrame, days: int = 7, as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Share of ``[as_of - days, as_of)`` covered by heartbeats (each covers 5 minutes).

    Each distinct heartbeat covers up to the next one or five minutes, whichever
    comes first; these pieces are disjoint, so their clipped lengths add up to
    the covered share without a per-node sequential pass.
    """
    if not 1 <= days <= 30:
        raise ValueError("days must be within 1..30")
    end = as_datetime(as_of)
    start = end - dt.timedelta(days=days)
    times = (
        in_time_range(heartbeats, start - HEARTBEAT_COVER, end, closed="left")
        .select("node_id", "time")
        .distinct()
    )
    linked = neighbour_times(times, ["node_id"])
    cover_us = int(HEARTBEAT_COVER.total_seconds() * 1_000_000)
    s_us, e_us = int(start.timestamp() * 1_000_000), int(end.timestamp() * 1_000_000)
    t = F.unix_micros("time")
    piece_end = F.least(t + cover_us, F.coalesce(F.unix_micros("next_time"), F.lit(e_us)), F.lit(e_us))
    piece = F.greatest(piece_end - F.greatest(t, F.lit(s_us)), F.lit(0))
    covered = linked.groupBy("node_id").agg(F.sum(piece).alias("_covered"))
    counts = (
        in_time_range(heartbeats, end - dt.timedelta(hours=24), end, closed="left")
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("message_count_24h"))
    )
    return (
        nodes.select("node_id")
        .join(covered, "node_id", "left")
        .join(counts, "node_id", "left")
        .select(
            "node_id",
            (F.coalesce("_covered", F.lit(0)) / F.lit(float(e_us - s_us)) * 100.0).alias(
                "uptime_percent"
            ),
            F.coalesce("message_count_24h", F.lit(0)).cast("bigint").alias("message_count_24h"),
        )
    )


def node_last_seen(
    nodes: DataFrame, readings: DataFrame, heartbeats: DataFrame, as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Last contact per node from readings and heartbeats at or before ``as_of``; never earlier than stored."""
    end = ts(as_datetime(as_of))
    events = (
        readings.where(F.col("time") <= end)
        .groupBy("node_id")
        .agg(F.max("time").alias("t"))
        .unionByName(
            heartbeats.where(F.col("time") <= end).groupBy("node_id").agg(F.max("time").alias("t"))
        )
        .groupBy("node_id")
        .agg(F.max("t").alias("newest_event"))
    )
    return (
        nodes.select("node_id", "last_seen")
        .join(events, "node_id", "left")
        .select("node_id", "newest_event", F.greatest("last_seen", "newest_event").alias("last_seen"))
    )


NOT_ASSIGNED = "Not assigned"


def device_catalog(
    sensors: DataFrame,
    actuators: DataFrame,
    nodes: DataFrame,
    zones: DataFrame,
    readings: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Every sensor and actuator with node and zone names and its latest activity."""
    last_reading = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.max("time").alias("last_activity")
    )
    last_command = events.groupBy("actuator_id").agg(F.max("time").alias("last_activity"))
    s = sensors.join(last_reading, "sensor_id", "left").select(
        F.lit("sensor").alias("device_kind"),
        F.col("sensor_id").alias("device_id"),
        F.col("sensor_type").alias("kind"),
        "node_id",
        "zone_id",
        "is_active",
        "last_activity",
    )
    a = actuators.join(last_command, "actuator_id", "left").select(
        F.lit("actuator").alias("device_kind"),
        F.col("actuator_id").alias("device_id"),
        F.col("actuator_type").alias("kind"),
        "node_id",
        "zone_id",
        "is_active",
        "last_activity",
    )
    node_names = nodes.select("node_id", F.col("name").alias("_node_name"))
    zone_names = zones.select("zone_id", F.col("name").alias("_zone_name"))
    return (
        s.unionByName(a)
        .join(node_names, "node_id", "left")
        .join(F.broadcast(zone_names), "zone_id", "left")
        .select(
            "device_kind",
            "device_id",
            "kind",
            "node_id",
            F.coalesce("_node_name", F.lit(NOT_ASSIGNED)).alias("node_name"),
            F.coalesce("_zone_name", F.lit(NOT_ASSIGNED)).alias("zone_name"),
            "is_active",
            "last_activity",
        )
    )


def zone_overview(
    zones: DataFrame,
    sensors: DataFrame,
    actuators: DataFrame,
    readings: DataFrame,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Per zone: targets, active devices, node count and the latest climate readings."""
    end = ts(as_datetime(as_of))
    devices = (
        sensors.where(F.col("is_active") & F.col("zone_id").isNotNull())
        .select("zone_id", "node_id", F.col("sensor_id").alias("sid"), F.lit(None).cast("string").alias("aid"))
        .unionByName(
            actuators.where(F.col("is_active") & F.col("zone_id").isNotNull()).select(
                "zone_id", "node_id", F.lit(None).cast("string").alias("sid"), F.col("actuator_id").alias("aid")
            )
        )
    )
    lists = devices.groupBy("zone_id").agg(
        F.sort_array(F.collect_list("sid")).alias("sensor_ids"),
        F.sort_array(F.collect_list("aid")).alias("actuator_ids"),
        F.count_distinct("node_id").alias("node_count"),
    )
    climate = ["temperature", "humidity", "soil_moisture"]
    newest = (
        readings.where(
            (F.col("time") <= end)
            & F.col("zone_id").isNotNull()
            & F.col("sensor_type").isin(climate)
        )
        .groupBy("zone_id")
        .agg(
            *[
                F.max(
                    F.when(
                        F.col("sensor_type") == t,
                        F.struct(F.col("time").alias("t"), F.col("value").alias("v")),
                    )
                ).alias(f"_{t}")
                for t in climate
            ]
        )
    )
    empty = F.array().cast("array<string>")
    return (
        zones.select("zone_id", "target_temperature", "target_humidity", "target_soil_moisture")
        .join(lists, "zone_id", "left")
        .join(newest, "zone_id", "left")
        .select(
            "zone_id",
            "target_temperature",
            "target_humidity",
            "target_soil_moisture",
            F.coalesce("sensor_ids", empty).alias("sensor_ids"),
            F.coalesce("actuator_ids", empty).alias("actuator_ids"),
            F.coalesce("node_count", F.lit(0)).cast("bigint").alias("node_count"),
            *[F.col(f"_{t}.v").alias(f"latest_{t}") for t in climate],
        )
    )


def node_component_counts(nodes: DataFrame, sensors: DataFrame, actuators: DataFrame) -> DataFrame:
    """Sensor and actuator counts per node, last contact, and whether it may be deleted."""
    s = sensors.groupBy("node_id").agg(F.count(F.lit(1)).alias("sensor_count"))
    a = actuators.groupBy("node_id").agg(F.count(F.lit(1)).alias("actuator_count"))
    out = nodes.select("node_id", "last_seen").join(s, "node_id", "left").join(a, "node_id", "left")
    sc = F.coalesce("sensor_count", F.lit(0)).cast("bigint")
    ac = F.coalesce("actuator_count", F.lit(0)).cast("bigint")
    return out.select(
        "node_id",
        sc.alias("sensor_count"),
        ac.alias("actuator_count"),
        F.col("last_seen").alias("last_communication"),
        ((sc == 0) & (ac == 0)).alias("deletable"),
    )


# Fallback targets when a zone sets none: temperature, humidity, soil moisture;
# light sensors always target 800 and other types 0.
DEFAULT_TARGETS = {"temperature": 20.0, "humidity": 65.0, "soil_moisture": 55.0}
LIGHT_TARGET = 800.0


def sensor_targets(sensors: DataFrame, zones: DataFrame) -> DataFrame:
    """Active sensors with the target their zone sets for their type."""
    z = zones.select(
        "zone_id",
        F.col("target_temperature").alias("_tt"),
        F.col("target_humidity").alias("_th"),
        F.col("target_soil_moisture").alias("_ts"),
    )
    t = F.col("sensor_type")
    target = (
        F.when(t == "temperature", F.coalesce(F.col("_tt").cast("double"), F.lit(DEFAULT_TARGETS["temperature"])))
        .when(t == "humidity", F.coalesce(F.col("_th").cast("double"), F.lit(DEFAULT_TARGETS["humidity"])))
        .when(t == "soil_moisture", F.coalesce(F.col("_ts").cast("double"), F.lit(DEFAULT_TARGETS["soil_moisture"])))
        .when(t == "light", F.lit(LIGHT_TARGET))
        .otherwise(F.lit(0.0))
    )
    return (
        sensors.where(F.col("is_active"))
        .join(F.broadcast(z), "zone_id", "left")
        .select("sensor_id", "zone_id", "sensor_type", target.alias("target"))
    )


def data_age_stats(readings: DataFrame, events: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Oldest and newest time, span in seconds and rows for three time-series tables."""

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.min("time").alias("oldest_data"),
            F.max("time").alias("newest_data"),
            (
                (F.unix_micros(F.max("time")) - F.unix_micros(F.min("time"))) / F.lit(1e6)
            ).alias("data_span_seconds"),
            F.count(F.lit(1)).alias("total_rows"),
        )

    return (
        one("sensor_readings", readings)
        .unionByName(one("actuator_events", events))
        .unionByName(one("node_heartbeats", heartbeats))
    )


def table_counts(**tables: DataFrame) -> DataFrame:
    """Row counts of the given tables, one row per table name."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = c if out is None else out.unionByName(c)
    return out


def fleet_daily_report(
    readings: DataFrame,
    heartbeats: DataFrame,
    events: DataFrame,
    api_logs: DataFrame,
    first_day="2026-03-02",
    last_day="2026-03-29",
) -> DataFrame:
    """One row per UTC day of the period with activity counts; zeros on empty days."""
    d0, d1 = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    lo = dt.datetime(d0.year, d0.month, d0.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(d1.year, d1.month, d1.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    spark = readings.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(d0), F.lit(d1), F.expr("INTERVAL 1 DAY"))).alias("day")
    )

    def in_period(df: DataFrame, col: str) -> DataFrame:
        return in_time_range(df, lo, hi, col, closed="left").withColumn("day", F.to_date(col))

    r = in_period(readings, "time").groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("node_id").alias("reporting_nodes")
    )
    h = in_period(heartbeats, "time").groupBy("day").agg(
        F.count(F.lit(1)).alias("heartbeats"),
        F.count_if(F.col("status") == "error").alias("error_heartbeats"),
    )
    e = in_period(events.where(F.col("state")), "time").groupBy("day").agg(
        F.count(F.lit(1)).alias("actuator_on_events"),
        F.sum("duration_seconds").cast("bigint").alias("runtime_seconds"),
    )
    a = in_period(api_logs, "timestamp").groupBy("day").agg(
        F.count(F.lit(1)).alias("api_requests"),
        F.count_if(F.col("status_code") >= 500).alias("api_errors"),
    )
    out = days
    for part in (r, h, e, a):
        out = out.join(F.broadcast(part), "day", "left")
    cols = [
        "readings", "reporting_nodes", "heartbeats", "error_heartbeats",
        "actuator_on_events", "runtime_seconds", "api_requests", "api_errors",
    ]
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def find_orphans(
    readings: DataFrame,
    events: DataFrame,
    heartbeats: DataFrame,
    sensors: DataFrame,
    actuators: DataFrame,
    nodes: DataFrame,
    zones: DataFrame,
) -> DataFrame:
    """References to unknown registry entries, counted per child table, column and missing ID.

    Each child is first reduced to one row per distinct reference, so the anti
    join against the registry is as small as the set of referenced IDs.
    """
    parents = {
        "sensors": sensors.select(F.col("sensor_id").alias("_id")),
        "actuators": actuators.select(F.col("actuator_id").alias("_id")),
        "nodes": nodes.select(F.col("node_id").alias("_id")),
        "zones": zones.select(F.col("zone_id").alias("_id")),
    }
    children = [
        ("sensor_readings", readings, [("sensor_id", "sensors"), ("node_id", "nodes"), ("zone_id", "zones")], True),
        ("actuator_events", events, [("actuator_id", "actuators"), ("node_id", "nodes")], True),
        ("node_heartbeats", heartbeats, [("node_id", "nodes")], True),
        ("sensors", sensors, [("node_id", "nodes"), ("zone_id", "zones")], False),
        ("actuators", actuators, [("node_id", "nodes"), ("zone_id", "zones")], False),
    ]
    out = None
    for child, df, refs, timed in children:
        cols = [c for c, _ in refs]
        # One scan per child: rows per distinct combination of its references.
        combos = df.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("_n"),
            (F.min("time") if timed else F.lit(None).cast("timestamp")).alias("_lo"),
            (F.max("time") if timed else F.lit(None).cast("timestamp")).alias("_hi"),
        )
        for col, parent in refs:
            per_id = combos.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_id")).agg(
                F.sum("_n").alias("rows"), F.min("_lo").alias("first_time"), F.max("_hi").alias("last_time")
            )
            missing = per_id.join(parents[parent], "_id", "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("fk_column"),
                F.col("_id").alias("missing_id"),
                "rows",
                "first_time",
                "last_time",
            )
            out = missing if out is None else out.unionByName(missing)
    return out


def liveness_transitions(heartbeats: DataFrame, ttl: int = 300, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Online and offline transitions per node from heartbeats at or before ``as_of``.

    A node goes online at a heartbeat that follows no heartbeat, or one at least
    ``ttl`` older; it goes offline ``ttl`` after a heartbeat that no heartbeat
    follows within ``ttl`` (if that instant is not after ``as_of``). With None
    for ``as_of``, all heartbeats and transitions count.
    """
    times = in_time_range(heartbeats, end=as_of).select("node_id", "time").distinct()
    linked = neighbour_times(times, ["node_id"])
    ttl_us = int(ttl * 1_000_000)
    t = F.unix_micros("time")
    online = linked.where(F.col("prev_time").isNull() | (t - F.unix_micros("prev_time") >= ttl_us)).select(
        "node_id", F.col("time").alias("event_time"), F.lit("online").alias("state")
    )
    off_at = F.timestamp_micros(t + ttl_us)
    offline = linked.where(F.col("next_time").isNull() | (F.unix_micros("next_time") - t >= ttl_us)).select(
        "node_id", off_at.alias("event_time"), F.lit("offline").alias("state")
    )
    return in_time_range(online.unionByName(offline), end=as_of, col="event_time")


def zone_target_deviation(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Hourly gap between each zone's climate means and the targets it sets.

    Targets fall back to 20 °C, 65 % humidity and 55 % soil moisture when the
    zone sets none; a deviation is null when the zone had no reading of the type.
    """
    from canopy.operators.rollups import zone_summary_hourly

    hourly = zone_summary_hourly(readings).select(
        "time_bucket", "zone_id", "avg_temperature", "avg_humidity", "avg_soil_moisture"
    )
    targets = zones.select(
        "zone_id",
        F.coalesce(F.col("target_temperature").cast("double"), F.lit(DEFAULT_TARGETS["temperature"])).alias("_tt"),
        F.coalesce(F.col("target_humidity").cast("double"), F.lit(DEFAULT_TARGETS["humidity"])).alias("_th"),
        F.coalesce(F.col("target_soil_moisture").cast("double"), F.lit(DEFAULT_TARGETS["soil_moisture"])).alias("_ts"),
    )
    return hourly.join(F.broadcast(targets), "zone_id").select(
        "time_bucket",
        "zone_id",
        (F.col("avg_temperature") - F.col("_tt")).alias("temperature_deviation"),
        (F.col("avg_humidity") - F.col("_th")).alias("humidity_deviation"),
        (F.col("avg_soil_moisture") - F.col("_ts")).alias("soil_moisture_deviation"),
    )


def node_error_episodes(heartbeats: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Runs of error heartbeats per node, split where errors are more than ``gap`` apart."""
    errors = heartbeats.where(F.col("status") == "error")
    numbered = sessionize(errors, ["node_id"], "time", int(gap_minutes) * 60_000_000)
    return numbered.groupBy("node_id", "_session").agg(
        F.min("time").alias("episode_start"),
        F.max("time").alias("episode_end"),
        F.count(F.lit(1)).alias("error_count"),
        F.max("memory_usage_mb").alias("max_memory_usage"),
        F.max("temperature").alias("max_temperature"),
    ).drop("_session")
