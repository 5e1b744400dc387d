"""Actuator runtime, recent events, safety audit and control recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.timeexpr import as_datetime, bucket, in_time_range, ts
from canopy.operators.rollups import zone_summary_15min

DEFAULT_MAX_RUNTIME = 300


def actuator_runtime_today(
    actuators: DataFrame,
    events: DataFrame,
    actuator_id: str | None = None,
    as_of="2026-03-29T18:00:00Z",
) -> DataFrame:
    """On-time since UTC midnight per actuator and what remains of its per-run limit."""
    end = as_datetime(as_of)
    midnight = end.replace(hour=0, minute=0, second=0, microsecond=0)
    on = in_time_range(events, midnight, end).where("state")
    if actuator_id is not None:
        on = on.where(F.col("actuator_id") == actuator_id)
        actuators = actuators.where(F.col("actuator_id") == actuator_id)
    totals = on.groupBy("actuator_id").agg(
        F.sum(F.coalesce("duration_seconds", F.lit(0))).cast("bigint").alias("_total")
    )
    total = F.coalesce("_total", F.lit(0)).cast("bigint")
    limit = F.coalesce("max_runtime_seconds", F.lit(DEFAULT_MAX_RUNTIME)).cast("int")
    return (
        actuators.select("actuator_id", "max_runtime_seconds")
        .join(totals, "actuator_id", "left")
        .select(
            "actuator_id",
            total.alias("total_runtime_today"),
            limit.alias("max_runtime_seconds"),
            F.greatest(F.lit(0).cast("bigint"), limit - total).alias("remaining_runtime"),
        )
    )


def actuator_recent_events(
    events: DataFrame, k: int = 5, actuator_id: str | None = None
) -> DataFrame:
    """The ``k`` newest events per actuator with its last activation time.

    ``row_number() <= k`` plans as a window group limit, which also runs before
    the shuffle, so each task forwards at most ``k`` rows per actuator.
    """
    rows = events if actuator_id is None else events.where(F.col("actuator_id") == actuator_id)
    order = [F.col("time").desc()] + [
        F.col(c).asc_nulls_last()
        for c in ("command", "state", "duration_seconds", "triggered_by", "reason", "metadata")
    ]
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("actuator_id").orderBy(*order)))
    top = ranked.where(F.col("rank") <= k)
    return top.select(
        "actuator_id",
        F.col("rank").cast("int").alias("rank"),
        "time",
        "command",
        "state",
        "duration_seconds",
        F.max("time").over(Window.partitionBy("actuator_id")).alias("last_activated"),
    )


SAFETY_LIMITS_SCHEMA = "max_daily_runtime BIGINT, cooldown_seconds BIGINT"


def actuator_safety_audit(actuators: DataFrame, events: DataFrame) -> DataFrame:
    """On-events that break the per-run limit, the daily limit or the cooldown.

    Running sums and earlier run ends are computed per actuator and UTC day, so
    one busy actuator is spread over its days; the latest run end of all earlier
    days comes from a per-(actuator, day) summary.
    """
    limits = actuators.select(
        "actuator_id",
        F.coalesce("max_runtime_seconds", F.lit(DEFAULT_MAX_RUNTIME)).alias("_per_run"),
        F.from_json("safety_limits", SAFETY_LIMITS_SCHEMA).alias("_lim"),
    )
    on = (
        events.where(F.col("state"))
        .join(limits, "actuator_id")
        .select(
            "actuator_id",
            "time",
            F.coalesce("duration_seconds", F.lit(0)).cast("int").alias("run_seconds"),
            "_per_run",
            F.col("_lim.max_daily_runtime").alias("_daily"),
            F.col("_lim.cooldown_seconds").alias("_cool"),
            F.date_trunc("day", "time").alias("_day"),
            F.unix_micros("time").alias("_t"),
        )
        .withColumn("_end", F.col("_t") + F.col("run_seconds").cast("long") * 1_000_000)
    )
    same_day = Window.partitionBy("actuator_id", "_day").orderBy("_t")
    on = on.withColumns(
        {
            "daily_total": F.sum("run_seconds")
            .over(same_day.rangeBetween(Window.unboundedPreceding, 0))
            .cast("bigint"),
            "_prior_end_today": F.max("_end").over(
                same_day.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    day_ends = on.groupBy("actuator_id", "_day").agg(F.max("_end").alias("_day_end"))
    carried = day_ends.select(
        "actuator_id",
        "_day",
        F.max("_day_end")
        .over(Window.partitionBy("actuator_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior_end_before"),
    )
    on = on.join(carried, ["actuator_id", "_day"], "left")
    prior_end = F.greatest("_prior_end_today", "_prior_end_before")
    flags = on.select(
        "actuator_id",
        "time",
        "run_seconds",
        "daily_total",
        (F.col("run_seconds") > F.col("_per_run")).alias("over_run_limit"),
        F.coalesce(F.col("daily_total") > F.col("_daily"), F.lit(False)).alias("over_daily_limit"),
        F.coalesce(
            prior_end > F.col("_t") - F.col("_cool") * 1_000_000, F.lit(False)
        ).alias("cooldown_violation"),
    )
    return flags.where(F.col("over_run_limit") | F.col("over_daily_limit") | F.col("cooldown_violation"))


# Actuator types that carry out each recommended action.
ACTION_ACTUATORS = {
    "irrigate": ["solenoid", "pump", "valve"],
    "ventilate": ["fan"],
    "heat": ["heater"],
}


def control_recommendations(
    readings: DataFrame,
    actuators: DataFrame,
    auto_irrigation: bool = True,
    auto_climate: bool = True,
    as_of="2026-03-30T00:00:00Z",
) -> DataFrame:
    """Irrigate, ventilate or heat per zone from its latest quarter-hour summary.

    Only the readings of each zone's newest bucket are summarised.
    """
    end = as_datetime(as_of)
    recent = in_time_range(readings, end=end + dt.timedelta(minutes=15), closed="left")
    recent = recent.withColumn("_bucket", bucket("time", "15m")).where(F.col("_bucket") < ts(end))
    newest = recent.groupBy("zone_id").agg(F.max("_bucket").alias("_bucket"))
    summary = zone_summary_15min(recent.join(newest, ["zone_id", "_bucket"], "left_semi"))
    latest = summary.select(
        "zone_id", F.struct("time_bucket", "avg_temperature", "avg_humidity", "avg_soil_moisture").alias("b")
    )
    t, h, s = F.col("b.avg_temperature"), F.col("b.avg_humidity"), F.col("b.avg_soil_moisture")
    candidates = []
    if auto_irrigation:
        candidates.append(F.when(s < 45, F.struct(F.lit("irrigate").alias("action"), s.alias("v"))))
    if auto_climate:
        candidates.append(
            F.when(
                (t > 30) | (h > 85),
                F.struct(F.lit("ventilate").alias("action"), F.when(t > 30, t).otherwise(h).alias("v")),
            )
        )
        candidates.append(F.when(t < 10, F.struct(F.lit("heat").alias("action"), t.alias("v"))))
    if not candidates:
        candidates = [F.lit(None).cast("struct<action:string,v:double>")]
    actions = latest.select(
        "zone_id",
        F.col("b.time_bucket").alias("time_bucket"),
        F.explode(F.filter(F.array(*candidates), lambda x: x.isNotNull())).alias("a"),
    ).select("zone_id", F.col("a.action").alias("action"), "time_bucket", F.col("a.v").alias("trigger_value"))
    kind = F.col("actuator_type")
    action_of = F.when(kind.isin(ACTION_ACTUATORS["irrigate"]), "irrigate")
    for name in ("ventilate", "heat"):
        action_of = action_of.when(kind.isin(ACTION_ACTUATORS[name]), name)
    devices = (
        actuators.where(F.col("is_active") & F.col("zone_id").isNotNull())
        .select("zone_id", action_of.alias("action"), "actuator_id")
        .where(F.col("action").isNotNull())
        .groupBy("zone_id", "action")
        .agg(F.sort_array(F.collect_list("actuator_id")).alias("actuator_ids"))
    )
    return actions.join(devices, ["zone_id", "action"], "left").select(
        "zone_id",
        "action",
        "time_bucket",
        "trigger_value",
        F.coalesce("actuator_ids", F.array().cast("array<string>")).alias("actuator_ids"),
    )


def actuator_state_timeline(events: DataFrame) -> DataFrame:
    """On and off intervals per actuator, from each event instant to the next.

    Events at the same instant collapse to one state change (on wins when they
    disagree); the last interval of an actuator is open (null end).
    """
    from canopy.functions.sequence import neighbour_times

    instants = events.groupBy("actuator_id", "time").agg(F.max("state").alias("state"))
    linked = neighbour_times(instants.select("actuator_id", "time"), ["actuator_id"])
    return linked.join(instants, ["actuator_id", "time"]).select(
        "actuator_id",
        F.col("time").alias("state_start"),
        F.col("next_time").alias("state_end"),
        "state",
        ((F.unix_micros("next_time") - F.unix_micros("time")) / F.lit(1e6)).alias("duration_seconds"),
    )


def filter_actuator_events(
    events: DataFrame, start="2026-03-29T00:00:00Z", end="2026-03-30T00:00:00Z", **filters: str | bool | None
) -> DataFrame:
    """Events in ``[start, end]`` that equal every given value of node_id, zone_id, actuator_id, command and state."""
    unknown = filters.keys() - {"node_id", "zone_id", "actuator_id", "command", "state"}
    if unknown:
        raise ValueError(f"no such filter: {', '.join(sorted(unknown))}")
    rows = in_time_range(events, start, end)
    for name, value in filters.items():
        if value is not None:
            rows = rows.where(F.col(name) == F.lit(value))
    return rows
