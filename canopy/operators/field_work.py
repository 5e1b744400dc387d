"""What devices in the field need: recalibration, fresh batteries, new probes and visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.joins import lookup_join
from canopy.functions.measures import mean
from canopy.functions.timeexpr import as_datetime, in_time_range, ts, utc
from canopy.operators.models import battery_depletion_forecast
from canopy.operators.quality import DRIFT_LIMITS
from canopy.operators.stored_readings import PROBE_FAULTS

# A limit reached later than this many days ahead counts as never.
FORESEEABLE_DAYS = 365


def sensor_calibration_drift(readings: DataFrame, sensors: DataFrame, as_of="2026-03-30T00:00:00Z", weeks: int = 4, min_days: int = 14) -> DataFrame:
    """Per sensor, the trend of its daily offset from its peers in the zone, and the days until it needs recalibration.

    A day's offset is the sensor's mean minus the mean of the other sensors' means; a
    line through the offsets of all days gives today's offset and its slope.
    """
    today = as_datetime(as_of).date()
    end = utc(today.year, today.month, today.day)
    rows = in_time_range(readings, end - dt.timedelta(weeks=weeks), end, closed="left").where(F.col("sensor_type").isin(list(DRIFT_LIMITS)))
    rows = rows.where(~((F.col("sensor_type") == "temperature") & F.col("value").isin(PROBE_FAULTS)))
    placed = sensors.where("zone_id is not null").select("sensor_id", "sensor_type", "zone_id")
    rows = lookup_join(rows.drop("zone_id"), placed, ["sensor_id", "sensor_type"], "inner")
    group = ["zone_id", "sensor_type", "day"]
    daily = rows.withColumn("day", F.to_date("time")).groupBy(*group, "sensor_id").agg(mean("value").alias("level"))
    peers = daily.groupBy(*group).agg(F.sum("level").alias("total"), F.count("*").alias("n")).where("n > 1")
    offset = F.col("level") - (F.col("total") - F.col("level")) / (F.col("n") - 1)
    x = F.datediff("day", F.lit(today)).cast("double")
    line = daily.join(peers, group).groupBy("sensor_id", "zone_id", "sensor_type").agg(
        F.count("*").cast("int").alias("days"), F.regr_intercept(offset, x).alias("current_offset"), F.regr_slope(offset, x).alias("slope")
    ).where(F.col("days") >= min_days)
    limit = F.try_element_at(F.create_map(*[F.lit(v) for pair in DRIFT_LIMITS.items() for v in pair]), F.col("sensor_type"))
    now, slope = F.col("current_offset"), F.col("slope")
    ahead = F.when(slope > 0, (limit - now) / slope).when(slope < 0, (-limit - now) / slope)
    left = F.when(F.abs(now) >= limit, 0.0).when(ahead <= FORESEEABLE_DAYS, ahead)
    return line.select("sensor_id", "zone_id", "sensor_type", "days", "current_offset", (slope * 7).alias("slope_per_week"), left.alias("days_to_limit"))


def battery_charge_cycles(readings: DataFrame, as_of="2026-03-30T00:00:00Z", jump: float = 15) -> DataFrame:
    """Each node's battery charges: when they began and ended, how fast they drained, and how long a full one would last.

    A level at least ``jump`` above the one before starts a new charge. Levels are
    compared, and charges counted, within days; a day starts from the last level and the
    count of the days before it.
    """
    rows = in_time_range(readings, utc(2000, 1, 1), as_of).where(F.col("sensor_type") == "battery_percentage")
    levels = rows.groupBy("node_id", "time").agg(mean("value").alias("level")).withColumn("day", F.to_date("time"))
    in_day, by_day = Window.partitionBy("node_id", "day").orderBy("time"), Window.partitionBy("node_id").orderBy("day")
    last = levels.groupBy("node_id", "day").agg(F.max_by("level", "time").alias("last"))
    last = last.select("node_id", "day", F.lag("last").over(by_day).alias("carried"))
    before = F.coalesce(F.lag("level").over(in_day), F.col("carried"))
    starts = F.coalesce(F.col("level") - before >= jump, F.lit(True)).cast("int")
    levels = levels.join(last, ["node_id", "day"]).withColumn("starts", starts)
    counts = levels.groupBy("node_id", "day").agg(F.sum("starts").alias("n"))
    earlier = F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.join(counts.select("node_id", "day", earlier.alias("earlier")), ["node_id", "day"])
    levels = levels.withColumn("charge", F.col("earlier") + F.sum("starts").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    x = (F.unix_micros("time") - F.lit(int(as_datetime(as_of).timestamp() * 1_000_000))) / 86_400e6
    drain = F.when(F.count("*") > 1, -F.regr_slope("level", x))
    charges = levels.groupBy("node_id", "charge").agg(
        F.min("time").alias("charge_start"), F.max("time").alias("charge_end"),
        F.min_by("level", "time").alias("first_level"), F.max_by("level", "time").alias("last_level"), drain.alias("drain_per_day"),
    )
    return charges.drop("charge").withColumn("life_days", F.when(F.col("drain_per_day") >= 0.01, 100 / F.col("drain_per_day")))


def maintenance_worklist(
    nodes: DataFrame, sensors: DataFrame, readings: DataFrame, heartbeats: DataFrame, as_of="2026-03-30T00:00:00Z", horizon_days: int = 14
) -> DataFrame:
    """The field work due within ``horizon_days``: one row per task and device, with its date and place."""
    end = as_datetime(as_of)
    today = F.lit(end.date())
    task = lambda rows, name, item, due: rows.select(F.lit(name).alias("task"), F.col(item).alias("item"), due.alias("due_date"))
    batteries = battery_depletion_forecast(readings, as_of=as_of).where(F.col("empty_at") <= ts(end + dt.timedelta(days=horizon_days)))
    drifting = sensor_calibration_drift(readings, sensors, as_of).where(F.col("days_to_limit") <= horizon_days)
    week = in_time_range(readings, end - dt.timedelta(days=7), end)
    faulty = week.where((F.col("sensor_type") == "temperature") & F.col("value").isin(PROBE_FAULTS) & F.col("sensor_id").isNotNull())
    heard = in_time_range(heartbeats, end - dt.timedelta(hours=24), end).select("node_id").distinct()
    silent = nodes.where("status is null or status != 'inactive'").join(heard, "node_id", "left_anti")
    of_nodes = task(batteries, "charge_battery", "node_id", F.to_date("empty_at")).unionByName(task(silent, "check_node", "node_id", today))
    of_sensors = task(drifting, "recalibrate_sensor", "sensor_id", F.date_add(today, F.floor("days_to_limit").cast("int"))).unionByName(
        task(faulty.select("sensor_id").distinct(), "replace_probe", "sensor_id", today)
    )
    of_sensors = lookup_join(of_sensors, sensors.select(F.col("sensor_id").alias("item"), "node_id"), "item")
    rows = of_nodes.withColumn("node_id", F.col("item")).unionByName(of_sensors)
    return lookup_join(rows, nodes.select("node_id", "location"), "node_id").select("task", "item", "due_date", "node_id", "location")
