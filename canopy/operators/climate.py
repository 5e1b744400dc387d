"""Greenhouse climate as plants feel it: dryness of the air, long humid spells, warmth and light since planting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.joins import lookup_join
from canopy.functions.measures import mean_where
from canopy.functions.timeexpr import bucket, in_time_range, plus_seconds, utc
from canopy.operators.stored_readings import PROBE_FAULTS

# Degrees below which a crop doesn't grow; other crops take DEFAULT_BASE.
BASE_TEMPERATURES = {"lettuce": 4.0, "spinach": 4.0, "strawberry": 3.0}
DEFAULT_BASE = 10.0
# Lux of daylight that amount to one micromole of usable light per square metre and second.
LUX_PER_MICROMOLE = 54.0


def zone_hours(readings: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Mean ``temperature``, ``humidity`` and ``light`` per zone and hour up to ``as_of``, from readings that can be trusted.

    Bad readings, values of failed temperature probes, humidity outside 0 to 100 % and
    times of unset clocks don't count. Zone names are taken in upper case.
    """
    kind, value = F.col("sensor_type"), F.col("value")
    failed = (kind == "temperature") & value.isin(PROBE_FAULTS) | (kind == "humidity") & ~value.between(0, 100)
    rows = in_time_range(readings, utc(2000, 1, 1), as_of).where(kind.isin("temperature", "humidity", "light") & ~failed)
    rows = rows.where("zone_id is not null and coalesce(quality, 'good') != 'bad'")
    return rows.groupBy(F.upper("zone_id").alias("zone_id"), bucket("time", "1h").alias("time_bucket")).agg(
        *[mean_where(kind == k, value).alias(k) for k in ("temperature", "humidity", "light")]
    )


def _warmth(temperature: Column) -> Column:
    """The exponent of the Magnus formula for the pressure of saturated vapour."""
    return 17.27 * temperature / (temperature + 237.3)


def air_dryness_hourly(readings: DataFrame, as_of="2026-03-30T00:00:00Z", humid: float = 0.4, dry: float = 1.6) -> DataFrame:
    """Vapour pressure deficit (kPa) and dew point (degrees) per zone and hour, and whether plants stand it.

    Below ``humid`` they can't transpire, above ``dry`` they close up. Hours without
    both temperature and humidity are left out; perfectly dry air has no dew point.
    """
    hours = zone_hours(readings, as_of).where("temperature is not null and humidity is not null")
    share = F.col("humidity") / 100
    deficit = 0.6108 * F.exp(_warmth(F.col("temperature"))) * (1 - share)
    damp = F.when(share > 0, F.log(share) + _warmth(F.col("temperature")))
    return hours.select(
        "zone_id", "time_bucket", "temperature", "humidity",
        deficit.alias("vapour_pressure_deficit"), (237.3 * damp / (17.27 - damp)).alias("dew_point"),
        F.when(deficit < humid, "humid").when(deficit > dry, "dry").otherwise("good").alias("air"),
    )


def humid_spells(readings: DataFrame, as_of="2026-03-30T00:00:00Z", humidity: float = 75, min_hours: int = 4) -> DataFrame:
    """Unbroken runs of at least ``min_hours`` hours with a mean humidity of ``humidity`` % or more, in which mould spreads.

    Mould needs about 85 %, but a zone's mean hides its damper corners, so the default is
    lower. An hour without humidity readings ends a run. The windows see one row per zone and hour.
    """
    hours = zone_hours(readings, as_of).where(F.col("humidity") >= humidity)
    number = F.row_number().over(Window.partitionBy("zone_id").orderBy("time_bucket"))
    runs = hours.withColumn("run", plus_seconds(F.col("time_bucket"), -3600 * number)).groupBy("zone_id", "run").agg(
        F.min("time_bucket").alias("started_at"), plus_seconds(F.max("time_bucket"), 3600).alias("ended_at"),
        F.count("*").alias("hours"), F.max("humidity").alias("max_humidity"), F.avg("temperature").alias("avg_temperature"),
    )
    return runs.where(F.col("hours") >= min_hours).drop("run")


def crop_progress_daily(readings: DataFrame, zones: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Per zone and day since planting: growing degree days and light received (mol per square metre), with running totals.

    A day's warmth is the middle of its coolest and warmest hour less the crop's base
    temperature. ``light_hours`` tells how many hours the light was measured in; hours
    and days without readings add nothing, so compare light between days by it. Zones without a planting date are left out.
    """
    base = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for pair in BASE_TEMPERATURES.items() for x in pair]), F.lower("plant_type")), F.lit(DEFAULT_BASE)
    )
    beds = zones.where("planting_date is not null").select(F.upper("zone_id").alias("zone_id"), "plant_type", "planting_date", base.alias("base"))
    hours = zone_hours(readings, as_of).where("temperature is not null or light is not null")
    days = hours.groupBy("zone_id", F.to_date("time_bucket").alias("day")).agg(
        ((F.min("temperature") + F.max("temperature")) / 2).alias("middle"),
        (F.sum("light") * 3600 / LUX_PER_MICROMOLE / 1e6).alias("light"), F.count("light").alias("light_hours"),
    )
    days = lookup_join(days, beds, "zone_id", "inner").where("day >= planting_date")
    days = days.withColumn("degree_days", F.when(F.col("middle").isNotNull(), F.greatest(F.col("middle") - F.col("base"), F.lit(0.0))))
    so_far = Window.partitionBy("zone_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0.0)).alias(f"total_{name}")
    return days.select(
        "zone_id", "day", "plant_type", F.datediff("day", "planting_date").alias("age_days"),
        "degree_days", total("degree_days"), "light", "light_hours", total("light"),
    )
