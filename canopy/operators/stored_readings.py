"""Corrections of stored readings: new calibrations, and repair of old imports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.joins import lookup_join
from canopy.functions.timeexpr import as_datetime, ts, utc
from canopy.functions.vocab import DATA_QUALITY, SENSOR_TYPES, SENSOR_UNITS

# Temperatures that a probe reports when it has failed.
PROBE_FAULTS = [-127, 85]
# Values from here on don't fit the stored type.
VALUE_LIMIT = 1_000_000


def recalibrated(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """All readings, with ``new_value``, ``offset`` and ``multiplier`` where the sensor's calibration now gives another value.

    The raw value is a number under ``raw_value`` in the reading's metadata. The result
    is exact for up to 13 decimal places, then rounded half away from zero to 4. Readings
    without a raw value, of unknown sensors or of sensors with a multiplier of 0 have
    null there, as have those whose value would not fit.
    """
    factors = sensors.where("calibration_multiplier is null or calibration_multiplier != 0").select(
        F.col("sensor_id"),
        F.coalesce("calibration_multiplier", F.lit(1)).cast("decimal(10,4)").alias("multiplier"),
        F.coalesce("calibration_offset", F.lit(0)).cast("decimal(10,4)").alias("offset"),
    )
    # Only metadata that can hold the name, plainly or escaped, is parsed.
    parsed = F.when(F.col("metadata").contains("raw_value") | F.col("metadata").contains("\\u"), F.try_parse_json("metadata"))
    raw = F.try_variant_get(parsed, "$.raw_value", "variant")
    rows = readings.withColumn("_raw", F.when(F.schema_of_variant(raw).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(raw, "$", "decimal(26,13)")))
    rows = lookup_join(rows, factors, "sensor_id")
    value = F.round(F.col("_raw") * F.col("multiplier") + F.col("offset"), 4)
    rows = rows.withColumn("new_value", F.when(F.abs(value) < VALUE_LIMIT, value).cast("decimal(10,4)"))
    differs = F.coalesce(F.col("new_value") != F.col("value"), F.lit(False))
    return rows.select(*readings.columns, *[F.when(differs, F.col(c)).alias(c) for c in ("new_value", "offset", "multiplier")])


def with_new_values(rows: DataFrame) -> DataFrame:
    """The readings of ``recalibrated`` with their new values; their metadata names the calibration used."""
    used = {"calibration_offset": "offset", "calibration_multiplier": "multiplier"}
    named = F.from_json("metadata", "map<string,variant>")
    for name, column in used.items():
        named = F.map_concat(F.map_filter(named, lambda k, _: k != name), F.create_map(F.lit(name), F.col(column).cast("variant")))
    is_new = F.col("new_value").isNotNull()
    changed = {"metadata": F.when(is_new, F.to_json(named)).otherwise(F.col("metadata")), "value": F.coalesce("new_value", "value")}
    return rows.withColumns(changed).drop("new_value", "offset", "multiplier")


def _unified_unit() -> Column:
    """The declared spelling of units that older firmware wrote otherwise."""
    kind, unit = F.col("sensor_type"), F.col("unit")
    old_ec = ["uS/cm", "µS/cm"]  # a letter u, and the micro sign in place of the Greek mu
    is_old_ec = (kind == "ec") & unit.isin(old_ec)
    return F.when((kind == "temperature") & (unit == "C"), SENSOR_UNITS["temperature"]).when(is_old_ec, SENSOR_UNITS["ec"]).otherwise(unit)


def repaired(readings: DataFrame, zones: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """All readings after repair, with the ``reason`` why one is unusable, or null.

    Units get their declared spelling. A zone that is not in ``zones`` becomes the only
    one there that equals it apart from case and surrounding spaces. Null quality and
    metadata get their defaults. Reasons are judged after that, in the order of the
    code. Repairing repaired readings changes nothing.
    """
    plain = lambda c: F.lower(F.trim(c))
    known = zones.select(F.col("zone_id").alias("_zone"), plain("zone_id").alias("_plain"))
    only = known.groupBy("_plain").agg(F.min("_zone").alias("_only"), F.count("*").alias("_n"), F.collect_set("_zone").alias("_all"))
    rows = lookup_join(readings.withColumn("_plain", plain("zone_id")), only, "_plain")
    to_only = (F.col("_n") == 1) & ~F.array_contains("_all", F.col("zone_id"))
    rows = rows.withColumns(
        {
            "zone_id": F.when(to_only, F.col("_only")).otherwise(F.col("zone_id")),
            "unit": _unified_unit(),
            "quality": F.coalesce("quality", F.lit("good")),
            "metadata": F.coalesce("metadata", F.lit("{}")),
        }
    )
    kind, value = F.col("sensor_type"), F.col("value")
    units = F.create_map(*[F.lit(x) for pair in SENSOR_UNITS.items() for x in pair])
    reason = (
        F.when(~kind.isin(SENSOR_TYPES), "bad_type")
        .when(F.col("unit") != F.try_element_at(units, kind), "bad_unit")
        .when(~F.col("quality").isin(DATA_QUALITY), "bad_quality")
        .when((F.col("time") < ts(utc(2000, 1, 1))) | (F.col("time") > ts(as_datetime(as_of))), "bad_time")
        .when((kind == "temperature") & value.isin(PROBE_FAULTS), "probe_fault")
    )
    return rows.select(*readings.columns, reason.alias("reason"))
