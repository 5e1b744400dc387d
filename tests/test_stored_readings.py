import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from canopy.functions.timeexpr import utc
from canopy.operators import stored_readings as R
from canopy.sources.tables import read_table
from tests.oracle import  spark_rows


def rows(df):
    """All rows in order; sums of floats may differ in their last digits."""
    return sorted(([float(f"{v:.9g}") if isinstance(v, float) else v for v in row] for row in spark_rows(df)), key=str)


def test_recalibrated_values_are_exact(spark):
    sensors = spark.createDataFrame([("a", "1.5", "0.00005"), ("b", None, None), ("c", "0", "1"), ("d", "99999", "0")], "sensor_id string, m string, o string")
    sensors = sensors.select("sensor_id", F.col("m").cast("decimal(10,4)").alias("calibration_multiplier"), F.col("o").cast("decimal(10,4)").alias("calibration_offset"))
    cases = [
        ("a", '{"raw_value": 1.0001, "x": [1]}', "1.5003"),  # 1.50015 + 0.0001, exactly
        ("a", '{"raw_value": -2.0001}', "-3.0001"),
        ("a", '{"raw_value": "3"}', None),
        ("a", '{"raw_value": null}', None),
        ("a", '["raw_value"]', None),
        ("a", "{raw_value", None),
        ("a", None, None),
        ("b", r'{"raw_value": 2, "calibration_offset": 9}', "2.0000"),
        ("b", '{"raw_value": 7}', None),  # the stored value already
        ("c", '{"raw_value": 2}', None),
        ("d", '{"raw_value": 1000}', None),  # does not fit
        ("e", '{"raw_value": 2}', None),
    ]
    readings = spark.createDataFrame([(i, s, m) for i, (s, m, _) in enumerate(cases)], "i int, sensor_id string, metadata string")
    found = R.recalibrated(readings.withColumn("value", F.lit(7).cast("decimal(10,4)")), sensors)
    assert [r.new_value and str(r.new_value) for r in found.orderBy("i").collect()] == [want for _, _, want in cases]
    named = {r.i: r.metadata for r in R.with_new_values(found).collect()}
    assert named[0] == '{"raw_value":1.0001,"x":[1],"calibration_offset":0.0001,"calibration_multiplier":1.5}'
    assert named[7] == '{"raw_value":2,"calibration_offset":0,"calibration_multiplier":1}' and named[4] == cases[4][1]


def test_repair_is_done_once_and_sorts_out_with_reasons(spark, odd):
    zones = read_table(spark, odd, "zones")
    first = R.repaired(read_table(spark, odd, "sensor_readings"), zones)
    usable = first.where("reason is null").drop("reason")
    assert rows(R.repaired(usable, zones).drop("reason")) == rows(usable)
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    cases = [
        (" a1 ", "temperature", 20, "C", None, t, None),
        ("A1", "heat", 20, "C", None, t, "bad_type"),
        ("A1", "humidity", 20, "lux", "odd", t, "bad_unit"),
        ("A1", "humidity", 20, "%", "Good", t, "bad_quality"),
        ("A1", "humidity", 20, "%", "bad", t.replace(year=1970), "bad_time"),
        ("A1", "temperature", 85, "C", "bad", t, "probe_fault"),
    ]
    readings = spark.createDataFrame([c[:6] for c in cases], "zone_id string, sensor_type string, value int, unit string, quality string, time timestamp")
    got = R.repaired(readings.withColumn("metadata", F.lit(None).cast("string")), zones).collect()
    assert [r.reason for r in got] == [c[6] for c in cases]
    assert (got[0].zone_id, got[0].unit, got[0].quality, got[0].metadata) == ("A1", "°C", "good", "{}")
