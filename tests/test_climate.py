import datetime as dt
import os
from decimal import Decimal

import pytest

from canopy.operators import climate as C
from canopy.plans import climate_jobs as J
from canopy.sources.tables import schema_of
from tests.oracle import assert_same, duck

CASES = [
    (J.run_air_dryness_hourly, J.AIR_DRYNESS_HOURLY_SQL),
    (J.run_humid_spells, J.HUMID_SPELLS_SQL),
    (J.run_crop_progress_daily, J.CROP_PROGRESS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)


def _readings(spark, rows):
    schema = schema_of("sensor_readings")
    made = [
        {"time": dt.datetime(2026, 3, 1, tzinfo=dt.UTC) + dt.timedelta(hours=hour), "zone_id": zone, "sensor_type": kind, "value": Decimal(str(value)), "quality": quality}
        for hour, zone, kind, value, quality in rows
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made], schema)


def test_air_dryness_follows_known_values_and_ignores_faults(spark):
    rows = _readings(spark, [
        (0, "A1", "temperature", 25, None), (0, "a1", "humidity", 50, "good"),
        (0, "A1", "temperature", 85, "good"), (0, "A1", "humidity", 120, "good"), (0, "A1", "humidity", 10, "bad"),
        (1, "A1", "temperature", 20, "good"), (1, "A1", "humidity", 100, "good"),
        (2, "A1", "temperature", 20, "good"), (2, "A1", "humidity", 0, "good"),
        (3, "A1", "temperature", 20, "good"),
    ])
    first, second, third = C.air_dryness_hourly(rows).orderBy("time_bucket").collect()
    assert first.vapour_pressure_deficit == pytest.approx(1.584, abs=0.002) and first.dew_point == pytest.approx(13.9, abs=0.1)
    assert (first.air, second.air, third.air) == ("good", "humid", "dry")
    assert second.dew_point == pytest.approx(20) and third.dew_point is None


def test_humid_spells_end_at_gaps(spark):
    hours = [0, 1, 2, 3, 5, 6, 7, 10, 11, 12, 13, 14]
    rows = _readings(spark, [(h, "B1", "humidity", 90, "good") for h in hours] + [(12, "B1", "humidity", 40, "good"), (4, "B1", "humidity", 74, "good")])
    got = [(r.started_at.hour, r.ended_at.hour, r.hours) for r in C.humid_spells(rows).collect()]
    assert got == [(0, 4, 4)]
    assert {r.hours for r in C.humid_spells(rows, min_hours=2).collect()} == {4, 3, 2}


def test_crop_progress_sums_up_since_planting(spark):
    zones = schema_of("zones")
    bed = {"zone_id": "A3", "plant_type": "Lettuce", "planting_date": dt.date(2026, 3, 2)}
    beds = spark.createDataFrame([tuple(bed.get(c) for c in zones.names)], zones)
    rows = _readings(spark, [
        (5, "A3", "temperature", 30, "good"),  # before planting
        (24, "A3", "temperature", 10, "good"), (36, "A3", "temperature", 20, "good"), (36, "A3", "light", 54000, "good"),
        (48, "A3", "light", 0, "good"), (72, "A3", "temperature", 2, "good"), (72, "C9", "temperature", 20, "good"),
    ])
    got = [tuple(r)[3:] for r in C.crop_progress_daily(rows, beds).orderBy("day").collect()]
    assert got == [(0, 11.0, 11.0, pytest.approx(3.6), 1, pytest.approx(3.6)), (1, None, 11.0, 0.0, 1, pytest.approx(3.6)), (2, 0.0, 11.0, None, 0, pytest.approx(3.6))]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], schema_of("sensor_readings"))
    assert C.air_dryness_hourly(none).isEmpty() and C.humid_spells(none).isEmpty()
    assert C.crop_progress_daily(none, spark.createDataFrame([], schema_of("zones"))).isEmpty()
