import pytest

from canopy.plans import rollup_jobs as R
from tests.oracle import assert_same, duck

CASES = [
    (R.run_hourly_sensor_stats, R.HOURLY_SENSOR_STATS_SQL),
    (R.run_daily_sensor_stats, R.DAILY_SENSOR_STATS_SQL),
    (R.run_zone_summary_15min, R.ZONE_SUMMARY_15MIN_SQL),
    (R.run_zone_summary_hourly, R.ZONE_SUMMARY_HOURLY_SQL),
    (R.run_node_health_hourly, R.NODE_HEALTH_HOURLY_SQL),
    (R.run_actuator_usage_daily, R.ACTUATOR_USAGE_DAILY_SQL),
    (R.run_system_performance_hourly, R.SYSTEM_PERFORMANCE_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_matches_sql(spark, job, sql, folder):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-7)


def test_quartiles_and_spread_hand_case(spark):
    import datetime as dt
    from decimal import Decimal

    from canopy.operators.rollups import daily_sensor_stats, hourly_sensor_stats
    from canopy.sources.tables import schema_of

    t = dt.datetime(2026, 3, 5, 10, 0, tzinfo=dt.timezone.utc)
    rows = [
        (t, "n1", "A1", "s1", "temperature", Decimal(v), "°C", q, None)
        for v, q in (("1", "good"), ("2", None), ("3", "bad"), ("10", "uncertain"))
    ] + [(t, "n1", None, "s2", "humidity", Decimal("5"), "%", None, None)]
    df = spark.createDataFrame(rows, schema_of("sensor_readings"))
    daily = {r["sensor_type"]: r for r in daily_sensor_stats(df).collect()}
    temp = daily["temperature"]
    assert temp["avg_value"] == 4.0
    assert abs(temp["stddev_value"] - 4.0824829) < 1e-6
    assert (temp["q25"], temp["median"], temp["q75"]) == (1.75, 2.5, 4.75)
    assert daily["humidity"]["stddev_value"] is None
    hourly = {r["sensor_type"]: r for r in hourly_sensor_stats(df).collect()}
    assert hourly["temperature"]["good_data_points"] == 2
    assert hourly["temperature"]["bad_data_points"] == 1
    assert hourly["humidity"]["zone_id"] is None
