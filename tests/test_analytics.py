import os

import pytest

from canopy.plans import analytics_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.run_sensor_history, J.SENSOR_HISTORY_SQL),
    (J.run_metric_period_stats, J.METRIC_PERIOD_STATS_SQL),
    (J.run_downsample, J.DOWNSAMPLE_SQL),
    (J.run_downsample_summary, J.DOWNSAMPLE_SUMMARY_SQL),
    (J.run_zone_statistics, J.ZONE_STATISTICS_SQL),
    (J.run_plant_health, J.PLANT_HEALTH_SQL),
    (J.run_filter_series, J.FILTER_SERIES_SQL),
    (J.run_latest_per_sensor, J.LATEST_PER_SENSOR_SQL),
    (J.run_latest_by_type, J.LATEST_BY_TYPE_SQL),
    (J.run_readings_page, J.READINGS_PAGE_SQL),
    (J.run_entity_series, J.ENTITY_SERIES_SQL),
    (J.run_daily_overview, J.DAILY_OVERVIEW_SQL),
    (J.run_recent_zone_averages, J.RECENT_ZONE_AVERAGES_SQL),
    (J.run_battery_levels, J.BATTERY_LEVELS_SQL),
    (J.run_zone_aggregates, J.ZONE_AGGREGATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analytics_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-7)


def test_export_series_json_documents(spark, sf001):
    import json

    docs = J.run_export_series_json(spark, sf001).collect()
    hist = J.run_sensor_history(spark, sf001).collect()
    want = {}
    for r in hist:
        want.setdefault((r.node_id, r.time_bucket.date()), []).append(
            {"timestamp": r.time_bucket.strftime("%Y-%m-%dT%H:%M:%SZ"), "sensor_type": r.sensor_type,
             "value": r.value, "data_points": r.data_points}
        )
    got = {(d.node_id, d.day): json.loads(d.points) for d in docs}
    assert got.keys() == want.keys()
    for k, points in got.items():
        assert points == want[k]
        assert len(points) == [d.total_points for d in docs if (d.node_id, d.day) == k][0]
