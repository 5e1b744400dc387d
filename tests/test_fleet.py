import os

import pytest

from canopy.plans import fleet_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.run_fleet_counts, J.FLEET_COUNTS_SQL),
    (J.run_system_health, J.SYSTEM_HEALTH_SQL),
    (J.run_node_contact_stats, J.NODE_CONTACT_STATS_SQL),
    (J.run_recent_activity, J.RECENT_ACTIVITY_SQL),
    (J.run_node_liveness, J.NODE_LIVENESS_SQL),
    (J.run_node_uptime, J.NODE_UPTIME_SQL),
    (J.run_node_last_seen, J.NODE_LAST_SEEN_SQL),
    (J.run_device_catalog, J.DEVICE_CATALOG_SQL),
    (J.run_zone_overview, J.ZONE_OVERVIEW_SQL),
    (J.run_node_component_counts, J.NODE_COMPONENT_COUNTS_SQL),
    (J.run_sensor_targets, J.SENSOR_TARGETS_SQL),
    (J.run_data_age_stats, J.DATA_AGE_STATS_SQL),
    (J.run_table_counts, J.TABLE_COUNTS_SQL),
    (J.run_fleet_daily_report, J.FLEET_DAILY_REPORT_SQL),
    (J.run_find_orphans, J.FIND_ORPHANS_SQL),
    (J.run_list_sensors, J.LIST_SENSORS_SQL),
    (J.run_search_nodes, J.SEARCH_NODES_SQL),
    (J.run_search_users, J.SEARCH_USERS_SQL),
    (J.run_zone_target_deviation, J.ZONE_TARGET_DEVIATION_SQL),
    (J.run_node_error_episodes, J.NODE_ERROR_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-7)
