import datetime as dt
import os

import pytest

from canopy.operators import actuators, registry
from canopy.plans import fleet_jobs as J
from canopy.plans import ops_jobs as O
from canopy.plans import storage_jobs as T
from canopy.session import scratch_path
from canopy.sources.tables import TABLE_DDL, read_table
from tests.oracle import assert_same, duck

CASES = [
    (J.run_list_nodes, J.LIST_NODES_SQL),
    (J.run_list_users, J.LIST_USERS_SQL),
    (J.run_list_actuators, J.LIST_ACTUATORS_SQL),
    (J.run_list_zones, J.LIST_ZONES_SQL),
    (O.run_filter_actuator_events, O.FILTER_ACTUATOR_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listings_match_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql)


def test_pages_hold_each_node_once(spark, sf001):
    nodes = read_table(spark, sf001, "nodes").unionByName(read_table(spark, os.path.dirname(sf001) + "/sf0.1", "nodes")).dropDuplicates(["node_id"])
    first = registry.list_nodes(nodes, size=7).collect()
    got = [r.node_id for page in range(1, first[0].pages + 2) for r in registry.list_nodes(nodes, page, 7).collect()]
    assert got == sorted(r.node_id for r in nodes.collect()) and first[0].total == len(got)
    with pytest.raises(ValueError):
        registry.list_nodes(nodes, size=101)


def test_backslash_is_an_ordinary_character(spark):
    rows = [("a", r"North\1"), ("b", "North1"), ("c", "north_1")]
    nodes = spark.createDataFrame(rows, "node_id string, name string").selectExpr(
        "*", "null location", "'x' node_type", "'active' status", "null firmware_version", "null last_seen", "null created_at", "null updated_at"
    )
    found = lambda text: [r.node_id for r in registry.list_nodes(nodes, search=text).collect()]
    assert found("\\") == ["a"] and found(r"H\1") == ["a"] and found("h_1") == ["a", "c"]


def test_event_state_false_is_a_filter(spark, sf001):
    events = read_table(spark, sf001, "actuator_events")
    off = actuators.filter_actuator_events(events, state=False)
    assert 0 < off.count() < actuators.filter_actuator_events(events).count() and off.where("state").count() == 0


def test_upkeep_leaves_rows_as_they_are(spark, sf001):
    for job in (T.run_compact_partitions, T.run_apply_retention):
        rows = job(spark, sf001)
        want = read_table(spark, sf001, "sensor_readings").select(rows.columns)
        assert rows.exceptAll(want).isEmpty()
        assert job is T.run_apply_retention or want.exceptAll(rows).isEmpty()
