"""Time-bounded queries on day-partitioned tables read only the days they need."""

import pytest
from pyspark.sql import functions as F

from canopy.operators import actuators, analytics, api, fleet
from canopy.sources.tables import TIME_COLUMN, read_table

QUERIES = {
    "system_health": lambda t: fleet.system_health(t["nodes"], t["sensors"], t["sensor_readings"]),
    "recent_activity": lambda t: fleet.recent_activity(t["sensor_readings"], t["actuator_events"]),
    "node_uptime": lambda t: fleet.node_uptime(t["nodes"], t["node_heartbeats"]),
    "fleet_daily_report": lambda t: fleet.fleet_daily_report(
        t["sensor_readings"], t["node_heartbeats"], t["actuator_events"], t["api_logs"]
    ),
    "actuator_runtime_today": lambda t: actuators.actuator_runtime_today(t["actuators"], t["actuator_events"]),
    "control_recommendations": lambda t: actuators.control_recommendations(t["sensor_readings"], t["actuators"]),
    "api_usage_daily": lambda t: api.api_usage_daily(t["api_logs"]),
    "api_traffic": lambda t: api.api_traffic(t["api_logs"]),
    "daily_overview": lambda t: analytics.daily_overview(t["sensor_readings"]),
    "recent_zone_averages": lambda t: analytics.recent_zone_averages(t["sensor_readings"]),
}


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    found = {name: read_table(spark, odd, name) for name in ("nodes", "sensors", "actuators")}
    for name in ("sensor_readings", "actuator_events", "node_heartbeats", "api_logs"):
        path = str(tmp_path_factory.mktemp("by_day") / name)
        rows = read_table(spark, odd, name)
        rows.withColumn("day", F.to_date(TIME_COLUMN[name])).repartition("day").write.partitionBy("day").parquet(path)
        found[name] = spark.read.parquet(path)
    return found


@pytest.mark.parametrize("name", QUERIES)
def test_partitions_are_pruned(tables, name):
    plan = QUERIES[name](tables)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "by_day" in line]
    assert scans and all("PartitionFilters: [isnotnull(day" in line for line in scans)
