"""Ad hoc, parameterised Spark SQL over the tables and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.functions.timeexpr import as_datetime
from canopy.operators.rollups import ROLLUP_VIEWS
from canopy.plans.common import load

SQL_TABLES = ["sensor_readings", "nodes", "sensors", "actuators", "zones"]

# The default query: readings per zone and sensor type since a start time.
DEFAULT_QUERY = """
SELECT z.zone_id, z.name, r.sensor_type, count(*) AS readings, avg(CAST(r.value AS DOUBLE)) AS mean_value
FROM sensor_readings r JOIN zones z ON r.zone_id = z.zone_id
WHERE r.time >= :start
GROUP BY z.zone_id, z.name, r.sensor_type
"""


def register_views(spark: SparkSession, base_dir: str, prefix: str = "") -> list[str]:
    """Register the tables and the sensor rollups as temporary views; returns their names."""
    names = []
    frames = dict(zip(SQL_TABLES, load(spark, base_dir, *SQL_TABLES)))
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for view in ROLLUP_VIEWS.values():
        if view.source in frames:
            view.build(frames[view.source]).createOrReplaceTempView(prefix + view.name)
            names.append(prefix + view.name)
    return names


def run_sql(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY, params: dict | None = None) -> DataFrame:
    """Run a Spark SQL query with ``:name`` parameters over the registered views."""
    register_views(spark, base_dir)
    args = {"start": as_datetime("2026-03-23T00:00:00Z")} if params is None and query is DEFAULT_QUERY else (params or {})
    return spark.sql(query, args=args)


RUN_SQL_SQL = """
SELECT z.zone_id, z.name, r.sensor_type, count(*) AS readings, avg(CAST(r.value AS DOUBLE)) AS mean_value
FROM sensor_readings r JOIN zones z ON r.zone_id = z.zone_id
WHERE r.time >= TIMESTAMPTZ '2026-03-23 00:00:00+00'
GROUP BY z.zone_id, z.name, r.sensor_type
"""
