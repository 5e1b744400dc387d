"""canopy: greenhouse sensor telemetry on Spark.

Device messages become calibrated readings; readings, actuator events, heartbeats
and API logs feed time-bucketed rollups, fleet health reports, alerting and
table upkeep. Every operator is a DataFrame transformation; jobs in
``canopy.plans`` read tables from a folder and return the result DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
