"""Climate jobs for growers over a data folder.

Each ``<QUERY>_SQL`` states a job's result in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import climate as C
from canopy.plans.common import load


def run_air_dryness_hourly(spark: SparkSession, base_dir: str, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Vapour pressure deficit and dew point per zone and hour."""
    return C.air_dryness_hourly(*load(spark, base_dir, "sensor_readings"), as_of)


def run_humid_spells(
    spark: SparkSession, base_dir: str, as_of="2026-03-30T00:00:00Z", humidity: float = 75, min_hours: int = 4
) -> DataFrame:
    """Long humid spells per zone, in which mould spreads."""
    return C.humid_spells(*load(spark, base_dir, "sensor_readings"), as_of, humidity, min_hours)


def run_crop_progress_daily(spark: SparkSession, base_dir: str, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Warmth and light that each zone's crop has had since planting."""
    return C.crop_progress_daily(*load(spark, base_dir, "sensor_readings", "zones"), as_of)


_ZONE_HOURS = """
hours AS (
  SELECT upper(zone_id) AS zone_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS time_bucket,
         avg(value) FILTER (WHERE sensor_type = 'temperature' AND value NOT IN (-127, 85)) AS temperature,
         avg(value) FILTER (WHERE sensor_type = 'humidity' AND value BETWEEN 0 AND 100) AS humidity,
         avg(value) FILTER (WHERE sensor_type = 'light') AS light
  FROM sensor_readings
  WHERE zone_id IS NOT NULL AND quality IS DISTINCT FROM 'bad'
    AND time BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
  GROUP BY ALL
)"""

AIR_DRYNESS_HOURLY_SQL = f"""
WITH {_ZONE_HOURS}, air AS (
  SELECT *, 0.6108 * exp(17.27 * temperature / (temperature + 237.3)) * (1 - humidity / 100) AS deficit,
         CASE WHEN humidity > 0 THEN ln(humidity / 100) + 17.27 * temperature / (temperature + 237.3) END AS damp
  FROM hours WHERE temperature IS NOT NULL AND humidity IS NOT NULL
)
SELECT zone_id, time_bucket, temperature, humidity, deficit AS vapour_pressure_deficit, 237.3 * damp / (17.27 - damp) AS dew_point,
       CASE WHEN deficit < 0.4 THEN 'humid' WHEN deficit > 1.6 THEN 'dry' ELSE 'good' END AS air
FROM air
"""

HUMID_SPELLS_SQL = f"""
WITH {_ZONE_HOURS}, humid AS (SELECT * FROM hours WHERE humidity >= 75),
marked AS (
  SELECT *, time_bucket - lag(time_bucket) OVER (PARTITION BY zone_id ORDER BY time_bucket) IS DISTINCT FROM INTERVAL 1 HOUR AS starts FROM humid
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY zone_id ORDER BY time_bucket) AS run FROM marked
)
SELECT zone_id, min(time_bucket) AS started_at, max(time_bucket) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours,
       max(humidity) AS max_humidity, avg(temperature) AS avg_temperature
FROM numbered GROUP BY zone_id, run HAVING count(*) >= 4
"""

CROP_PROGRESS_DAILY_SQL = f"""
WITH {_ZONE_HOURS}, bases(plant_type, base) AS (VALUES ('lettuce', 4), ('spinach', 4), ('strawberry', 3)),
days AS (
  SELECT zone_id, time_bucket::DATE AS day, (min(temperature) + max(temperature)) / 2 AS middle,
         sum(light) * 3600 / 54 / 1e6 AS light, count(light) AS light_hours
  FROM hours WHERE temperature IS NOT NULL OR light IS NOT NULL GROUP BY ALL
), grown AS (
  SELECT d.*, z.plant_type, day - planting_date AS age_days,
         CASE WHEN middle IS NOT NULL THEN greatest(middle - coalesce(base, 10), 0) END AS degree_days
  FROM days d JOIN zones z ON upper(z.zone_id) = d.zone_id AND day >= planting_date LEFT JOIN bases b ON b.plant_type = lower(z.plant_type)
)
SELECT zone_id, day, plant_type, age_days, degree_days, coalesce(sum(degree_days) OVER so_far, 0) AS total_degree_days,
       light, light_hours, coalesce(sum(light) OVER so_far, 0) AS total_light
FROM grown WINDOW so_far AS (PARTITION BY zone_id ORDER BY day)
"""
