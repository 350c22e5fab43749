"""The star schema job: five keyed dimensions, a fact row per reading, and the households' devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwise.operators import star_schema
from wattwise.plans.common import materialize, start, workspace
from wattwise.plans.pipeline import store_silver
from wattwise.plans.reference_sql import SILVER_ENERGY_CTE, SILVER_GRID_CTE, SILVER_TARIFF_CTE, SILVER_WEATHER_CTE


def star_schema_load(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the star schema from the landed feeds and report each reading through its keys.

    Tables are written under `work_dir`/star: the dimensions, fact_readings and household_devices.
    """
    start(spark)
    ws = workspace(spark, "star_schema_load", work_dir)
    silver = store_silver(spark, feed_dir, ws)
    dims = {name: materialize(df, f"{ws}/star/{name}") for name, df in star_schema.dimensions(silver).items()}
    materialize(star_schema.household_devices(silver["device"]), f"{ws}/star/household_devices")
    facts = star_schema.reading_facts(*[silver[name] for name in ("energy", "weather", "grid", "tariff")])
    return star_schema.reading_report(materialize(facts, f"{ws}/star/fact_readings"), dims)


# What the report returns, in DuckDB SQL over the landed tables.
STAR_SCHEMA_LOAD_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_WEATHER_CTE}, {SILVER_GRID_CTE}, {SILVER_TARIFF_CTE},
h AS (SELECT household_id, max(region_name) AS region_name, max(city_name) AS city_name FROM silver_energy GROUP BY 1),
w AS (SELECT household_id, CAST("timestamp" AS DATE) AS day, climate_zone, condition_type FROM silver_weather
      QUALIFY row_number() OVER (PARTITION BY household_id, day ORDER BY landed_at DESC, weather_region NULLS LAST, weather_city NULLS LAST,
        weather_station NULLS LAST, climate_zone NULLS LAST, condition_type NULLS LAST) = 1),
g AS (SELECT household_id, CAST(landed_at AS TIMESTAMP) AS since, substation_name, feeder_line FROM silver_grid
      QUALIFY row_number() OVER (PARTITION BY household_id, since ORDER BY grid_region NULLS LAST, substation_name NULLS LAST,
        feeder_line NULLS LAST, distribution_zone NULLS LAST, grid_operator NULLS LAST) = 1),
t AS (SELECT household_id, CAST(landed_at AS TIMESTAMP) AS since, tariff_plan_type, utility_provider FROM silver_tariff
      QUALIFY row_number() OVER (PARTITION BY household_id, since ORDER BY tariff_region NULLS LAST, tariff_city NULLS LAST,
        tariff_plan_type NULLS LAST, billing_cycle NULLS LAST, utility_provider NULLS LAST) = 1)
SELECT e.household_id, e."timestamp", e.energy_usage_kwh, region_name, city_name, climate_zone, condition_type,
       substation_name, feeder_line, tariff_plan_type, utility_provider
FROM (SELECT household_id, "timestamp", energy_usage_kwh FROM silver_energy) e
LEFT JOIN h ON h.household_id = e.household_id
LEFT JOIN w ON w.household_id = e.household_id AND w.day = CAST(e."timestamp" AS DATE)
ASOF LEFT JOIN g ON g.household_id = e.household_id AND e."timestamp" >= g.since
ASOF LEFT JOIN t ON t.household_id = e.household_id AND e."timestamp" >= t.since
"""
