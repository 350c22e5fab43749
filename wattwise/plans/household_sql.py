"""Reference SQL (DuckDB dialect) for the household jobs, over the landed feed tables."""

from __future__ import annotations

from wattwise.feeds import Feed, ENERGY, TARIFF, WEATHER
from wattwise.plans.reference_sql import SILVER_ENERGY_CTE, SILVER_GRID_CTE, SILVER_TARIFF_CTE, SILVER_WEATHER_CTE


def _known(feed: Feed) -> str:
    """Silver rows with standardized household ids: known_<feed>, and first_<feed> without re-sent copies."""
    columns = ", ".join(f'"{c}"' for c in (*feed.attributes, *feed.measures, *(["timestamp"] if feed.time_pattern else [])))
    return f"""known_{feed.name} AS (
  SELECT nullif(upper(trim(regexp_replace(household_id, '\\s+', ' ', 'g'))), '') AS hh, * EXCLUDE (household_id) FROM silver_{feed.name} WHERE hh IS NOT NULL),
first_{feed.name} AS (SELECT hh, {columns}, min(landed_at) AS landed_at FROM known_{feed.name} GROUP BY ALL)"""


def _number(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


UNUSUAL_READINGS_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {_known(ENERGY)},
r AS (SELECT *, row_number() OVER (PARTITION BY hh ORDER BY energy_usage_kwh) AS rk, count(*) OVER (PARTITION BY hh) AS n
      FROM known_energy WHERE NOT isnan(energy_usage_kwh)),
q AS (SELECT hh, max(CASE WHEN rk = ceil(0.25 * n) THEN energy_usage_kwh END) AS q1, max(CASE WHEN rk = ceil(0.75 * n) THEN energy_usage_kwh END) AS q3 FROM r GROUP BY hh)
SELECT hh, "timestamp", energy_usage_kwh, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM r JOIN q USING (hh)
WHERE energy_usage_kwh < lo OR energy_usage_kwh > hi
"""

METER_REPORTING_GAPS_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {_known(ENERGY)},
n AS (SELECT hh, "timestamp" AS gap_start, lead("timestamp") OVER (PARTITION BY hh ORDER BY "timestamp") AS gap_end FROM (SELECT DISTINCT hh, "timestamp" FROM known_energy))
SELECT hh, gap_start, gap_end, date_diff('minute', gap_start, coalesce(gap_end, (SELECT max("timestamp") FROM known_energy))) AS silent
FROM n WHERE coalesce(gap_end, (SELECT max("timestamp") FROM known_energy)) - gap_start > INTERVAL 30 DAY
"""

HOUSEHOLD_DAILY_MART_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_WEATHER_CTE}, {SILVER_TARIFF_CTE}, {_known(ENERGY)}, {_known(WEATHER)}, {_known(TARIFF)},
d AS (SELECT hh, CAST("timestamp" AS DATE) AS day, count(*) AS readings, sum({_number("energy_usage_kwh")}) AS usage, max({_number("peak_demand_kw")}) AS peak FROM first_energy GROUP BY 1, 2),
w AS (SELECT hh, CAST("timestamp" AS DATE) AS day, avg({_number("temperature_celsius")}) AS t, avg({_number("humidity_percent")}) AS h, avg({_number("rainfall_mm")}) AS r FROM first_weather GROUP BY 1, 2),
u AS (SELECT hh, landed_at, avg({_number("unit_rate")}) AS rate FROM first_tariff GROUP BY 1, 2)
SELECT hh, day, readings, usage, peak, t, h, r, (SELECT max_by(struct_pack(rate := rate), landed_at).rate FROM u WHERE u.hh = d.hh AND u.landed_at < d.day + INTERVAL 1 DAY)
FROM d LEFT JOIN w USING (hh, day)
"""

BILLING_RECONCILIATION_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_TARIFF_CTE}, {_known(ENERGY)}, {_known(TARIFF)},
b AS (SELECT hh, landed_at AS billed_at, sum({_number("billing_units")}) AS units FROM first_tariff GROUP BY 1, 2),
e AS (SELECT hh, (SELECT min(billed_at) FROM b WHERE b.hh = r.hh AND b.billed_at > r."timestamp") AS billed_at, energy_usage_kwh FROM first_energy r),
m AS (SELECT hh, billed_at, count(*) AS readings, coalesce(sum({_number("energy_usage_kwh")}), 0) AS metered FROM e GROUP BY 1, 2)
SELECT coalesce(b.hh, m.hh), coalesce(b.billed_at, m.billed_at), coalesce(readings, 0), coalesce(metered, 0), units, units - coalesce(metered, 0)
FROM b FULL JOIN m ON b.hh = m.hh AND b.billed_at = m.billed_at
"""

GRID_FEEDER_LOAD_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_GRID_CTE},
d AS (SELECT household_id, CAST("timestamp" AS DATE) AS day, sum(energy_usage_kwh) AS usage FROM silver_energy WHERE NOT isnan(energy_usage_kwh) GROUP BY 1, 2),
g AS (SELECT household_id, landed_at, feeder_line, {_number("grid_capacity_kw")} AS capacity,
             row_number() OVER (PARTITION BY household_id, landed_at ORDER BY feeder_line NULLS LAST, capacity DESC NULLS LAST) AS rk FROM silver_grid),
c AS (SELECT d.*, feeder_line, capacity, row_number() OVER (PARTITION BY d.household_id, day ORDER BY landed_at < day + INTERVAL 1 DAY DESC,
             CASE WHEN landed_at < day + INTERVAL 1 DAY THEN -epoch_us(landed_at) ELSE epoch_us(landed_at) END) AS pick
      FROM d JOIN g ON g.household_id = d.household_id AND g.rk = 1),
f AS (SELECT feeder_line, day, count(*) AS households, sum(usage) AS usage, avg(capacity) AS capacity FROM c WHERE pick = 1 GROUP BY 1, 2)
SELECT *, CASE WHEN capacity > 0 THEN usage / (24 * capacity) END AS used, used > 1 FROM f
"""

PEAK_DEMAND_SHARES_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {_known(ENERGY)},
h AS (SELECT hh, date_trunc('hour', "timestamp") AS hour, CAST(date_trunc('month', "timestamp") AS DATE) AS month, sum(energy_usage_kwh) AS usage
      FROM first_energy WHERE NOT isnan(energy_usage_kwh) GROUP BY 1, 2, 3),
p AS (SELECT month, hour, total FROM (SELECT month, hour, sum(usage) AS total, row_number() OVER (PARTITION BY month ORDER BY sum(usage) DESC, hour) AS rk FROM h GROUP BY 1, 2) WHERE rk = 1)
SELECT h.hh, h.month, p.hour, coalesce(sum(usage) FILTER (h.hour = p.hour), 0) AS used, CASE WHEN any_value(total) != 0 THEN used / any_value(total) END
FROM h JOIN p USING (month) GROUP BY 1, 2, 3
"""

MONTHLY_USAGE_ALERTS_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {_known(ENERGY)},
l AS (SELECT hh, CAST(date_trunc('month', "timestamp") AS DATE) AS month_start, landed_at, sum(energy_usage_kwh) AS kwh
      FROM first_energy WHERE NOT isnan(energy_usage_kwh) GROUP BY ALL),
c AS (SELECT *, sum(kwh) OVER (PARTITION BY hh, month_start ORDER BY landed_at) AS total FROM l)
SELECT hh AS household_id, month_start, min(landed_at) AS alerted_at, arg_min(total, landed_at) AS usage_kwh FROM c WHERE total > 10 GROUP BY ALL
"""

# All but the model's forecast, whose law is its error.
DEMAND_FORECAST_BACKTEST_SQL = f"""
WITH {SILVER_ENERGY_CTE},
d AS (SELECT nullif(upper(trim(regexp_replace(region_name, '\\s+', ' ', 'g'))), '') AS region, CAST("timestamp" AS DATE) AS day, sum(energy_usage_kwh) AS usage
      FROM silver_energy WHERE NOT isnan(energy_usage_kwh) GROUP BY ALL HAVING region IS NOT NULL),
f AS (SELECT region, CAST(unnest(generate_series(DATE '2025-02-01', DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS forecast_date FROM (SELECT DISTINCT region FROM d))
SELECT f.region AS region_name, forecast_date, coalesce(sum(usage) FILTER (WHERE day = forecast_date), 0) AS actual_usage,
       coalesce(sum(usage) FILTER (WHERE known), 0) / 364 AS mean_forecast,
       coalesce(sum(usage) FILTER (WHERE known AND dayofweek(day) = dayofweek(forecast_date)), 0) / 52 AS weekday_forecast
FROM f JOIN (SELECT *, unnest(generate_series(DATE '2025-02-01', DATE '2026-01-31', INTERVAL 1 MONTH)) AS month FROM d) d
  ON d.region = f.region AND date_trunc('month', forecast_date) = month, LATERAL (SELECT day < month AND day >= month - INTERVAL 364 DAY AS known)
GROUP BY ALL
"""
