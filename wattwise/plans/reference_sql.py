"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is a complete query over the landed feed tables registered as views under
their own names (meter_readings, weather_readings, device_readings, grid_readings,
tariff_records). The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from wattwise.feeds import DEVICE, ENERGY, GRID, TARIFF, WEATHER, Feed

_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DUCK_PATTERNS = {"dd-MM-yyyy HH:mm": "%d-%m-%Y %H:%M", "dd-MM-yyyy": "%d-%m-%Y"}


def _decimal(c: str) -> str:
    return (
        f"CASE WHEN trim({c}) = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({c}), '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _typed_select(feed: Feed, columns: list[str]) -> str:
    out = []
    for c in columns:
        if c in feed.measures:
            out.append(f"{_decimal(c)} AS {c}")
        elif c == "timestamp" and feed.time_pattern:
            out.append(f"try_strptime(\"timestamp\", '{_DUCK_PATTERNS[feed.time_pattern]}') AS \"timestamp\"")
        else:
            out.append(f'"{c}"')
    return ",\n    ".join(out)


def _rule(feed: Feed) -> str:
    parts = [f"{c} IS NOT NULL" for c in feed.required]
    if feed.time_pattern:
        parts.append('"timestamp" IS NOT NULL')
    if feed.name == "energy":
        parts.append("energy_usage_kwh >= 0")
    return " AND ".join(parts)


ENERGY_COLUMNS = list(ENERGY.text_columns + ENERGY.measures + ("timestamp", "source_file", "landed_at"))
WEATHER_COLUMNS = list(WEATHER.text_columns + WEATHER.measures + ("timestamp", "source_file", "landed_at"))
DEVICE_COLUMNS = list(DEVICE.text_columns + DEVICE.measures + ("source_file", "firmware_version", "landed_at"))
GRID_COLUMNS = list(GRID.text_columns + GRID.measures + ("source_file", "phase_imbalance", "landed_at"))
TARIFF_COLUMNS = list(TARIFF.text_columns + TARIFF.measures + ("source_file", "landed_at"))


def _silver_cte(feed: Feed, columns: list[str], source: str | None = None) -> str:
    distinct = "DISTINCT " if feed.dedup else ""
    src = f"({source}) s" if source else feed.table
    return (
        f"silver_{feed.name} AS (\n  SELECT {distinct}* FROM (\n  SELECT\n    {_typed_select(feed, columns)}\n"
        f"  FROM {src}) t\n  WHERE {_rule(feed)}\n)"
    )


# Cleaned (silver) rows of each feed, without surrogate key and validity stamp.
SILVER_ENERGY_CTE = _silver_cte(ENERGY, ENERGY_COLUMNS)
SILVER_WEATHER_CTE = _silver_cte(WEATHER, WEATHER_COLUMNS)
SILVER_DEVICE_CTE = _silver_cte(DEVICE, DEVICE_COLUMNS)
SILVER_GRID_CTE = _silver_cte(GRID, GRID_COLUMNS)
SILVER_TARIFF_CTE = _silver_cte(TARIFF, TARIFF_COLUMNS)

DAILY_ENERGY_SUMMARY_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT CAST("timestamp" AS DATE) AS consumption_date,
       count(DISTINCT household_id) AS total_households,
       sum(energy_usage_kwh) AS total_energy_usage,
       avg(energy_usage_kwh) AS average_energy_usage,
       max(peak_demand_kw) AS peak_demand,
       sum(daily_consumption_kwh) AS total_daily_consumption
FROM silver_energy GROUP BY 1 ORDER BY 1
"""

MONTHLY_ENERGY_SUMMARY_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       count(DISTINCT household_id) AS total_households,
       sum(energy_usage_kwh) AS total_energy_usage,
       avg(energy_usage_kwh) AS average_energy_usage,
       max(peak_demand_kw) AS highest_peak_demand,
       sum(daily_consumption_kwh) AS total_monthly_consumption
FROM silver_energy GROUP BY 1, 2 ORDER BY 1, 2
"""

YEARLY_ENERGY_SUMMARY_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT CAST(year("timestamp") AS INTEGER) AS year,
       count(DISTINCT household_id) AS total_households,
       sum(energy_usage_kwh) AS total_energy_usage,
       avg(energy_usage_kwh) AS average_energy_usage,
       max(peak_demand_kw) AS highest_peak_demand,
       sum(daily_consumption_kwh) AS total_yearly_consumption
FROM silver_energy GROUP BY 1 ORDER BY 1
"""

ENERGY_KPI_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT count(DISTINCT household_id) AS total_households,
       sum(energy_usage_kwh) AS total_energy_usage,
       avg(energy_usage_kwh) AS average_energy_usage,
       sum(daily_consumption_kwh) AS total_consumption,
       avg(load_factor) AS average_load_factor,
       max(peak_demand_kw) AS highest_peak_demand,
       avg(voltage_reading) AS average_voltage,
       avg(current_reading) AS average_current
FROM silver_energy
"""

CONSUMPTION_BY_REGION_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT region_name, count(DISTINCT household_id) AS households, sum(energy_usage_kwh) AS total_usage,
       avg(energy_usage_kwh) AS average_usage, max(peak_demand_kw) AS peak_demand
FROM silver_energy GROUP BY 1
"""

CONSUMPTION_BY_CITY_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT region_name, city_name, count(DISTINCT household_id) AS households, sum(energy_usage_kwh) AS total_usage,
       avg(energy_usage_kwh) AS average_usage, max(peak_demand_kw) AS peak_demand
FROM silver_energy GROUP BY 1, 2
"""

CONSUMPTION_BY_HOUSEHOLD_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT household_id, count(*) AS readings, sum(energy_usage_kwh) AS total_usage,
       avg(energy_usage_kwh) AS average_usage, max(peak_demand_kw) AS peak_demand
FROM silver_energy GROUP BY 1
"""

TARIFF_COMPARISON_SQL = f"""
WITH {SILVER_TARIFF_CTE}
SELECT tariff_plan_type, utility_provider, count(DISTINCT household_id) AS households,
       avg(unit_rate) AS avg_unit_rate, avg(peak_rate) AS avg_peak_rate,
       avg(offpeak_rate) AS avg_offpeak_rate, avg(monthly_bill) AS avg_monthly_bill
FROM silver_tariff GROUP BY 1, 2
"""

ENERGY_COST_ANALYSIS_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_TARIFF_CTE},
u AS (SELECT household_id, sum(energy_usage_kwh) AS total_usage FROM silver_energy GROUP BY 1),
r AS (SELECT household_id, avg(unit_rate) AS avg_unit_rate FROM silver_tariff GROUP BY 1)
SELECT u.household_id, total_usage, avg_unit_rate, total_usage * avg_unit_rate AS energy_cost
FROM u JOIN r ON u.household_id = r.household_id
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM meter_readings
ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, household_id NULLS FIRST, "timestamp" NULLS FIRST,
  {", ".join(f'"{c}" NULLS FIRST' for c in ENERGY_COLUMNS if c not in ("landed_at", "source_file", "household_id", "timestamp"))}
LIMIT 10
"""

REGION_MONTHLY_CONSUMPTION_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT region_name, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       count(DISTINCT household_id) AS households, sum(energy_usage_kwh) AS total_usage,
       avg(energy_usage_kwh) AS average_usage
FROM silver_energy GROUP BY 1, 2, 3
"""

HOURLY_LOAD_PROFILE_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT region_name, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(energy_usage_kwh) AS average_usage, avg(active_power_kw) AS average_active_power
FROM silver_energy GROUP BY 1, 2
"""

TOP_HOUSEHOLDS_BY_USAGE_SQL = f"""
WITH {SILVER_ENERGY_CTE},
t AS (SELECT household_id, sum(energy_usage_kwh) AS total_usage FROM silver_energy
      WHERE energy_usage_kwh IS NOT NULL AND NOT isnan(energy_usage_kwh) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_usage DESC, household_id) AS INTEGER) AS rank,
       household_id, total_usage
FROM t ORDER BY rank LIMIT 10
"""

HOUSEHOLD_MONTHLY_COST_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_TARIFF_CTE},
u AS (SELECT household_id, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
             sum(energy_usage_kwh) AS usage_kwh FROM silver_energy GROUP BY 1, 2, 3),
r AS (SELECT household_id, avg(unit_rate) AS avg_unit_rate FROM silver_tariff GROUP BY 1)
SELECT u.household_id, year, month, usage_kwh, avg_unit_rate, usage_kwh * avg_unit_rate AS energy_cost
FROM u JOIN r ON u.household_id = r.household_id
"""

_ALL_SILVER = ",\n".join([SILVER_ENERGY_CTE, SILVER_WEATHER_CTE, SILVER_DEVICE_CTE, SILVER_GRID_CTE, SILVER_TARIFF_CTE])

DIM_HOUSEHOLD_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT household_id, max(region_name) AS region_name, max(city_name) AS city_name, max(meter_type) AS meter_type,
       max(customer_category) AS customer_category, max(grid_zone) AS grid_zone
FROM silver_energy GROUP BY 1
"""

DIM_WEATHER_SQL = f"""
WITH {SILVER_WEATHER_CTE}
SELECT DISTINCT household_id, weather_region, weather_city, weather_station, climate_zone, condition_type FROM silver_weather
"""

DIM_DEVICE_SQL = f"""
WITH {SILVER_DEVICE_CTE}
SELECT DISTINCT device_category, device_brand, device_model, maintenance_status, installation_region FROM silver_device
"""

DIM_GRID_SQL = f"""
WITH {SILVER_GRID_CTE}
SELECT DISTINCT grid_region, substation_name, feeder_line, distribution_zone, grid_operator FROM silver_grid
"""

DIM_TARIFF_SQL = f"""
WITH {SILVER_TARIFF_CTE}
SELECT DISTINCT tariff_region, tariff_city, tariff_plan_type, billing_cycle, utility_provider FROM silver_tariff
"""

# The wide fact table as four plain left joins of the readings on household_id.
FACT_ENERGY_USAGE_SQL = f"""
WITH {_ALL_SILVER}
SELECT e.household_id, e.region_name, e.city_name, e.meter_type, e.customer_category, e.grid_zone,
       e.voltage_reading, e.current_reading, e.active_power_kw, e.reactive_power_kvar, e.energy_usage_kwh,
       e.frequency_hz, e.load_factor, e.peak_demand_kw, e.offpeak_demand_kw, e.daily_consumption_kwh, e."timestamp",
       w.temperature_celsius, w.humidity_percent, w.wind_speed_kmh, w.rainfall_mm, w.pressure_hpa, w.solar_radiation,
       g.grid_load_kw, g.transformer_load, g.line_loss_percent, g.demand_forecast_kw, g.reserve_margin,
       t.unit_rate, t.peak_rate, t.offpeak_rate, t.monthly_bill,
       d.device_power_kw, d.runtime_hours, d.energy_draw_kwh, d.efficiency_ratio
FROM silver_energy e
LEFT JOIN silver_weather w ON e.household_id = w.household_id
LEFT JOIN silver_grid g ON e.household_id = g.household_id
LEFT JOIN silver_tariff t ON e.household_id = t.household_id
LEFT JOIN silver_device d ON e.household_id = d.household_id
"""

FACT_KEY_DUPLICATES_SQL = f"""
WITH fact AS ({FACT_ENERGY_USAGE_SQL})
SELECT household_id, "timestamp", count(*) AS copies FROM fact GROUP BY 1, 2 HAVING count(*) > 1
"""

BILLING_ANALYTICS_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_TARIFF_CTE}
SELECT t.tariff_region, t.tariff_city, t.tariff_plan_type, t.utility_provider, e.customer_category,
       count(DISTINCT t.household_id) AS total_households,
       avg(t.unit_rate) AS avg_unit_rate, avg(t.peak_rate) AS avg_peak_rate, avg(t.offpeak_rate) AS avg_offpeak_rate,
       avg(t.fixed_charge) AS avg_fixed_charge, avg(t.tax_amount) AS avg_tax, avg(t.subsidy_amount) AS avg_subsidy,
       sum(t.monthly_bill) AS total_monthly_bill, sum(t.billing_units) AS total_billing_units,
       sum(e.energy_usage_kwh) AS total_energy_usage
FROM silver_tariff t JOIN silver_energy e ON t.household_id = e.household_id
GROUP BY 1, 2, 3, 4, 5
"""

DEVICE_MONITORING_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_DEVICE_CTE}
SELECT d.device_category, d.device_brand, d.device_model, d.maintenance_status,
       count(DISTINCT d.household_id) AS total_households,
       avg(d.runtime_hours) AS avg_runtime_hours, avg(d.device_power_kw) AS avg_device_power,
       avg(d.efficiency_ratio) AS avg_efficiency, sum(d.energy_draw_kwh) AS total_energy_draw,
       sum(e.energy_usage_kwh) AS total_energy_usage, max(e.peak_demand_kw) AS highest_peak_demand
FROM silver_device d JOIN silver_energy e ON d.household_id = e.household_id
GROUP BY 1, 2, 3, 4
"""

WEATHER_IMPACT_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_WEATHER_CTE}
SELECT w.weather_region, w.weather_city, w.climate_zone,
       avg(w.temperature_celsius) AS avg_temperature, avg(w.humidity_percent) AS avg_humidity,
       avg(w.rainfall_mm) AS avg_rainfall, avg(w.wind_speed_kmh) AS avg_wind_speed,
       avg(w.solar_radiation) AS avg_solar_radiation, sum(e.energy_usage_kwh) AS total_energy_usage,
       avg(e.energy_usage_kwh) AS avg_energy_usage, max(e.peak_demand_kw) AS highest_peak_demand,
       count(DISTINCT w.household_id) AS total_households
FROM silver_weather w JOIN silver_energy e ON w.household_id = e.household_id
GROUP BY 1, 2, 3
"""

EXECUTIVE_DASHBOARD_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_WEATHER_CTE}, {SILVER_DEVICE_CTE}, {SILVER_TARIFF_CTE}
SELECT count(DISTINCT e.household_id) AS total_households,
       sum(e.energy_usage_kwh) AS total_energy_usage, avg(e.energy_usage_kwh) AS average_energy_usage,
       sum(e.daily_consumption_kwh) AS total_consumption, max(e.peak_demand_kw) AS highest_peak_demand,
       avg(w.temperature_celsius) AS average_temperature, avg(w.humidity_percent) AS average_humidity,
       avg(w.rainfall_mm) AS average_rainfall, avg(d.efficiency_ratio) AS average_device_efficiency,
       avg(d.runtime_hours) AS average_runtime, sum(t.monthly_bill) AS total_monthly_bill,
       avg(t.unit_rate) AS average_unit_rate
FROM silver_energy e
LEFT JOIN silver_weather w ON e.household_id = w.household_id
LEFT JOIN silver_device d ON e.household_id = d.household_id
LEFT JOIN silver_tariff t ON e.household_id = t.household_id
"""


def _stage_counts(feed: Feed, columns: list[str]) -> str:
    typed = f"SELECT\n    {_typed_select(feed, columns)}\n  FROM {feed.table}"
    kept = "count(DISTINCT v)" if feed.dedup else "count(v)"
    return (
        f"SELECT '{feed.name}' AS feed, count(*) AS rows_read, count(v) AS rows_valid, {kept} AS rows_kept\n"
        f"FROM (SELECT CASE WHEN {_rule(feed)} THEN t ELSE NULL END AS v FROM ({typed}) t)"
    )


SILVER_STAGE_COUNTS_SQL = "\nUNION ALL\n".join([
    _stage_counts(ENERGY, ENERGY_COLUMNS), _stage_counts(WEATHER, WEATHER_COLUMNS),
    _stage_counts(DEVICE, DEVICE_COLUMNS), _stage_counts(GRID, GRID_COLUMNS),
    _stage_counts(TARIFF, TARIFF_COLUMNS),
])

_RAW = [(ENERGY, ENERGY_COLUMNS), (WEATHER, WEATHER_COLUMNS), (DEVICE, DEVICE_COLUMNS), (GRID, GRID_COLUMNS), (TARIFF, TARIFF_COLUMNS)]

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.table}' AS table_name, count(*) AS total_records FROM {f.table}" for f, _ in _RAW
)

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.table}' AS table_name, '{c}' AS column_name, count(*) - count(\"{c}\") AS null_count, count(*) AS row_count FROM {f.table}"
    for f, cols in _RAW for c in cols
)

RAW_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.table}' AS table_name, (SELECT count(*) FROM {f.table}) AS rows, "
    f"(SELECT count(*) FROM {f.table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {f.table})) AS exact_surplus, "
    f"(SELECT count(*) FROM {f.table}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(chr(34) + c + chr(34) for c in cols if c not in ('source_file', 'landed_at'))} FROM {f.table})) AS resent_surplus"
    for f, cols in _RAW
)


def _schema_rows(feed: Feed, columns: list[str]) -> str:
    expected = ["household_id", *feed.attributes, *feed.measures] + (["timestamp"] if feed.time_pattern else [])
    rows = []
    for c in expected + [c for c in columns if c not in expected]:
        kind = "string" if c in feed.text_columns else "double" if c in feed.measures else "timestamp" if c == "timestamp" and feed.time_pattern else None
        status = "unexpected" if kind is None else "ok"
        if kind == "double":
            failed = f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND ({_decimal(chr(34) + c + chr(34))}) IS NULL)"
        elif kind == "timestamp":
            failed = f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND try_strptime(\"{c}\", '{_DUCK_PATTERNS[feed.time_pattern]}') IS NULL)"
        else:
            failed = "0"
        exp = f"'{kind}'" if kind else "CAST(NULL AS VARCHAR)"
        rows.append(
            f"SELECT '{feed.name}' AS feed, '{c}' AS column_name, {exp} AS expected_type, '{status}' AS status, "
            f"CAST({failed} AS BIGINT) AS failed_values, count(*) - count(\"{c}\") AS null_values FROM {feed.table}"
        )
    return "\nUNION ALL\n".join(rows)


SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(_schema_rows(f, cols) for f, cols in _RAW)



def _daily_quality(feed: Feed, columns: list[str]) -> str:
    """Per landing day: rows, and those rejected, unreadable or landed before."""
    values = ", ".join(f'"{c}"' for c in columns if c not in ("source_file", "landed_at"))
    read = [c for c in columns if c in feed.measures or (c == "timestamp" and feed.time_pattern)]
    lost = " OR ".join(f'(raw."{c}" IS NOT NULL AND t."{c}" IS NULL)' for c in read)
    return f"""SELECT '{feed.name}' AS feed, landing_date, check_name, count(*) AS rows_landed, count(*) FILTER (WHERE failed) AS rows_failed
FROM (SELECT landing_date, unnest(['rejected', 'unreadable', 'repeated']) AS check_name, unnest([rejected, unreadable, copy > 1]) AS failed
  FROM (SELECT CAST(raw.landed_at AS DATE) AS landing_date, NOT coalesce(t.valid, false) AS rejected, {lost} AS unreadable, copy
    FROM (SELECT *, row_number() OVER (PARTITION BY {values} ORDER BY landed_at) AS copy, row_number() OVER () AS n FROM {feed.table}) raw
    JOIN (SELECT *, {_rule(feed)} AS valid FROM (SELECT {_typed_select(feed, columns)}, row_number() OVER () AS n FROM {feed.table})) t USING (n)))
GROUP BY ALL"""


FEED_QUALITY_MONITOR_SQL = f"""
WITH daily AS ({" UNION ALL ".join(_daily_quality(f, cols) for f, cols in _RAW)}),
usual AS (SELECT *, rows_failed / rows_landed AS failed_share, sum(rows_failed) OVER before / sum(rows_landed) OVER before AS usual_share FROM daily
  WINDOW before AS (PARTITION BY feed, check_name ORDER BY landing_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, coalesce(failed_share > 2 * usual_share, false) AS alert FROM usual
"""

ENERGY_RULE_VIOLATIONS_SQL = f"""
WITH t AS (SELECT {_typed_select(ENERGY, ENERGY_COLUMNS)} FROM meter_readings),
r AS (SELECT household_id IS NULL AS a, "timestamp" IS NULL AS b, energy_usage_kwh IS NULL AS c,
             coalesce(energy_usage_kwh < 0, false) AS d FROM t)
SELECT 'missing_household_id' AS rule, count(*) FILTER (WHERE a) AS violations FROM r
UNION ALL SELECT 'missing_timestamp', count(*) FILTER (WHERE b) FROM r
UNION ALL SELECT 'missing_usage', count(*) FILTER (WHERE c) FROM r
UNION ALL SELECT 'negative_usage', count(*) FILTER (WHERE d) FROM r
UNION ALL SELECT 'any_rule', count(*) FILTER (WHERE a OR b OR c OR d) FROM r
"""

STANDARDIZE_TEXT_SQL = "SELECT " + ", ".join(
    f"nullif(upper(trim(regexp_replace(\"{c}\", '\\s+', ' ', 'g'))), '') AS \"{c}\"" if c in ENERGY.text_columns else f'"{c}"'
    for c in ENERGY_COLUMNS
) + " FROM meter_readings"


def _not_null_tests(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS test_table, '{c}' AS test_column, 'not_null' AS test_name, count(*) - count(\"{c}\") AS failing_rows FROM {table}"
        for c in cols
    )


GOLD_DATA_TESTS_SQL = f"""
WITH dim_household AS ({DIM_HOUSEHOLD_SQL}), dim_weather AS ({DIM_WEATHER_SQL}), dim_device AS ({DIM_DEVICE_SQL}),
dim_grid AS ({DIM_GRID_SQL}), dim_tariff AS ({DIM_TARIFF_SQL}), fact_energy_usage AS ({FACT_ENERGY_USAGE_SQL}),
tests AS (
{_not_null_tests("dim_household", ["household_id", *ENERGY.attributes])}
UNION ALL
{_not_null_tests("dim_weather", ["weather_region", "weather_city", "weather_station", "climate_zone"])}
UNION ALL
{_not_null_tests("dim_device", list(DEVICE.attributes))}
UNION ALL
{_not_null_tests("dim_grid", list(GRID.attributes))}
UNION ALL
{_not_null_tests("dim_tariff", list(TARIFF.attributes))}
UNION ALL
{_not_null_tests("fact_energy_usage", ["household_id", "timestamp"])}
UNION ALL
SELECT 'dim_household', 'household_id', 'unique', coalesce(sum(n), 0) FROM
  (SELECT household_id, count(*) AS n FROM dim_household WHERE household_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
SELECT test_table, test_column, test_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM tests
"""

# Monthly snapshots of the tariff table: snapshot i is taken at 2024-02-01 plus i months.
_SNAPSHOT_CALENDAR = (
    "SELECT CAST(i AS BIGINT) AS snapshot_id, CAST(TIMESTAMP '2024-02-01 00:00:00' + to_months(CAST(i AS INTEGER)) AS TIMESTAMP) AS snapshot_ts "
    "FROM range(25) t(i)"
)

SNAPSHOT_HISTORY_SQL = f"""
WITH cal AS ({_SNAPSHOT_CALENDAR})
SELECT snapshot_id, snapshot_ts,
       (SELECT count(*) FROM tariff_records WHERE CAST(landed_at AS TIMESTAMP) < snapshot_ts) AS row_count
FROM cal ORDER BY snapshot_id
"""

SNAPSHOT_AT_VERSION_SQL = """
SELECT *, CAST(12 AS BIGINT) AS snapshot_id FROM tariff_records
WHERE CAST(landed_at AS TIMESTAMP) < TIMESTAMP '2025-02-01 00:00:00'
"""

SNAPSHOT_AT_TIME_SQL = """
SELECT *, CAST(16 AS BIGINT) AS snapshot_id FROM tariff_records
WHERE CAST(landed_at AS TIMESTAMP) < TIMESTAMP '2025-06-01 00:00:00'
"""

SNAPSHOT_RETENTION_SQL = f"""
WITH h AS ({SNAPSHOT_HISTORY_SQL}),
w AS (SELECT TIMESTAMP '2026-02-01 00:00:00' AS now, TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 168 HOUR AS start)
SELECT snapshot_id, snapshot_ts, row_count FROM h, w
WHERE snapshot_ts BETWEEN w.start AND w.now
   OR snapshot_id = (SELECT max(snapshot_id) FROM h, w WHERE snapshot_ts <= w.start)
   OR snapshot_id = (SELECT max(snapshot_id) FROM h)
ORDER BY snapshot_id
"""

TARIFF_MERGE_UPSERT_SQL = f"""
WITH {SILVER_TARIFF_CTE}
SELECT * EXCLUDE (rk) FROM (
  SELECT *, dense_rank() OVER (PARTITION BY household_id ORDER BY landed_at DESC, source_file DESC) AS rk
  FROM silver_tariff)
WHERE rk = 1
"""

USAGE_PRICED_AS_OF_SQL = f"""
WITH {SILVER_ENERGY_CTE}, {SILVER_TARIFF_CTE},
r AS (SELECT household_id, CAST(landed_at AS TIMESTAMP) AS in_force_from, avg(unit_rate) AS unit_rate
      FROM silver_tariff GROUP BY 1, 2)
SELECT e.household_id, e."timestamp", e.energy_usage_kwh, r.unit_rate, e.energy_usage_kwh * r.unit_rate AS cost
FROM silver_energy e ASOF LEFT JOIN r ON e.household_id = r.household_id AND e."timestamp" >= r.in_force_from
"""

# Rewriting a table keeps its rows: compaction and clustering return the meter feed as landed.
COMPACT_FILES_SQL = "SELECT * FROM meter_readings"
CLUSTER_BY_HOUSEHOLD_SQL = "SELECT * FROM meter_readings"


def _event_time_load(feed: Feed, columns: list[str], keep: bool) -> str:
    pattern = _DUCK_PATTERNS[feed.time_pattern]
    cond = "wm IS NULL OR ts > wm" if keep else "wm IS NOT NULL AND (ts IS NULL OR ts <= wm)"
    body = (
        ", ".join(f't."{c}"' for c in columns) + ", f.landed_at AS load_timestamp" if keep else
        "t.household_id, t.\"timestamp\", t.source_file, t.landed_at, wm AS watermark, "
        "CASE WHEN ts IS NULL THEN 'unparsed_time' ELSE 'not_after_watermark' END AS reason"
    )
    return f"""
WITH t AS (SELECT *, try_strptime("timestamp", '{pattern}') AS ts FROM {feed.table}),
f AS (SELECT source_file, min(landed_at) AS landed_at, max(ts) AS fmax FROM t GROUP BY 1),
w AS (SELECT source_file, landed_at, max(fmax) OVER (ORDER BY landed_at, source_file
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM f)
SELECT {body} FROM t JOIN w f ON t.source_file = f.source_file WHERE {cond}
"""


# Bronze tables after loading every landed file in landing order.
BRONZE_ENERGY_LOAD_SQL = _event_time_load(ENERGY, ENERGY_COLUMNS, True)
BRONZE_WEATHER_LOAD_SQL = _event_time_load(WEATHER, WEATHER_COLUMNS, True)
LATE_READING_QUARANTINE_SQL = _event_time_load(ENERGY, ENERGY_COLUMNS, False)

BRONZE_DEVICE_LOAD_SQL = f"""
WITH f AS (SELECT source_file, min(landed_at) AS landed_at FROM device_readings GROUP BY 1),
w AS (SELECT source_file, landed_at, max(landed_at) OVER (ORDER BY landed_at, source_file
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM f)
SELECT {", ".join(f'd."{c}"' for c in DEVICE_COLUMNS)}, w.landed_at AS load_timestamp
FROM device_readings d JOIN w ON d.source_file = w.source_file WHERE prior IS NULL OR w.landed_at > prior
"""

BRONZE_GRID_LOAD_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in GRID_COLUMNS)}, landed_at AS load_timestamp FROM grid_readings"
BRONZE_TARIFF_LOAD_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in TARIFF_COLUMNS)}, landed_at AS load_timestamp FROM tariff_records"

FEED_HIGH_WATERMARKS_SQL = """
SELECT 'energy' AS feed, max(try_strptime("timestamp", '%d-%m-%Y %H:%M')) AS last_ts FROM meter_readings
UNION ALL SELECT 'weather', max(try_strptime("timestamp", '%d-%m-%Y')) FROM weather_readings
UNION ALL SELECT 'device', max(CAST(landed_at AS TIMESTAMP)) FROM device_readings
UNION ALL SELECT 'grid', max(CAST(landed_at AS TIMESTAMP)) FROM grid_readings
UNION ALL SELECT 'tariff', max(CAST(landed_at AS TIMESTAMP)) FROM tariff_records
"""

_HOUSEHOLD_DAYS = f"""
{SILVER_ENERGY_CTE}, {SILVER_WEATHER_CTE},
u AS (SELECT household_id, CAST("timestamp" AS DATE) AS day, sum(energy_usage_kwh) AS usage FROM silver_energy GROUP BY 1, 2),
t AS (SELECT household_id, CAST("timestamp" AS DATE) AS day, avg(temperature_celsius) AS temperature FROM silver_weather GROUP BY 1, 2),
z AS (SELECT DISTINCT household_id, CAST("timestamp" AS DATE) AS day, climate_zone FROM silver_weather),
hd AS (SELECT z.climate_zone, u.usage, t.temperature FROM u JOIN t USING (household_id, day) JOIN z USING (household_id, day)
       WHERE u.usage IS NOT NULL AND NOT isnan(u.usage) AND t.temperature IS NOT NULL AND NOT isnan(t.temperature))
"""

WEATHER_USAGE_CORRELATION_SQL = f"""
WITH {_HOUSEHOLD_DAYS}
SELECT climate_zone, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0 AND var_pop(usage) > 0 THEN corr(temperature, usage) END AS correlation
FROM hd GROUP BY 1
"""

USAGE_TEMPERATURE_REGRESSION_SQL = f"""
WITH {_HOUSEHOLD_DAYS}
SELECT climate_zone, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0 THEN regr_intercept(usage, temperature) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0 THEN regr_slope(usage, temperature) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0 THEN regr_r2(usage, temperature) END AS r_squared
FROM hd GROUP BY 1
"""

_GOLD_SQL = {
    "dim_household": DIM_HOUSEHOLD_SQL, "dim_weather": DIM_WEATHER_SQL, "dim_device": DIM_DEVICE_SQL,
    "dim_grid": DIM_GRID_SQL, "dim_tariff": DIM_TARIFF_SQL, "fact_energy_usage": FACT_ENERGY_USAGE_SQL,
    "daily_energy_summary": DAILY_ENERGY_SUMMARY_SQL, "monthly_energy_summary": MONTHLY_ENERGY_SUMMARY_SQL,
    "yearly_energy_summary": YEARLY_ENERGY_SUMMARY_SQL, "energy_kpi": ENERGY_KPI_SQL,
    "billing_analytics": BILLING_ANALYTICS_SQL, "device_monitoring": DEVICE_MONITORING_SQL,
    "weather_impact": WEATHER_IMPACT_SQL, "executive_dashboard": EXECUTIVE_DASHBOARD_SQL,
}

# Row count of each gold table of the scheduled run, whose silver tables read bronze as
# loaded: the event-time watermark has dropped late meter and weather rows.
_LOADED_ENERGY_CTE = _silver_cte(ENERGY, ENERGY_COLUMNS, BRONZE_ENERGY_LOAD_SQL)
_LOADED_WEATHER_CTE = _silver_cte(WEATHER, WEATHER_COLUMNS, BRONZE_WEATHER_LOAD_SQL)


def _over_loaded(query: str) -> str:
    """The gold query with its energy and weather silver rows taken from bronze as loaded."""
    return query.replace(SILVER_ENERGY_CTE, _LOADED_ENERGY_CTE).replace(SILVER_WEATHER_CTE, _LOADED_WEATHER_CTE)


FULL_REFRESH_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({_over_loaded(q)})) AS row_count" for name, q in _GOLD_SQL.items()
)

EXPORT_GOLD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'SUCCESS' AS status, (SELECT count(*) FROM ({q})) AS rows_written, "
    f"CAST(NULL AS VARCHAR) AS error_message" for name, q in _GOLD_SQL.items()
)

PEAK_HOUR_BY_REGION_SQL = f"""
WITH {SILVER_ENERGY_CTE},
h AS (SELECT region_name, hour("timestamp") AS hr, avg(energy_usage_kwh) AS average_usage, count(*) AS readings
      FROM silver_energy WHERE energy_usage_kwh IS NOT NULL AND NOT isnan(energy_usage_kwh) GROUP BY 1, 2)
SELECT region_name, CAST(hr AS INTEGER) AS peak_hour, average_usage, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY average_usage DESC, hr) AS rk FROM h)
WHERE rk = 1
"""

HOUSEHOLD_DAILY_LOAD_SHAPE_SQL = f"""
WITH {SILVER_ENERGY_CTE}
SELECT household_id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(energy_usage_kwh) AS average_usage
FROM silver_energy WHERE energy_usage_kwh IS NOT NULL AND NOT isnan(energy_usage_kwh) GROUP BY 1, 2
"""
