"""Descriptions of the five landed feeds of the household electricity service.

One frozen description per feed drives every generic step: which text columns are
attributes, which are decimal measures, how the event time is written, which columns
silver requires, whether silver deduplicates, and how the surrogate key and validity
columns are named. Every raw column arrives as nullable text.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    name: str                      # short feed name: energy, weather, ...
    table: str                     # raw (landed) table name
    attributes: tuple[str, ...]    # descriptive text columns, after household_id
    measures: tuple[str, ...]      # decimal measures, cast to double in silver
    time_pattern: str | None       # pattern of the `timestamp` column, None if absent
    required: tuple[str, ...]      # text columns silver requires to be non-NULL
    dedup: bool                    # silver collapses rows equal in every column
    key_column: str                # surrogate key added in silver
    key_start: int                 # first value offset of the surrogate key
    start_column: str              # validity start column
    end_column: str                # validity end column
    late_columns: tuple[str, ...] = ()  # columns only newer files carry

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return {
            "energy": "silver_energy_usage",
            "weather": "silver_weather",
            "device": "silver_device_metrics",
            "grid": "silver_grid_load",
            "tariff": "silver_tariff",
        }[self.name]

    @property
    def has_event_time(self) -> bool:
        return self.time_pattern is not None

    @property
    def text_columns(self) -> tuple[str, ...]:
        return ("household_id",) + self.attributes


ENERGY = Feed(
    name="energy",
    table="meter_readings",
    attributes=("region_name", "city_name", "meter_type", "customer_category", "grid_zone"),
    measures=(
        "voltage_reading", "current_reading", "active_power_kw", "reactive_power_kvar",
        "energy_usage_kwh", "frequency_hz", "load_factor", "peak_demand_kw",
        "offpeak_demand_kw", "daily_consumption_kwh",
    ),
    time_pattern="dd-MM-yyyy HH:mm",
    required=("household_id",),
    dedup=False,
    key_column="energy_sk",
    key_start=0,
    start_column="effective_start_date",
    end_column="effective_end_date",
)

WEATHER = Feed(
    name="weather",
    table="weather_readings",
    attributes=("weather_region", "weather_city", "weather_station", "climate_zone", "condition_type"),
    measures=(
        "temperature_celsius", "humidity_percent", "wind_speed_kmh", "rainfall_mm",
        "pressure_hpa", "solar_radiation", "dew_point", "uv_index", "visibility_km",
        "cloud_cover_percent",
    ),
    time_pattern="dd-MM-yyyy",
    required=("household_id", "weather_region", "weather_city"),
    dedup=True,
    key_column="weather_key",
    key_start=1,
    start_column="effective_date",
    end_column="end_date",
)

DEVICE = Feed(
    name="device",
    table="device_readings",
    attributes=("device_category", "device_brand", "device_model", "maintenance_status", "installation_region"),
    measures=(
        "runtime_hours", "device_power_kw", "motor_speed_rpm", "efficiency_ratio",
        "energy_draw_kwh", "heat_output", "cooling_load", "device_voltage", "device_current",
    ),
    time_pattern=None,
    required=("household_id", "device_category", "device_brand"),
    dedup=True,
    key_column="device_key",
    key_start=1,
    start_column="effective_date",
    end_column="end_date",
    late_columns=("firmware_version",),
)

GRID = Feed(
    name="grid",
    table="grid_readings",
    attributes=("grid_region", "substation_name", "feeder_line", "distribution_zone", "grid_operator"),
    measures=(
        "grid_voltage", "grid_current", "grid_load_kw", "transformer_load", "line_loss_percent",
        "load_variation", "frequency_variation", "grid_capacity_kw", "demand_forecast_kw",
        "reserve_margin",
    ),
    time_pattern=None,
    required=("household_id", "grid_region", "substation_name"),
    dedup=True,
    key_column="grid_key",
    key_start=1,
    start_column="effective_date",
    end_column="end_date",
    late_columns=("phase_imbalance",),
)

TARIFF = Feed(
    name="tariff",
    table="tariff_records",
    attributes=("tariff_region", "tariff_city", "tariff_plan_type", "billing_cycle", "utility_provider"),
    measures=(
        "unit_rate", "peak_rate", "offpeak_rate", "fixed_charge", "tax_amount",
        "subsidy_amount", "monthly_bill", "billing_units", "late_fee", "adjustment_amount",
    ),
    time_pattern=None,
    required=("household_id", "tariff_region", "tariff_city"),
    dedup=True,
    key_column="tariff_key",
    key_start=1,
    start_column="effective_date",
    end_column="end_date",
)

FEEDS: tuple[Feed, ...] = (ENERGY, WEATHER, DEVICE, GRID, TARIFF)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# Lineage columns every landed row carries.
LINEAGE = ("source_file", "landed_at")
