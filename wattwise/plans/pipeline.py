"""The scheduled run: landed files through bronze, silver, gold, data tests and export.

Every step is restartable: bronze loads skip committed files, silver and gold tables are
replaced whole, and exports overwrite their folders, so finishing a stopped run, or
running again with no new files, yields the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattwise.feeds import FEEDS
from wattwise.operators import reports, star
from wattwise.plans import bronze as bronze_jobs
from wattwise.plans.common import materialize, silver_rows, start, workspace
from wattwise.plans.quality import run_gold_tests
from wattwise.plans.silver import write_silver
from wattwise.sources.tables import export_stored, export_table

log = logging.getLogger(__name__)

EXPORT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("status", StringType()),
    StructField("rows_written", LongType()), StructField("error_message", StringType()),
])


GOLD_TABLES = (
    "dim_household", "dim_weather", "dim_device", "dim_grid", "dim_tariff", "fact_energy_usage", "daily_energy_summary",
    "monthly_energy_summary", "yearly_energy_summary", "energy_kpi", "billing_analytics", "device_monitoring",
    "weather_impact", "executive_dashboard",
)


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fourteen gold tables from silver tables keyed by feed name."""
    e, w, d, g, t = (silver[n] for n in ("energy", "weather", "device", "grid", "tariff"))
    return {
        "dim_household": star.dim_household(e),
        "dim_weather": star.dim_weather(w),
        "dim_device": star.dim_device(d),
        "dim_grid": star.dim_grid(g),
        "dim_tariff": star.dim_tariff(t),
        "fact_energy_usage": star.fact_energy_usage(e, w, g, t, d),
        "daily_energy_summary": reports.daily_energy_summary(e),
        "monthly_energy_summary": reports.monthly_energy_summary(e),
        "yearly_energy_summary": reports.yearly_energy_summary(e),
        "energy_kpi": reports.energy_kpi(e),
        "billing_analytics": star.billing_analytics(t, e),
        "device_monitoring": star.device_monitoring(d, e),
        "weather_impact": star.weather_impact(w, e),
        "executive_dashboard": star.executive_dashboard(e, w, d, t),
    }


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], base_path: str) -> DataFrame:
    """Write each table to its own Parquet folder under `base_path`, overwriting.

    A failing table is reported and the others continue. Returns one status row per
    table: table_name, status, rows_written, error_message.
    """
    results = [export_table(df, f"{base_path.rstrip('/')}/{name}", name) for name, df in tables.items()]
    for r in results:
        if r.status != "SUCCESS":
            log.error("export of %s failed: %s", r.table_name, r.error_message)
    return spark.createDataFrame([(r.table_name, r.status, r.rows_written, r.error_message) for r in results], EXPORT_SCHEMA)


def export_gold_tables(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export the fourteen gold tables, computed from the landed feeds, to Parquet folders.

    Each feed is read once, into its silver table. `export_stored_gold` exports tables that exist already.
    """
    start(spark)
    ws = workspace(spark, "export_gold_tables", work_dir)
    return export_tables(spark, gold_tables(store_silver(spark, feed_dir, ws)), f"{ws}/export")


def store_silver(spark: SparkSession, feed_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """The five silver tables by feed name, written under `work_dir` and read back."""
    return {f.name: materialize(silver_rows(spark, feed_dir, f), f"{work_dir}/silver/{f.silver_table}") for f in FEEDS}


def export_stored_gold(spark: SparkSession, gold_dir: str, export_dir: str) -> DataFrame:
    """Export the gold tables as the last refresh stored them under `gold_dir`.

    Returns the status rows of `export_tables`. Each copy is written aside and takes its place
    only when it is whole, so a missing or damaged table leaves its earlier export as it was
    and does not stop the others. Replaced exports stay beside the new ones, named `.previous-N`.
    """
    start(spark)
    return spark.createDataFrame([astuple(export_stored(spark, f"{gold_dir}/{name}", f"{export_dir}/{name}", name)) for name in GOLD_TABLES], EXPORT_SCHEMA)


def full_refresh_run(spark: SparkSession, feed_dir: str, work_dir: str | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """One scheduled run over all landed files; returns each gold table's row count.

    Bronze: the five incremental loads with audit rows. Silver: each table replaced from
    its bronze table. Gold: fourteen tables written from silver. Then the 28 gold data
    tests, written beside gold, and the export of the gold tables to Parquet folders.
    """
    start(spark)
    ws = workspace(spark, "full_refresh_run", work_dir)
    paths = bronze_jobs.load_all(spark, feed_dir, ws)

    silver: dict[str, DataFrame] = {}
    for feed in FEEDS:
        path = f"{ws}/silver/{feed.silver_table}"
        write_silver(bronze_jobs.read_bronze(spark, paths[feed.name]), feed, path, run_ts)
        silver[feed.name] = spark.read.parquet(path)

    written: dict[str, DataFrame] = {}
    counts = []
    for name, df in gold_tables(silver).items():
        path = f"{ws}/gold/{name}"
        result = export_table(df, path, name)
        if result.status != "SUCCESS":
            raise RuntimeError(f"gold table {name} failed: {result.error_message}")
        written[name] = spark.read.parquet(path)
        counts.append((name, result.rows_written))

    run_gold_tests(written).write.mode("overwrite").parquet(f"{ws}/gold/gold_data_tests")
    export_tables(spark, written, f"{ws}/export").write.mode("overwrite").parquet(f"{ws}/export/_status")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
