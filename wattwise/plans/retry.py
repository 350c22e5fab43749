"""Loads that attempt landed files one by one: a file that fails stops no other and is tried again.

Each landed file lies in its own folder, `source_file=<name>`, under the landing folder. The
attempt log is the commit record. A file is due until its latest attempt succeeded, whenever
it landed, so that files repaired after newer ones were loaded are not lost. A run that stops before
it logs its attempts is simply redone: each file is a part of the bronze table, which a new attempt replaces.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.feeds import Feed
from wattwise.operators.ingest import add_lineage, file_partition
from wattwise.plans.bronze import bronze_schema, record_schema, write_part
from wattwise.sources.landed import scan_parquet
from wattwise.sources.tables import check_compatible, child_folders, read_table

ATTEMPTS = "table_name string, source_file string, attempt int, status string, records_loaded bigint, error_message string, attempted_at timestamp"


def read_attempts(spark: SparkSession, log_path: str) -> DataFrame:
    """All attempts so far: table, file, attempt number, status, rows appended and error."""
    return read_table(spark, log_path, spark.createDataFrame([], ATTEMPTS).schema)


def due_files(spark: SparkSession, landing: str, table: str, log_path: str) -> dict[str, tuple[str, int]]:
    """Landed files without a successful latest attempt: name to folder and next attempt number."""
    logged = read_attempts(spark, log_path).filter(F.col("table_name") == table).groupBy("source_file").agg(
        F.max("attempt").alias("attempt"), F.max_by("status", "attempt").alias("status"))
    last = {r.source_file: r for r in logged.collect()}
    names = {unquote(folder.rsplit("source_file=", 1)[1]): folder for folder in child_folders(spark, landing) if "/source_file=" in folder}
    return {name: (folder, last[name].attempt + 1 if name in last else 1) for name, folder in sorted(names.items())
            if name not in last or last[name].status != "SUCCESS"}


def _load(spark: SparkSession, landing: str, folders: dict[str, str], bronze_path: str) -> dict[str, tuple[int, str | None]]:
    """Load files together; if that fails, in halves, down to those that fail alone. Rows and error by file."""
    if not folders:
        return {}
    try:
        rows = add_lineage(spark.read.option("basePath", landing).option("mergeSchema", "true").parquet(*folders.values()))
        check_compatible(rows.schema, bronze_schema(spark, bronze_path))
        write_part(rows, bronze_path, file_partition())
        record_schema(spark, bronze_path, rows.schema)
        counts = {r[0]: r[1] for r in rows.groupBy("source_file").count().collect()}
        return {name: (counts.get(name, 0), None) for name in folders}
    except Exception as exc:
        if len(folders) == 1:
            return {name: (0, str(exc)) for name in folders}
        names = list(folders)
        halves = names[: len(names) // 2], names[len(names) // 2:]
        return {name: result for half in halves for name, result in _load(spark, landing, {n: folders[n] for n in half}, bronze_path).items()}


def _with_rows(spark: SparkSession, landing: str, folders: list[str]) -> set[str]:
    """Names of the files that have rows and a readable footer, found in one job however many files there are."""
    rows = spark.read.schema("source_file string").option("basePath", landing).option("ignoreCorruptFiles", "true").parquet(*folders)
    return {r.source_file for r in rows.distinct().collect()}


def _footer_error(spark: SparkSession, folder: str) -> str | None:
    """Why a file's footer cannot be read, if so."""
    try:
        scan_parquet(spark, folder).schema
        return None
    except Exception as exc:
        return str(exc)


def load_due_files(spark: SparkSession, landing: str, feed: Feed, bronze_path: str, log_path: str) -> DataFrame:
    """Attempt every due file of a feed once, log each attempt, and return this run's attempts."""
    due = due_files(spark, landing, feed.bronze_table, log_path)
    folders = {name: folder for name, (folder, _) in due.items()}
    whole = _with_rows(spark, landing, list(folders.values())) if folders else set()
    results = _load(spark, landing, {name: folder for name, folder in folders.items() if name in whole}, bronze_path)
    # Most damaged files already fail when their footer is read; they don't hold up the others.
    rest = [name for name in folders if name not in whole]
    with ThreadPoolExecutor(16) as pool:
        errors = dict(zip(rest, pool.map(lambda name: _footer_error(spark, folders[name]), rest)))
    for name, error in errors.items():
        results |= {name: (0, error)} if error else _load(spark, landing, {name: folders[name]}, bronze_path)
    now = dt.datetime.now(dt.timezone.utc)
    attempts = spark.createDataFrame(
        [(feed.bronze_table, name, due[name][1], "FAILED" if error else "SUCCESS", rows, error, now) for name, (rows, error) in results.items()], ATTEMPTS)
    if results:
        attempts.write.mode("append").parquet(log_path)
    return attempts
