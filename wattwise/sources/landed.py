"""Readers of landed feed files.

A landed table is a folder of Parquet files (or one file); every feed column is text
and `source_file` / `landed_at` name the landed file a row came in.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from wattwise.feeds import Feed
from wattwise.sources.tables import data_files


def feed_path(feed_dir: str, feed: Feed) -> str:
    return f"{feed_dir.rstrip('/')}/{feed.table}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A feed read with the schema in its Parquet footers."""
    return spark.read.parquet(path)


def scan_parquet_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Files with differing columns read as their union; a missing column reads NULL."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def files_by_fit(spark: SparkSession, path: str, table: StructType | None) -> tuple[list[str], list[str]]:
    """The Parquet files of a feed whose column types fit, and those whose types do not.

    A column has the type of the bronze table, else that of the first fitting file which
    carries it; as feeds deliver text, the files with fewest other columns come first.
    Reads each file's footer on its own, so use it only for a feed whose files are known
    to disagree.
    """
    schemas = {file: scan_parquet(spark, file).schema for file, _ in data_files(spark, path)}
    expected = {f.name: f.dataType for f in table or []}
    fitting, misfits = [], []
    for file in sorted(schemas, key=lambda file: sum(f.dataType != StringType() for f in schemas[file])):
        types = {f.name: f.dataType for f in schemas[file]}
        if all(expected.get(name, kind) == kind for name, kind in types.items()):
            fitting.append(file)
            expected |= types
        else:
            misfits.append(file)
    return fitting, misfits


def scan_feed(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """The landed rows of one feed, with every column that any of its files carries."""
    return scan_parquet_merged(spark, feed_path(feed_dir, feed))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog, by name."""
    return spark.table(name)


def text_schema(columns: list[str], timestamp_columns: tuple[str, ...] = ("landed_at",)) -> StructType:
    """A declared schema: every column text except the named timestamp columns."""
    return StructType([
        StructField(c, TimestampType() if c in timestamp_columns else StringType(), True)
        for c in columns
    ])


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of a CSV folder by the column names in their first line."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at")).filter("file_block_start = 0"))
    firsts = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header")).collect()
    files: dict[tuple[str, ...], list[str]] = {}
    for r in firsts:
        files.setdefault(tuple(next(csv.reader([r.header.removeprefix("\ufeff")]))), []).append(unquote(r.file_path))
    return files


def scan_csv(spark: SparkSession, path: str, schema: StructType, headers: dict[tuple[str, ...], list[str]] | None = None) -> DataFrame:
    """CSV files with a header row, read with a declared schema (no inference).

    Columns are matched by name, file by file, so they may come in any order; one that a file lacks
    reads NULL there, and one that the schema lacks is an error. Values come back as written:
    no trimming; an empty field is NULL. `headers` are the files by `csv_headers`, if known.
    """
    reader = (
        spark.read
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
    )
    rows = spark.createDataFrame([], schema)
    for header, files in sorted((headers or csv_headers(spark, path)).items()):
        rows = rows.unionByName(reader.schema(StructType([schema[c] for c in header])).csv(files), allowMissingColumns=True)
    return rows
