"""Tables as Parquet folders: overwrite, append, schema growth, export and swap.

A table is a folder of Parquet files. Appends go to the folder and readers merge
footers, so a batch may add columns (older rows read NULL there). A batch whose column
types conflict with the table is refused before anything is written.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaConflict(ValueError):
    """A batch has a column whose type differs from the table's."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one Parquet data file."""
    fs, p, jvm = _jvm_fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def committed_version(spark: SparkSession, path: str, last_written: str = "applied") -> tuple[int, str | None]:
    """Number and folder of a versioned table's latest complete version; (0, None) if none.

    A version holds the table's rows and, written last, the list of files applied to it.
    The success marker of that list commits both, so no reader sees one without the other.
    Tables that keep no such list are committed by the marker of their "rows".
    """
    fs, p, jvm = _jvm_fs(spark, path)
    latest = (0, None)
    for status in fs.listStatus(p) if fs.exists(p) else []:
        folder = status.getPath()
        number = re.fullmatch(r"version-(\d+)-\w+", folder.getName())
        if number and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder.toString()}/{last_written}/_SUCCESS")):
            latest = max(latest, (int(number[1]), folder.toString()))
    return latest


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(file path, size in bytes) of each Parquet data file of a table folder."""
    fs, p, jvm = _jvm_fs(spark, path)
    out = []
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under `path`, in order of name; none if there is no such path."""
    fs, p, _ = _jvm_fs(spark, path)
    return sorted(s.getPath().toString() for s in (fs.listStatus(p) if fs.exists(p) else []) if s.isDirectory())


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table's rows, footers merged; an absent table reads empty with `schema`."""
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.option("mergeSchema", "true").parquet(path)


def table_schema(spark: SparkSession, path: str) -> StructType | None:
    """Merged schema of a table folder, or None when it has no data yet (metadata only)."""
    if not table_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def check_compatible(batch: StructType, table: StructType | None) -> None:
    """Refuse a batch whose shared columns have other types than the table's."""
    if table is None:
        return
    have = {f.name: f.dataType for f in table.fields}
    bad = [
        f"{f.name}: table {have[f.name].simpleString()}, batch {f.dataType.simpleString()}"
        for f in batch.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if bad:
        raise SchemaConflict("conflicting column types: " + "; ".join(bad))


def sink_overwrite(df: DataFrame, path: str) -> None:
    """Create or replace the table with the frame's rows and columns."""
    df.write.mode("overwrite").parquet(path)


def sink_append(df: DataFrame, path: str) -> None:
    """Append under the existing schema; a batch with new or retyped columns is refused."""
    spark = df.sparkSession
    current = table_schema(spark, path)
    if current is not None:
        extra = [c for c in df.columns if c not in current.fieldNames()]
        if extra:
            raise SchemaConflict(f"new columns not admitted: {extra}")
        check_compatible(df.schema, current)
    df.write.mode("append").parquet(path)


def sink_append_evolve(df: DataFrame, path: str) -> None:
    """Append and admit new columns (older rows read NULL); refuse conflicting types first."""
    check_compatible(df.schema, table_schema(df.sparkSession, path))
    df.write.mode("append").parquet(path)


def with_columns_of(df: DataFrame, schema: StructType | None) -> DataFrame:
    """The frame with every column of `schema` it lacks added as NULL (old columns kept)."""
    if schema is None:
        return df
    empty = df.sparkSession.createDataFrame([], schema)
    return df.unionByName(empty, allowMissingColumns=True)


def sink_overwrite_evolve(df: DataFrame, path: str, staging_path: str | None = None) -> None:
    """Replace the rows; the schema becomes the old columns plus the new ones.

    When the new rows are computed from the table itself, give `staging_path`: they are
    written there first and swapped in only after a full write, since a folder cannot be
    overwritten while it is being read. Otherwise the table is overwritten in place.
    """
    spark = df.sparkSession
    current = table_schema(spark, path)
    out = with_columns_of(df, current)
    check_compatible(out.schema, current)
    if staging_path is None:
        out.write.mode("overwrite").parquet(path)
        return
    out.write.mode("overwrite").parquet(staging_path)
    replace_table(spark, staging_path, path)


def replace_table(spark: SparkSession, new_path: str, table_path: str) -> str | None:
    """Make a fully written folder the table: the old folder is renamed aside, kept.

    Returns the folder the old table now lives in, or None if there was none.
    """
    fs, dst, jvm = _jvm_fs(spark, table_path)
    src = jvm.org.apache.hadoop.fs.Path(new_path)
    if not fs.exists(src):
        raise FileNotFoundError(new_path)
    aside = None
    if fs.exists(dst):
        n = 0
        while True:
            candidate = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}.previous-{n}")
            if not fs.exists(candidate):
                break
            n += 1
        if not fs.rename(dst, candidate):
            raise OSError(f"could not move {table_path} aside")
        aside = candidate.toString()
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {new_path} to {table_path}")
    return aside


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made for its own use."""
    fs, made, _ = _jvm_fs(spark, path)
    fs.delete(made, True)


@dataclass(frozen=True)
class ExportResult:
    table_name: str
    status: str
    rows_written: int
    error_message: str | None


def export_table(df: DataFrame, path: str, name: str) -> ExportResult:
    """Write one table to its own Parquet folder (overwrite) and count what it holds.

    The row count comes from an observation taken during the write, so the table is
    computed once. Errors are caught and reported, so other tables can continue.
    """
    from pyspark.sql import Observation

    try:
        obs = Observation(f"export_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return ExportResult(name, "SUCCESS", int(obs.get["rows"]), None)
    except Exception as exc:
        return ExportResult(name, "FAILED", 0, f"{type(exc).__name__}: {exc}")


def export_stored(spark: SparkSession, stored: str, path: str, name: str) -> ExportResult:
    """Copy a stored table's rows and columns to its own Parquet folder, replacing it when the copy is whole."""
    incoming = f"{path}.incoming-{uuid.uuid4().hex}"
    try:
        result = export_table(read_table(spark, stored), incoming, name)
        if result.status == "SUCCESS":
            replace_table(spark, incoming, path)
        else:
            remove_folder(spark, incoming)
        return result
    except Exception as exc:
        return ExportResult(name, "FAILED", 0, f"{type(exc).__name__}: {exc}")
