"""Helpers the corpus operators share: tables, word rules, stored intermediate results.

The operators unnest lists with the `outer` form of explode. For the plain form Spark adds a
filter on the list's size below the steps that make the list, and so makes it twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattwise.session import new_workspace

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The characters between words.
BLANKS = " \t\n\x0b\f\r"
#: Rows of a table that may be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` into the cluster's shared folder and read it back.

    This cuts the lineage: what was written survives lost executors, and readers see the
    same rows each time.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast for a stored table whose counted rows allow one."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def first_by_hash(rows: DataFrame, group: str, n: int) -> DataFrame:
    """A repeatable sample of `n` doc_ids in each group: those whose hashes are smallest."""
    # Hashes spread evenly, so a bound on them leaves about twice the rows that are needed.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0**53)
    sizes = broadcast_if_small(stored(rows.groupBy(group).agg(F.count("*").alias("_size")), "group-sizes"))
    few = rows.join(sizes, group).withColumn("_draw", draw).filter(F.col("_draw") * F.col("_size") < 2 * n + 20)
    order = Window.partitionBy(group).orderBy("_draw", "doc_id")
    return few.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).select(rows.columns)


def named(docs: DataFrame) -> DataFrame:
    """Whole documents as `row`, each with a `key` that names it: its doc_id, or else its text's hash.

    Kept in a column of their own, the documents' columns may have any names.
    """
    kind = docs.schema["doc_id"].dataType
    other = F.xxhash64("text", F.lit("no id"))
    key = F.coalesce("doc_id", other.cast("string") if isinstance(kind, StringType) else other)
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of sorted batches, one table for each value of `key` (which has no nulls)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key)
        cuts = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1 if batch.num_rows else []
        for start, end in pairwise([0, *(int(c) for c in cuts), batch.num_rows]):
            if held and end > start and held[-1].column(key)[-1] != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
