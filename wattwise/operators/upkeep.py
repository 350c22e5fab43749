"""Table upkeep: rewrite a table into fewer, larger files, or cluster it by a key.

Both write to a new place, which readers of the table see only after a full write.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wattwise.sources.tables import remove_folder


def compact_files(df: DataFrame, dest: str, n_files: int = 8) -> None:
    """The same rows in at most `n_files` files of roughly equal size.

    A round-robin repartition balances rows across small files (Spark sorts rows before the
    round-robin, so a retried task reproduces its output), which are then joined. So a task that
    writes a large file reads its share as compressed columns, several times smaller than shuffled rows.
    """
    spark = df.sparkSession
    pieces = f"{dest}.pieces-{uuid.uuid4().hex}"
    per_file = math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / n_files)
    try:
        (df.repartition(n_files * per_file).withColumn("__file", F.pmod(F.spark_partition_id(), F.lit(n_files)))
         .write.partitionBy("__file").parquet(pieces))
        stored = spark.read.schema(StructType(df.schema.fields + [StructField("__file", IntegerType())])).parquet(pieces)
        files = [stored.filter(F.col("__file") == n).drop("__file").coalesce(1) for n in range(n_files)]
        reduce(DataFrame.union, files).write.mode("overwrite").parquet(dest)
    finally:
        remove_folder(spark, pieces)


def cluster_by_key(df: DataFrame, dest: str, key: str, n_files: int | None = None, tiebreak: list[str] | None = None) -> None:
    """Rows of one key stored together: file key ranges do not overlap, rows sorted in a file.

    Range partitioning samples the key to cut the table into ranges: `n_files` of them, or
    as many as the session's shuffles have, joined where they would be small. The
    tiebreak columns let the range boundaries fall inside one very large key, so a key
    holding a large share of the rows spans consecutive files instead of filling one.
    NULL keys sort first and have no tiebreak, so that one file holds them all. Parquet
    min/max statistics then let readers skip files.
    """
    order = [F.col(key).asc_nulls_first()] + [F.when(F.col(key).isNotNull(), F.col(c)).asc_nulls_first() for c in (tiebreak or [])]
    ranges = df.repartitionByRange(n_files, *order) if n_files else df.repartitionByRange(*order)
    ranges.sortWithinPartitions(*order).write.mode("overwrite").parquet(dest)
