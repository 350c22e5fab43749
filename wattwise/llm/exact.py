"""Exact duplicates: a content sort puts equal texts side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.common import BLANKS, stored, table

#: Parts into which the copies of one text are dealt, so that no task gets them all.
PARTS = 64
#: Leading characters that order the texts; texts that share them are ordered by hash.
SORT_CHARS = 24


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays for every group of equal texts.

    Texts are equal when they are identical without ASCII white space; null counts as
    empty. The row with the longest original text stays, then the one with the smallest
    id. Rows that share an id are counted singly and get the same answer; a null id
    comes after all others. Returns (id, keep_id, group_size, kept, text_sha256), one row
    for each input row. Other columns are ignored.

    Sampled splitters deal the texts into ranges, each range is sorted (spilling to disk
    where needed), and neighbouring texts are compared in full. The splitters hold a
    text's first characters and hash instead of the whole text, so that the driver's
    sample stays small. The copies of one text are sorted in up to `PARTS` runs, each of
    which names its best row; only these rows meet again to choose the one that stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.translate(text, BLANKS, "").alias("body"), F.length(text).alias("size"))
    rows = rows.select("id", "size", "body", F.substring("body", 1, SORT_CHARS).alias("head"),
                       F.xxhash64("body").alias("tail"), F.pmod(F.xxhash64("id", "size"), F.lit(PARTS)).alias("part"))
    # The smallest rank stays: the longer text, then any id before none, then the smaller id.
    rank = F.struct((-F.col("size")).alias("shortness"), F.col("id").isNull().alias("nameless"), "id")
    run = Window.partitionBy("head", "tail", "part", "body")
    runs = stored(
        rows.repartitionByRange("head", "tail", "part")
        .select("id", "part", F.min(rank).over(run).alias("best"), F.count("*").over(run).alias("n"),
                F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")), "sorted-texts")
    group = Window.partitionBy("text_sha256")
    winners = (runs.groupBy("text_sha256", "part").agg(F.first("best").alias("best"), F.first("n").alias("n"))
               .select("text_sha256", "part", F.min("best").over(group)["id"].alias("keep_id"),
                       F.sum("n").over(group).alias("group_size")))
    return (runs.join(winners, ["text_sha256", "part"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts among all documents, and the document of each group that stays."""
    return exact_duplicates(table(spark, folder, "documents"))
