"""From raw documents to shuffled training shards, one stored stage after another.

`run` applies the stages to the documents of a folder. Each stage takes (spark, docs,
folder) and returns a DataFrame, which is written as Parquet and read again as the next
stage's docs. All stages but the last keep the documents' columns.

Documents without a doc_id are told apart by their text. Repeated rows of one document are
judged alike. Texts of any length are read whole, ids may be numbers or texts, and further columns may
have any names. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm import contamination, mixing, sharding, simhash, toxicity
from wattwise.llm.common import WORD, named, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; null and empty texts stay."""
    model = toxicity.learn(docs, table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity_score(model, F.col("text"), spark) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Rows that share an id but not their text are documents of their own. Null and empty texts
    are alike, so that one of them stays.
    """
    rows = named(docs).withColumn("key", F.struct("key", F.xxhash64("row.text").alias("text")))
    groups = simhash.near_duplicates(rows.select("key", "row.text"), "key")
    kept = groups.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark; null and empty texts stay."""
    rows = named(docs)
    found = contamination.find_items(rows.select("key", "row.text"), table(spark, folder, "benchmark"), "key")
    return rows.join(stored(found.select("key").distinct(), "contaminated"), "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares of words.

    Documents without a source are a source of their own; those without a word are
    drawn one by one.
    """
    rows = named(docs)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    taken = mixing.mix_sources(rows.select("key", "row.source", "row.text"), "key", "source", words).filter("copies > 0")
    copies = taken.select(F.col("key").alias("taken"), "source", "copies")
    return (rows.join(copies, (F.col("key") == F.col("taken")) & F.col("row.source").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its slot in a uniform shuffle of all of them."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
