"""Mix sources to target weights: how many copies of each document the mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.common import WORD, broadcast_if_small, stored, table

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all documents' size.
SHARE = 1.5
#: No document is taken more often than this.
MOST_COPIES = 2.0
#: Documents whose fractions one node of the reduction tree settles.
FAN_IN = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target of each source, from one row per source (source, source_size, units).

    The mix is shared out by weight. A target stops at `MOST_COPIES` times its source's
    size, and what is left over goes to the others by weight. That is one water level:
    each target is the lower of its stop and weight times level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = sizes.select("*", turn.alias("s"), F.get(weights, turn % len(WEIGHTS)).alias("weight"),
                           (F.col("source_size") * MOST_COPIES).alias("stop"))
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("stop") / F.col("weight"), "s").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("stop").over(fuller), F.lit(0.0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = weighed.withColumn("level", rest / rest_weight)
    target = F.least("stop", F.col("weight") * F.max("level").over(everything))
    rate = F.when(F.col("source_size") > 0, F.least(target / F.greatest("source_size", F.lit(1)), F.lit(MOST_COPIES)))
    return levels.select("s", "source", "source_size", "units", target.alias("target"), F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A repeatable number from 0 to 1, drawn by hashing."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0**53)


def _settle(state: Column, new: Column) -> Column:
    """Pair the open document of `state` with a new one, so that one of them is settled.

    Size times fraction moves from one to the other until a fraction is 0 or 1. The
    direction is drawn so that each fraction keeps its expected value.
    """
    old = state["open"]
    old_has, old_lacks = old["size"] * old["p"], old["size"] * (1 - old["p"])
    new_has, new_lacks = new["size"] * new["p"], new["size"] * (1 - new["p"])
    rise, fall = F.least(old_lacks, new_has), F.least(old_has, new_lacks)
    rises = new["luck"] * (rise + fall) < fall
    old_ends = F.when(rises, old_lacks <= new_has).otherwise(old_has <= new_lacks)
    moved = F.when(rises, rise).otherwise(-fall)

    def left(doc: Column, change: Column) -> Column:
        p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), doc["p"] + change / doc["size"]))
        return F.struct(doc["luck"].alias("luck"), doc["id"].alias("id"), doc["size"].alias("size"), p.alias("p"))

    def end(doc: Column, more: Column) -> Column:
        return F.array(F.struct(doc["id"].alias("id"), doc["size"].alias("size"), more.cast("int").alias("more")))

    first = old.isNull()
    return F.struct(
        F.when(first, new).when(old_ends, left(new, -moved)).otherwise(left(old, moved)).alias("open"),
        F.when(first, state["done"]).when(old_ends, F.concat(state["done"], end(old, rises)))
        .otherwise(F.concat(state["done"], end(new, ~rises))).alias("done"))


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size: Column, seed: int = 9) -> DataFrame:
    """Copies of each document, as (id, source, size, source_size, target, copies).

    A source's copies add up to its target size, but for at most one document's share.
    Rows with the same id and source count as one document. A null source is a source of
    its own, last in order; null sizes count as 0; documents of size 0 are drawn one by
    one. Runs over the same rows give the same mix. An empty table gives no rows.

    All documents of a source are due the same number of copies. Its whole part is
    granted; the fractions are rounded against each other in groups of `FAN_IN`. Each
    group leaves one open fraction for the next level of the tree, until a source has one
    left, which is drawn.
    """
    units = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
                   .groupBy("source", "id").agg(F.sum("size").alias("size")), "mix-units")
    sources = stored(source_targets(units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("units"))), "mix-sources")
    few = broadcast_if_small(sources)
    due = units.alias("u").join(few.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source"))).select(
        "s", "id", "size", (F.col("rate") - F.floor("rate")).alias("p"), _uniform(F.col("id"), F.lit(seed)).alias("luck"),
        F.floor(_uniform(F.col("id"), F.lit(seed + 1)) * F.ceil(F.col("units") / FAN_IN)).alias("node"))
    settled = [due.filter("size = 0").select("s", "id", "size", (F.col("luck") < F.col("p")).cast("int").alias("more"))]
    open_docs, most = due.filter("size > 0"), sources.agg(F.max("units")).first()[0] or 0
    id_type = dict(due.dtypes)["id"]
    start = F.struct(F.lit(None).cast(f"struct<luck:double,id:{id_type},size:bigint,p:double>").alias("open"),
                     F.array().cast(f"array<struct<id:{id_type},size:bigint,more:int>>").alias("done"))
    while most > 1:
        group = F.array_sort(F.collect_list(F.struct("luck", "id", "size", "p")))
        level = stored(open_docs.groupBy("s", "node").agg(F.aggregate(group, start, _settle).alias("r")), "mix-level")
        settled.append(level.select("s", F.inline("r.done")))
        # Each level draws new numbers, so that none is used twice.
        open_docs = level.select("s", (F.col("node") / FAN_IN).cast("long").alias("node"), "r.open.*").withColumn(
            "luck", _uniform(F.col("id"), F.lit(seed + 1 + len(settled))))
        most = -(-most // FAN_IN)
    settled.append(open_docs.select("s", "id", "size", (F.col("luck") < F.col("p")).cast("int").alias("more")))
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.union(more)
    return mixed.join(few, "s").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.floor("rate") + F.col("more")).cast("int").alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    mix = mix_sources(table(spark, folder, "documents"), "doc_id", "source", words)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
