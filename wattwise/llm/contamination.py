"""Find benchmark items in documents with SimHash fingerprints of item-sized windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.common import broadcast_if_small, stored, table

#: Words of a shingle, and the least similarity of a passage and an item.
SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints that differ in at most this many bits are compared in full. Of 8 blocks of
#: 8 bits one then differs in two bits at most.
RADIUS = 23
#: Up to so many shingles are counted with three counters in a long; longer texts with two.
NARROW = 1 << 18


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and spacing do not count."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column) -> Column:
    """Hash of each run of `SHINGLE` words, in order; shorter texts are one run."""
    runs = F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(1), runs), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))).otherwise(
        F.array().cast("array<bigint>"))


def _majorities(hashes: Column, width: int, majority: int) -> Column:
    """Majority of each bit over up to 2**majority hashes, with counters of `width` bits side by side in a long."""
    lanes = sum(1 << i for i in range(0, 64, width))
    half = F.floor(F.size(hashes) / 2)

    def bits(lane: int) -> Column:
        total = F.aggregate(hashes, F.lit(0).cast("long"), lambda s, h: s + F.shiftrightunsigned(h, lane).bitwiseAND(F.lit(lanes)))
        # A counter above half reaches the majority bit.
        carried = total + (F.lit((1 << majority) - 1) - half) * F.lit(lanes)
        return F.shiftleft(F.shiftrightunsigned(carried, majority).bitwiseAND(F.lit(lanes)), lane)

    return reduce(lambda a, b: a.bitwiseOR(b), [bits(lane) for lane in range(width)])


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes, repeats included."""
    return F.when(F.size(hashes) <= NARROW, _majorities(hashes, 22, 18)).otherwise(_majorities(hashes, 32, 30))


def _blocks(fp: Column) -> Column:
    """The 8 blocks of a fingerprint, each with its place."""
    return F.array(*[F.shiftrightunsigned(fp, 8 * b).bitwiseAND(F.lit(255)) + 256 * b for b in range(8)])


def _first_near_block(differing: Column) -> Column:
    """The first block with at most two differing bits."""
    near = [F.when(F.bit_count(F.shiftrightunsigned(differing, 8 * b).bitwiseAND(F.lit(255))) <= 2, b) for b in range(8)]
    return F.coalesce(*near)


def _runs(words: Column) -> Column:
    """Shingles of a text with so many words."""
    return F.greatest(words - (SHINGLE - 1), F.lit(1))


def _window_starts(at: Column, runs: Column, total: Column) -> Column:
    """Where windows begin that hold enough shared shingles to be similar to an item of `runs` shingles.

    `at` lists the places of shared shingles in a text of `total` shingles, ascending. A window of w
    shingles that has similarity s with the item shares at least s / (1 + s) * (w + runs) of them.
    """
    wide = F.least(runs, total)
    least = F.ceil((wide + runs) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6).cast("int")

    def begun_by(k: Column) -> Column:
        """Windows whose first shared shingle is the k-th and which reach the last one needed."""
        low = F.greatest(F.when(k > 1, F.element_at(at, F.greatest(k - 1, F.lit(1))) + 1).otherwise(0), F.element_at(at, k + least - 1) - wide + 1)
        high = F.least(F.element_at(at, k), total - wide)
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    enough = F.size(at) >= least
    return F.when(enough, F.flatten(F.transform(F.sequence(F.lit(1), F.when(enough, F.size(at) - least + 1).otherwise(1)), begun_by)))


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """Passages that repeat an item, as (doc_id, item_id, start_word, n_words, similarity).

    One row for each document and item: the most similar passage that is as long as the
    item, the first one of equals. Similarity is the weighted Jaccard similarity of 5-word
    shingles, each weighted by how often it occurs; `SIMILARITY` or more counts. Null and
    empty texts, on either side, match nothing; items shorter than a shingle match where
    a document consists of the same words. Rows that share an id count as one document;
    rows without one are left out. Other columns are ignored.

    A similar passage shares 8 of 9 shingles with its item, so only windows in which so many
    occur in items of that length are fingerprinted; phrases that many items share don't add
    any. Blocks of the fingerprints find all pairs within `RADIUS` bits, and those are
    compared in full.
    """
    known = stored(items.select(F.col(item_id).alias("item"), plain_words(F.col(text_col)).alias("words"))
                   .select("item", F.size("words").alias("n"), shingles(F.col("words")).alias("hashes")).filter("n > 0")
                   .withColumn("item_fp", simhash(F.col("hashes"))), "items")
    marks = broadcast_if_small(stored(
        known.select(F.explode_outer("hashes").alias("h"), "n").groupBy("h").agg(F.collect_set("n").alias("sizes")), "item-shingles"))
    # Rows that share an id are told apart by their text.
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("body"))
    hashed = lambda rows: rows.withColumn("words", plain_words(F.col("text"))).withColumn("hashes", shingles(F.col("words"))).drop("text", "words")
    def of_texts(found: DataFrame) -> DataFrame:
        """Hashes of the texts in which something was found, each text once."""
        few = broadcast_if_small(found.select("doc", "body"))
        return hashed(texts.join(few, ["doc", "body"], "left_semi").dropDuplicates(["doc", "body"])).join(found, ["doc", "body"])

    shared = (hashed(texts).select("doc", "body", F.size("hashes").alias("total"), F.posexplode_outer("hashes").alias("at", "h")).join(marks, "h")
              .select("doc", "body", "total", "at", F.explode_outer("sizes").alias("n"))
              .groupBy("doc", "body", "total", "n").agg(F.sort_array(F.collect_set("at")).alias("at")))
    hits = stored(shared.withColumn("starts", _window_starts(F.col("at"), _runs(F.col("n")), F.col("total"))).filter(F.size("starts") > 0)
                  .groupBy("doc", "body").agg(F.collect_list(F.struct("n", "starts")).alias("hits")), "shared-shingles")
    windows = (of_texts(hits).withColumn("hit", F.explode_outer("hits")).drop("hits").withColumn("start", F.explode_outer("hit.starts"))
               .select("doc", "body", "start", "hit.n", simhash(F.slice("hashes", F.col("start") + 1, _runs(F.col("hit.n")))).alias("fp")))

    nearby = F.array(F.lit(0), *[F.lit(1 << a | 1 << b) for a in range(8) for b in range(a + 1)])
    index = broadcast_if_small(stored(
        known.select("item", "n", "item_fp", F.explode_outer(_blocks(F.col("item_fp"))).alias("block"))
        .select("item", "n", "item_fp", F.explode_outer(nearby).alias("flip"), "block")
        .select("item", "n", "item_fp", F.col("block").bitwiseXOR(F.col("flip").cast("long")).alias("block")), "item-blocks"))
    close = stored(
        stored(windows, "windows").withColumn("block", F.explode_outer(_blocks(F.col("fp")))).join(index, ["n", "block"])
        .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
        # A pair that meets in several blocks is kept for the first of them.
        .withColumn("met", _first_near_block(F.col("fp").bitwiseXOR(F.col("item_fp"))))
        .filter(F.col("met") == F.shiftright("block", 8)).groupBy("doc", "body").agg(F.collect_list(F.struct("item", "start", "n")).alias("pairs")), "close-windows")

    counted = (of_texts(close).withColumn("pair", F.explode_outer("pairs")).drop("pairs")
               .select("doc", "body", "pair.*", F.slice("hashes", F.col("pair.start") + 1, _runs(F.col("pair.n"))).alias("hashes"))
               .select("doc", "body", "item", "start", "n", F.size("hashes").alias("size"), F.explode_outer("hashes").alias("h"))
               .groupBy("doc", "body", "item", "start", "n", "size", "h").agg(F.count("*").alias("times")))
    item_counts = broadcast_if_small(stored(
        known.select("item", F.size("hashes").alias("item_size"), F.explode_outer("hashes").alias("h")).groupBy("item", "item_size", "h")
        .agg(F.count("*").alias("item_times")), "item-counts"))
    common = F.sum(F.least("times", "item_times"))
    return (counted.join(item_counts, ["item", "h"]).groupBy("doc", "body", "item", "start", "n", "size", "item_size")
            .agg((common / (F.col("size") + F.col("item_size") - common)).alias("similarity")).filter(F.col("similarity") >= SIMILARITY)
            .groupBy("doc", "item").agg(F.min(F.struct((-F.col("similarity")).alias("minus"), "start", "n")).alias("best"))
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), F.col("best.start").alias("start_word"),
                    F.col("best.n").alias("n_words"), (-F.col("best.minus")).alias("similarity")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
