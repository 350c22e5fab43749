"""Deal rows into shards as one uniform shuffle of the whole table, with exact shard sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.common import broadcast_if_small, stored, table

#: Rows of one shard that a task sorts at a time.
PIECE_ROWS = 10_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows, taken without replacement, are among the `good` ones.

    Inverts the distribution over twelve standard deviations around its mean, which works
    for counts of any size.
    """
    total = good + bad
    lowest, highest = max(0, draws - bad), min(good, draws)
    if lowest == highest:
        return lowest
    mean = draws * good / total
    reach = 12 * (mean * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5 + 12
    k = np.arange(max(lowest, int(mean - reach)), min(highest, int(mean + reach)) + 1, dtype=np.float64)
    step = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(step)])
    p = np.exp(log_p - log_p.max())
    return int(k[np.searchsorted(np.cumsum(p), rng.random() * p.sum(), side="right").clip(max=len(k) - 1)])


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(counts)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    sent = np.zeros((len(counts), shards), dtype=np.int64)
    for i, count in enumerate(counts):
        left = sum(room)
        for j in range(shards):
            sent[i, j] = hypergeometric(rng, room[j], left - room[j], count)
            left -= room[j]
            count -= sent[i, j]
            room[j] -= sent[i, j]
    return sent


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 20) -> DataFrame:
    """All rows and columns, with `shard` (from 0) and `slot` (the row's place in its shard).

    Every assignment of rows to places is equally likely, shard sizes differ by one at
    most, and slots have no gaps. Nulls, repeated rows and long texts are carried along
    unchanged; an empty table stays empty. Input columns named shard or slot are
    replaced.

    Each partition is put in random order and stored. The driver then draws how many of
    its rows go to which shard, from the partitions' row counts alone; a partition's
    first rows go to shard 0, the next to shard 1 and so on. In each shard the rows are
    ordered by a second random key, in pieces that stay small however large a shard is.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    local = stored(
        rows.select(F.struct(*columns).alias("row"), F.rand(seed).alias("key")).sortWithinPartitions("key")
        .select("row", F.monotonically_increasing_id().alias("place")), "local-order")
    part, position = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    counts = local.groupBy(part.alias("part")).count().orderBy("part").collect()
    sent = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = rows.sparkSession.createDataFrame(
        [(r["part"], [int(x) for x in np.cumsum(s)]) for r, s in zip(counts, sent)], "part long, ends array<long>")

    piece_count = max(1, -(-int(sent.sum()) // (shards * PIECE_ROWS)))
    key = F.xxhash64("place", F.lit(seed))
    piece = F.floor(F.shiftrightunsigned(key, 11) * (piece_count / 2.0**53))
    def dealt(frame: DataFrame) -> DataFrame:
        return (frame.withColumn("part", part).join(F.broadcast(ends) if len(counts) <= 100_000 else ends, "part")
                .withColumn("shard", F.size(F.filter("ends", lambda end: end <= position)))
                .withColumn("key", key).withColumn("piece", piece))

    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(dealt(local.select("place")).groupBy("shard", "piece").count()
                    .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), "starts")
    order = Window.partitionBy("shard", "piece").orderBy("key", "place")
    return (dealt(local).join(broadcast_if_small(starts), ["shard", "piece"])
            .withColumn("slot", F.col("start") + F.row_number().over(order) - 1)
            .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
