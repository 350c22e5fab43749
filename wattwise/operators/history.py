"""Table history without a transaction log: snapshot tables, upserts and SCD2 versions.

Snapshots of an append-only table are stored once per row: each row carries the first
snapshot that holds it (`added_in`), and the table is partitioned by it. Snapshot v is
the rows with added_in <= v, a partition-pruned read; nothing is copied per version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class SnapshotNotFound(LookupError):
    """No snapshot matches the requested version or time."""


# ---------------------------------------------------------------- snapshot calendar

def month_index(ts, origin: dt.date) -> F.Column:
    """Whole months from `origin`'s month to the month of `ts` (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) - F.lit(origin.year)) * 12 + (F.month(c) - F.lit(origin.month))


def snapshot_times(first: dt.datetime, count: int) -> list[dt.datetime]:
    """Times of `count` monthly snapshots starting at `first` (the first instant of a month)."""
    out = []
    y, m = first.year, first.month
    for _ in range(count):
        out.append(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def snapshot_calendar(spark: SparkSession, first: dt.datetime, count: int) -> DataFrame:
    """snapshot_id, snapshot_ts of each monthly snapshot (a small parameter table)."""
    origin = first.date()
    ids = spark.range(count).withColumnRenamed("id", "snapshot_id")
    ts = F.make_timestamp(
        F.lit(origin.year) + F.floor((F.lit(origin.month - 1) + F.col("snapshot_id")) / 12).cast("int"),
        (F.pmod(F.lit(origin.month - 1) + F.col("snapshot_id"), F.lit(12)) + 1).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"),
    )
    return ids.select(F.col("snapshot_id").cast("bigint"), ts.alias("snapshot_ts"))


def tag_first_snapshot(df: DataFrame, first: dt.datetime, count: int, time_col: str = "landed_at") -> DataFrame:
    """Rows with `added_in`, the first monthly snapshot taken after they landed.

    Snapshot i is taken at the first instant of the month `first` + i months and holds
    rows that landed strictly before it. Rows landing after the last snapshot are left out.
    """
    origin = (first.replace(day=1) - dt.timedelta(days=1)).replace(day=1).date()
    # A row landed in month m (counted from the month before the first snapshot) is first
    # held by snapshot m: that snapshot is taken at the start of the following month.
    idx = F.greatest(month_index(time_col, origin), F.lit(0)).cast("bigint")
    return df.withColumn("added_in", idx).filter(F.col("added_in") < F.lit(count))


def write_snapshot_table(df: DataFrame, path: str, first: dt.datetime, count: int) -> None:
    """Store the rows once, partitioned by the first snapshot that holds them."""
    tag_first_snapshot(df, first, count).write.mode("overwrite").partitionBy("added_in").parquet(path)


def snapshot_history(snaps: DataFrame, calendar: DataFrame) -> DataFrame:
    """snapshot_id, snapshot_ts, row_count of every snapshot (0 allowed), ascending.

    Rows are counted per partition first; the running total then runs over one row per
    snapshot, a table whose size is the number of snapshots, not of rows.
    """
    added = snaps.groupBy("added_in").agg(F.count(F.lit(1)).alias("n"))
    per = calendar.join(added, calendar.snapshot_id == added.added_in, "left")
    running = Window.orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "snapshot_id", "snapshot_ts",
        F.coalesce(F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias("row_count"),
    ).orderBy("snapshot_id")


def snapshot_at_version(snaps: DataFrame, version: int, versions: list[int]) -> DataFrame:
    """The rows of snapshot `version`, with snapshot_id; an unknown version is an error."""
    if version not in versions:
        raise SnapshotNotFound(f"snapshot {version} does not exist (have {min(versions)}..{max(versions)})")
    return snaps.filter(F.col("added_in") <= F.lit(version)).drop("added_in").withColumn(
        "snapshot_id", F.lit(version).cast("bigint")
    )


def version_as_of(times: list[dt.datetime], as_of: dt.datetime) -> int:
    """The newest snapshot taken at or before `as_of`; an earlier time is an error."""
    eligible = [i for i, t in enumerate(times) if t <= as_of]
    if not eligible:
        raise SnapshotNotFound(f"no snapshot at or before {as_of.isoformat()}")
    return max(eligible)


def retained_versions(times: list[dt.datetime], now: dt.datetime, hours: float) -> list[int]:
    """Snapshots that were current at some instant in [now - hours, now], the newest always.

    A snapshot is kept when taken inside the window or when it is the newest one at or
    before the window's start.
    """
    start = now - dt.timedelta(hours=hours)
    keep = {i for i, t in enumerate(times) if start <= t <= now}
    before = [i for i, t in enumerate(times) if t <= start]
    if before:
        keep.add(max(before))
    if times:
        keep.add(len(times) - 1)
    return sorted(keep)


# ---------------------------------------------------------------- upserts

def latest_batch_per_key(changes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of each key's latest batch, batches ordered by `order` (e.g. landed_at, source_file).

    The latest batch per key is found with a partial aggregate (max of a struct), then
    joined back; no window over a key's rows is needed.
    """
    batch = F.struct(*[F.col(c) for c in order])
    latest = changes.groupBy(*keys).agg(F.max(batch).alias("__latest"))
    tagged = changes.withColumn("__batch", batch)
    cond = [tagged[k].eqNullSafe(latest[k]) for k in keys] + [tagged["__batch"] == latest["__latest"]]
    return tagged.join(latest, cond, "left_semi").drop("__batch")


def merge_upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the target rows of every key present in `changes`, and insert new keys.

    Target rows whose key occurs in the batch are removed, then all batch rows added, so
    merging the same batch twice changes nothing.
    """
    kept = target.join(changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes, allowMissingColumns=True)


def merge_batches(target: DataFrame, batches: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge several batches in one pass: per key, the rows of its latest batch win.

    The target's rows still carry their own batch, so a batch that arrives after a later one
    was merged replaces nothing. Batches may thus be merged in any order.
    """
    newest = latest_batch_per_key(batches, keys, order)
    batch_of = lambda df, name: df.groupBy(*keys).agg(F.max(F.struct(*order)).alias(name))
    won = batch_of(newest, "__new").join(batch_of(target, "__old"), keys, "left").filter("__old IS NULL OR __new >= __old")
    return merge_upsert(target, newest.join(won, keys, "left_semi"), keys)


# ---------------------------------------------------------------- SCD2 versions

def scd2_versions(batches: DataFrame, keys: list[str], tracked: list[str],
                  batch_time: str = "landed_at", batch_order: list[str] | None = None) -> DataFrame:
    """Version history of each key over all its change batches, whatever order they are given in.

    Batches count in `batch_order`. One opens a version for each distinct tracked tuple that
    equals no current version; if any opens, current versions not repeated in the batch
    close at the batch's time. A batch that brings nothing new changes nothing. NULL equals NULL.

    Which batches change a key's versions depends on all earlier ones, so they are folded in
    order over hashes of their tuples: one short list per key, bounded by the number of its
    batches. A version then spans the neighbouring changes that contain its tuple.
    """
    order = batch_order or [batch_time, "source_file"]
    # Adding zero makes -0.0 and 0.0 alike, as they are when compared.
    plain = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in batches.select(*tracked).dtypes]
    rows = (batches.select(*keys, F.struct(*order).alias("__batch"), F.struct(*plain).alias("__values"))
            .withColumn("__id", F.md5(F.to_json("__values"))).dropDuplicates([*keys, "__batch", "__id"]))
    lists = (rows.groupBy(*keys, "__batch").agg(F.collect_set("__id").alias("ids"))
             .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("__batch", "ids"))).alias("__all")))
    numbered = F.transform("__all", lambda b, i: F.struct(i.alias("i"), b["ids"].alias("ids")))
    start = F.struct(F.array().cast("array<string>").alias("current"), F.array().cast("array<int>").alias("changes"))
    folded = F.aggregate(numbered, start, lambda state, b: F.when(F.size(F.array_except(b["ids"], state["current"])) == 0, state).otherwise(
        F.struct(b["ids"].alias("current"), F.concat(state["changes"], F.array(b["i"])).alias("changes"))))
    change = F.transform(folded["changes"], lambda i: F.element_at("__all", i + 1)["__batch"])
    changes = (lists.select(*keys, change.alias("__changes")).select(*keys, "__changes", F.posexplode("__changes").alias("__n", "__batch"))
               .select(*keys, "__n", "__batch", F.try_element_at("__changes", F.col("__n") + 2)[batch_time].alias("__next")))

    spans = Window.partitionBy(*keys, "__id").orderBy("__n")
    return (rows.join(changes, [*keys, "__batch"]).withColumn("__span", F.col("__n") - F.row_number().over(spans))
            .groupBy(*keys, "__id", "__span").agg(F.first("__values").alias("__values"), F.min(f"__batch.{batch_time}").alias("effective_date"),
                                                 F.max_by("__next", "__n").alias("end_date"))
            .select(*keys, "__values.*", "effective_date", "end_date", F.col("end_date").isNull().alias("is_current")))
