"""Silver steps: cast, parse, validate, deduplicate, key and stamp a landed feed.

Every step is a narrow projection or filter except deduplication, which Spark plans as
a hash aggregate over all columns (partial aggregation before the shuffle). Steps keep
the columns they do not know about, so new landed columns pass through to silver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wattwise.feeds import Feed
from wattwise.functions.parsing import decimal_or_null, event_time
from wattwise.functions.text import standardized


def run_time(run_ts: dt.datetime | None) -> Column:
    """The run's clock as a column: the given instant, or the query's current time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def cast_measures(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Decimal text to double in place; 'NaN' to NaN; other text to NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: decimal_or_null(c) for c in present})


def parse_event_time(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Day-first text to a timestamp in place; text that does not parse becomes NULL."""
    return df.withColumn(col, event_time(col, pattern))


def require_not_null(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows where any mandatory column is NULL; empty text passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def require_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Keep rows with col >= 0: zero and NaN pass, NULL and negatives do not."""
    return df.filter(F.col(col) >= F.lit(0.0))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def add_surrogate_key(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """A unique bigint per row, with gaps; no shuffle and no single-partition numbering."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start).cast("bigint"))


def stamp_validity(df: DataFrame, run_ts: dt.datetime | None, start_col: str, end_col: str) -> DataFrame:
    """Open validity on every row: start = run time, end NULL, is_current true."""
    return df.withColumns({
        start_col: run_time(run_ts),
        end_col: F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    })


def current_rows(df: DataFrame) -> DataFrame:
    """Rows whose validity is open (is_current true)."""
    return df.filter(F.col("is_current"))


def standardize_text(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Trim, squeeze inner white space, upper-case and blank-to-NULL the given columns."""
    return df.withColumns({c: standardized(c) for c in cols if c in df.columns})


def typed(df: DataFrame, feed: Feed) -> DataFrame:
    """Measures cast and the event time parsed, all other columns unchanged."""
    out = cast_measures(df, feed.measures)
    if feed.has_event_time and "timestamp" in out.columns:
        out = parse_event_time(out, "timestamp", feed.time_pattern)
    return out


def validity_rule(feed: Feed) -> Column:
    """The silver validation predicate of a feed, over typed columns."""
    cond = F.lit(True)
    for c in feed.required:
        cond = cond & F.col(c).isNotNull()
    if feed.has_event_time:
        cond = cond & F.col("timestamp").isNotNull()
    if feed.name == "energy":
        cond = cond & (F.col("energy_usage_kwh") >= F.lit(0.0))
    return cond


def validated(df: DataFrame, feed: Feed) -> DataFrame:
    """Typed rows that pass the feed's silver rule."""
    return typed(df, feed).filter(validity_rule(feed))


def clean(df: DataFrame, feed: Feed) -> DataFrame:
    """Typed, validated and (for feeds that deduplicate) deduplicated rows, without key or stamp."""
    out = validated(df, feed)
    return dedup_exact(out) if feed.dedup else out


def silver(
    df: DataFrame,
    feed: Feed,
    run_ts: dt.datetime | None = None,
    observations: dict[str, Observation] | None = None,
) -> DataFrame:
    """The silver table of a feed from its landed (or bronze) rows.

    Order: cast, parse, validate, deduplicate, key, stamp. A bronze `load_timestamp`
    column is dropped. When `observations` is given, row counts at the three stages are
    collected by the first action over the result (no extra pass over the data).
    """
    if "load_timestamp" in df.columns:
        df = df.drop("load_timestamp")
    if observations is not None:
        observations["read"] = Observation(f"{feed.name}_read")
        observations["valid"] = Observation(f"{feed.name}_valid")
        observations["kept"] = Observation(f"{feed.name}_kept")
        df = df.observe(observations["read"], F.count(F.lit(1)).alias("rows"))
    out = validated(df, feed)
    if observations is not None:
        out = out.observe(observations["valid"], F.count(F.lit(1)).alias("rows"))
    if feed.dedup:
        out = dedup_exact(out)
    if observations is not None:
        out = out.observe(observations["kept"], F.count(F.lit(1)).alias("rows"))
    out = add_surrogate_key(out, feed.key_column, feed.key_start)
    return stamp_validity(out, run_ts, feed.start_column, feed.end_column)


def stage_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows read, rows passing validation and rows after dedup, for one feed.

    Feeds without dedup need one aggregate pass. For the others, rows after dedup are
    the distinct valid rows, counted as a two-level aggregate (group by the whole row,
    then sum), so partial aggregation runs before the shuffle and no task sees all rows.
    """
    if "load_timestamp" in df.columns:
        df = df.drop("load_timestamp")
    t = typed(df, feed).withColumn("_valid", F.coalesce(validity_rule(feed), F.lit(False)))
    if not feed.dedup:
        valid = F.count_if(F.col("_valid")).cast("bigint")
        return t.agg(
            F.lit(feed.name).alias("feed"),
            F.count(F.lit(1)).cast("bigint").alias("rows_read"),
            valid.alias("rows_valid"),
            F.count_if(F.col("_valid")).cast("bigint").alias("rows_kept"),
        )
    cols = [c for c in t.columns if c != "_valid"]
    per_row = t.groupBy(*cols, "_valid").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.lit(feed.name).alias("feed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_valid"),
        F.count_if(F.col("_valid")).cast("bigint").alias("rows_kept"),
    )
