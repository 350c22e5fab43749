"""Near-duplicate lines: lines one word apart, or one character apart if they have few words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.common import broadcast_if_small, stored, table

#: Lines with fewer words are compared by characters, and those with fewer characters have
#: to be equal but for their spaces.
MIN_WORDS = 5
#: Copies of one line that a task judges at most, as far as they can be dealt evenly.
PART_COPIES = 4096
#: Marks a character that stands as a word of its own; lines do not hold it.
MARK = "\x0B"


def _lines(text: str) -> Column:
    """The lines of a text, their words joined by single spaces."""
    spaced = F.regexp_replace(text, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return F.transform(F.split(spaced, "\n"), lambda line: F.trim(line))


def _units(lines: DataFrame) -> DataFrame:
    """Lines with their `size` in words; the characters of a line with few words are its words."""
    words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    apart = F.rtrim(F.regexp_replace(F.translate("line", " ", "\f"), "(?s)(.)", f"$1{MARK} "))
    return lines.withColumn("words", words).withColumns({
        "line": F.when(F.col("words") < MIN_WORDS, apart).otherwise(F.col("line")),
        "size": F.when(F.col("words") < MIN_WORDS, F.char_length("line")).otherwise(F.col("words")),
    }).drop("words")


def _unspaced(line: str) -> Column:
    """The characters of a line from `_units`, without any spaces."""
    return F.translate(line, f" \f{MARK}", "")


def _words(line: Column, count: Column) -> Column:
    """The first words of a line, or the last ones if `count` is negative."""
    return F.call_function("substring_index", line, F.lit(" "), count.cast("int"))


def _halves(line: Column, size: Column) -> Column:
    """Keys of which two lines within one edit share at least one.

    The edit lies in the first or in the second half, so the other half is equal. For a
    line and one that is a word longer, both are cut as the shorter one is, so each line
    is cut for its own length and for one word less.
    """
    def cut(size: Column) -> list[Column]:
        half = F.floor(size / 2)
        return [F.xxhash64(size, F.lit(0), _words(line, half)),
                F.xxhash64(size, F.lit(1), _words(line, half - size))]
    return F.array(*cut(size), *cut(size - 1))


def _rest(line: str, size: str, gap: str) -> Column:
    """The line without its word at place `gap`, counted from 1; the whole line if that is 0."""
    before, after = _words(F.col(line), F.col(gap) - 1), _words(F.col(line), F.col(gap) - F.col(size))
    return F.when(F.col(gap) == 0, F.col(line)).otherwise(F.trim(F.concat_ws(" ", before, after)))


def near_duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines repeat an earlier one, as (id, line_no, kept, first_id, first_line).

    One row for each line that has a word. A line is dropped if an earlier line of the
    corpus (by id, then line number from 0) is equal, differs only in its spaces or differs
    by one word that is added, left out or replaced; the earliest such line is named. Lines
    of less than `MIN_WORDS` words, as in scripts without spaces, may differ by one character
    instead if both have at least as many characters. Every line is judged
    against the corpus as it came, not against what is kept. Null and empty texts and
    blank lines give no rows. Rows that share an id share their lines' places, and
    of lines in the same place none is earlier. Other columns are ignored.

    Equal lines are merged first. Lines that share neither half nor all characters but
    spaces with another line have no neighbour and need no variants. The others emit themselves and each variant with one
    word left out as hashed keys. Lines that meet in a key are linked to its earliest line
    instead of to each other, so a common pattern costs no more than its lines. The words
    of linked lines are then compared.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode_outer(_lines(text_col)).alias("line_no", "line"))
    key = F.unhex(F.md5(F.col("line").cast("binary")))
    halves = F.when(F.col("size") >= MIN_WORDS, _halves(F.col("line"), F.col("size"))).otherwise(F.array().cast("array<bigint>"))
    seen = stored(
        _units(lines.filter("line <> ''").select("id", "line_no", "line", key.alias("key")))
        .select("id", "line_no", "key", F.concat(halves, F.array(F.xxhash64(_unspaced("line")))).alias("halves")), "lines")
    distinct = stored(seen.groupBy("key").agg(
        F.min(F.struct("id", "line_no")).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("copies")), "distinct-lines")

    halves = distinct.select("key", "first", F.explode_outer("halves").alias("half")).dropna(subset="half")
    shared = halves.groupBy("half").count().filter("count > 1").select("half")
    paired = stored(halves.join(shared, "half").select("key", "first", "first.*").distinct(), "paired-places")
    # Documents without an id share their places, so the line's key has to fit as well.
    places = broadcast_if_small(paired.select("key", "first", F.col("id").alias("at_id"), F.col("line_no").alias("at_line")))
    at_place = (key == F.col("key")) & (F.col("line_no") == F.col("at_line")) & F.col("id").eqNullSafe(F.col("at_id"))
    texts = stored(lines.join(places, at_place).select("key", "first", "line").dropDuplicates(["key"]).transform(_units), "paired-lines")
    alike = Window.partitionBy(F.md5(_unspaced("line").cast("binary")))
    near = (texts.select("key", "first", F.min("first").over(alike).alias("near")).filter("near <> first").select("key", "near")
            .union(_earliest_neighbours(texts.filter(F.col("size") >= MIN_WORDS))).groupBy("key").agg(F.min("near").alias("near")))

    best = F.least("first", F.coalesce("near", "first"))
    verdicts = distinct.join(near, "key", "left").select("key", best.alias("best"))
    own = F.struct("id", "line_no")
    # Copies of a common line are dealt into parts, and each part gets the line's verdict.
    common = broadcast_if_small(distinct.filter(F.col("copies") > PART_COPIES).select("key", F.ceil(F.col("copies") / PART_COPIES).cast("int").alias("parts")))
    dealt = seen.drop("halves").join(common, "key", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", "line_no"), F.col("parts")), F.lit(0)).cast("int"))
    each = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    verdicts = verdicts.join(common, "key", "left").select("key", "best", F.explode_outer(each).alias("part"))
    return dealt.join(verdicts, ["key", "part"]).select(
        F.col("id").alias(id_col), "line_no", (F.col("best") >= own).alias("kept"),
        F.col("best.id").alias("first_id"), F.col("best.line_no").alias("first_line"))


def _earliest_neighbours(texts: DataFrame) -> DataFrame:
    """The earliest line one word apart from each, as (key, near), from (key, first, line, size)."""
    gaps = texts.select("*", F.explode_outer(F.sequence(F.lit(0), "size")).alias("gap"))
    left_out = gaps.select(F.struct("first", "key", "gap").alias("line"), F.xxhash64(_rest("line", "size", "gap")).alias("rest"))
    # Lines with a word replaced meet where that word was. A line with a word more meets
    # the whole shorter line, whose gap is 0.
    def key(role: str, *parts: str) -> Column:
        return F.struct(F.lit(role).alias("role"), F.xxhash64(*parts).alias("variant"))

    keys = F.when(F.col("line.gap") == 0, F.array(key("whole", "rest"))).otherwise(
        F.array(key("longer", "rest"), key("replaced", "rest", "line.gap")))
    variants = left_out.select("line", F.explode_outer(keys).alias("at")).select("line", "at.*")
    role = F.col("role")
    met = variants.groupBy("variant").agg(
        F.min("line").alias("low"), F.max("line").alias("high"), F.min(F.when(role == "whole", F.col("line"))).alias("whole"),
        F.min(F.when(role == "longer", F.col("line"))).alias("longer"), F.min(F.when(role == "replaced", F.col("line"))).alias("replaced"),
    ).filter("low.key <> high.key").drop("low", "high")
    other = F.when(role == "whole", F.col("longer")).when(role == "longer", F.col("whole")).otherwise(F.col("replaced"))
    pairs = (variants.join(met, "variant").select("line.key", "line.gap", other.alias("other")).filter("other.key <> key")
             .select("key", "gap", F.col("other.first").alias("near"), F.col("other.key").alias("near_key"), F.col("other.gap").alias("near_gap"))
             .distinct())
    others = texts.select(F.col("key").alias("near_key"), F.col("line").alias("near_line"), F.col("size").alias("near_size"))
    # Two lines are one word apart if they are equal without the words at their gaps.
    return (pairs.join(texts.select("key", "line", "size"), "key").join(others, "near_key")
            .filter((F.col("gap") == F.col("near_gap")) | (F.least("gap", "near_gap") == 0))
            .filter(_rest("line", "size", "gap") == _rest("near_line", "near_size", "near_gap"))
            .groupBy("key").agg(F.min("near").alias("near")))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and nearly repeated lines of all documents."""
    return near_duplicate_lines(table(spark, folder, "documents"))
