"""Find credentials in texts: a trigram index tells which texts each pattern has to be run on."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as kinds_of
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.common import broadcast_if_small, stored, table

#: Most texts that a piece of a pattern is written out as, and most ways to match a pattern.
OPTIONS = 64


@dataclass(frozen=True)
class Rule:
    """A regular expression; only matches whose `group` has `least` characters count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Private keys and the access tokens of two services, by their published prefixes.
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
)


def _written_out(item: tuple) -> set[str] | None:
    """All texts that a piece of a pattern matches, if they are few."""
    kind, value = item
    if kind is kinds_of.LITERAL:
        return {chr(value)}
    if kind is kinds_of.IN and len(value) <= 8 and all(k is kinds_of.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is kinds_of.SUBPATTERN:
        return _sequence(value[3])
    if kind is kinds_of.BRANCH:
        parts = [_sequence(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is kinds_of.MAX_REPEAT and value[:2] == (0, 1):
        once = _sequence(value[2])
        return None if once is None else once | {""}
    return None


def _sequence(items) -> set[str] | None:
    texts = {""}
    for item in items:
        more = _written_out(item)
        if more is None or len(texts) * len(more) > OPTIONS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches holds all trigrams of one of the sets.

    An empty set means that the pattern asks for no trigram, so that it must be run on all texts.
    """
    runs = [{""}]
    for item in parser.parse(pattern):
        texts = _written_out(item)
        if texts is None or len(texts) * len(runs[-1]) > OPTIONS:
            runs.append({""})
        else:
            runs[-1] = {a + b for a in runs[-1] for b in texts}
    ways = {frozenset()}
    for run in runs:
        grams = {frozenset(t.lower()[i:i + 3] for i in range(len(t) - 2)) for t in run}
        if len(ways) * len(grams) <= OPTIONS:
            ways = {a | b for a, b in product(ways, grams)}
    return sorted((w for w in ways if not any(other < w for other in ways)), key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rules that may match each text, as (key, rules), one bit for each rule.

    `texts` has `key` and `text`. The index lists, for each trigram that some rule asks for, the texts
    that hold it. Postings are intersected per set of trigrams. Texts without candidates are left out.
    """
    ways = [(i, sorted(way)[:63]) for i, rule in enumerate(rules) for way in trigram_query(rule.pattern) if way]
    grams = sorted({gram for _, way in ways for gram in way})
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(gram)), F.lit(i)) for i, gram in enumerate(grams)]))
    postings = stored(texts.select("key", F.lower("text").alias("folded")).select("key", F.explode_outer(held).alias("gram")).dropna(), "postings")
    asked = texts.sparkSession.createDataFrame(
        [(grams.index(gram), number, i, 1 << place, (1 << len(way)) - 1) for number, (i, way) in enumerate(ways) for place, gram in enumerate(way)],
        "gram int, way int, rule int, bit long, full long")
    met = (postings.join(F.broadcast(asked), "gram").groupBy("key", "way", "rule", "full").agg(F.bit_or("bit").alias("bits")).filter("bits = full"))
    return met.groupBy("key").agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules"))


def _matches(number: int, rule: Rule) -> Column:
    """Each match with the characters before it since the last one, and after the last match the rest."""
    pattern, text = F.lit(rule.pattern), F.col("text")
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    return F.transform(pieces, lambda p: F.struct(
        F.lit(number).alias("rule"), F.length(p["gap"]).alias("gap"), F.length(p["whole"]).alias("size"), (F.length(p["value"]) >= rule.least).alias("counts")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where credentials stand in each text, as (id, spans), one row for each input row.

    `spans` lists (start, rule, end, kind) by start, then by the order of the rules. Positions
    are characters from 0, and `end` is the first one after the match. Matches of a rule don't
    overlap; those of different rules may. Null texts count as empty. Repeated rows and rows
    that share an id are each searched. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Texts that share a key by chance are only searched for each other's candidates too.
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    maybe = broadcast_if_small(stored(candidates(texts, rules), "candidates"))
    everywhere = sum(1 << i for i, rule in enumerate(rules) if not all(trigram_query(rule.pattern)))
    due = lambda i: F.coalesce("rules", F.lit(0)).bitwiseOR(F.lit(everywhere)).bitwiseAND(F.lit(1 << i)) != 0
    found = stored(
        texts.join(maybe, "key", "left")
        .select("id", F.concat(*[F.when(due(i) & F.col("text").rlike(rule.pattern), _matches(i, rule)).otherwise(F.array()) for i, rule in enumerate(rules)]).alias("matches"))
        .withColumn("row", F.monotonically_increasing_id()), "matches")

    so_far = Window.partitionBy("row", "match.rule").orderBy("place")
    kind = F.element_at(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("match.rule") + 1)
    spans = (found.filter(F.size("matches") > 0).select("row", F.posexplode_outer("matches").alias("place", "match"))
             .withColumn("end", F.sum(F.col("match.gap") + F.coalesce("match.size", F.lit(0))).over(so_far)).filter("match.counts")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("match.size")).alias("start"), F.col("match.rule").alias("rule"), "end", kind.alias("kind")))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each base kind, and where all of them stand."""
    found = find_secrets(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[of_kind(rule.kind) for rule in BASE_RULES], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
