"""Near-duplicate documents: SimHash fingerprints linked by meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.common import stored, table
from wattwise.llm.components import connected_components
from wattwise.session import ship_package

HASH_SEED = 42
#: Fingerprints that differ in at most this many bits are linked.
RADIUS = 3


def fingerprint(text: bytes | None, words: int) -> int:
    """64 bits, each the majority of that bit over the hashes of all word shingles.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """The fingerprint of each row's whole text, as (id, fp)."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), fps], ["id", "fp"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _bits(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))



def _links_in_balls(fps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between fingerprints whose balls meet, and the fingerprints that are crowded.

    Half the radius is one bit and a half. The half bit is spared by leaving out one
    third of the bits in turn: for three differing bits there is a third that holds one,
    and in the other two thirds balls of one bit meet. A fingerprint so has 131 variants
    instead of the 2,081 of a ball of two bits.
    """
    variants = []
    for low, high in ((0, 21), (21, 42), (42, 64)):
        kept = _bits(0, 64) ^ _bits(low, high)
        # The left-out third holds its own number, so that variants of different thirds stay apart.
        mark = (1 + low // 21) << low
        variants += [(_signed(kept), _signed(mark ^ (1 << b if b >= 0 else 0))) for b in [-1, *range(64)] if b < 0 or kept >> b & 1]
    ball = F.array(*[F.struct(F.lit(k).alias("kept"), F.lit(x).alias("flip")) for k, x in variants])
    at = Window.partitionBy("variant")
    met = (fps.select("fp", F.explode_outer(ball).alias("v"))
           .select("fp", F.col("fp").bitwiseAND(F.col("v.kept")).bitwiseXOR(F.col("v.flip")).alias("variant"))
           .select("fp", F.min("fp").over(at).alias("hub"), F.count("*").over(at).alias("n"), "variant").filter("n > 1")
           .withColumn("apart", _distance("fp", "hub")).withColumn("widest", F.max("apart").over(at)))
    met = stored(met.select("fp", "hub", "apart", ((F.col("n") > 2) & (F.col("widest") > RADIUS)).alias("crowded")).distinct(), "met")
    return met.filter((F.col("apart") > 0) & (F.col("apart") <= RADIUS)).select("fp", "hub"), met.filter("crowded").select("fp").distinct()


def _links_in_crowds(fps: DataFrame) -> DataFrame:
    """Links among fingerprints that share variants with many others.

    Here every variant of all 64 bits is used, so that two members that meet are linked by
    construction, and one link to the smallest replaces all pairs. Of three differing
    bits, two lie in the same half; the fingerprint with an even number of ones flips
    those two and the other flips the third.
    """
    near = [0, *(1 << b for b in range(64))]
    far = [1 << a | 1 << b for half in (0, 32) for a in range(half, half + 32) for b in range(half, a)]
    flips = lambda masks: F.array(*[F.lit(_signed(m)) for m in masks])
    even = F.bit_count("fp") % 2 == 0
    balls = fps.select("fp", F.explode_outer(flips(near)).alias("flip"), F.lit(True).alias("near")).union(
        fps.filter(even).select("fp", F.explode_outer(flips(far)), F.lit(False)))
    at = Window.partitionBy("variant")
    return (balls.select("fp", "near", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
            .select("fp", F.min(F.when(F.col("near"), F.col("fp"))).over(at).alias("hub"))
            .filter("hub <> fp").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Fingerprint and component of every row, as (id, fingerprint, component_id).

    Texts whose fingerprints differ in at most `RADIUS` bits are linked, and so are texts
    linked through others. A component is named by its smallest id (null if none of its
    rows has one). Null and empty texts have fingerprint 0 and are linked like any other.
    Every input row gives one row; columns besides the two named are ignored.

    Copies are merged before fingerprints are compared, so only different fingerprints
    meet. All candidates are checked bit by bit.
    """
    marked = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    first = stored(marked.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links, crowded = _links_in_balls(first.select("fp"))
    components = connected_components(links.union(_links_in_crowds(crowded)))
    named = first.join(components, first["fp"] == components["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(stored(named.join(lowest, "component").select("fp", "component_id"), "components"), "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))
