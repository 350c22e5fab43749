"""Repeated passages: fixed-block anchors find them, exact windows bound them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattwise.llm.common import stored, table
from wattwise.session import ship_package

#: A passage of this many words that an earlier document holds is removed.
WINDOW = 13
#: Words of a block. Wherever a passage starts, it holds a whole block of its document.
BLOCK = (WINDOW + 1) // 2
#: Characters of text whose hashes share one bucket, and of documents whose hits are sent together.
BUCKET_CHARS, GROUP_CHARS = 20_000_000, 10_000_000
#: Hashes sorted at a time before they are sent.
SORTED = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def rolling(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of `n` words, from the words' hashes."""
    runs = max(0, len(words) - n + 1)
    code = np.zeros(runs, dtype=np.uint64)
    for i in range(n):
        code ^= words[i:i + runs]
        code *= _ODD
        code ^= code >> np.uint64(31)
    return code


def contains(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in `codes` of the values in `known`."""
    known = np.unique(known)
    if not len(known):
        return np.zeros(0, dtype=np.int64)
    at = np.searchsorted(known, codes).clip(max=len(known) - 1)
    return np.flatnonzero(known[at] == codes)


def first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """True where sorted rows differ from the row before in any key."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def shared(code: np.ndarray, doc: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose code no other row has, and the others by code, then document.

    Of a document's rows with one code only one is given, a block if there is one.
    """
    order = np.argsort(code)
    new = first_of_runs(code[order])
    lone = new & np.append(new[1:], True)
    many = order[~lone]
    many = many[np.lexsort((~block[many], doc[many], code[many]))]
    return order[lone], many[first_of_runs(code[many], doc[many])]


def hits(code: np.ndarray, block: np.ndarray, anchors: bool) -> np.ndarray:
    """Which of the rows that `shared` gives as the others are hits.

    An anchor is a hit where two documents hold it and it is a block of one of them. A
    window is a hit in all documents but the one with the smallest id.
    """
    new = first_of_runs(code)
    if not anchors:
        return ~new
    group = np.cumsum(new) - 1
    return ((np.bincount(group) > 1) & (np.bincount(group, weights=block) > 0))[group]


PACKED = "bucket int, settled boolean, docs binary, counts binary, codes binary, blocks binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), *((n, pa.binary()) for n in ("docs", "counts", "codes", "blocks"))])


def _row(bucket: int, settled: bool, code: np.ndarray, doc: np.ndarray, block: np.ndarray, width: int) -> dict:
    """Hashes of some documents in one row; the leading `width` bytes of each are kept."""
    order = np.argsort(doc, kind="stable")
    docs, counts = np.unique(doc, return_counts=True)
    codes = code[order].view(np.uint8).reshape(-1, 8)[:, 8 - width:]
    return {"bucket": bucket, "settled": settled, "docs": docs.tobytes(), "counts": counts.astype(np.int32).tobytes(),
            "codes": codes.tobytes(), "blocks": np.packbits(block[order]).tobytes()}


def _codes(data: bytes, width: int) -> np.ndarray:
    code = np.zeros((len(data) // width, 8), dtype=np.uint8)
    code[:, 8 - width:] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return code.view(np.uint64)[:, 0]


def _deal(documents: Iterator[tuple[int, np.ndarray, np.ndarray]], buckets: int, width: int, anchors: bool) -> Iterator[pa.RecordBatch]:
    """Hashes of many documents as packed rows, one for each bucket.

    What a part of the corpus can settle alone is settled here. Of a hash that many of its
    documents share only one goes on, so a common passage does not pile up in a bucket.
    """
    def packed(parts: list) -> pa.RecordBatch:
        code, doc, block = (np.concatenate(p) for p in zip(*parts))
        lone, many = shared(code, doc, block)
        hit = hits(code[many], block[many], anchors)
        found = many[hit]
        out = [_row(int(code[found[0]] % np.uint64(buckets)), True, code[found], doc[found], block[found], width)] if len(found) else []
        # One document of a settled anchor goes on, as a block, to settle it elsewhere.
        block[found] = True
        ask = np.concatenate([lone, many[~hit | first_of_runs(code[many])]])
        code, doc, block = code[ask], doc[ask], block[ask]
        bucket = ((code & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.append(np.flatnonzero(first_of_runs(bucket[order])), len(order))
        out += [_row(int(bucket[order[i]]), False, code[order[i:j]], doc[order[i:j]], block[order[i:j]], width) for i, j in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_pylist(out, PACKED_ARROW)

    parts, held = [], 0
    for doc, code, block in documents:
        parts.append((code, np.full(len(code), doc, dtype=np.int64), block))
        held += len(code)
        if held >= SORTED:
            yield packed(parts)
            parts, held = [], 0
    if held:
        yield packed(parts)


def _by_group(key: np.ndarray) -> Iterator[np.ndarray]:
    """The places of each value of a key."""
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(first_of_runs(key[order]))
    return iter(np.split(order, cuts[1:])) if len(key) else iter(())


def _rows(rows: pa.Table, width: int) -> Iterator[tuple[bool, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    for row in rows.to_pylist():
        doc = np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.int32))
        block = np.unpackbits(np.frombuffer(row["blocks"], np.uint8), count=len(doc)).astype(bool)
        yield row["settled"], (_codes(row["codes"], width), doc, block)


def _hits(packed: DataFrame, width: int, anchors: bool, groups: int) -> DataFrame:
    """All hits of a document, as (doc, codes), from packed rows.

    Buckets find the hits and send them on in packed rows too, one for each group of
    documents.
    """
    def settle(rows: pa.Table) -> pa.Table:
        parts = {True: [], False: []}
        for settled, part in _rows(rows, width):
            parts[settled].append(part)
        found = parts[True]
        if parts[False]:
            code, doc, block = (np.concatenate(p) for p in zip(*parts[False]))
            many = shared(code, doc, block)[1]
            many = many[hits(code[many], block[many], anchors)]
            found.append((code[many], doc[many], block[many]))
        code, doc, block = (np.concatenate(p) for p in zip(*found))
        group = (doc.view(np.uint64) * _ODD >> np.uint64(33)) % np.uint64(groups)
        return pa.Table.from_pylist([_row(int(group[at[0]]), True, code[at], doc[at], block[at], width) for at in _by_group(group)], PACKED_ARROW)

    def collect(rows: pa.Table) -> pa.Table:
        code, doc, _ = (np.concatenate(p) for p in zip(*(part for _, part in _rows(rows, width))))
        found = list(_by_group(doc))
        codes = [code[at].view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes() for at in found]
        return pa.table({"doc": pa.array([int(doc[at[0]]) for at in found], pa.int64()), "codes": pa.array(codes, pa.binary())})

    return packed.groupBy("bucket").applyInArrow(settle, PACKED).groupBy("bucket").applyInArrow(collect, "doc long, codes binary")


def _over(starts: np.ndarray, reach: tuple[int, int], size: int) -> np.ndarray:
    """True for places from start + reach[0] up to start + reach[1], ends included."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.clip(starts + reach[0], 0, size), 1)
    np.add.at(change, np.clip(starts + reach[1] + 1, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words to remove because an earlier document has them, as (id, n_words, removed, kept_sha256).

    A word is removed if it lies in a run of `WINDOW` words that a document with a smaller
    id also holds. `removed` lists the spans of removed words, from 0, ends excluded;
    `kept_sha256` is the hash of the other words, joined by spaces. Runs are judged on the
    texts as they came. Null and empty texts have no words. Rows that share an id are one
    document to others; rows without an id come after all others. Other columns are
    ignored.

    Each document's text is cut into blocks side by side; every run of `BLOCK` words of
    all documents is looked up among these blocks. A hit is an anchor, and the runs of
    `WINDOW` words around anchors are compared, which extends anchors to the full
    repeats. Hashes travel in packed rows: 5 bytes for an anchor, where a chance match only
    adds a run to compare, and 8 bytes for the runs themselves.
    """
    ship_package(docs.sparkSession)
    last = (1 << 63) - 1
    number = F.col(id_col).cast("long")
    if isinstance(docs.schema[id_col].dataType, StringType):
        # Text ids are numbered in their order; the numbers have gaps.
        order = docs.select(F.col(id_col).alias("name")).dropna().distinct().repartitionByRange("name").sortWithinPartitions("name")
        order = stored(order.withColumn("number", F.monotonically_increasing_id()), "id-order")
        docs, number = docs.select(id_col, text_col).join(order, F.col(id_col) == F.col("name"), "left"), F.col("number")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(number, F.lit(last)).alias("doc"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets, groups = 1 + chars // BUCKET_CHARS, 1 + chars // GROUP_CHARS

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def codes():
            for batch in batches:
                for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                    code = rolling(word_hashes(text.as_py()), BLOCK)
                    yield doc, code, np.arange(len(code)) % BLOCK == 0
        return _deal(codes(), buckets, 5, True)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.as_py().split() for t in batch.column("text")]
            found = batch.column("codes").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("doc"), pa.array([len(w) for w in words], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words]),
                pa.array([b" ".join(w) if f else None for w, f in zip(words, found)], pa.binary()),
                pa.array(found, pa.binary())], ["id", "doc", "n_words", "kept_sha256", "text", "anchors"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def codes():
            for batch in batches:
                for doc, text, known in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "anchors"))):
                    words = word_hashes(text)
                    at = contains(rolling(words, BLOCK) >> np.uint64(24) << np.uint64(24), _codes(known, 5))
                    code = rolling(words, WINDOW)
                    code = code[_over(at, (BLOCK - WINDOW, 0), len(code))]
                    yield doc, code, np.zeros(len(code), dtype=bool)
        return _deal(codes(), buckets, 8, False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, digests = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("codes").to_pylist()):
                words = text.split()
                at = contains(rolling(word_hashes(text), WINDOW), _codes(found, 8)) if found else np.zeros(0, dtype=np.int64)
                gone = _over(at, (0, WINDOW - 1), len(words))
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                digests.append(hashlib.sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_words"), pa.array(spans, kind), pa.array(digests)],
                                             ["id", "n_words", "removed", "kept_sha256"])

    id_type = dict(texts.dtypes)["id"]
    found = _hits(texts.select("doc", "text").mapInArrow(anchors, PACKED), 5, True, groups)
    known = stored(texts.join(found, "doc", "left").mapInArrow(
        summary, f"id {id_type}, doc long, n_words long, kept_sha256 string, text binary, anchors binary"), "anchored-texts")
    anchored = known.filter("text IS NOT NULL")
    repeats = _hits(anchored.select("doc", "text", "anchors").mapInArrow(windows, PACKED), 8, False, groups)
    result = "id {}, n_words long, removed array<struct<start:long,end:long>>, kept_sha256 string".format(id_type)
    changed = anchored.select("id", "doc", "n_words", "text").join(repeats, "doc", "left").mapInArrow(cut, result)
    same = known.filter("text IS NULL").select("id", "n_words", F.array().cast("array<struct<start:long,end:long>>").alias("removed"), "kept_sha256")
    return changed.union(same).withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    found = repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256")
