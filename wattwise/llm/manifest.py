"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

The rows of each group are the leaves of a binary hash tree, in the order of their ids. The
groups' tops are in turn the leaves of one more tree, whose top is the dataset's root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwise.llm.common import broadcast_if_small, runs, stored
from wattwise.session import ship_package

#: Names that the steps below use for columns of their own.
OWN = ("subroot", "root", "proof", "tree", "at", "n", "top", "digest", "block", "head")
#: A task handles 2**LEVELS neighbouring nodes of a tree at a time.
LEVELS = 12
#: A proof has one entry per level: the sibling, marked by its side, or the mark of a lone child.
BEFORE, AFTER, ALONE = "<", ">", "="


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record; each value has its length in bytes before it, and null is `-`."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with `tree` (a text that names their group), `at` (place in it, from 0) and `n` (its size).

    Rows are sorted over all tasks, so a group may be of any size. Nulls come first.
    """
    part = F.shiftright("_place", 33)
    local = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))).withColumn("_place", F.monotonically_increasing_id()), "sorted-leaves")
    group_rows = Window.partitionBy("tree")
    before = group_rows.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task and group that meet.
    starts = stored(
        local.groupBy("tree", part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
        .select("tree", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(group_rows).alias("n")), "starts")
    return (local.withColumn("_part", part).join(broadcast_if_small(starts), ["tree", "_part"])
            .withColumn("at", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(first: int, digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[tuple[int, str]]]]:
    """Digest over neighbouring nodes, `levels` above them, and what each node on the way received.

    Nodes are labelled by level and place. Each digest is a message to the parent's label in
    a priority queue, so that a node is due when all its children have reported.
    """
    queue = [((1, at >> 1), at, digest) for at, digest in enumerate(digests, first)] if levels else []
    heapify(queue)
    received: dict[tuple[int, int], list[tuple[int, str]]] = {}
    top = digests[0]
    while queue:
        label = queue[0][0]
        children = received[label] = []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[1:])
        top = _digest([digest for _, digest in children])
        if label[0] < levels:
            heappush(queue, ((label[0] + 1, label[1] >> 1), label[1], top))
    return top, received


def descend(received: dict[tuple[int, int], list[tuple[int, str]]], levels: int, top: int, proof: list[str]) -> dict[int, list[str]]:
    """Proof of each lowest node by its place: the sweep of `climb` in reverse.

    A node hands its own proof to its children, each with the sibling put in front.
    """
    proofs = {(levels, top): proof}
    for label in reversed(received):
        above, children = proofs.pop(label), received[label]
        for at, _ in children:
            proofs[label[0] - 1, at] = ([(BEFORE if other < at else AFTER) + digest for other, digest in children if other != at] or [ALONE]) + above
    return {at: found for (_, at), found in proofs.items()}


def _height(n: int) -> int:
    return (n - 1).bit_length()


def _by_block(nodes: DataFrame, *first: Column) -> DataFrame:
    """Nodes of one block side by side and in order; `block` names the block."""
    block = F.concat("tree", F.lit("/"), F.shiftright("at", LEVELS).cast("string"))
    return nodes.withColumn("block", block).repartition("block").sortWithinPartitions("block", *first, "at")


def prove(leaves: DataFrame, digest: str) -> DataFrame:
    """The leaves with `top`, their tree's digest, and `proof`, the siblings from leaf to top.

    `leaves` needs the columns of `placed`, and its columns are kept. Digests climb in blocks
    of neighbouring nodes; those of the blocks are stored and climb in turn, until each tree is one node.
    Then proofs go the same way back: the proof of a block is sorted in front of its nodes.
    """
    ship_package(leaves.sparkSession)
    schema = "tree string, at long, n long, digest string"

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            at, n = block.column("at")[0].as_py(), block.column("n")[0].as_py()
            top, _ = climb(at, block.column("digest").to_pylist(), min(LEVELS, _height(n)))
            yield pa.RecordBatch.from_pylist([{"tree": block.column("tree")[0].as_py(), "at": at >> LEVELS, "n": -(-n >> LEVELS), "digest": top}],
                                             pa.schema([("tree", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("digest", pa.string())]))

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            head, nodes = block.slice(0, 1).to_pylist()[0], block.slice(1).combine_chunks()
            at, levels = nodes.column("at")[0].as_py(), min(LEVELS, _height(nodes.column("n")[0].as_py()))
            _, received = climb(at, nodes.column("digest").to_pylist(), levels)
            proofs = descend(received, levels, at >> levels, head["proof"])
            nodes = nodes.drop_columns(["block", "top", "proof"])
            nodes = nodes.append_column("top", pa.array([head["top"]] * len(nodes), pa.string()))
            yield from nodes.append_column("proof", pa.array([proofs[at + i] for i in range(len(nodes))], pa.list_(pa.string()))).to_batches()

    kept = leaves.withColumn("digest", F.col(digest))
    levels = [kept]
    most = kept.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stored(_by_block(levels[-1].select("tree", "at", "n", "digest")).mapInArrow(up, schema), "blocks"))
        most = -(-most >> LEVELS)
    above = levels.pop().withColumn("top", F.col("digest")).withColumn("proof", F.array().cast("array<string>"))
    while levels:
        nodes = levels.pop()
        heads = above.select("tree", F.shiftleft("at", LEVELS).alias("at"), "top", "proof")
        both = nodes.withColumn("head", F.lit(1)).unionByName(heads.withColumn("head", F.lit(0)), allowMissingColumns=True)
        ordered = _by_block(both, F.col("head")).drop("head")
        above = ordered.select(*nodes.columns, "top", "proof", "block").mapInArrow(down, StructType([*nodes.schema, *heads.select("top", "proof").schema]))
        above = stored(above, "proofs") if levels else above
    return above.drop("digest")


def merkle_manifest(rows: DataFrame, id_col: str, group_col: str, leaf_col: str) -> DataFrame:
    """The rows with `subroot` (their group's digest), `root` (that of all) and `proof`.

    `leaf_col` holds each row's digest, as by `record_digest`. In a group, leaves are ordered
    by id; a node is the SHA-256 of its two children's digests, or of the only one. The
    groups, ordered by name, are hashed likewise. Null ids and a null group come first; rows that
    share an id are ordered by digest; a lone row's digest is its subroot. All columns are
    kept, but for those with names in `OWN`. An empty table stays empty.
    """
    own = [c for c in rows.columns if c.lower() not in OWN]
    leaves = prove(placed(rows.select(*own), group_col, [id_col, leaf_col]), leaf_col)
    groups = stored(leaves.select("tree", group_col, "top", "at").filter("at = 0").select("tree", F.col("top").alias("subroot"), F.col(group_col).alias("name")), "subroots")
    tops = prove(placed(groups.select(F.col("tree").alias("group"), "subroot", "name", F.lit("all").alias("one")), "one", ["name"]), "subroot")
    tops = stored(tops.select(F.col("group").alias("tree"), "subroot", F.col("top").alias("root"), F.col("proof").alias("rest")), "root")
    return leaves.join(broadcast_if_small(tops), "tree").select(*own, "subroot", "root", F.concat("proof", "rest").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    def step(below: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(F.startswith(sibling, F.lit(BEFORE)), F.concat(other, below)).otherwise(F.concat(below, other)).cast("binary"), 256)

    return F.aggregate(proof, leaf, step)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), "").cast("binary"), 256)
