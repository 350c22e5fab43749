"""Prefix tree of conversations: which openings they share, and what sharing them saves.

A node stands for one sequence of first turns. Conversations that begin with it are its
members. Totals over whole subtrees come from a centroid decomposition of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.common import runs, stored
from wattwise.session import ship_package

#: Node names are polynomial hashes of the turns' MD5 sums, modulo this prime.
PRIME = (1 << 127) - 1
BASE = 0x2545F4914F6CDD1D9E3779B97F4A7C15
#: Name of the node without turns.
ROOT = bytes(16)
#: Nodes of a component that one task may hold; larger components are split by joins.
TASK_NODES = 100_000
#: Nodes drawn to find the centre of a larger component, and depths at which it is sought.
DRAWN, DEPTHS = 256, 64

TOTALS = ["n_leaves", "saved_bytes"]


@dataclass(frozen=True)
class Trie:
    """`nodes` has one row per node, `ends` one (node, conv_id) per conversation, for its last turn."""

    nodes: DataFrame
    ends: DataFrame


def _name(value: int) -> bytes:
    return value.to_bytes(16, "big")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to, as (conv_id, depth, node, parent, top, size).

    `top` is the conversation's node at depth 1 and `size` the UTF-8 bytes of the turn's text.

    Turns are sorted over all tasks, however long a conversation is. Each task names the
    nodes of its own turns. Where a conversation runs on from task to task, the driver
    carries its hash along, one value per task, and the names are completed.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    role = F.coalesce("role", F.lit("")).cast("binary")
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role, text)))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, depth long, node binary, parent binary, top binary, size long, part int"

    def name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, depth, name, top = TaskContext.get().partitionId(), None, 0, 0, ROOT
        for batch in batches:
            out: list[tuple] = []
            for conv, digest in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist()):
                if conv != last:
                    last, depth, name = conv, 0, 0
                parent, name, depth = name, (name * BASE + int.from_bytes(digest, "big") + 1) % PRIME, depth + 1
                top = _name(name) if depth == 1 else top
                out.append((depth, _name(name), _name(parent), top, part))
            depths, nodes, parents, tops, parts = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                 pa.array(tops, pa.binary()), batch.column("size"), pa.array(parts, pa.int32())],
                ["conv_id", "depth", "node", "parent", "top", "size", "part"])

    order = ["conv_id", "turn", "digest"]
    local = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(name_nodes, schema), "turns")

    ends = local.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "node", "top")).alias("last")).orderBy("part").collect()
    carried, held = [], None
    for part, first, (conv, depth, node, top) in ends:
        name = int.from_bytes(node, "big")
        if held and held[0] == first:
            carried.append((part, first, held[1], _name(held[2]), held[3]))
            if conv == first:
                depth, name, top = held[1] + depth, (held[2] * pow(BASE, depth, PRIME) + name) % PRIME, held[3]
        held = (conv, depth, name, top)
    if not carried:
        return local.drop("part")

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                start = int.from_bytes(r["start"], "big")
                for name, depth in (("node", r["depth"]), ("parent", r["depth"] - 1)):
                    r[name] = _name((start * pow(BASE, depth, PRIME) + int.from_bytes(r[name], "big")) % PRIME)
                r["depth"] += r["before"]
                r["top"] = r["from"]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    marked = local.join(F.broadcast(rows.sparkSession.createDataFrame(
        carried, f"part int, conv_id {kind}, before long, start binary, `from` binary")), ["part", "conv_id"], "left")
    moved = marked.filter("before IS NOT NULL").mapInArrow(complete, marked.schema)
    return stored(marked.filter("before IS NULL").union(moved).select("conv_id", "depth", "node", "parent", "top", "size"), "turns")


def centroid_totals(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of `values` (one row per node) over the subtree of each node of one tree.

    `parents` has the place of each node's parent, which comes before the node; that of the
    first is ignored. The tree is split at its centroid, below which at least half of it
    lies, and the parts are split likewise. What lies below a centroid is added to every node
    from there to the top of its part.
    """
    totals = np.zeros_like(values)
    parts = [list(range(len(parents)))]
    up = parents.tolist()
    while parts:
        part = parts.pop()
        place = {node: i for i, node in enumerate(part)}
        above = [place.get(up[node], -1) if i else -1 for i, node in enumerate(part)]
        sizes = [1] * len(part)
        for i in range(len(part) - 1, 0, -1):
            sizes[above[i]] += sizes[i]
        centre = max(i for i, size in enumerate(sizes) if 2 * size >= len(part))
        # The part that each node falls into: its own number below the centre, else 0.
        into = [0] * len(part)
        into[centre] = -1
        for i in range(centre + 1, len(part)):
            into[i] = i if above[i] == centre else max(0, into[above[i]])
        below = values[[node for node, group in zip(part, into) if group]].sum(axis=0)
        step = centre
        while step >= 0:
            totals[part[step]] += below
            step = above[step]
        split: dict[int, list[int]] = {}
        for node, group in zip(part, into):
            if group >= 0:
                split.setdefault(group, []).append(node)
        parts += split.values()
    return totals


def _split_large(nodes: DataFrame, paths: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split components of over `limit` nodes at their centres until none is left.

    Returns the nodes with their final components, and the totals found on the way, to be
    added to the named nodes. Centres are estimated from drawn nodes, which affects only
    how even the parts are.
    """
    small, added, current, turn = [], [], nodes, 0
    paths = paths.select("conv_id", "depth", "node", "parent")
    while True:
        sizes = stored(current.groupBy("part").agg(F.count("*").alias("size"), F.min("depth").alias("top"), F.max("depth").alias("bottom"))
                       .filter(F.col("size") > limit), "large-parts")
        if sizes.isEmpty():
            return reduce(DataFrame.union, small, current), added
        small.append(current.join(sizes, "part", "left_anti").select(nodes.columns))
        large = current.join(sizes, "part")

        draw = F.shiftrightunsigned(F.xxhash64("node", F.lit(turn)), 11) / F.lit(2.0**53)
        drawn = stored(large.filter(draw * F.col("size") < DRAWN).select("part", "top", "bottom", "conv_id", F.col("depth").alias("own")), "drawn")
        levels = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(DEPTHS)), lambda i: F.col("top") + F.floor((F.col("bottom") - F.col("top")) * i / DEPTHS)))
        seen = (drawn.withColumn("depth", F.explode_outer(levels)).filter("depth <= own").join(paths, ["conv_id", "depth"])
                .groupBy("part", "depth", "node").agg(F.count("*").alias("n"), F.min("conv_id").alias("through")))
        centres = stored(
            seen.join(drawn.groupBy("part", "top").agg(F.count("*").alias("all")), "part").filter("2 * n >= all")
            .groupBy("part", "top").agg(F.max(F.struct("depth", "node", "through")).alias("centre")).select("part", "top", "centre.*"), "centres")

        # Where each conversation goes on below a centre.
        at = centres.select("part", F.col("node").alias("centre"), F.col("depth").alias("level"))
        gates = paths.join(at, paths["parent"] == at["centre"]).select("part", "conv_id", paths["node"].alias("gate"))
        split = stored(
            large.select(nodes.columns).join(at, "part", "left").join(gates, ["part", "conv_id"], "left")
            .withColumn("gate", F.when(F.col("depth") > F.col("level"), F.col("gate"))), "split-parts")
        below = split.filter("node = centre OR gate IS NOT NULL").groupBy("part").agg(*[F.sum(c).alias(c) for c in TOTALS])
        route = centres.select("part", "top", F.col("depth").alias("level"), F.col("through").alias("conv_id")).join(paths, "conv_id").filter("depth BETWEEN top AND level")
        added.append(stored(route.join(below, "part").select("node", *TOTALS), "route-totals"))
        current = split.filter("centre IS NULL OR node != centre").withColumn("part", F.coalesce("gate", "part")).select(nodes.columns)
        turn += 1


def subtree_totals(nodes: DataFrame, paths: DataFrame, limit: int = TASK_NODES) -> DataFrame:
    """Sums of the `TOTALS` columns over the subtree of each node below the root, as (node, ...).

    `nodes` needs node, parent, part (the top of its tree), depth, conv_id (any member) and
    the columns to sum; `paths` is that of `conversation_paths`. Trees of up to `limit`
    nodes are each decomposed in one task.
    """
    columns = ["node", "parent", "part", "depth", "conv_id", *TOTALS]
    parts, added = _split_large(nodes.select(columns), paths, limit)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in runs(batches, "part"):
            names = tree.column("node").to_pylist()
            place = {name: i for i, name in enumerate(names)}
            parents = np.array([place.get(p, -1) for p in tree.column("parent").to_pylist()])
            sums = centroid_totals(parents, np.stack([tree.column(c).to_numpy() for c in TOTALS], axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *[pa.array(sums[:, i]) for i in range(len(TOTALS))]], ["node", *TOTALS])

    local = parts.repartition("part").sortWithinPartitions("part", "depth").mapInArrow(total, "node binary, " + ", ".join(f"{c} long" for c in TOTALS))
    if not added:
        return local
    return reduce(DataFrame.union, added, local).groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = TASK_NODES) -> Trie:
    """The prefix tree of all conversations.

    `turns` needs conv_id, turn, role and text; other columns are ignored. A conversation's
    turns are ordered by `turn`, nulls first; turns that share a number are ordered by a hash
    of role and text. Null and empty roles and texts are alike, and repeated rows are turns
    of their own. Turns without a conv_id are left out. `conversations` may name further
    conv_ids, which have no turns and belong to the root alone. Without any conversation
    there are no nodes.

    Nodes have: node (a 16-byte name), parent, conv_id (the smallest member), parent_conv_id,
    depth, n_convs (members), n_children, and over the whole subtree n_leaves (nodes without
    children) and saved_bytes: the UTF-8 bytes that need not be stored or computed again
    when members share each node's last text.
    """
    ship_package(turns.sparkSession)
    paths = conversation_paths(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = stored(ids.dropna().distinct().join(last, "conv_id", "left").select(F.coalesce("node", F.lit(ROOT)).alias("node"), "conv_id"), "ends")

    shared = paths.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "top", "depth", "size")], F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    children = shared.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = stored(
        shared.join(children, "node", "left").select(
            "node", "parent", F.col("top").alias("part"), "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")), "nodes")
    totals = stored(subtree_totals(nodes, paths, limit), "totals")

    # The root is the first centre: what its children's trees hold is all there is.
    plain = nodes.drop("part", *TOTALS).join(totals, "node")
    tops = plain.filter("depth = 1").agg(F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in TOTALS])
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").join(F.broadcast(tops))
            .select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
                    "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes")))
    every = plain.select(root.columns).union(root)
    above = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(every.join(above, "parent", "left"), ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids that end at each node, as (node, ends_sha256).

    The ids of one node are hashed as a stream, so that any number of equal conversations fits.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if name == node:
                    state.update(b",%d" % conv)
                else:
                    done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(b"%d" % conv)
            yield table_of([d for d in done if d[0] is not None])
        yield table_of([(node, state.hexdigest())] if node is not None else [])

    def table_of(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")
