"""The prefix tree of conversations against a plain replay. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from wattwise.llm.tries import conversation_trie, member_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def made_up_turns(seed: int) -> list[tuple]:
    """Branching talks, one long chain, copies, nulls and a common first turn."""
    rng = random.Random(seed)
    talks = [[("user", "hi")] + [(rng.choice(["user", None]), rng.choice(["a", "é", "", None])) for _ in range(rng.randint(0, 6))] for _ in range(60)]
    talks += [[("user", f"step {i}") for i in range(150)], [("user", f"step {i}") for i in range(90)]] + [[("x", "same"), ("y", "same")]] * 20
    return [(7 * c + 1, i if i else None, role, text, "n", "d") for c, talk in enumerate(talks) for i, (role, text) in enumerate(talk)]


def replay(rows: list[tuple], more: list[int]) -> dict:
    talks: dict[int, list] = {c: [] for c in more}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        talks.setdefault(c, []).append((role or "", text or ""))
    members: dict[tuple, list] = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    leaves, saved, children = ({n: 0 for n in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda n: hashlib.sha256(",".join(str(c) for c in sorted(members[n]) if len(talks[c]) == len(n)).encode()).hexdigest()
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], ends(n)) for n, m in members.items()}


@pytest.mark.parametrize("limit", [7, 100_000])
def test_nodes_match_a_replay(spark, limit):
    rows, more = made_up_turns(3), [0, 5]
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in more], "conv_id long"), limit)
    ends = {bytes(r[0]): r[1] for r in member_digests(trie.ends).collect()}
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ends.get(bytes(r.node), hashlib.sha256().hexdigest()))
           for r in trie.nodes.collect()}
    assert got == replay(rows, more)
    assert trie.nodes.count() == len(got)


def test_empty_table_and_turnless_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(nothing).nodes.count() == 0
    root = conversation_trie(nothing, spark.createDataFrame([(4,), (9,)], "conv_id long")).nodes.first()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.saved_bytes) == (4, 0, 2, 1, 0)
