"""Duplicate documents, passages and lines against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from wattwise.llm.components import connected_components
from wattwise.llm.exact import exact_duplicates
from wattwise.llm.lines import near_duplicate_lines
from wattwise.llm.simhash import near_duplicates
from wattwise.llm.substrings import repeated_passages

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def odd_texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, nulls, blanks and one long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "日本", "A\u00a0b"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(30)
    rows = [None, "", "  \n\t", text(9000), "one", "ONE", "two words"]
    for _ in range(n):
        base = text(rng.randint(5, 300))
        near = base.split(" ")
        near[rng.randrange(len(near))] = "changed"
        rows += [base, rng.choice([base, base.replace(" ", "\n"), base.upper(), " ".join(near), base + " " + shared, shared + base])]
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


def test_exact_duplicates(frame):
    rows = odd_texts(1)
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(frame(rows)).collect()} == want


def simhash(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest(ids: list, linked) -> dict:
    """Smallest reachable id, by following links until nothing changes."""
    label, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(frame):
    rows = odd_texts(2)
    fp = {i: simhash(t) for i, t in rows}
    component = lowest(list(fp), lambda a, b: (fp[a] ^ fp[b]).bit_count() <= 3)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(frame(rows)).collect()}
    assert got == {i: (f"{fp[i]:016x}", component[i]) for i in fp}
    assert len(set(component.values())) < len(rows) - 20


def test_different_texts_under_one_id_are_both_kept(spark, frame):
    a, b = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "blue"))
    kept = drop_near_duplicates(spark, frame([(1, a), (1, b), (1, a), (2, b), (None, None)]), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(1, b), (1, a)]


def test_crowded_fingerprints_keep_every_link(spark):
    from wattwise.llm import simhash as sh

    rng = np.random.default_rng(3)
    fps = {0, 1, (1 << 64) - 1}
    for center in rng.integers(0, 1 << 63, 4).tolist():
        fps |= {center ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(60)}
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links, crowded = sh._links_in_balls(spark.createDataFrame([(f,) for f in signed], "fp long"))
    assert crowded.count() > 0
    found = {r.node: r.component for r in connected_components(links.union(sh._links_in_crowds(crowded))).collect()}
    want = lowest(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {f: found.get(f, f) for f in signed} == want


def test_common_lines_are_judged_alike_in_all_parts(spark, monkeypatch):
    from wattwise.llm import lines

    monkeypatch.setattr(lines, "PART_COPIES", 7)
    rows = [(i, f"the same line in every text\nonly {i} is found in this one place") for i in range(90)]
    got = near_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("line_no = 0").collect()
    assert sorted((r.doc_id, r.kept, r.first_id) for r in got) == [(i, i == 0, 0) for i in range(90)]


def test_passages_of_documents_with_text_ids(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [("b", f"{passage} end"), ("a", f"start {passage}"), ("ab", passage), (None, passage)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.removed] for r in got} == {"a": [], "ab": [(0, 40)], "b": [(0, 40)], None: [(0, 40)]}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (None, 3), (5, 2), (2, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 2: 2, 5: 2}


def test_repeated_passages(frame):
    rows, seen, want = odd_texts(4), {}, {}
    for i, t in rows:
        words = re.findall(WORD, t or "")
        gone = [False] * len(words)
        for s in range(len(words) - 12):
            if seen.setdefault(tuple(words[s:s + 13]), i) < i:
                gone[s:s + 13] = [True] * 13
        want[i] = (len(words), sum(gone), hashlib.sha256(" ".join(w for w, g in zip(words, gone) if not g).encode()).hexdigest())
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.kept_sha256) for r in repeated_passages(frame(rows)).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 500


def test_near_duplicate_lines(frame):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        lines = []
        for _ in range(3):
            words = [rng.choice("abc") + str(j) for j in range(rng.choice([1, 3, 5, 6, 7, 8]))]
            lines.append("  ".join(words) if rng.random() < 0.3 else " ".join(words))
        rows.append((i, "\n".join([*lines, "", " "])))
    rows += [(500, None), (501, ""), (502, rows[0][1])]
    places = [((i, n), line.split()) for i, t in rows for n, line in enumerate((t or "").split("\n")) if line.split()]

    def near(a, b):
        if "".join(a) == "".join(b):
            return True
        if (len(a) < 5) != (len(b) < 5):
            return False
        if len(a) < 5:
            a, b = list(" ".join(a)), list(" ".join(b))
        if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    want = {}
    for place, words in places:
        first = min(p for p, other in places if near(words, other))
        want[place] = (first >= place, *min(first, place))
    assert {(r[0], r[1]): tuple(r[2:]) for r in near_duplicate_lines(frame(rows)).collect()} == want


@pytest.mark.parametrize("a,b,near", [
    ("Copyright 2023 Acme Inc", "Copyright 2024 Acme Inc", True), ("版权所有不得转载", "版权所有不得转载。", True), ("版权所有不得转载", "版权没有不得转", False),
    ("all rights are reserved by us", "all rightsare reserved by us", True), ("read more", "readmore", True), ("a b c d e", "a b c de", True),
    ("abcde", "a b c d f", False), ("yes", "yet", False), ("Copyright 2023 Acme Inc", "Copyright 2034 Acme Inc", False),
])
def test_short_and_unspaced_lines(frame, a, b, near):
    got = {r.doc_id: r.first_id for r in near_duplicate_lines(frame([(1, a), (2, b)])).collect()}
    assert got == {1: 1, 2: 1 if near else 2}


def test_lines_of_documents_without_an_id_have_near_copies(frame):
    rows = [(None, "one two three four five"), (None, "other words stand here alone"), (1, "one two three four five"), (2, "one two three four six")]
    got = {r.doc_id: (r.kept, r.first_id) for r in near_duplicate_lines(frame(rows)).filter("doc_id > 0").collect()}
    assert got == {1: (False, None), 2: (False, None)}


@pytest.mark.parametrize("run", [exact_duplicates, near_duplicates, repeated_passages, near_duplicate_lines])
def test_empty_tables_and_repeated_rows(frame, run):
    assert run(frame([])).count() == 0
    assert run(frame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)])).filter("doc_id = 1").count() == 2
