"""Credential search against a plain scan. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from wattwise.llm.secrets import RULES, Rule, document_secrets, find_secrets, trigram_query

PLAIN = {
    "assign": re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def plain_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """Matches as the kinds are defined: all are found first, and those that are too short dropped."""
    found = []
    for i, (kind, pattern) in enumerate(PLAIN.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= (8, 16, 32)[i]:
                found.append((m.start(), i, m.end(), kind))
    return sorted(found)


def test_spans_match_a_plain_scan(frame):
    rng = random.Random(5)
    pieces = ["Password: ", "secret=", "TOKEN = '", "api_key\":\"", "apikey:", "passwd", "abcdefgh12", "short", " ", "\n", "日本🙂", "AKIA", "ABCDEFGH", "AKIA" + "Z9" * 7,
              "deadbeef" * 4, "0123456789abcdef", "ſecret=abcdefghij", "=", "prose about a token"]
    texts = [None, "", "x" * 50_000 + " token=abcdefgh " + "é" * 9, "secret=abcdefgh " * 3000] + ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, "token=12345678"), (7, "password=another1")]
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.rule < 3]) for r in find_secrets(frame(rows)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted([(i, plain_spans(t)) for i, t in rows], key=key)
    assert find_secrets(frame([])).count() == 0


def test_added_kinds(frame):
    text = "-----BEGIN RSA PRIVATE KEY----- é ghp_" + "a1" * 18 + " AIza" + "b" * 35
    assert [(s.kind, s.start, s.end) for s in find_secrets(frame([(1, text)])).first().spans if s.kind != "hex"] == [("private_key", 0, 31), ("github", 34, 74), ("google", 75, 114)]


def test_trigram_queries():
    assert trigram_query("(?i)To[kx]en") == [frozenset({"tok", "oke", "ken"}), frozenset({"tox", "oxe", "xen"})]
    assert trigram_query("abc.def|ab") == trigram_query("[0-9]{3}") == [frozenset()]
    assert trigram_query("abc[0-9]+x?def") == [frozenset({"abc", "def"})]
    assert [r.kind for r in RULES if not all(trigram_query(r.pattern))] == ["hex"]


def test_rules_can_be_chosen(frame):
    spans = find_secrets(frame([(1, "id-12 id-345 id-6789")]), (Rule("id", "id-([0-9]+)", 1, 3),)).first().spans
    assert [(s.kind, s.start, s.end) for s in spans] == [("id", 6, 12), ("id", 13, 20)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_whole_documents(spark, which):
    docs = pq.read_table(f"{data_root()}/{which}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    want = []
    for d in docs:
        spans = plain_spans(d["text"])
        want.append((d["doc_id"], *[sum(s[1] == i for s in spans) for i in range(3)], hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()))
    assert sorted(tuple(r)[:5] for r in document_secrets(spark, f"{data_root()}/{which}").collect()) == sorted(want)
    assert sum(w[1] for w in want) > 0
