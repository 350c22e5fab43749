"""The Merkle manifest against a plain replay. All records are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from wattwise.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Top, and each leaf's siblings from below to the top."""
    level, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        pairs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in under[i]:
                    proofs[leaf] += [level[j] for j in pair if j != i]
        level, under = [H(*[level[i] for i in p]) for p in pairs], [sum((under[i] for i in p), []) for p in pairs]
    return level[0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_matches_a_replay(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, lang, "é" * i if i % 5 else None, "kept") for lang, n in ((None, 1), ("de", 37), ("z", 16), ("Ä", 3)) for i in range(n)] + [(None, "de", "", "kept")]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(r[1], []).append((r[0], H(text(r[0]), text(r[2]))))
    tops = {lang: tree([d for _, d in group]) for lang, group in groups.items()}
    root, upper = tree([top for top, _ in tops.values()])
    want = {(i, lang): (leaf, tops[lang][0], root, H(*proof, *rest)) for (lang, group), rest in zip(groups.items(), upper)
            for (i, leaf), proof in zip(group, tops[lang][1])}

    docs = spark.createDataFrame(rows, "id long, lang string, text string, note string").repartition(4)
    made = manifest.merkle_manifest(docs.withColumn("leaf", manifest.record_digest("id", "text")), "id", "lang", "leaf")
    altered = F.when(F.col("id") == 3, F.lit("f" * 64)).otherwise(F.col("leaf"))
    got = made.withColumns({"seen": manifest.siblings_digest(F.col("proof")), "fits": manifest.fold(altered, F.col("proof")) == F.col("root")}).collect()
    assert {(r.id, r.lang): (r.leaf, r.subroot, r.root, r.seen) for r in got} == want
    assert len(got) == len(rows) and all(r.fits == (r.id != 3) and r.note == "kept" for r in got)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")] * 3, "id long, lang string").withColumn("leaf", manifest.record_digest("id"))
    made = manifest.merkle_manifest(docs, "id", "lang", "leaf")
    assert made.count() == 3
    assert made.filter(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 3
    assert manifest.merkle_manifest(docs.limit(0), "id", "lang", "leaf").count() == 0
