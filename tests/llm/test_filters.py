"""Filters, mixing, sharding and the models on small made-up rows, and on held-out documents."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wattwise.llm import contamination, language, mixing, sharding, toxicity, urls


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark, frame):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    text = lambda n: rng.choices(words, k=n)
    items = {i: text(rng.randint(20, 50)) for i in range(12)} | {90: ["short", "item"]}
    docs, want = {}, set()
    for i in range(60):
        body = text(rng.randint(0, 200))
        if i % 3 == 0:
            item = items[i // 5].copy()
            if i % 2:
                item[0] = "other"  # one changed word at the edge leaves most shingles
            body[5:5] = item
            want.add((i, i // 5))
        docs[i] = ", ".join(body).upper() if i % 4 == 0 else " ".join(body)
    docs |= {100: "Short item.", 101: None, 102: ""}
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(91, None), (92, "")], "item_id long, text string")
    got = contamination.find_items(frame(list(docs.items())), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(100, 90)}
    assert all(r.similarity == 1 for r in got if r.doc_id % 2 == 0)
    assert contamination.find_items(frame([]), bench).count() == 0


def test_edited_passages_are_found_down_to_the_least_similarity(spark, frame):
    """Each document replaces the last 6 of 60 words: 50 of 62 shingles are shared."""
    rng = random.Random(3)
    items = [[f"w{rng.getrandbits(40)}" for _ in range(60)] for _ in range(1000)]
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    docs = frame([(i, " ".join([*words[:-6], *(f"new{i}x{n}" for n in range(6))])) for i, words in enumerate(items)])
    found = contamination.find_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(1000)}


def best_window(doc: str, item: str) -> tuple[float, int] | None:
    """Similarity and start of the most similar window, by trying all of them."""
    words = lambda t: [w for w in re.split(r"[\W_]+", t.lower()) if w]
    runs = lambda ws: [" ".join(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))] if ws else []
    text, wanted = runs(words(doc)), Counter(runs(words(item)))
    size = sum(wanted.values())
    if not text or not size:
        return None
    scores = []
    for start in range(max(1, len(text) - size + 1)):
        window = Counter(text[start:start + size])
        common = sum((window & wanted).values())
        scores.append((common / (sum(window.values()) + size - common), -start))
    score, start = max(scores)
    return (score, -start) if score >= 0.8 else None


def test_passages_match_a_search_of_all_windows(spark):
    """Items and documents share phrases, repeat themselves and are shorter or longer than each other."""
    rng = random.Random(8)
    text = lambda n: rng.choices([f"w{i}" for i in range(80)], k=n)
    phrase = "which of the following statements is true".split()
    items = {i: text(rng.randint(0, 12)) + phrase * rng.randint(0, 2) + text(rng.randint(1, 90)) for i in range(15)} | {20: ["only", "this"], 21: phrase * 30}
    docs = {}
    for i in range(60):
        body = items[i % 15].copy()
        for _ in range(i % 4):
            body[rng.choice((0, 1, -1, rng.randrange(len(body))))] = "edited"
        docs[i] = (text(rng.randint(0, 30)) + phrase + body + text(rng.randint(0, 30))) if i % 3 else body[:-1 - i % 2] or ["x"]
    docs |= {70: phrase * 60, 71: ["only", "this"], 72: phrase * 27}
    join = lambda table, name: spark.createDataFrame([(i, " ".join(t)) for i, t in table.items()] * 2, f"{name} long, text string").repartition(3)
    got = {(r.doc_id, r.item_id): (round(r.similarity, 9), r.start_word) for r in contamination.find_items(join(docs, "doc_id"), join(items, "item_id").distinct()).collect()}
    want = {(d, i): (round(found[0], 9), found[1]) for d, doc in docs.items() for i, item in items.items() if (found := best_window(" ".join(doc), " ".join(item)))}
    assert got == want and len(want) > 30


def test_phrases_that_many_items_share_add_no_windows(spark):
    """A long quiz page whose every line opens like the items."""
    phrase = "which of the following is the best answer to this question"
    items = spark.range(100).selectExpr("id AS item_id", f"concat('{phrase} ', array_join(transform(sequence(1, 20 + id), i -> concat('a', id, 'x', i)), ' ')) AS text")
    page = " ".join(f"{phrase} p{i} q{i} r{i}" for i in range(2500))
    started = time.monotonic()
    assert contamination.find_items(spark.createDataFrame([(1, page)], "doc_id long, text string"), items).count() == 0
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("n", [5, contamination.NARROW + 3])
def test_fingerprints_of_short_and_very_long_texts(spark, n):
    hashes = np.random.default_rng(2).integers(-2**63, 2**63, n)
    hashes[: n // 2] |= 0b1011
    got = spark.createDataFrame([(hashes.tolist(),)], "h array<long>").select(contamination.simhash(F.col("h"))).first()[0]
    assert got % 2**64 == sum(1 << b for b in range(64) if 2 * int((hashes >> b & 1).sum()) > n)


def test_url_rules_and_aliases(spark):
    page = '<html><link rel="canonical" href="{}"></html>'
    rows = [
        (1, "http://a.NET/x?q=1", None), (2, "https://www.example.net/en/1#top", ""), (3, "https://example.com/de/1", ""),
        (4, "http://m.example.com/1", page.format("https://example.com/de/1")),  # follows a blocked page
        (5, "https://other.com/1", page.format("https://www.example.net/en/1")),  # follows an allowed page
        (6, "https://other.com/1/?utm_source=x", None), (7, None, None), (8, "no scheme", "x"), (9, "https://x.org/fr/", None),
        (10, "https://plain.com", None), (10, "https://plain.com", None), (11, "x://notnet/", None),
    ]
    rules = spark.createDataFrame(list(urls.RULES), "rule_host string, rule_path string, ruling string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("a.net", "/x", "net/", "block"), 2: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.com", "/de/1", "example.com/de/", "block"), 4: ("m.example.com", "/1", None, "block"),
        5: ("other.com", "/1", None, "allow"), 6: ("other.com", "/1/", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("x.org", "/fr/", "org/fr/", "allow"), 10: ("plain.com", "", None, "allow"), 11: ("notnet", "/", None, "allow"),
    }


def test_rules_judge_link_targets_that_are_not_pages(spark):
    """The pages and their links are made up for the test."""
    page = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://a.com/x", page.format("https://m.Example.com/de/1"), "block"), (2, "https://a.com/x#top", None, "block"),
        (3, "https://example.com/x", page.format("/de/y"), "block"), (4, "https://example.com/en/a", page.format("../de/"), "block"),
        (5, "http://b.com", '<meta http-equiv="refresh" content="0; url=//spam.example.org.net/">', "block"),
        (6, "https://example.com/en/b", page.format("c?u=http://spam.net/"), "allow"), (7, "https://c.com/", page.format("mailto:x@spam.net"), "allow"),
        (8, "no scheme", page.format("/de/?u=http://spam.net/"), "allow"), (9, "https://d.com/1", page.format("https://www.example.net/en/"), "allow"),
    ]
    rules = spark.createDataFrame(list(urls.RULES), "rule_host string, rule_path string, ruling string")
    got = urls.judge_urls(spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == {r[0]: r[3] for r in rows}


@pytest.mark.parametrize("link,full", [
    ("/de/x", "https://a.com/de/x"), ("//b.net/", "https://b.net/"), ("c", "https://a.com/p/c"), ("../c?d=/../e", "https://a.com/c?d=/../e"),
    ("./", "https://a.com/p/"), ("..", "https://a.com/"), ("../../../c/./d", "https://a.com/c/d"), ("?r", "https://a.com/p/q?r"), ("http://b.net/x", "http://b.net/x"),
])
def test_links_are_resolved_against_their_page(spark, link, full):
    row = spark.createDataFrame([(link, "https://a.com/p/q?s#t")], "link string, page string")
    assert row.select(urls.resolved_link(F.col("link"), F.col("page"))).first()[0] == full


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None]), rng.choice([0, 1, 5, 40, 300, None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    run = lambda: {r.doc_id: r for r in mixing.mix_sources(docs, "doc_id", "source", F.col("n")).collect()}
    got = run()
    assert got == run() and len(got) == len(rows)
    sizes = Counter()
    for _, source, n in rows:
        sizes[source] += n or 0
    # Share the mix out by weight, again and again, until no source is above its stop.
    weight, left, target = {"a": 5, "b": 2, "é": 1, None: 5}, 1.5 * sum(sizes.values()), {}
    while len(target) < len(sizes):
        open_ones = [s for s in sizes if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
        full = [s for s in open_ones if share[s] > 2 * sizes[s]]
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
    taken = defaultdict(int)
    for r in got.values():
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2 and r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - target[s]) <= 300 for s in sizes)
    assert mixing.mix_sources(docs.limit(0), "doc_id", "source", F.col("n")).count() == 0


def test_shards_are_exact_and_uniform(spark, frame):
    rows = [(i, None if i % 7 == 0 else "same") for i in range(1003)] + [(1, "same")] * 3
    got = sharding.shuffle_into_shards(frame(rows).repartition(5), 4).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [251, 251, 252, 252]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(frame([]), 4).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(draws.mean() - 6) < 0.06 and abs(draws.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 10**11, 10**11, 10**9) > 0
    sent = sharding.communication_matrix([10, 0, 33, 7], 3, 1)
    assert sent.sum(axis=1).tolist() == [10, 0, 33, 7] and sorted(sent.sum(axis=0)) == [16, 17, 17]


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    got = language.document_languages(spark, f"{data_root()}/sf0.01").join(docs, "doc_id")
    assert got.count() == docs.count()
    right = got.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "x")], "doc_id long, text string")
    model = language.fit([language.present_grams(t) for t in ("the cat", "le chat")], ["en", "fr"])
    assert [r.lang_pred != "und" for r in language.predict(odd, model).orderBy("doc_id").collect()] == [False, False, False, True]
    assert {r.lang_pred for r in language.predict(odd, None).collect()} == {"und"}


def test_every_one_of_many_languages_is_learned(spark):
    """300 made-up languages, each with syllables of its own."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzäöüéèçñåøßабвгдежзийклмн"
    rows = []
    for i in range(300):
        syllables = ["".join(rng.choices(letters, k=rng.randint(2, 3))) for _ in range(12)]
        rows += [(20 * i + j, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40)), f"l{i}") for j in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    model = language.learn(docs)
    assert len(model.languages) == 300 and model.landmarks.shape[1] >= 300
    got = language.predict(docs.filter(language.held_out(F.col("doc_id"))), model).join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_toxicity_of_held_out_texts(spark):
    """Insults of a made-up language, some inside longer words."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(800)]
    def text(toxic):
        body = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(3 * toxic):
            body.insert(rng.randrange(len(body)), rng.choice(["zonk", "zonker", "vrimp", "vrimpet"]))
        return " ".join(body)
    labels = [i % 3 == 0 for i in range(900)]
    texts = [text(y) for y in labels]
    model = toxicity.fit(texts[:600], [int(y) for y in labels[:600]])
    found = model.scores(texts[600:]) >= 0.5
    assert np.mean(found == np.array(labels[600:])) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("!?",), ("zonk " * 5,)], "text string")
    scores = [r[0] for r in odd.select(toxicity.toxicity_score(model, F.col("text"), spark)).collect()]
    assert all(s < 0.5 for s in scores[:3]) and scores[3] > 0.5


def test_gradients_match_small_steps():
    model = toxicity.ToxicityModel(["aa", "bb"], seed=1)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    index, y = np.array([[0, 1, 2, -1], [2, 0, -1, -1]]), np.array([1.0, 0.0])
    words = ["aa", "bb", "other"]

    def loss():
        p = toxicity._sigmoid(model.forward(model.gates(model.inputs(words)[0]), index))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    g = model.gradients(words, index, y)
    for name, w in model.w.items():
        at = np.unravel_index(np.abs(g[name]).argmax(), w.shape)
        w[at] += 1e-2
        up = loss()
        w[at] -= 2e-2
        down = loss()
        w[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(g[name][at], rel=0.05, abs=1e-4), name
