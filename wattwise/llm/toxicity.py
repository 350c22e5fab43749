"""Toxicity scores from a bidirectional gated recurrent network with attention pooling."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.common import first_by_hash, held_out, table
from wattwise.session import ship_package

#: Most documents of each label that the network learns from.
LEARNED = 2000
#: Words of a window, and words between the starts of two windows.
WINDOW, STRIDE = 48, 40
#: A word has an embedding of its own if this many learned documents hold it.
MIN_DOCS = 4
#: Three-character pieces of words are numbered by hash below this.
PIECES = 1 << 14
WORD_DIM, CHAR_DIM, HIDDEN = 8, 8, 8
#: Training: windows of a batch, batches of a round, and rounds.
BATCH, BATCHES, ROUNDS = 128, 80, 7
TOKEN = re.compile(r"\w+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def window_starts(n_words: int) -> np.ndarray:
    """Starts of the overlapping windows that cover a text; an empty text has one."""
    return np.arange(0, max(1, n_words - (WINDOW - STRIDE)), STRIDE)


def pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of every word's three-character pieces, end marks included, and their counts."""
    raw = [f"<{w}>" for w in words]
    counts = np.array([len(r) - 2 for r in raw])
    chars = np.frombuffer("".join(raw).encode("utf-32-le", "replace"), dtype=np.uint32)
    code = (chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1]) * np.uint32(0x85EBCA6B) ^ chars[2:]
    code = (code * np.uint32(0xC2B2AE35)) >> np.uint32(18)
    ends = np.cumsum(counts + 2)
    inside = np.ones(len(code), dtype=bool)
    inside[ends[:-1] - 2] = inside[ends[:-1] - 1] = False  # pieces that would span two words
    return code[inside].astype(np.int64), counts


class ToxicityModel:
    """The network, with its weights as plain arrays.

    A word enters as its own embedding beside the mean embedding of its characters, taken
    three at a time. Two gated recurrent units read a window forwards and backwards,
    attention weighs their states, and a linear layer turns the weighed state into one
    value. A text's value is that of its most toxic window; `scale` turns it into a
    probability.
    """

    def __init__(self, vocabulary: list[str], seed: int = 4):
        rng = np.random.default_rng(seed)

        def draw(*shape: int, size: float | None = None) -> np.ndarray:
            return ((size or shape[-2] ** -0.5) * rng.standard_normal(shape)).astype(np.float32)

        self.number = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0 is any other word
        self.w = {
            "words": draw(len(vocabulary) + 1, WORD_DIM, size=0.1), "chars": draw(PIECES, CHAR_DIM, size=0.1),
            "into": draw(2, WORD_DIM + CHAR_DIM, 3 * HIDDEN), "back": draw(2, HIDDEN, 3 * HIDDEN),
            "look": draw(2 * HIDDEN, HIDDEN), "weigh": draw(HIDDEN, 1), "out": draw(2 * HIDDEN, 1), "base": np.zeros(1, np.float32),
        }
        self.scale = (1.0, 0.0)

    def inputs(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """Embeddings of some words, and the numbers they were looked up by."""
        numbers = np.array([self.number.get(w, 0) for w in words], dtype=np.int64)
        codes, counts = pieces(words)
        starts = np.cumsum(counts) - counts
        chars = np.add.reduceat(self.w["chars"][codes], starts, axis=0) / counts[:, None]
        return np.hstack([self.w["words"][numbers], chars]).astype(np.float32), (numbers, codes, counts)

    def gates(self, x: np.ndarray) -> np.ndarray:
        """What words feed to the gates of both directions. The last row, for no word, is 0."""
        return np.concatenate([x @ self.w["into"], np.zeros((2, 1, 3 * HIDDEN), np.float32)], axis=1)

    def forward(self, gates: np.ndarray, index: np.ndarray, keep: bool = False):
        """Value of each window. `index` has a row per window of places in `gates`, -1 for none."""
        n, steps = index.shape
        h = np.zeros((2, n, HIDDEN), np.float32)
        seen, trace = np.empty((steps, n, 2 * HIDDEN), np.float32), []
        columns = np.ascontiguousarray(index.T)
        for t in range(steps):
            x = np.stack([gates[0].take(columns[t], axis=0, mode="wrap"), gates[1].take(columns[steps - 1 - t], axis=0, mode="wrap")])
            past = h @ self.w["back"]
            gate = _sigmoid(x[..., :2 * HIDDEN] + past[..., :2 * HIDDEN])
            z, r = gate[..., :HIDDEN], gate[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN:] + r * past[..., 2 * HIDDEN:])
            before, h = h, h + z * (new - h)
            seen[t, :, :HIDDEN], seen[steps - 1 - t, :, HIDDEN:] = h[0], h[1]
            if keep:
                trace.append((before, past, z, r, new))
        looked = np.tanh(seen @ self.w["look"])
        weight = np.where(columns >= 0, (looked @ self.w["weigh"])[..., 0], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, seen)
        value = (pooled @ self.w["out"])[:, 0] + self.w["base"][0]
        return (value, (trace, seen, looked, weight, pooled)) if keep else value

    def gradients(self, words: list[str], index: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over some windows, for every weight."""
        w = self.w
        x, (numbers, codes, counts) = self.inputs(words)
        value, (trace, seen, looked, weight, pooled) = self.forward(self.gates(x), index, keep=True)
        error = ((_sigmoid(value) - labels) / len(labels)).astype(np.float32)[:, None]
        g = {"out": pooled.T @ error, "base": error.sum(axis=0)}
        d_pooled = error @ w["out"].T
        d_weight = np.einsum("tns,ns->tn", seen, d_pooled)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["weigh"] = np.einsum("tnh,tn->h", looked, d_weight)[:, None]
        d_looked = d_weight[..., None] * w["weigh"][:, 0] * (1 - looked**2)
        g["look"] = np.einsum("tns,tnh->sh", seen, d_looked)
        d_seen = weight[..., None] * d_pooled + d_looked @ w["look"].T
        n, steps = index.shape
        g["back"] = np.zeros_like(w["back"])
        d_inputs = np.empty((2, steps, n, 3 * HIDDEN), np.float32)
        d_h = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(steps)):
            before, past, z, r, new = trace[t]
            d_h = d_h + np.stack([d_seen[t, :, :HIDDEN], d_seen[steps - 1 - t, :, HIDDEN:]])
            d_new = d_h * z * (1 - new**2)
            d_gate = np.concatenate([d_h * (new - before) * z * (1 - z), d_new * past[..., 2 * HIDDEN:] * r * (1 - r)], axis=-1)
            d_x = np.concatenate([d_gate, d_new], axis=-1)
            d_inputs[0, t], d_inputs[1, steps - 1 - t] = d_x[0], d_x[1]
            d_past = np.concatenate([d_gate, d_new * r], axis=-1)
            g["back"] += before.transpose(0, 2, 1) @ d_past
            d_h = d_h * (1 - z) + d_past @ w["back"].transpose(0, 2, 1)
        place = index.T.ravel()
        real = place >= 0
        d_inputs = d_inputs.reshape(2, -1, 3 * HIDDEN)[:, real]
        g["into"] = x[place[real]].T @ d_inputs
        d_words = np.zeros_like(x)
        np.add.at(d_words, place[real], (d_inputs @ w["into"].transpose(0, 2, 1)).sum(axis=0))
        g["words"], g["chars"] = np.zeros_like(w["words"]), np.zeros_like(w["chars"])
        np.add.at(g["words"], numbers, d_words[:, :WORD_DIM])
        np.add.at(g["chars"], codes, np.repeat(d_words[:, WORD_DIM:] / counts[:, None], counts, axis=0))
        return g

    def values(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Value of every text's most toxic window, and that window's first word."""
        tokens = [TOKEN.findall((t or "").lower()) for t in texts]
        places, words = pd.factorize(np.array([w for ws in tokens for w in ws], dtype=object))
        gates = self.gates(np.concatenate(
            [self.inputs(list(words[i:i + 50_000]))[0] for i in range(0, len(words), 50_000)] or [np.zeros((0, WORD_DIM + CHAR_DIM), np.float32)]))
        counts = np.array([len(ws) for ws in tokens])
        firsts = [window_starts(n) for n in counts]
        owner, start = np.repeat(np.arange(len(texts)), [len(f) for f in firsts]), np.concatenate(firsts)
        offset, value = np.cumsum(counts) - counts, np.empty(len(owner))
        for i in range(0, len(owner), 2048):
            own, inside = owner[i:i + 2048], start[i:i + 2048, None] + np.arange(WINDOW)
            real = inside < counts[own][:, None]
            index = np.full(inside.shape, -1, dtype=np.int64)
            index[real] = places[(offset[own][:, None] + inside)[real]]
            value[i:i + 2048] = self.forward(gates, index)
        order = np.lexsort((value, owner))
        last = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        return value[last], start[last]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 for a text without words."""
        slope, shift = self.scale
        told = np.array([TOKEN.search(t or "") is not None for t in texts])
        return told / (1 + np.exp(-np.clip(slope * self.values(texts)[0] + shift, -30, 30)))


def fit(texts: list[str], labels: list[int], seed: int = 4) -> ToxicityModel:
    """Train on whole texts that carry one label each.

    The first two rounds take any window of a text as labelled like the text. The later
    ones take each text's most toxic window, so that this window's value tells the label.
    Last, a logistic curve is fitted to those values.
    """
    rng = np.random.default_rng(seed)
    tokens, y = [TOKEN.findall(t.lower()) for t in texts], np.array(labels, dtype=np.float32)
    seen = Counter(w for words in tokens for w in set(words))
    model = ToxicityModel(sorted(w for w, n in seen.items() if n >= MIN_DOCS), seed)
    mean, spread = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    step, by_label = 0, [np.flatnonzero(y == label) for label in (0, 1)]

    def worst() -> tuple[np.ndarray, np.ndarray]:
        found = [model.values(texts[i:i + 1000]) for i in range(0, len(texts), 1000)]
        return np.concatenate([v for v, _ in found]), np.concatenate([s for _, s in found])

    for round_no in range(ROUNDS):
        start = worst()[1] if round_no >= 2 else None
        for _ in range(BATCHES):
            rows = np.concatenate([rng.choice(own, BATCH // 2) for own in by_label])
            starts = start[rows] if start is not None else [rng.choice(window_starts(len(tokens[r]))) for r in rows]
            chosen = [tokens[r][s:s + WINDOW] for r, s in zip(rows, starts)]
            places, words = pd.factorize(np.array([w for ws in chosen for w in ws] or ["_"], dtype=object))
            index = np.full((len(rows), WINDOW), -1, dtype=np.int64)
            counts = np.array([len(ws) for ws in chosen])
            index[np.arange(WINDOW) < counts[:, None]] = places[:counts.sum()]
            step += 1
            for k, g in model.gradients(list(words), index, y[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
                model.w[k] = (model.w[k] - 0.01 * change).astype(np.float32)
    model.scale = _logistic(worst()[0], y)
    return model


def _logistic(value: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, lightly held back."""
    design, b = np.column_stack([value, np.ones_like(value)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * b
        b -= np.linalg.solve(design.T @ (design * (p * (1 - p) + 1e-6)[:, None]) + 0.01 * np.eye(2), slope)
    return float(b[0]), float(b[1])


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on at most `LEARNED` labelled documents of each label, outside the held-out fifth.

    None if the labelled rows do not hold both labels.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    ids = first_by_hash(usable, "toxic", LEARNED)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropna().toPandas().sort_values("doc_id")
    return fit(list(rows.text), list(rows.toxic)) if rows.toxic.nunique() == 2 else None


def toxicity_score(model: ToxicityModel | None, text: Column, spark: SparkSession) -> Column:
    """Probability that a text is toxic, judged by its most toxic window.

    All overlapping windows of the whole text are scored. Texts without words, null ones
    too, get score 0, and so does every text if there is no model.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for batch in batches:
            scores = np.zeros(len(batch))
            if model is not None:
                # Texts are scored together up to some millions of characters.
                load = np.cumsum([len(text or "") for text in batch]) // 4_000_000
                for part in np.unique(load):
                    scores[load == part] = model.scores(list(batch[load == part]))
            yield pd.Series(scores)

    return F.pandas_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is never learned from."""
    docs = table(spark, folder, "documents")
    model = learn(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text"), spark).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
