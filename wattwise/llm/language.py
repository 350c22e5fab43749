"""Language identification with string kernels, Nyström landmarks and kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.common import first_by_hash, held_out, table
from wattwise.session import ship_package

#: Character n-grams of these lengths are compared.
LENGTHS = (1, 2, 3)
#: n-grams are numbered by hash below this.
GRAMS = 1 << 16
#: Most documents of each language that the classifier learns from, and most of all languages
#: together; where there are many languages, each still gets at least `FEWEST`.
LEARNED, LEARNED_IN_ALL, FEWEST = 250, 10_000, 4
#: Documents among the learned ones that all texts are compared with; each language has one at least.
LANDMARKS = 160
RIDGE = 1e-2
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def present_grams(text: str) -> np.ndarray:
    """Numbers of the n-grams that occur in a text, each once, over the whole text."""
    found = np.zeros(GRAMS, dtype=bool)
    step = 1 << 20  # characters at a time, with the overlap that n-grams need
    for start in range(0, max(1, len(text)), step):
        piece = text[start:start + step + max(LENGTHS) - 1].lower()
        chars = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32)
        for n in LENGTHS:
            code = np.full(max(0, len(chars) - n + 1), n, dtype=np.uint32)
            for i in range(n):
                code = (code ^ chars[i:len(chars) - n + 1 + i]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            found[code & np.uint32(GRAMS - 1)] = True
    return np.flatnonzero(found)


@dataclass
class LanguageModel:
    """Landmark rows, and the weights from kernel values to one score per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        kernel = kernel_values([present_grams(t) for t in texts], self.landmarks)
        return np.hstack([kernel, np.ones((len(texts), 1), np.float32)]) @ self.weights


def kernel_values(rows: list[np.ndarray], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each text with each landmark: shared n-grams, scaled so that a text's kernel with itself is 1."""
    return np.stack([landmarks[grams].sum(axis=0) / max(1, len(grams)) ** 0.5 for grams in rows])


def fit(rows: list[np.ndarray], languages: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression in the space that the landmarks span.

    `rows` has the n-grams of each text; texts of one language stand together.
    """
    names, firsts = np.unique(languages, return_index=True)
    picked = np.union1d(firsts, np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int))
    landmarks = np.zeros((GRAMS, len(picked)), dtype=np.float32)
    for i, row in enumerate(picked):
        landmarks[rows[row], i] = 1 / max(1, len(rows[row])) ** 0.5
    kernel = kernel_values(rows, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[picked])
    solid = values > values.max() * 1e-6
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    space = np.hstack([kernel @ whiten, np.ones((len(rows), 1))])
    goal = (np.array(languages)[:, None] == names[None, :]).astype(np.float64)
    penalty = RIDGE * np.eye(space.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(space.T @ space + penalty, space.T @ goal)
    weights = np.vstack([whiten @ solved[:-1], solved[-1:]])
    return LanguageModel(names.tolist(), landmarks, weights.astype(np.float32))


def learn(docs: DataFrame) -> LanguageModel | None:
    """Fit on a bounded number of documents of every language that occurs.

    `docs` needs doc_id, text and lang. Only rows outside the held-out fifth with a
    language and a text count. None if there are none. The driver gets the n-grams of the
    drawn texts, never the texts.
    """
    ship_package(docs.sparkSession)
    usable = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = usable.select("lang").distinct().count()
    ids = first_by_hash(usable.select("doc_id", "lang"), "lang", max(FEWEST, min(LEARNED, LEARNED_IN_ALL // max(1, languages))))
    drawn = usable.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi").select("doc_id", "lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = batch.filter(pa.array([LETTER.search(t.as_py()) is not None for t in batch.column("text")], pa.bool_()))
            grams = pa.array([present_grams(t.as_py()).astype(np.int32) for t in told.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([told.column("lang"), told.column("doc_id"), grams], ["lang", "doc_id", "grams"])

    kind = drawn.schema["doc_id"].dataType.simpleString()
    rows = drawn.mapInArrow(count, f"lang string, doc_id {kind}, grams array<int>").toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    if not rows.num_rows:
        return None
    return fit([r.values.to_numpy() for r in rows.column("grams")], rows.column("lang").to_pylist())


def predict(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of each row's whole text, as (id, lang_pred, score).

    The score is the winning language's regression value, kept between 0 and 1. A null
    text, one without any letter, or a missing model gives `und` with score 0. Every input
    row gives one row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 128):
                batch = whole.slice(start, 128)
                texts = [t.as_py() for t in batch.column("text")]
                told = [i for i, t in enumerate(texts) if t is not None and model is not None and LETTER.search(t)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if told:
                    found = model.scores([texts[i] for i in told])
                    for i, row in zip(told, found):
                        names[i], scores[i] = model.languages[int(row.argmax())], float(min(1, max(0, row.max())))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 ["id", "lang_pred", "score"])

    found = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = table(spark, folder, "documents")
    return predict(docs, learn(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
