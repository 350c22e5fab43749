"""The corpus pipeline's stages and the whole run, with text ids and columns that clash with internal names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.conftest import data_root

CLASHING = ["key", "_key", "row", "copies", "taken", "fp", "words", "component_id"]


def with_clashes(docs):
    return docs.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The test documents with text ids, further columns, a repeated row, and rows without id, text or source."""
    base, source = str(tmp_path_factory.mktemp("corpus")), f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("doc_id", F.concat(F.lit("d"), F.col("doc_id")))
    bare = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    with_clashes(docs.union(docs.limit(1)).union(bare)).write.parquet(f"{base}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").withColumn("doc_id", F.concat(F.lit("d"), F.col("doc_id"))).write.parquet(f"{base}/labels.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage_keeps_columns_and_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")

    clean = pipeline.stored(pipeline.drop_toxic(spark, docs, folder), "test-clean")
    left = clean.join(labels, "doc_id").groupBy("toxic").count().collect()
    was = docs.join(labels, "doc_id").groupBy("toxic").count().collect()
    share = {r.toxic: r["count"] / dict(was)[r.toxic] for r in left}
    assert share.get(1, 0) < 0.1 and share[0] > 0.97

    single = pipeline.stored(pipeline.drop_near_duplicates(spark, clean, folder), "test-single")
    assert single.dropna(subset="text").count() == single.dropna(subset="text").select("text").distinct().count() < clean.count()

    apart = pipeline.stored(pipeline.drop_contaminated(spark, single, folder), "test-apart")
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").dropna().collect() if len(r.text.split()) > 20]
    assert not [d for d in apart.dropna(subset="text").collect() if any(item in d.text for item in items)]
    assert 0.5 * single.count() < apart.count() < single.count()

    mixed = pipeline.stored(pipeline.mix_to_weights(spark, apart, folder), "test-mixed")
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in apart.collect()}
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) == 2
    for frame in (clean, single, apart, mixed):
        assert frame.columns == docs.columns
        assert frame.select(*CLASHING).distinct().collect() == [tuple(f"own {c}" for c in CLASHING)]


def test_whole_run(spark, folder):
    got = pipeline.run(spark, folder)
    sizes = Counter(r.shard for r in got.select("shard").collect())
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert set(CLASHING) <= set(got.columns)
