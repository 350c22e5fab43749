"""Export and the scheduled run: row counts, folder contents, restarts and reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, duck, duck_rows, spark_rows
from wattwise.plans import pipeline
from wattwise.plans import reference_sql as sql


def test_export_reports_every_table(spark, sf0001, tmp_dir):
    got = pipeline.export_gold_tables(spark, sf0001, tmp_dir)
    assert_rows_equal(spark_rows(got), duck_rows(duck(sf0001), sql.EXPORT_GOLD_TABLES_SQL))
    kpi = spark.read.parquet(f"{tmp_dir}/export/energy_kpi")
    assert kpi.columns[:2] == ["total_households", "total_energy_usage"] and kpi.count() == 1


def test_export_continues_after_a_failing_table(spark, sf0001, tmp_dir):
    good = spark.range(3)
    bad = spark.range(3).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    out = pipeline.export_tables(spark, {"a": good, "bad": bad, "c": good}, f"{tmp_dir}/x")
    rows = {r["table_name"]: (r["status"], r["rows_written"]) for r in out.collect()}
    assert rows == {"a": ("SUCCESS", 3), "bad": ("FAILED", 0), "c": ("SUCCESS", 3)}


def test_stored_tables_are_exported_as_they_are(spark, tmp_dir):
    gold, out = f"{tmp_dir}/gold", f"{tmp_dir}/export"
    store = lambda name, rows: spark.createDataFrame(rows, "a int, b string").write.mode("overwrite").parquet(f"{gold}/{name}")
    for name in pipeline.GOLD_TABLES:
        store(name, [(1, "x"), (1, "x"), (None, None)])
    assert {tuple(r) for r in pipeline.export_stored_gold(spark, gold, out).collect()} == {(n, "SUCCESS", 3, None) for n in pipeline.GOLD_TABLES}
    store("energy_kpi", [(2, "y")])
    # Deliberately corrupted: a file that is no Parquet beside whole ones.
    store("dim_grid", [(2, "y")] * 9)
    with open(f"{gold}/dim_grid/part-made-up.parquet", "w") as broken:
        broken.write("made up: not a Parquet file")
    got = {r.table_name: r for r in pipeline.export_stored_gold(spark, gold, out).collect()}
    assert got["dim_grid"].status == "FAILED" and got["dim_grid"].error_message and got["dim_grid"].rows_written == 0
    assert sum(r.status == "SUCCESS" for r in got.values()) == 13
    assert spark_rows(spark.read.parquet(f"{out}/energy_kpi")) == [(2, "y")]
    assert_rows_equal(spark_rows(spark.read.parquet(f"{out}/dim_grid")), [(1, "x"), (1, "x"), (None, None)])
