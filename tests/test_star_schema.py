"""The star schema: its report against reference SQL, unique keys and one fact per reading."""

from __future__ import annotations

import pytest

from tests.conftest import assert_rows_equal, data_root, duck, duck_rows, spark_rows
from wattwise.feeds import GRID, TARIFF
from wattwise.operators import star_schema as operators
from wattwise.plans import star_schema

KEYS = {"dim_household": "household_key", "dim_weather": "weather_key", "dim_device": "device_key", "dim_grid": "grid_key", "dim_tariff": "tariff_key"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_readings_join_their_dimensions_without_multiplying(spark, tmp_dir, which):
    feed_dir = f"{data_root()}/{which}"
    got = star_schema.star_schema_load(spark, feed_dir, tmp_dir)
    assert_rows_equal(spark_rows(got), duck_rows(duck(feed_dir), star_schema.STAR_SCHEMA_LOAD_SQL))
    read = lambda name: spark.read.parquet(f"{tmp_dir}/{name}")
    assert read("star/fact_readings").count() == read("silver/silver_energy_usage").count()
    for name, key in KEYS.items():
        dim = read(f"star/{name}")
        assert dim.select(key).distinct().count() == dim.count() > 0
        keyed = read("star/household_devices" if name == "dim_device" else "star/fact_readings").filter(f"{key} IS NOT NULL")
        assert keyed.join(dim, key, "left_anti").count() == 0


def test_rows_landed_together_are_settled_by_their_attributes(spark):
    # Made-up landings: NULL comes last, and the keys of both feeds hold until their next landing.
    grid = spark.createDataFrame([("h", 1, "a", None), ("h", 1, "a", "z"), ("h", 3, "b", "y")], "household_id string, at int, grid_region string, substation_name string")
    tariff = spark.createDataFrame([("h", 2, "t")], "household_id string, at int, tariff_region string")
    full = lambda df, feed: df.selectExpr("*", "timestamp_seconds(at) AS landed_at", "true AS is_current",
                                          *[f"CAST(NULL AS string) AS {c}" for c in feed.attributes if c not in df.columns])
    grid, tariff = full(grid, GRID), full(tariff, TARIFF)
    names = {r[0]: r[1] for r in grid.select(operators.row_key(GRID.attributes), "substation_name").collect()}
    rows = operators.keys_in_force(grid, tariff).orderBy("valid_from").collect()
    assert [(names[r.grid_key], r.tariff_key is not None, r.valid_to is None) for r in rows] == [("z", False, False), ("z", True, False), ("y", True, True)]
