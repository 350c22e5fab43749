"""Small frames for the corpus operators. All texts here are made up for the tests."""

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Make documents from (doc_id, text) pairs, with columns that clash with internal names."""
    def make(rows, extra=("fp", "part", "shard", "words")):
        schema = "doc_id long, text string" + "".join(f", {c} string" for c in extra)
        return spark.createDataFrame([(*r, *("x" for _ in extra)) for r in rows], schema)
    return make
