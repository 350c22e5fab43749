"""Hashes that stand for many values of a row, so that grouping rows moves and holds little."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def values_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row's values, alike where all values are.

    NULL is a value of its own, NaN equals NaN and the two zeros of a double are one, as in grouping.
    """
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(salt), *values).alias(f"__hash{salt}") for salt in (0, 1)]
