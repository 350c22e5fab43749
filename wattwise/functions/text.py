"""Text standardization of descriptive attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standardized(col: str | Column) -> Column:
    """Outer white space removed, inner runs made one space, upper-cased; blank text to NULL.

    White space is any Unicode white-space character. Upper-casing uses full Unicode case
    mapping. Unicode forms are not normalized, so a combining accent stays distinct from
    the composed letter. Applying it twice gives the same result as once.
    """
    c = F.col(col) if isinstance(col, str) else col
    squeezed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    return F.nullif(F.upper(trimmed), F.lit(""))
