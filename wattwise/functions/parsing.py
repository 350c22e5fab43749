"""Parsing of the feeds' text measures and day-first event times.

All expressions are built-in Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Spark's own cast also takes '1.5d', 'Infinity' and hex
# floats, which are not decimal text, so the pattern gates the cast.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# White space that may surround a number.
WHITE_SPACE = " \t\n\x0b\f\r"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number without white space around it."""
    return text.rlike(DECIMAL_TEXT)


def decimal_or_null(col: str | Column) -> Column:
    """Trimmed decimal text as a double; 'NaN' as NaN; any other text as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.btrim(c, F.lit(WHITE_SPACE))
    # Most text is a number as it stands; only the rest is trimmed, which costs more than parsing.
    return (
        F.when(is_decimal_text(c), c.try_cast("double"))
        .when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(is_decimal_text(t), t.try_cast("double"))
    )


def event_time(col: str | Column, pattern: str) -> Column:
    """Day-first text parsed with `pattern` in the session time zone; NULL if it does not parse.

    A pattern without hours reads a date alone as midnight. Impossible dates
    ('31-02-2025') and text in any other layout give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(pattern))
