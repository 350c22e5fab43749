"""Column expressions shared by the jobs: decimal and time parsing, text cleanup."""

from wattwise.functions.parsing import decimal_or_null, event_time, is_decimal_text
from wattwise.functions.text import standardized

__all__ = ["decimal_or_null", "event_time", "is_decimal_text", "standardized"]
