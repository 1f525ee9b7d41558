"""Column expressions for display text and defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_default(col: Column | str, default: str) -> Column:
    """The value, or ``default`` when it is null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def null_text(col: Column | str) -> Column:
    """Text of a value as a template literal prints it: null becomes ``'null'``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def is_blank(col: Column | str) -> Column:
    """True for null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))
