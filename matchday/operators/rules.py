"""Validation as an ordered list of rules; the first failing rule names the error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else null.

    A condition that evaluates to null counts as passing, so conditions must
    spell out how they treat missing values.
    """
    (name, failed), *rest = rules
    out = F.when(failed, F.lit(name))
    for name, failed in rest:
        out = out.when(failed, F.lit(name))
    return out
