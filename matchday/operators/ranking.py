"""Places within a group: 1..n, never shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank"
) -> DataFrame:
    """Number each group's rows 1..n in ``order`` (which must break all ties)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("bigint"))


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, out: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered in ``out``.

    A filter on ``row_number`` lets Spark plan a per-group limit before the
    shuffle, so each group sends at most ``k`` rows per partition.
    """
    return rank_within(df, by, order, out).filter(F.col(out) <= F.lit(k))
