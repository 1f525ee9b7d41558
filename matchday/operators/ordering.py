"""Numbering and running totals in a global order, without a one-task sort.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are cut at quantiles of the order column into at most ``buckets``
buckets of about equal size, however unevenly its values are spread: each
bucket is numbered by its own window, and a small table of bucket totals (at
most ``buckets`` rows, so it is always safe to broadcast) gives each bucket its
starting offset. The numbers do not depend on where the cuts are, so a
recomputed task after a lost executor yields the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def quantile_bucket(df: DataFrame, order_col: str, buckets: int) -> Column:
    """Which of at most ``buckets`` parts of ``df``, about equal in size, a row's ``order_col`` falls into."""
    shares = [k / buckets for k in range(1, buckets)] or [1.0]
    cuts = df.agg(F.percentile_approx(order_col, shares).alias("cuts")).scalar()
    return F.array_position(F.sort_array(F.array_append(cuts, F.col(order_col))), F.col(order_col))


def running_offset(
    df: DataFrame,
    order_col: str,
    size: Column | None = None,
    out: str = "offset",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out``: the total ``size`` of all rows earlier in ``order_col``.

    ``order_col`` must be unique and non-null. ``size`` defaults to 1, which
    makes ``out`` the number of earlier rows.
    """
    size = F.lit(1).cast("bigint") if size is None else size.cast("bigint")
    keyed = df.withColumn("_size", size).withColumn("_bucket", quantile_bucket(df, order_col, buckets))
    totals = keyed.groupBy("_bucket").agg(F.sum("_size").alias("_bucket_total"))
    starts = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_bucket_start"),
    )
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        keyed.join(F.broadcast(starts), "_bucket")
        .withColumn(
            out,
            F.col("_bucket_start")
            + F.coalesce(
                F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_bucket", "_bucket_start", "_size")
    )


def number_rows(
    df: DataFrame, order_col: str, out: str = "n", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``out``: 1 for the smallest ``order_col``, 2 for the next, and so on."""
    return running_offset(df, order_col, out="_before", buckets=buckets).withColumn(
        out, F.col("_before") + F.lit(1)
    ).drop("_before")


def next_ids(
    df: DataFrame,
    order_col: str,
    existing: DataFrame,
    key: str,
    out: str | None = None,
    step: int = 1,
    empty_base: int = 0,
) -> DataFrame:
    """Give each row the id ``max(existing[key]) + step * n`` in ``order_col`` order.

    ``empty_base`` stands in for the maximum when ``existing`` has no rows.
    The maximum is a scalar subquery, so ``existing`` is aggregated, never joined.
    """
    top = F.coalesce(existing.select(F.max(key)).scalar(), F.lit(empty_base))
    numbered = number_rows(df, order_col, out="_n")
    return numbered.withColumn(out or key, top + F.lit(step) * F.col("_n")).drop("_n")
