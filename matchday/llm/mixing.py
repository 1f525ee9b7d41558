"""Mixing text sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.tables import WORD, read, stored

# Each source's documents are dealt into this many hashed bins, so that even a
# source with most of the corpus is summed and ordered by many tasks.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources in code-point order, null last, the weights in turn.

    ``sources`` has one row per source, which is why one window may order it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = (place % len(weights) + 1).cast("int")
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))


def fill_to_weights(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target``: each source's share of the total ``size`` by ``weight``, within its cap.

    A source is clamped at ``max_epochs`` times its size; what it can't take
    goes to the others by weight, and so on until nobody is above the cap.
    Every turn reads back one row with the water level it leads to.
    """
    sources = stored(sources, "mix-sources")
    cap = F.col("size") * float(max_epochs)
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level if clamped >= 0 else F.lit(False)
        now = sources.agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("total"),
            F.count_if(full).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("capped"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if now.clamped == clamped or now.open == 0:
            break
        clamped, level = now.clamped, (now.total - now.capped) / now.open
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def _place(id_column: str, seed: int) -> tuple[Column, Column]:
    """Where a document stands in its source's seeded random order: a bin, and a number within it."""
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    return F.pmod(F.shiftrightunsigned(order, 20), F.lit(BINS)).alias("_bin"), order.alias("_order")


def _planned(documents: DataFrame, weigh, id_column: str, max_epochs: int, seed: int) -> DataFrame:
    """Each document's place and size, its source's target, and how often it is taken: ``_whole`` times, and once more if ``_more``."""
    sized = stored(
        documents.select(F.col(id_column).alias("_id"), "source", word_count(F.col("text")).alias("size"), *_place(id_column, seed)), "mix-sizes"
    )
    bins = stored(sized.groupBy("source", "_bin").agg(F.sum("size").alias("_bin_size")), "mix-bins")
    sources = bins.groupBy("source").agg(F.sum("_bin_size").alias("size"))
    targets = fill_to_weights(weigh(sources), max_epochs).withColumnRenamed("size", "source_size")
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_before_bin", F.coalesce(F.sum("_bin_size").over(earlier), F.lit(0)))
    plan = (
        bins.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select(F.col("b.source").alias("_source"), F.col("_bin").alias("_plan_bin"), "_before_bin", "source_size", "target")
    )
    within = Window.partitionBy("source", "_bin").orderBy("_order", "_id", "size")
    before = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.col("target") - F.col("_whole") * F.col("source_size")
    middle = F.col("_before_bin") + F.col("_before") + F.col("size") / 2
    return (
        sized.withColumn("_before", before)
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_plan_bin")))
        .withColumn("_whole", whole)
        .withColumn("_more", (rest > 0) & (middle <= rest))
    )


def mix_sources(
    documents: DataFrame,
    weigh=repeating_weights,
    id_column: str = "doc_id",
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document enters the mix.

    ``documents`` needs the id, ``source`` and ``text``; ``weigh`` adds a
    ``weight`` to a table of one row per source. Returns per document the id,
    ``size`` (words), ``source_size``, ``target`` (both of its source) and
    ``times``. A source enters whole as often as it fits its target; the rest
    is filled with documents in a seeded random order, so that the words taken
    miss the target by at most half a document. The same input and seed give
    the same mix. A null text has size 0, a null source is a source of its
    own, and a table without any word takes every document once or not at all.
    """
    return _planned(documents, weigh, id_column, max_epochs, seed).select(
        F.col("_id").alias(id_column),
        "size",
        F.col("source_size").cast("long").alias("source_size"),
        F.col("target").cast("double").alias("target"),
        (F.col("_whole") + F.col("_more").cast("int")).cast("int").alias("times"),
    )


def mixed_documents(
    documents: DataFrame, weigh=repeating_weights, id_column: str = "doc_id", max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """``documents`` as the mix has them: a row for each time a document is taken.

    Options are those of :func:`mix_sources`. What a source takes once more
    is the beginning of its random order. Its last document there says it
    all, so texts are read once and never moved; rows that repeat an id are
    taken alike.
    """
    plan = _planned(documents, weigh, id_column, max_epochs, seed)
    last = F.max(F.when(F.col("_more"), F.struct("_bin", "_order", "_id")))
    ends = stored(plan.groupBy(F.col("source").alias("_source")).agg(F.max("_whole").alias("_whole"), last.alias("_last")), "mix-ends")
    more = F.coalesce(F.struct(*_place(id_column, seed), F.col(id_column).alias("_id")) <= F.col("_last"), F.lit(False))
    taken = documents.join(ends, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_times", F.col("_whole").cast("int") + more.cast("int"))
    turns = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return taken.where("_times > 0").withColumn("_turn", turns).select(*documents.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix weighted 1, 2, 3 over the sources takes."""
    mix = mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
