"""Exact duplicate texts, found by refining groups of equal length step by step.

Texts can only be equal if their lengths are equal, and then only if their
first characters are. Each step therefore looks at the texts that the step
before left in a group of two or more, and only these are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import read, stored, with_row_keys

# The filter that tells the last step which texts to hash has this many slots,
# whatever the number of texts: 64 flags in each of 4,096 long integers.
FILTER_WORDS = 4096
FILTER_SLOTS = FILTER_WORDS * 64


def _slot(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_SLOTS))


def _repeated(keys: DataFrame, *columns: str) -> DataFrame:
    """The values of ``columns`` that two or more rows share."""
    return keys.groupBy(*columns).count().where("count > 1").drop("count")


def _flags(groups: DataFrame, *columns: str) -> DataFrame:
    """One row with an array of FILTER_WORDS integers whose set bits mark the groups' slots."""
    slots = groups.select(_slot(*columns).alias("slot")).distinct()
    words = slots.groupBy(F.floor(F.col("slot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )
    every = groups.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"))
    filled = every.join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("pairs")).select(
        F.col("pairs.bits").alias("flags")
    )


def duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: dict[str, Column] | None = None,
    prefix_length: int = 256,
) -> DataFrame:
    """Group the rows of ``documents`` whose texts are identical.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group, the row that stays), ``group_size``, ``kept``, and the columns of
    ``carry``, expressions over ``documents`` that are evaluated while its
    texts are read anyway. A null text equals an empty one. A null id orders
    before all others; rows that repeat an id are each counted, and all rows
    with the group's largest id are kept. An empty table gives no rows.

    Two passes read the texts. The first takes length and prefix hash; the
    second computes SHA-256 for texts whose length and prefix occur more than
    once. It recognises them by a filter of fixed size, so texts are never
    moved between executors; a false hit only costs a hash.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("_id"),
        text.alias("_text"),
        F.octet_length(text).alias("_length"),
        *[column.alias(name) for name, column in (carry or {}).items()],
    )
    prefix = F.xxhash64(F.substring("_text", 1, prefix_length)).alias("_prefix")
    first = stored(rows.select("_length", prefix), "text-prefixes")
    same_length = _repeated(first, "_length")
    same_prefix = _repeated(first.join(same_length, "_length", "left_semi"), "_length", "_prefix")
    flags = stored(_flags(same_prefix, "_length", "_prefix"), "prefix-filter")

    position = _slot("_length", "_prefix")
    word = F.element_at(flags.scalar(), (F.floor(position / 64) + 1).cast("int"))
    flagged = F.getbit(word, (position % 64).cast("int")) == 1
    hashed = stored(
        rows.withColumn("_prefix", prefix)
        .withColumn("_hash", F.when(flagged, F.sha2(F.col("_text").cast("binary"), 256)))
        .drop("_text"),
        "text-hashes",
    )
    groups = (
        hashed.where("_hash is not null")
        .groupBy("_length", "_hash")
        .agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
        .where("_size > 1")
    )
    grouped = F.col("_size").isNotNull()
    return hashed.join(groups, ["_length", "_hash"], "left").select(
        F.col("_id").alias(id_column),
        F.when(grouped, F.col("_keep")).otherwise(F.col("_id")).alias("keep_id"),
        F.when(grouped, F.col("_size")).otherwise(F.lit(1)).cast("long").alias("group_size"),
        (~grouped | F.col("_id").eqNullSafe(F.col("_keep"))).alias("kept"),
        *(carry or {}),
    )


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts: that of the largest id.

    Columns stay as they are. Ids may be null or repeated: a null id orders
    before all others, and of rows with the same id and text one stays.
    """
    rows = with_row_keys(documents)
    keyed = rows.select(F.struct(F.col(id_column).alias("id"), F.col("_row").alias("row")).alias("key"), text_column)
    dropped = duplicate_groups(keyed, "key", text_column).where("not kept").select(F.col("key.row").alias("_row"))
    return rows.join(stored(dropped, "exact-copies"), "_row", "left_anti").select(*documents.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy group of every document, with the SHA-256 of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return duplicate_groups(read(spark, folder, "documents"), carry={"text_sha256": F.sha2(text, 256)})
