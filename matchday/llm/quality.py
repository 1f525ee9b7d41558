"""Keeping documents that read like trusted ones, by counts and by hashed n-grams."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import WORD, read, stored

# Words and word pairs are counted under their hash; this many numbers make up either model.
SLOTS = 1 << 16
PRIOR = 10.0
# A document of the corpus scores about 0; this far below, it reads unlike the trusted ones.
LEAST_SCORE = -0.065
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
# The trusted model learns from about this many documents at most. Their ids are
# small enough to send to every executor, so that no text has to move to meet them.
MOST_TRUSTED = 100_000


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _followed(runs: str, hashes: str, length: int) -> Column:
    """Hashes of runs of ``length`` words, from those of runs one word shorter and of the words."""
    n = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    return F.zip_with(F.slice(runs, F.lit(1), n), F.slice(hashes, F.lit(length), n), lambda run, word: F.xxhash64(run, word))


def with_hashes(documents: DataFrame) -> DataFrame:
    """Add ``_words`` of ``text``, and ``_singles`` and ``_pairs``, the hashes of words and word pairs."""
    return (
        documents.withColumn("_words", words_of(F.col("text")))
        .withColumn("_singles", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_pairs", _followed("_singles", "_singles", 2))
    )


def _slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def repeated_words(runs: str) -> Column:
    """Number of words within three-word runs that occur more than once; ``runs`` has the runs' hashes."""
    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def places(found: Column) -> Column:
        again = F.filter(
            found,
            lambda x, i: (x["run"] == F.get(found, i - 1)["run"]) | (x["run"] == F.get(found, i + 1)["run"]),
        )
        return F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))

    # A one-element array binds the sorted runs to a name, so that they are sorted once.
    covered = F.get(F.transform(F.array(placed), places), F.lit(0))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(F.size(F.array_distinct(covered)))


def trusted_sample(trusted: DataFrame, most: int = MOST_TRUSTED) -> DataFrame:
    """Distinct ids of ``trusted``: all, or about ``most`` of them, chosen by hash if there are more."""
    ids = stored(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted-ids")
    share = min(1.0, most / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def ngram_weights(
    documents: DataFrame, trusted: DataFrame, prior: float = PRIOR, most_trusted: int = MOST_TRUSTED
) -> list[float]:
    """For each slot the log-ratio of its probability in trusted and in all documents.

    ``trusted`` has the ``doc_id`` of the trusted documents, of which about
    ``most_trusted`` are used; the corpus model covers all ``documents``. Both
    count every word and word pair. The trusted one gets ``prior`` more for each slot
    on average, spread like the corpus, which keeps a small trusted set from
    condemning what it lacks by chance. Without trusted text all weights are 0.
    """
    sample = trusted_sample(trusted, most_trusted).withColumn("trusted", F.lit(1))
    marked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    counts = (
        with_hashes(marked)
        .select("trusted", F.explode(F.concat("_singles", "_pairs")).alias("hash"))
        .groupBy(_slot(F.col("hash")).alias("slot"))
        .agg(F.count("*").alias("all"), F.count("trusted").alias("good"))
    )
    every = documents.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    filled = stored(every.join(counts, "slot", "left").fillna(0), "ngram-counts")
    n_all, n_good = filled.select(F.sum("all")).scalar(), filled.select(F.sum("good")).scalar()
    share = (F.col("all") + 1) / (n_all + SLOTS)
    weight = F.log((F.col("good") + prior * SLOTS * share) / (n_good + prior * SLOTS)) - F.log(share)
    rows = filled.select("slot", weight.alias("weight")).collect()  # SLOTS numbers, whatever the corpus
    return [row.weight for row in sorted(rows)]


def judge_documents(
    documents: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE, prior: float = PRIOR
) -> DataFrame:
    """``documents`` with counts of their words and faults, a ``score``, and whether they are ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``, replacing
    columns of these names. ``score`` is the mean weight of the text's words
    and word pairs. A null text is an empty one, which fails for its length.
    """
    # Parsed once while the query is planned, so that the rows look numbers up in a constant.
    weights = F.from_json(F.lit(json.dumps(ngram_weights(documents, trusted, prior))), "array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    total = F.aggregate("_grams", F.lit(0.0), lambda total, gram: total + F.get(weights, _slot(gram)))
    short_or_repeated = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        with_hashes(documents)
        .withColumn("_lines", lines)
        .withColumn("_runs", _followed("_pairs", "_singles", 3))
        .withColumn("_grams", F.concat("_singles", "_pairs"))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words("_runs").cast("long"),
                "score": F.when(F.size("_grams") > 0, total / F.size("_grams")).otherwise(0.0),
            }
        )
        .drop("_words", "_singles", "_pairs", "_lines", "_runs", "_grams")
        .withColumn("base_failed", short_or_repeated)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )


def good_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, with all their columns as they were.

    Spark moves a filter below the columns it reads by writing their expressions
    out again, here dozens of times. It doesn't move one past a row number, so the
    filter asks for that as well.
    """
    others = [name for name in documents.columns if name not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", *([F.struct(*others).alias("_others")] if others else []))
    numbered = judge_documents(packed, trusted).withColumn("_row", F.monotonically_increasing_id())
    good = numbered.where("kept and _row >= 0")
    return good.select(*[name if name not in others else F.col("_others")[name].alias(name) for name in documents.columns])


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that people labelled good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict for every document."""
    judged = judge_documents(read(spark, folder, "documents"), trusted_documents(read(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "score")
