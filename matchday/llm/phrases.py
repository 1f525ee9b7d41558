"""The words that most firmly belong together, found without counting every phrase.

A phrase scores by how often its words occur together against how often its
parts occur. All phrases that begin with the same two words occur at most as
often as these two, which bounds their scores. Growth starts from the pairs
with the highest bounds and opens further ones only until the last place of
every language is settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.bpe import in_parts
from matchday.llm.tables import read, stored
from matchday.operators.ranking import top_k

# A filter of words or pairs has this many flags, whatever their number. A false hit costs time, not correctness.
FLAGS = 1 << 26
LONGEST = 4
SCALE = 2_000_000
COUNTS = "lang string, phrase string, slot int, a long"


def slots(first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    """The flags of words, or of pairs of words, given the words' hashes."""
    with np.errstate(over="ignore"):
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - FLAGS.bit_length() + 1)).astype(np.int64)


def flagged(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0


class Words:
    """The words of several texts of one language in a row, each as a number, with what separates texts and pieces as -1."""

    def __init__(self, language: str, texts: pa.Array):
        # A full stop can't be in a word, so it may stand for all that ends a piece.
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]", " . "))
        coded = lists.flatten().dictionary_encode()
        self.language, self.texts = language, coded.dictionary
        breaks = pc.is_in(self.texts, pa.array(["", "."])).to_numpy(zero_copy_only=False)
        numbers = np.where(breaks, -1, np.arange(len(breaks)))
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]
        self.places = np.insert(numbers[coded.indices.to_numpy()], ends, -1)
        seed = xxhash.xxh64_intdigest(language)
        self.hashes = np.array([xxhash.xxh64_intdigest(word, seed) for word in self.texts.cast(pa.binary()).to_numpy(zero_copy_only=False)], dtype=np.uint64)

    def counts(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """How often each phrase of ``length`` words occurs at ``starts``."""
        columns = [self.places[starts + k] for k in range(length)]
        key, steps = columns[0], []
        for column in columns[1:]:
            known, key = np.unique(key, return_inverse=True)
            steps.append(known)
            key = key * len(self.texts) + column
        keys, counts = np.unique(key, return_counts=True)
        found = []
        for known in reversed(steps):
            found.insert(0, keys % len(self.texts))
            keys = known[keys // len(self.texts)]
        found.insert(0, keys)
        phrases = self.texts.take(pa.array(found[0]))
        if length > 1:
            phrases = pc.binary_join_element_wise(*[self.texts.take(pa.array(column)) for column in found], " ")
        at = slots(*[self.hashes[column] for column in found[:2]]) if length < 3 else np.zeros(len(keys))
        columns = [pa.repeat(self.language, len(keys)), phrases, pa.array(at.astype(np.int32)), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "slot", "a"])


def counted(texts: DataFrame, find, least: int) -> DataFrame:
    """The phrases that ``find`` gives of each group of texts, summed up, with ``least`` occurrences or more."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch, 1):
                for language in part.column(0).unique():
                    yield from find(Words(language.as_py(), part.filter(pc.equal(part.column(0), language)).column(1)))

    found = texts.mapInArrow(of, COUNTS).groupBy("lang", "phrase", "slot").agg(F.sum("a").alias("a"))
    return stored(found.where(F.col("a") >= least), "phrase-counts")


def flags_of(phrases: DataFrame) -> np.ndarray:
    """The filter whose flags mark the ``slot`` of every row."""
    words = phrases.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits"))
    found, bits = words.toArrow(), np.zeros(FLAGS // 64, dtype=np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def _part(first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the deciding cut: ``l``, ``r`` and ``score``; and ``open`` if the count of a part is missing.

    A part occurs at least as often as the phrase; where its count is missing,
    this gives the highest score that is possible.
    """
    words = phrases.withColumn("words", F.split("phrase", " "))
    cuts = words.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words")).alias("right")
    )
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(short)) for side, short in (("left", "l"), ("right", "r")))
    cuts = cuts.join(left, ["lang", "left"], "left").join(right, ["lang", "right"], "left")
    cuts = cuts.withColumn("open", F.isnull("l") | F.isnull("r")).withColumns({"l": F.coalesce("l", "a"), "r": F.coalesce("r", "a")})
    cut = F.struct(score_of("a", F.expr("cast(l as decimal(38,0)) + r")).alias("score"), "k", "l", "r")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"), F.max("open").alias("open"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "open")


def score_of(together: str, apart: Column) -> Column:
    """``SCALE`` times the share, rounded down; products pass 64 bits."""
    return F.call_function("div", F.col(together).cast("decimal(28,0)") * F.lit(SCALE), apart.cast("decimal(38,0)"))


def surviving(phrases: DataFrame, inside: int) -> DataFrame:
    """The ``phrases`` that no longer one contains in ``inside`` percent or more of their occurrences.

    One word more is enough to look at: what contains a phrase that often
    has a part, one word longer than the phrase, that does as well.
    """
    words = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
    shorter = F.explode(F.array(_part(1, F.size("words") - 1), _part(2, F.size("words"))))
    most = words.select("lang", shorter.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    held = F.col("longer").cast("decimal(28,0)") * 100 >= F.col("a").cast("decimal(28,0)") * inside
    return phrases.join(most, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False))).drop("longer")


def firm_phrases(
    documents: DataFrame, top: int = 2000, least: int = 30, inside: int = 80, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language.

    Words are in lower case (A-Z) and separated by blanks and tabs;
    punctuation and line ends separate pieces, and phrases lie within one.
    Phrases count with ``least`` occurrences or more (``a``). Cut in two, a
    phrase scores 2,000,000 times ``a`` over the occurrences of both parts,
    ``l`` and ``r``, rounded down; its lowest cut counts. A phrase is left out
    if a longer one holds it in ``inside`` percent of its occurrences or more.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; ties go to the larger ``a``, then to the
    phrase that is first in the order of bytes. A null text is an empty one,
    a null language is ``und``. An empty table gives no rows.
    """
    session = documents.sparkSession
    texts = documents.select(
        F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def words_found(words: Words) -> Iterator[pa.RecordBatch]:
        single = words.counts(np.flatnonzero(words.places >= 0), 1)
        yield single
        # An empty phrase stands for all words of a language.
        yield single.set_column(1, "phrase", pa.repeat("", len(single))).set_column(2, "slot", pa.repeat(pa.scalar(0, pa.int32()), len(single)))

    single = counted(texts, words_found, least)
    totals, single = single.where("phrase = ''").select("lang", F.col("a").alias("n")), single.where("phrase <> ''")
    common = session.sparkContext.broadcast(flags_of(single))

    def pairs_found(words: Words) -> Iterator[pa.RecordBatch]:
        held = (words.places >= 0) & flagged(common.value, slots(words.hashes))[words.places]
        yield words.counts(np.flatnonzero(held[:-1] & held[1:]), 2)

    pairs = counted(texts, pairs_found, least)
    first = single.select("lang", F.col("phrase").alias("first"), F.col("a").alias("first_a"))
    bounded = scored(pairs, single).join(pairs.select("lang", "phrase", "slot"), ["lang", "phrase"])
    bounded = bounded.withColumn("first", F.substring_index("phrase", " ", 1)).join(first, ["lang", "first"])
    bounded = bounded.withColumn("bound", score_of("a", F.expr("cast(a as decimal(38,0)) + first_a")))
    bounded = stored(bounded.drop("first", "first_a"), "bounded-pairs")
    held_pairs, opened = flags_of(pairs), np.zeros(FLAGS // 8, dtype=np.uint8)

    known, goal = single.select("lang", "phrase", "a").union(pairs.select("lang", "phrase", "a")), 2 * top
    levels = stored(pairs.select("lang", F.lit(None).cast("long").alias("level")).distinct(), "levels")
    missing = pairs.select("lang", "phrase").limit(0)
    while True:
        # Languages without a level get the score of their goal-th pair; those with fewer pairs open them all.
        last = top_k(bounded, ["lang"], [F.desc("score"), F.col("phrase")], goal).where(F.col("rank") == goal)
        levels = levels.join(last.select("lang", F.col("score").alias("next")), "lang", "left")
        levels = stored(levels.select("lang", F.coalesce("level", "next", F.lit(0)).alias("level")), "levels")
        wanted = bounded.join(levels, "lang").where("bound >= level").select("slot")
        wanted = wanted.union(bounded.join(missing, ["lang", "phrase"], "left_semi").select("slot"))
        before, opened = opened, opened | flags_of(wanted)
        filters = session.sparkContext.broadcast((held_pairs, before, opened))

        def longer_found(words: Words, filters=filters) -> Iterator[pa.RecordBatch]:
            held, old, new = filters.value
            here, following = words.places[:-1], words.places[1:]
            at = slots(words.hashes[here], words.hashes[following])
            pair = (here >= 0) & (following >= 0) & flagged(held, at)
            due, done = flagged(new, at), flagged(old, at)
            grown = pair[:-1] & pair[1:] & (due[:-1] | due[1:]) & ~(done[:-1] | done[1:])
            yield words.counts(np.flatnonzero(grown), 3)
            yield words.counts(np.flatnonzero(grown[:-1] & pair[2:]), 4)

        known = known.union(counted(texts, longer_found, least).select("lang", "phrase", "a"))
        longer = known.where(F.col("phrase").contains(" "))
        result = stored(surviving(scored(longer, known), inside), "scored-phrases")
        settled = result.join(levels, "lang").where("score >= level")
        # The last three words of four may be counted only now that they matter.
        four = F.split("phrase", " ")
        missing = settled.where("open").select("lang", F.array_join(F.slice(four, 2, 2), " ").alias("phrase")).distinct()
        missing = stored(missing, "missing-parts")
        enough = settled.where("not open").groupBy("lang").agg(F.count("*").alias("found"))
        levels = levels.join(enough, "lang", "left").withColumn("done", (F.coalesce("found", F.lit(0)) >= top) | (F.col("level") == 0))
        levels = stored(levels.select("lang", "level", "done"), "levels")
        if missing.isEmpty() and levels.where("not done").isEmpty():
            break
        levels = levels.select("lang", F.when(F.col("done"), F.col("level")).alias("level"))
        goal *= 4

    best = top_k(result, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of every language of the documents."""
    return firm_phrases(read(spark, folder, "documents"))
