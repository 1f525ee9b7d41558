"""Scoring texts with a hierarchical Pitman-Yor model of words after words.

A word is predicted in the restaurant of its context, which is the language and
the word before it. Its customers are the words that follow there. Whoever opens
a table in it becomes a customer of the language's restaurant, and who opens one
there a customer of the restaurant that all languages share. Who opens a table
in that one orders any word of the vocabulary, or an unknown one, with equal
chances.

Previous words are told apart by part of their hash: a language has ``SLOTS``
contexts, each of them in practice one frequent word and a few rare ones. The
sizes of all restaurants therefore fit into small arrays, while the counts of
words after contexts grow with the corpus.

Those counts are dealt into buckets by word, so that all tables with a word are
in one bucket. Seating is sampled by Gibbs: all customers leave and are seated
anew, given the sizes of the restaurants after the last sweep. A bucket's
seating follows from those sizes and its own random numbers, so it is computed
again where it is needed and a repeated task gives the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.bpe import in_parts
from matchday.llm.tables import read, stored

BURN_IN, SAMPLES = 2, 3
CONCENTRATION = 1.0
# Customers that are seated singly before they come in groups.
ONE_BY_ONE = 64
# Contexts of a language, and languages with restaurants of their own; rarer languages share one set.
SLOTS, LANGUAGES = 1 << 14, 64
# Bytes of text for each bucket of words.
TEXT_IN_BUCKET = 48_000_000
# Counts of words after contexts that a task seats or adds up at once, unless a single word has more.
PAIRS_AT_ONCE = 500_000
# A word after a context is common if it makes up this part of all tokens. There can't be more of them
# than that, so their chances are sent to every task, and only other tokens move to their bucket.
COMMON = 1 << 19
# Texts are dealt into so many shares, and one more for each ``TEXTS_IN_SHARE``, to add up what the buckets
# found for them. A bucket holds back sums until it has ``SUMS_AT_ONCE``.
SHARES, TEXTS_IN_SHARE, SUMS_AT_ONCE = 32, 500_000, 1_000_000
NO_ID = -(1 << 63)


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """A random number from 0 to 1 for each seed and step, the same whenever it is asked for."""
    with np.errstate(over="ignore"):
        x = seeds.astype(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) / 2.0**64


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, seeds: np.ndarray, sweep: int) -> np.ndarray:
    """Number of tables that each dish's customers end up at.

    ``pull`` is the weight of opening a table with the dish, against that of
    the seats taken less the discount for each table. Customers come one by
    one at first; later ones come in groups that open the expected number of
    tables, rounded at random.
    """
    result = np.minimum(customers, 1).astype(np.float64)
    many = np.flatnonzero(customers > 1)  # a single customer always has one table
    order = many[np.argsort(-customers[many])]
    left, pull, seeds = customers[order], pull[order], seeds[order]
    tables, seated, step = np.ones(len(order)), 1, sweep * 1000
    while (some := int(np.searchsorted(-left, -seated))) > 0:
        group = np.minimum(left[:some], seated + max(1, seated // 4) if seated >= ONE_BY_ONE else seated + 1) - seated
        taken = np.maximum(seated + (group - 1) / 2 - discount * tables[:some], 1e-9)
        opened = group * pull[:some] / (pull[:some] + taken)
        tables[:some] += np.floor(opened + uniform(seeds[:some], step))
        seated, step = seated + int(group.max()), step + 1
    result[order] = np.minimum(tables, left)
    return result


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the ``columns``."""
    changes = [np.r_[np.ones(min(1, len(x)), dtype=bool), x[1:] != x[:-1]] for x in columns]
    return reduce(np.logical_or, changes)


class Counts(NamedTuple):
    """How often words follow contexts, for some words; and which words the languages have."""

    words: np.ndarray  # ascending hashes
    word: np.ndarray  # by word and language: the word's place in ``words``
    language: np.ndarray
    own: np.ndarray  # by word and context: the place of its word and language
    context: np.ndarray
    n: np.ndarray

    @staticmethod
    def of(word: np.ndarray, context: np.ndarray, n: np.ndarray) -> Counts:
        """From distinct pairs in ascending order."""
        language = context // SLOTS
        new_word, new_own = _starts(word), _starts(word, language)
        return Counts(word[new_word], (np.cumsum(new_word) - 1)[new_own], language[new_own], np.cumsum(new_own) - 1, context, n)

    def by_own(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.own, values, len(self.word))

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words))


class Seating(NamedTuple):
    """Tables of each word in the restaurants of its contexts, of its languages, and in the shared one."""

    contexts: np.ndarray
    languages: np.ndarray
    shared: np.ndarray


class Sizes(NamedTuple):
    """All tables of each context's and each language's restaurant, and of the shared one."""

    contexts: np.ndarray
    languages: np.ndarray
    shared: float

    @property
    def guests(self) -> np.ndarray:
        """Customers of each language's restaurant."""
        return self.contexts.reshape(-1, SLOTS).sum(axis=1)


class Model(NamedTuple):
    """All that is needed to seat the customers of a bucket, or to predict its words."""

    customers: np.ndarray  # of each context
    size: int  # of the vocabulary
    discounts: Seating
    sizes: list[Sizes]  # at first, and after each sweep

    @property
    def total(self) -> int:
        return int(self.customers.sum())

    def seatings(self, counts: Counts) -> Iterator[Seating]:
        """The first seating, with one table for each dish, and those after each sweep."""
        seated = Seating(*(np.ones(len(x)) for x in (counts.n, counts.word, counts.words)))
        seeds = counts.words[counts.word] + counts.language.astype(np.uint64)
        pair_seeds = counts.words[counts.word[counts.own]] ^ (counts.context.astype(np.uint64) << np.uint64(40))
        yield seated
        for sweep, sizes in enumerate(self.sizes):
            shared = self.shared_chance(counts.by_word(seated.languages), seated.shared, sizes)
            own = self.own_chance(counts.by_own(seated.contexts), seated.languages, shared[counts.word], counts.language, sizes)
            pull = (CONCENTRATION + self.discounts.contexts * sizes.contexts[counts.context]) * own[counts.own]
            contexts = seat(counts.n, pull, self.discounts.contexts, pair_seeds, sweep)
            pull = (CONCENTRATION + self.discounts.languages * sizes.languages[counts.language]) * shared[counts.word]
            languages = seat(counts.by_own(contexts), pull, self.discounts.languages, seeds, sweep)
            pull = np.full(len(shared), (CONCENTRATION + self.discounts.shared * sizes.shared) / (self.size + 1))
            seated = Seating(contexts, languages, seat(counts.by_word(languages), pull, self.discounts.shared, counts.words, sweep))
            yield seated

    def shared_chance(self, guests: np.ndarray, tables: np.ndarray, sizes: Sizes) -> np.ndarray:
        new = (CONCENTRATION + self.discounts.shared * sizes.shared) / (self.size + 1)
        return (guests - self.discounts.shared * tables + new) / (CONCENTRATION + sizes.languages.sum())

    def own_chance(
        self, guests: np.ndarray, tables: np.ndarray, shared: np.ndarray, language: np.ndarray, sizes: Sizes
    ) -> np.ndarray:
        new = (CONCENTRATION + self.discounts.languages * sizes.languages[language]) * shared
        return (guests - self.discounts.languages * tables + new) / (CONCENTRATION + sizes.guests[language])

    def passed_on(self, shared: np.ndarray, language: np.ndarray, sizes: Sizes) -> np.ndarray:
        """The chance in a language's restaurant of words that it lacks."""
        return self.own_chance(0, 0, shared, language, sizes)


class Predictor:
    """The chances of a bucket's words, averaged over the samples."""

    def __init__(self, model: Model, counts: Counts):
        self.model, self.words = model, counts.words
        self.own_keys = counts.word * LANGUAGES + counts.language
        self.pair_keys = counts.word[counts.own] * (LANGUAGES * SLOTS) + counts.context
        self.n = np.r_[counts.by_word(counts.by_own(counts.n)), 0]
        self.samples, tables = [], np.zeros(len(counts.n))
        for sizes, seated in list(zip(model.sizes, model.seatings(counts)))[-SAMPLES:]:
            shared = model.shared_chance(np.r_[counts.by_word(seated.languages), 0], np.r_[seated.shared, 0], sizes)
            guests = counts.by_own(seated.contexts)
            own = model.own_chance(guests, seated.languages, shared[counts.word], counts.language, sizes)
            self.samples.append((np.r_[own, 0], shared, sizes))
            tables += seated.contexts
        self.held = np.r_[len(self.samples) * counts.n - model.discounts.contexts * tables, 0]

    def rate(self, word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often training has each ``word``, and its chance to follow ``context``; words are in ascending order."""
        language, new = context // SLOTS, _starts(word)
        at = _look_up(self.words, word[new])[np.cumsum(new) - 1]
        own = _look_up(self.own_keys, at * LANGUAGES + language)
        chance = self.held[_look_up(self.pair_keys, at * (LANGUAGES * SLOTS) + context)]
        lacking = np.flatnonzero(own == len(self.own_keys))
        for chances, shared, sizes in self.samples:
            expected = chances[own]
            expected[lacking] = self.model.passed_on(shared[at[lacking]], language[lacking], sizes)
            chance += (CONCENTRATION + self.model.discounts.contexts * sizes.contexts[context]) * expected
        return self.n[at], chance / len(self.samples) / (CONCENTRATION + self.model.customers[context])


def rate_in_parts(predictors: list[Predictor], word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``Predictor.rate``, with one predictor for each range of words, in ascending order."""
    cuts = np.searchsorted(word, np.array([p.words[0] for p in predictors[1:]], dtype=np.uint64))
    found = [p.rate(word[a:b], context[a:b]) for p, a, b in zip(predictors, [0, *cuts], [*cuts, len(word)])]
    return tuple(np.concatenate(column) for column in zip(*found))


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in ascending ``keys``, or the place after the last one."""
    places = np.searchsorted(keys, wanted)
    if len(keys):
        places[keys[np.minimum(places, len(keys) - 1)] != wanted] = len(keys)
    return places


class Tokens(NamedTuple):
    """The tokens of some texts in order: words in lower case, and an end after each text."""

    words: np.ndarray  # distinct hashes, ascending
    word: np.ndarray  # each token's place in ``words``
    context: np.ndarray
    text: np.ndarray  # the place of its text

    @staticmethod
    def of(texts: pa.Array, languages: np.ndarray) -> Tokens:
        """A text starts after an end."""
        trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
        lists = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
        coded, sizes = lists.flatten().dictionary_encode(), pc.list_value_length(lists).to_numpy()
        hashes = [xxhash.xxh64_intdigest(word) for word in [*coded.dictionary.cast(pa.binary()).to_pylist(), b""]]
        words, places = np.unique(np.array(hashes, dtype=np.uint64), return_inverse=True)
        # An empty text is split into one empty word already, which is its end.
        full = pc.not_equal(trimmed, "").to_numpy(zero_copy_only=False)
        word = np.insert(places[coded.indices.to_numpy()], np.cumsum(sizes)[full], places[-1])
        text = np.repeat(np.arange(len(sizes)), sizes + full)
        before = (words % np.uint64(SLOTS)).astype(np.int64)[np.r_[places[-1], word[:-1]][: len(word)]]
        return Tokens(words, word, languages[text] * SLOTS + before, text)

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words and contexts in ascending order, and how often they occur."""
        pairs, n = np.unique(self.word * (LANGUAGES * SLOTS) + self.context, return_counts=True)
        return self.words[pairs // (LANGUAGES * SLOTS)], pairs % (LANGUAGES * SLOTS), n


def added(word: np.ndarray, context: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with the sums of ``n``."""
    order = np.argsort(word)
    word, context, n = word[order], context[order], n[order]
    keys = (np.cumsum(_starts(word)) - 1) * (LANGUAGES * SLOTS) + context
    order = np.argsort(keys)
    first = np.flatnonzero(_starts(keys[order]))
    return word[order][first], context[order][first], np.add.reduceat(n[order], first)


PACKED = "bucket int, size long, word binary, context binary, value binary"
ARROW_PACKED = pa.schema([("bucket", pa.int32()), ("size", pa.int64()), *((x, pa.binary()) for x in ("word", "context", "value"))])
PACKED_SUMS = "share int, size long, sums binary"
ARROW_SUMS = pa.schema([("share", pa.int32()), ("size", pa.int64()), ("sums", pa.binary())])


def pack(bucket: int, word: np.ndarray, context: np.ndarray, value: np.ndarray) -> dict:
    """A row of ``PACKED``: three columns of numbers, compressed, as single rows would take several times the space."""
    columns = {"word": word.astype("<u8"), "context": context.astype("<i4"), "value": value.astype("<i8")}
    return {"bucket": bucket, "size": len(word)} | {
        name: pa.compress(column.tobytes(), "zstd", asbytes=True) for name, column in columns.items()
    }


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def column(name: str, kind: str) -> np.ndarray:
        size = row["size"] * np.dtype(kind).itemsize
        return np.frombuffer(pa.decompress(row[name], size, "zstd", asbytes=True), kind)

    return column("word", "<u8"), column("context", "<i4").astype(np.int64), column("value", "<i8")


def dealt(buckets: int, word: np.ndarray, context: np.ndarray, value: np.ndarray) -> Iterator[dict]:
    """Rows of ``PACKED``, one for each bucket that has any of the words, which are in ascending order."""
    # Small whole numbers are sorted in time that does not depend on how many buckets there are.
    bucket = ((word >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(_starts(bucket[order]))
    for start, end in zip(starts, [*starts[1:], len(order)]):
        here = order[start:end]
        yield pack(int(bucket[here[0]]), word[here], context[here], value[here])


def added_in_parts(
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As ``added``, range of words by range of words; in each of ``found`` the words are in ascending order."""
    parts = 1 + sum(len(word) for word, _, _ in found) // PAIRS_AT_ONCE
    limits = np.array([2**64 * k // parts for k in range(1, parts)], dtype=np.uint64)
    cuts = [[0, *np.searchsorted(word, limits), len(word)] for word, _, _ in found]
    for k in range(parts):
        here = [[column[at[k] : at[k + 1]] for column in columns] for columns, at in zip(found, cuts)]
        if any(len(word) for word, _, _ in here):
            yield added(*(np.concatenate(column) for column in zip(*here)))


class Sums(NamedTuple):
    """Sums over tokens of texts, for distinct texts in ascending order."""

    row: np.ndarray
    n: np.ndarray
    known: np.ndarray
    base: np.ndarray
    score: np.ndarray

    @staticmethod
    def total(found: list[Sums]) -> Sums:
        row, *values = (np.concatenate(column) for column in zip(*found))
        rows, place = np.unique(row, return_inverse=True)
        return Sums(rows, *(np.bincount(place, x, len(rows)).astype(x.dtype) for x in values))

    def pack(self) -> dict:
        """All columns in one compressed value: first bytes, then second bytes and so on, as many of them are alike."""
        columns = np.stack([np.diff(self.row, prepend=0), *(x.view(np.int64) for x in self[1:])])
        planes = columns.astype("<i8").view(np.uint8).reshape(-1, 8).T
        return {"size": len(self.row), "sums": pa.compress(planes.tobytes(), "zstd", asbytes=True)}

    @staticmethod
    def unpack(row: dict) -> Sums:
        planes = np.frombuffer(pa.decompress(row["sums"], 40 * row["size"], "zstd", asbytes=True), np.uint8)
        columns = np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").reshape(5, -1)
        return Sums(np.cumsum(columns[0]), *columns[1:3], *columns[3:].view("<f8"))

    def dealt(self, shares: int) -> Iterator[dict]:
        """Rows of ``PACKED_SUMS``, one for each share that has any of the texts."""
        share = ((self.row.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shares)
        order = np.argsort(share, kind="stable")
        starts = np.flatnonzero(_starts(share[order]))
        for here in np.split(order, starts[1:]) if len(order) else []:
            yield {"share": int(share[here[0]])} | Sums(*(column[here] for column in self)).pack()


def count_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """How often words follow contexts in all ``texts``: rows of ``PACKED``, each with a range of a bucket's words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                counted = Tokens.of(part.column(1), part.column(0).to_numpy()).counted()
                yield pa.RecordBatch.from_pylist(list(dealt(buckets, *counted)), ARROW_PACKED)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [unpack(row) for batch in batches for row in batch.to_pylist()]
        for word, context, n in added_in_parts(found):
            bucket = int(word[0] >> np.uint64(32)) % buckets
            yield pa.RecordBatch.from_pylist([pack(bucket, word, context, n)], ARROW_PACKED)

    counted = texts.select("language", "text").mapInArrow(count, PACKED)
    return counted.repartitionById(buckets, F.col("bucket")).mapInArrow(add, PACKED)


def fit(pairs: DataFrame, languages: int) -> Model:
    """Sample the seating of all ``pairs``; only sums by restaurant come back from a sweep."""
    contexts = languages * SLOTS

    def told(model: Model) -> np.ndarray:
        """Tables by context, by language and in the shared restaurant; at first also what the model starts from."""

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(2 * contexts + languages + 7)
            for row in (row for batch in batches for row in batch.to_pylist()):
                counts = Counts.of(*unpack(row))
                *_, last = model.seatings(counts)
                found = [
                    np.bincount(counts.context, last.contexts, contexts),
                    np.bincount(counts.language, last.languages, languages),
                    [last.shared.sum()],
                ]
                if not model.sizes:
                    guests = counts.n, counts.by_own(last.contexts), counts.by_word(last.languages)
                    found += [[(x == k).sum() for x in guests for k in (1, 2)], np.bincount(counts.context, counts.n, contexts)]
                found = np.concatenate(found)
                sums[: len(found)] += found
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["place", "n"])

        summed = pairs.mapInArrow(of, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        result = np.zeros(2 * contexts + languages + 7)
        result[summed["place"].to_numpy()] = summed["n"].to_numpy()
        return result

    def sizes(found: np.ndarray) -> Sizes:
        return Sizes(found[:contexts], found[contexts : contexts + languages], found[contexts + languages])

    first = told(Model(np.zeros(contexts), 0, Seating(0, 0, 0), []))
    once_and_twice = first[contexts + languages + 1 :][:6].reshape(3, 2)
    # The usual estimate from the numbers of counts of one and of two.
    discounts = [min(0.95, max(0.1, once / max(1, once + 2 * twice))) for once, twice in once_and_twice]
    model = Model(first[-contexts:], int(sizes(first).shared), Seating(*discounts), [sizes(first)])
    for _ in range(BURN_IN + SAMPLES):
        model = model._replace(sizes=[*model.sizes, sizes(told(model))])
    return model


def pair_keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word and context."""
    return word ^ (context.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def common_pairs(pairs: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in ascending order, words' counts and chances of the pairs that make up a ``COMMON``-th of all tokens."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            word, context, n = unpack(row)
            common = n * COMMON >= model.total
            count, chance = Predictor(model, Counts.of(word, context, n)).rate(word[common], context[common])
            columns = [pair_keys(word[common], context[common]).view(np.int64), count, chance]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "count", "chance"])

    found = pairs.mapInArrow(of, "key long, count double, chance double").toArrow()
    key, count, chance = (found[name].to_numpy() for name in ("key", "count", "chance"))
    order = np.argsort(key.view(np.uint64))
    return key.view(np.uint64)[order], count[order], chance[order]


def rated_tokens(texts: DataFrame, pairs: DataFrame, model: Model, buckets: int, shares: int) -> DataFrame:
    """Partial sums over the tokens of each text: rows of ``PACKED_SUMS``.

    Common tokens are rated where the text is read. The others are dealt into
    buckets, each of which first gets its counts and then tokens to rate. As
    most texts have tokens in most buckets, a bucket gives out its sums for a
    whole share of the texts at once.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model, common_pairs(pairs, model)))
    base_total = model.total + model.size + 1
    schema = pa.schema([("kind", pa.int32()), *ARROW_PACKED, ("sums", pa.binary())])

    def summed(rows: np.ndarray, n: np.ndarray, place: np.ndarray, count: np.ndarray, chance: np.ndarray) -> Sums:
        """Sums for ``rows``, over tokens given with the ``place`` of their row."""
        known = np.bincount(place, count > 0, len(rows)).astype(np.int64)
        logs = [np.bincount(place, np.log10(x), len(rows)).astype(np.float64) for x in ((count + 1) / base_total, chance)]
        return Sums(rows, n, known, *logs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, chances = shared.value[1]
        for batch in batches:
            for part in in_parts(batch):
                rows = part.column(2).to_numpy()
                words, word, context, place = Tokens.of(part.column(1), part.column(0).to_numpy())
                wanted = pair_keys(words[word], context)
                at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
                common = keys[at] == wanted if len(keys) else np.zeros(len(word), dtype=bool)
                n = np.bincount(place, minlength=len(rows))
                sums = Sums.total([summed(rows, n, place[common], counts[at[common]], chances[at[common]])])
                rare = np.flatnonzero(~common)
                rare = rare[np.argsort(word[rare] * len(rows) + place[rare])]
                found = dealt(buckets, words[word[rare]], context[rare], rows[place[rare]])
                done = {"kind": 2, "bucket": int(rows[0] % buckets)} | sums.pack()
                yield pa.RecordBatch.from_pylist([done, *({"kind": 1} | row for row in found)], schema)

    def sums_of(packed: Iterator[dict]) -> Iterator[Sums]:
        model, bucket = shared.value[0], None
        for row in packed:
            if row["bucket"] != bucket:
                predictors, bucket = [], row["bucket"]
            if row["kind"] == 2:
                yield Sums.unpack(row)
                continue
            word, context, value = unpack(row)
            if row["kind"] == 0:
                predictors.append(Predictor(model, Counts.of(word, context, value)))
                predictors.sort(key=lambda p: p.words[0])
            else:
                predictors = predictors or [Predictor(model, Counts.of(word[:0], context[:0], value[:0]))]
                rows, place = np.unique(value, return_inverse=True)
                yield summed(rows, np.zeros(len(rows), dtype=np.int64), place, *rate_in_parts(predictors, word, context))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for sums in sums_of(row for batch in batches for row in batch.to_pylist()):
            held.append(sums)
            size += len(sums.row)
            if size >= SUMS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(list(Sums.total(held).dealt(shares)), ARROW_SUMS)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(list(Sums.total(held).dealt(shares)), ARROW_SUMS)

    tokens = texts.select("language", "text", "row").mapInArrow(deal, f"kind int, {PACKED}, sums binary")
    both = pairs.withColumn("kind", F.lit(0)).unionByName(tokens, allowMissingColumns=True).select(schema.names)
    together = both.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "kind")
    return together.mapInArrow(rate, PACKED_SUMS)


def added_up(partial: DataFrame, shares: int) -> DataFrame:
    """One row for each text with its ``n``, ``known``, ``base`` and ``score`` over all buckets."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, most = [], 0, SUMS_AT_ONCE
        for row in (row for batch in batches for row in batch.to_pylist()):
            held.append(Sums.unpack(row))
            size += row["size"]
            if size >= most:
                held = [Sums.total(held)]
                size = len(held[0].row)
                most = 2 * size + SUMS_AT_ONCE
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in Sums.total(held)], list(Sums._fields))

    return partial.repartitionById(shares, F.col("share")).mapInArrow(add, "row long, n long, known long, base double, score double")


def numbered_languages(texts: DataFrame) -> tuple[Column, int]:
    """A number for each ``language``, and how many there are: the most frequent have their own, all others the last."""
    top = texts.groupBy("language").count().orderBy(F.desc("count"), "language").limit(LANGUAGES - 1).collect()
    number = F.lit(len(top))
    for place, row in enumerate(top):
        number = F.when(F.col("language") == row.language, place).otherwise(number)
    return number.cast("long"), len(top) + 1


def score_texts(
    documents: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Score every text with a model of those for which ``training`` holds.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (a unigram model with one
    added to each count) and ``score``, both the logarithm to base 10 of the
    text's probability. Ids must be whole numbers; rows that repeat an id are
    scored as one, as are those without an id. A null text is an empty one and
    consists of its end. A null language is a language of its own. Without
    training texts every token has probability one.
    """
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("row"),
        F.coalesce(F.col(language_column), F.lit("")).alias("language"),
        F.col(text_column).alias("text"),
        training.alias("training"),
    )
    number, languages = numbered_languages(texts)
    texts = texts.withColumn("language", number)
    size, count = texts.select(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets, shares = 1 + (size or 0) // TEXT_IN_BUCKET, SHARES + count // TEXTS_IN_SHARE
    pairs = stored(count_pairs(texts.where("training"), buckets), "words-after-contexts")
    model = fit(pairs, languages)
    scored = added_up(rated_tokens(texts, pairs, model, buckets, shares), shares).select(
        "row",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
    return scored.withColumn("row", F.nullif("row", F.lit(NO_ID))).withColumnRenamed("row", id_column)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a seventh of them is held out from the model."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = score_texts(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
