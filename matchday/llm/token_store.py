"""Token files: ids of many documents in one array, with Elias-Fano encoded boundaries.

A file holds blocks. A block is the concatenated ids of consecutive documents,
two bytes each where the vocabulary allows it, and the documents' ends as an
Elias-Fano sequence: about two bits and the logarithm of the mean length for
each document in place of a 64-bit offset. Blocks are rows of a Parquet table,
so any store that Spark writes to will do and a lost task is simply repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.bpe import WINDOW, in_parts, word_encoder
from matchday.llm.tables import read
from matchday.session import fresh_dir

BLOCK_TOKENS = 1 << 20
# Bytes of text, at least one document, that are encoded together, and words in one text for the tokenizer.
TEXT_AT_ONCE, WORDS_AT_ONCE = 8_000_000, 1024
# Bytes of words and ids that a worker process remembers, beside those of the texts at hand.
REMEMBERED = 64_000_000


class EliasFano:
    """A sorted sequence of whole numbers: low bits packed, high parts as gaps in unary."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low = count, low_bits, low
        self.high = np.frombuffer(high + bytes(-len(high) % 8), dtype="<u8")
        self.ones_up_to = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
        """``low_bits``, ``low`` and ``high`` of sorted ``values``."""
        count = len(values)
        if not count:
            return 0, b"", b""
        low_bits = max(0, int(values[-1] // count).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + count, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        return (
            low_bits,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
        )

    def select(self, k: int) -> int:
        """Value number ``k``, counted from 0, without decoding the others."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        word = int(np.searchsorted(self.ones_up_to, k + 1))
        bits, before = int(self.high[word]), int(self.ones_up_to[word - 1]) if word else 0
        for _ in range(k - before):
            bits &= bits - 1
        high = 64 * word + (bits & -bits).bit_length() - 1 - k
        start = k * self.low_bits
        low = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8], "little") >> (start % 8)
        return (high << self.low_bits) | (low & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        low = low.reshape(self.count, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((places - np.arange(self.count)) << self.low_bits) | low


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer, which puts a space before the word after it.

    What starts at one space and ends before the next is encoded alone and
    remembered. Words that are new are encoded together as one text, which
    spares the tokenizer a result for each; since the tokens have as many bytes
    as the text, their sizes tell where each word's ids end.
    """

    def __init__(self, path: str):
        self.plain = word_encoder(path)
        self.tokenizer = self.plain.tokenizer
        sizes = {i: len(piece) for piece, i in self.plain.description["model"]["vocab"].items()}
        sizes |= {token["id"]: len(token["content"].encode()) for token in self.plain.description["added_tokens"]}
        self.token_bytes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_list(pa.uint32()))

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text. One with white space at a space, where the tokenizer splits otherwise, is encoded whole."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, r" [\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]| $")
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        starts, words = np.r_[0, ends[:-1]][: len(ends)], split.flatten()
        first = np.zeros(len(words), dtype=bool)
        first[starts] = True
        after_space = pc.if_else(pa.array(first), pa.scalar(None, pa.string()), words).dictionary_encode()
        at_start = words.take(pa.array(starts)).dictionary_encode()
        place = pc.fill_null(after_space.indices, 0).to_numpy().copy()
        place[starts] = at_start.indices.to_numpy() + len(after_space.dictionary)
        spaced = pc.binary_join_element_wise("", after_space.dictionary, " ")
        found = self.look_up(pa.concat_arrays([spaced, at_start.dictionary])).take(pa.array(place))
        ids, bounds = found.flatten().to_numpy(), found.offsets.to_numpy()
        each = [ids[start:end] for start, end in zip(bounds[starts], bounds[ends])]
        for k in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            each[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, dtype="<u4")
        return each

    def look_up(self, words: pa.Array) -> pa.Array:
        """A list of ids for each of the distinct ``words``, which are encoded if they are not remembered."""
        known = pc.index_in(words, value_set=self.words)
        new = known.is_null().to_numpy(zero_copy_only=False)
        place = pc.fill_null(known, 0).to_numpy().copy()
        place[new] = len(self.words) + np.arange(new.sum())
        missing = words.filter(pa.array(new))
        self.words, self.ids = pa.concat_arrays([self.words, missing]), pa.concat_arrays([self.ids, self.encode(missing)])
        found = self.ids.take(pa.array(place))
        if self.words.nbytes + self.ids.nbytes > REMEMBERED:
            self.words, self.ids = words, found
        return found

    def encode(self, words: pa.Array) -> pa.Array:
        """A list of ids for each of ``words``. Only words after a space can be encoded with others."""
        joined = pc.and_(pc.starts_with(words, " "), pc.less_equal(pc.binary_length(words), WINDOW))
        joined = joined.to_numpy(zero_copy_only=False)
        ids, sizes = [], []
        runs = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]]) if len(joined) else []
        for start, end in zip(runs, [*runs[1:], len(joined)]):
            for at in range(start, end, WORDS_AT_ONCE):
                some = words.slice(at, min(WORDS_AT_ONCE, end - at))
                found = self.together(some) if joined[at] else None
                for column, values in zip((ids, sizes), found or self.plain.ids(some.to_pylist())):
                    column.append(values)
        offsets = np.r_[0, np.cumsum(np.concatenate([*sizes, np.zeros(0, dtype=np.int64)]))]
        return pa.LargeListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, dtype=np.uint32)]))

    def together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """All ids of ``words`` and their number for each, or nothing if a token reaches from one into the next."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_py()
        [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype=np.uint32)
        token_ends, word_ends = np.cumsum(self.token_bytes[ids]), np.cumsum(pc.binary_length(words).to_numpy())
        last = np.searchsorted(token_ends, word_ends)
        if last[-1] == len(ids) - 1 and (token_ends[last] == word_ends).all():
            return ids, np.diff(last, prepend=-1)
        return None


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each worker process and tokenizer file."""
    return ByteEncoder(path)


def write_tokens(
    documents: DataFrame, tokenizer: str, end_id: int, path: str, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending order of the documents' ids.

    Each task encodes a range of ids and writes one shard. A null text is an
    empty one, documents without an id come first, rows that repeat an id
    follow one another, and an empty table gives a store without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        width = "<u2" if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else "<u4"
        shard, start, keys, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            low_bits, low, high = EliasFano.encode(np.cumsum([len(x) for x in parts]))
            row = (shard, start, size, keys, int(width[2]), np.concatenate(parts).tobytes(), low_bits, low, high)
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

        for batch in batches:
            for part in in_parts(batch, size=TEXT_AT_ONCE):
                for key, ids in zip(part.column(0).to_pylist(), encoder.texts(part.column(1))):
                    keys.append(key)
                    parts.append(np.append(ids, end_id).astype(width))
                    size += len(ids) + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        start, keys, parts, size = start + size, [], [], 0
        if keys:
            yield block()

    names = ["shard", "start", "n_tokens", "keys", "width", "ids", "low_bits", "low", "high"]
    long, binary = pa.int64(), pa.binary()
    kinds = [long, long, long, pa.list_(long), long, binary, long, binary, binary]
    rows = documents.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(
        blocks,
        "shard long, start long, n_tokens long, keys array<long>, width long, ids binary, low_bits long, low binary, high binary",
    ).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is a binary of little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each task that wrote: few enough to sum in order and to send everywhere.
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start")
    )
    placed = store.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, keys, width, ids, low_bits, low, high = (column[k].as_py() for column in batch.columns)
                ends = EliasFano(len(keys), low_bits, low, high).values()
                starts = np.r_[0, ends[:-1]]
                ids = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4").tobytes()
                offsets = pa.py_buffer((4 * np.r_[0, ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(start + starts),
                        pa.Array.from_buffers(pa.binary(), len(keys), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["key", "start", "ids"],
                )

    columns = ["start", "keys", "width", "ids", "low_bits", "low", "high"]
    return placed.select(columns).mapInArrow(documents, "key long, start long, ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's tokens to a store and list what can be read from it."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), tokenizer, end_id, path)
    return read_tokens(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
