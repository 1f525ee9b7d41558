"""Near duplicates by SimHash, with candidates from chains of fingerprint segments.

Cut a 64-bit fingerprint into a ring of 8 segments. If two fingerprints differ
in at most ``d`` bits, then from some segment on, the differences summed over
the next 1, 2, 3, ... segments never exceed 1, 2, 3, ... times ``d / 8``. For
small ``d`` this forces several segments of the chain to be equal, which makes
them a key to join on, and it rejects most pairs before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import read, stored, with_row_keys
from matchday.operators.components import connected_components

SEGMENTS, SEGMENT_BITS = 8, 8
# Segments of the chain that keys are taken from; the others are only checked.
CHAIN = 5
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a UTF-8 text's word shingles; 0 without any word.

    A bit is set if more than half of the shingles' hashes have it. A text of
    fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*[part[k:] for k in range(shingle_words)]) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``print`` (the fingerprint's bits as a signed integer)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_buffer() if text.is_valid else b"" for text in batch.column(1))
            prints = np.array([fingerprint(bytes(text), shingle_words) for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(of, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def budgets(max_distance: int) -> list[int]:
    """Most differing bits in the first 1, 2, ... segments of a chain."""
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def key_patterns(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of chain positions of which one set must be equal throughout in a close pair."""
    most = budgets(max_distance)
    free = [
        set(open_)
        for n in range(CHAIN)
        for open_ in combinations(range(CHAIN), n)
        if all(sum(p < length for p in open_) <= most[length - 1] for length in range(1, CHAIN + 1))
    ]
    largest = [x for x in free if not any(x < y for y in free)]
    return [tuple(p for p in range(CHAIN) if p not in x) for x in largest]


def _keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """A row for each fingerprint, chain start and pattern, with the bits that must be equal."""

    def turned(start: int) -> Column:
        bits = start * SEGMENT_BITS
        if not bits:
            return F.col("print")
        return F.shiftleft("print", bits).bitwiseOR(F.shiftrightunsigned("print", 64 - bits))

    def mask(pattern: tuple[int, ...]) -> int:
        bits = sum(0xFF << (56 - SEGMENT_BITS * place) for place in pattern)
        return bits - (1 << 64) if bits >> 63 else bits

    patterns = key_patterns(max_distance)
    keys = [
        F.struct(
            F.lit(start * len(patterns) + k).cast("short").alias("kind"),
            turned(start).bitwiseAND(F.lit(mask(pattern)).cast("long")).alias("bits"),
            turned(start).alias("turned"),
        )
        for start in range(SEGMENTS)
        for k, pattern in enumerate(patterns)
    ]
    return prints.select("print", F.explode(F.array(*keys)).alias("key")).select("key.*", "print")


def close(one: np.ndarray, other: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether the turned fingerprints keep to the chain's budgets, the last of which is the distance."""
    differing, found = one ^ other, np.ones(np.broadcast(one, other).shape, dtype=bool)
    for length, most in enumerate(budgets(max_distance), 1):
        found &= np.bitwise_count(differing >> np.uint64(64 - SEGMENT_BITS * length)) <= most
    return found


def _group_links(turned: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is close within one key: one for each member but the first of a cluster."""
    left = np.arange(len(prints))
    while len(left) > 1:
        first, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = close(turned[left], turned[reached.pop()], max_distance)
            for member in left[near]:
                yield prints[member], prints[first]
                reached.append(member)
            left = left[~near]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``node``, ``other`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints. Those with an equal key meet in
    one run of sorted rows. A run gives fewer links than it has members, and
    pairs that it leaves out are connected through others.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
            rows = [np.concatenate(pair) for pair in zip(rest, rows)] if rest else rows
            if not len(rows[0]):
                continue
            starts = np.flatnonzero(np.r_[True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])])
            yield links(rows[2][: starts[-1]].view(np.uint64), rows[3], starts)
            rest = [column[starts[-1] :] for column in rows]  # its run may go on in the next batch
        if rest:
            yield links(rest[2].view(np.uint64), rest[3], np.array([0, len(rest[3])]))

    def links(turned: np.ndarray, prints: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(starts)
        twos = starts[:-1][sizes == 2]
        twos = twos[close(turned[twos], turned[twos + 1], max_distance)]
        found = [(prints[twos], prints[twos + 1])]
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            run = slice(start, start + size)
            if pairs := list(_group_links(turned[run], prints[run], max_distance)):
                found.append(tuple(np.array(pairs, dtype=np.int64).T))
        columns = [pa.array(np.concatenate(side)) for side in zip(*found)]
        return pa.RecordBatch.from_arrays(columns, ["node", "other"])

    keys = _keys(prints, max_distance).repartition("kind", "bits").sortWithinPartitions("kind", "bits", "print")
    return keys.mapInArrow(runs, "node long, other long")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """The fingerprint of every row and the smallest id in reach over close fingerprints.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``. Links count across others: if a is close to b and b to
    c, all three share a component. Null and wordless texts have fingerprint
    zero and are linked like any other. A null id stays in the result, and its
    component is the smallest id that is not null, if there is one. An empty
    table gives no rows.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("print"), max_distance))
    placed = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = stored(placed.join(least, "root").select("print", "component_id"), "fingerprint-components")
    return prints.join(components, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``documents`` with one row of each near-duplicate component: that of the smallest id.

    Ids may be null or repeated: a row without an id stays only if no row of
    its component has one, and of rows that share the smallest id one stays.
    """
    rows = with_row_keys(documents)
    without_id = F.when(F.col(id_column).isNull(), True)  # null, which orders first, for rows with an id
    key = F.struct(without_id.alias("without_id"), F.col(id_column).alias("id"), F.col("_row").alias("row"))
    found = near_duplicates(rows.select(key.alias("key"), text_column), "key", text_column, **options)
    dropped = found.where("key.row != component_id.row").select(F.col("key.row").alias("_row"))
    return rows.join(stored(dropped, "near-copies"), "_row", "left_anti").select(*documents.columns)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))
