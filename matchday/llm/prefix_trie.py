"""The tree of all conversation beginnings, with what each shared beginning would save.

A conversation is cut into blocks of BLOCK turns, one column for each turn's
id. One ROLLUP over these columns aggregates every beginning within a block at
once. Longer conversations go on in further blocks, which are grouped by the
node that the blocks before them end in, so that one pass takes conversations
of any length.

Every node is named by its smallest conversation. A conversation is the
smallest one from some depth on, down to its end, so the nodes of a tree are
the tails of its conversations, each hung on a node of another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.tables import WORD, stored

BLOCK = 8
# Blocks of one conversation, and ids of one list, that are worked on together.
BLOCKS_AT_ONCE, IDS_AT_ONCE = 8192, 4096
TURNS = [f"turn_{k}" for k in range(BLOCK)]


def _earlier(*keys: str) -> Window:
    *by, order = keys
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def with_positions(turns: DataFrame, *order: Column) -> DataFrame:
    """``turns`` with ``position``: 0 for the first row of each ``conv_id`` in ``order``, 1 for the next, and so on.

    Rows are dealt out by ranges of the order, so that a conversation may
    span many tasks; only the sizes of its parts are added up in one place.
    """
    ranged = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered-turns")
    ranged = ranged.withColumn("_part", F.shiftright("_at", 33))
    parts = ranged.groupBy("conv_id", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_size").over(_earlier("conv_id", "_part")), F.lit(0)))
    position = F.col("_before") + F.col("_at") - F.col("_first")
    return ranged.join(parts, ["conv_id", "_part"]).select(*turns.columns, position.alias("position"))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each block of turns: their ids, the node (``a``, ``b``) that they start from, and the words up to each.

    A node's id is the exclusive or of its turns' ids, which contain the position.
    """
    text = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    coded = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(*text).alias("a"),
        F.xxhash64(F.lit("b"), *reversed(text)).alias("b"),
        F.regexp_count(text[1], F.lit(WORD)).cast("long").alias("words"),
    )
    placed = with_positions(coded, F.col("turn").asc_nulls_first(), F.col("a"), F.col("b"))
    turn = F.struct(F.xxhash64("position", "a", "b").alias("a"), F.xxhash64("b", "position", "a").alias("b"))
    placed = placed.select("conv_id", F.floor(F.col("position") / BLOCK).alias("block"), (F.col("position") % BLOCK).alias("k"), turn.alias("turn"), "words")
    here = [F.col("k") == k for k in range(BLOCK)]
    blocks = placed.groupBy("conv_id", "block").agg(
        *[F.max(F.when(at, F.col("turn"))).alias(name) for at, name in zip(here, TURNS)],
        *[F.coalesce(F.sum(F.when(F.col("k") < k, F.col("words"))), F.lit(0)).alias(f"words_{k}") for k in range(BLOCK + 1)],
        F.bit_xor("turn.a").alias("a"),
        F.bit_xor("turn.b").alias("b"),
    )
    # What the blocks before come to, added up within pieces of a conversation and then over the pieces.
    sums = {"a": F.bit_xor, "b": F.bit_xor, f"words_{BLOCK}": F.sum}
    blocks = stored(blocks.withColumn("_piece", F.floor(F.col("block") / BLOCKS_AT_ONCE)), "turn-blocks")
    pieces = blocks.groupBy("conv_id", "_piece").agg(*[total(name).alias(name) for name, total in sums.items()])
    before = [F.coalesce(total(name).over(_earlier("conv_id", "_piece")), F.lit(0)).alias(f"piece_{name}") for name, total in sums.items()]
    blocks = blocks.join(pieces.select("conv_id", "_piece", *before), ["conv_id", "_piece"])
    within = {name: F.coalesce(total(name).over(_earlier("conv_id", "_piece", "block")), F.lit(0)) for name, total in sums.items()}
    start = {name: within[name].bitwiseXOR(F.col(f"piece_{name}")) for name in ("a", "b")}
    spoken = within[f"words_{BLOCK}"] + F.col(f"piece_words_{BLOCK}")
    blocks = blocks.select(
        "conv_id", "block", *TURNS, *[column.alias(f"start_{name}") for name, column in start.items()],
        *[(spoken + F.col(f"words_{k}")).alias(f"words_{k}") for k in range(BLOCK + 1)],
    )
    silent = conversations.join(blocks.select("conv_id").distinct(), "conv_id", "left_anti")
    return stored(blocks.unionByName(silent.select(
        "conv_id", F.lit(0).cast("long").alias("block"),
        *[F.lit(None).cast(blocks.schema[name].dataType).alias(name) for name in TURNS],
        *[F.lit(0).cast("long").alias(f"start_{name}") for name in start],
        *[F.lit(0).cast("long").alias(f"words_{k}") for k in range(BLOCK + 1)],
    )), "conversation-blocks")


def _node(turns: list[str]) -> dict[str, Column]:
    """The id of the node that ``turns`` lead to from the start of their block; missing turns count as none."""
    return {
        part: F.expr(" ^ ".join([f"start_{part}", *[f"coalesce({turn}.{part}, 0L)" for turn in turns]]))
        for part in ("a", "b")
    }


def rolled_up(blocks: DataFrame, *aggregates: str) -> DataFrame:
    """``aggregates`` of every beginning: ``a`` and ``b``, the node's id, ``depth``, ``last`` (its last turn) and ``k``.

    ``k`` is the number of the block's turns that the beginning has.
    """
    rows = blocks.sparkSession.sql(
        f"""SELECT start_a, start_b, block, {", ".join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS k, {", ".join(aggregates)}
        FROM {{blocks}} GROUP BY start_a, start_b, block, ROLLUP ({", ".join(TURNS)})""",
        blocks=blocks,
    )
    # Beginnings that a conversation is too short for, and those that the block before has already.
    whole = F.element_at(F.array(F.lit(True), *[F.col(name).isNotNull() for name in TURNS]), F.col("k") + 1)
    rows = rows.where(whole & ((F.col("k") > 0) | (F.col("block") == 0)))
    names = [name for name in rows.columns if name not in {"start_a", "start_b", "block", *TURNS}]
    return rows.select(
        *[column.alias(part) for part, column in _node(TURNS).items()],
        (F.col("block") * BLOCK + F.col("k")).alias("depth"),
        F.coalesce(*reversed(TURNS)).alias("last"),
        *names,
    )


def list_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversations, ascending and joined by commas, in constant memory.

    ``lists`` has ``a``, ``b``, ``depth`` and ``conv_id``. Ids are joined in
    runs of at most IDS_AT_ONCE before they meet in one place.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if here == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "depth", "ends_sha256"])

    keys = ["a", "b", "depth"]
    run = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run")
    runs = lists.groupBy(*keys, run).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = runs.repartition(*keys).sortWithinPartitions(*keys, "run")
    return ordered.select(*keys, "ids").mapInArrow(of, "a long, b long, depth long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``. Turns count in the order of ``turn``, null first, then in a fixed
    order of their texts; repeated rows are turns of their own. A null role or
    text is an empty one. ``conversations`` lists the ids, those without a
    turn included; by default it is the ids of ``turns``. Rows without a
    ``conv_id`` belong to no conversation. Without any conversation there is
    no row.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``
    (its number of turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (beginnings at or below this one that nothing follows),
    ``saved_tokens`` (words that need not be read again if each beginning
    from this one on is read once) and ``ends_sha256`` (of the ids of the
    conversations that end here).
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    blocks = _blocks(turns, ids)

    words = [f"words_{k}" for k in range(BLOCK)]
    nodes = rolled_up(blocks, "count(*) AS n_convs", "min(conv_id) AS conv_id", *[f"min({name}) AS {name}" for name in words])
    nodes = nodes.select(
        "a", "b", "depth", "n_convs", "conv_id",
        *[F.when(F.col("depth") > 0, F.col(part).bitwiseXOR(F.col(f"last.{part}"))).alias(f"parent_{part}") for part in ("a", "b")],
        F.when(F.col("k") > 0, F.element_at(F.array(*words), F.greatest("k", F.lit(1)))).otherwise(F.lit(0)).alias("words_before"),
    )
    nodes = stored(nodes, "conversation-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["a", "b", "depth"], "left").fillna(0, ["n_children"])
    nodes = stored(nodes, "conversation-nodes")

    # For each conversation: the words that it shares with smaller ones, and whether it is the name of a leaf.
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct("start_a", "start_b", *TURNS, f"words_{BLOCK}", "block"), "block").alias("end"))
    length = F.col("block") * BLOCK + sum((F.col(name).isNotNull().cast("long") for name in TURNS), F.lit(0))
    ends = last.select("conv_id", "end.*").select(
        "conv_id", *[column.alias(part) for part, column in _node(TURNS).items()], length.alias("depth"), F.col(f"words_{BLOCK}").alias("all_words")
    )
    ends = stored(ends, "conversation-ends")
    named = nodes.groupBy("conv_id").agg(F.min_by("words_before", "depth").alias("shared"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    shares = ends.join(named, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "all_words").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    sums = rolled_up(
        blocks.join(shares, "conv_id"), "sum(leaves) AS n_leaves", "sum(shared) - min_by(shared, conv_id) AS shared"
    ).select("a", "b", "depth", "n_leaves", "shared")

    parents = nodes.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    found = nodes.join(sums, ["a", "b", "depth"]).join(list_digests(ends), ["a", "b", "depth"], "left")
    return found.join(parents, ["parent_a", "parent_b", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
