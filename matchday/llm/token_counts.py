"""Exact token counts of texts, with each distinct word run through the tokenizer once."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import read

# The tokenizer writes a space as U+2581 and has no piece that goes on with a
# space after another character, so no piece reaches from one of these into
# the next: spaces with the word after them, or spaces at the end.
PRE_TOKEN = re.compile(r" *[^ ]+| +")
SPACE = "▁"
# Words looked up without a shuffle: the most frequent of a sample of about so
# many documents. Both numbers bound memory and have no influence on the counts.
COMMON_WORDS, SAMPLED_DOCUMENTS = 200_000, 20_000
DOCUMENTS_AT_ONCE = 512


@cache
def _processor(path: str) -> sentencepiece.SentencePieceProcessor:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for piece in map(model.id_to_piece, range(model.get_piece_size())):
        if SPACE in piece.lstrip(SPACE):
            raise ValueError(f"{path}: the piece {piece!r} spans words")
    return model


def pre_tokens(text: str | None) -> list[str]:
    """The parts of ``text`` that the tokenizer treats alone; each starts with its spaces."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


def count_pieces(model: str, parts: list[str]) -> list[int]:
    """Number of tokens of each pre-token. The tokenizer adds the first space itself."""
    encoded = _processor(model).encode([part[1:] for part in parts], num_threads=1)
    return [len(ids) or 1 for ids in encoded]


def _frequencies(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per row the tokens of its common words (``part`` null), and each other word with its frequency.

    The first also has the row's ``id`` and ``n_bytes``.
    """
    rows = known.collect()  # at most COMMON_WORDS
    common = documents.sparkSession.sparkContext.broadcast({row.part: row.pieces for row in rows})

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = common.value
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                few = batch.slice(start, DOCUMENTS_AT_ONCE)
                rows, parts, counts, ids, sizes = [], [], [], [], []
                for key, doc_id, text in zip(few.column(0).to_pylist(), few.column(1).to_pylist(), few.column(2)):
                    total = 0
                    for part, n in Counter(pre_tokens(text.as_py())).items():
                        if part in pieces:
                            total += n * pieces[part]
                        else:
                            rows.append(key)
                            parts.append(part)
                            counts.append(n)
                            ids.append(None)
                            sizes.append(None)
                    rows.append(key)
                    parts.append(None)
                    counts.append(total)
                    ids.append(doc_id)
                    sizes.append(text.as_buffer().size if text.is_valid else 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.string() if x is parts else pa.int64()) for x in (rows, parts, counts, ids, sizes)],
                    ["row", "part", "n", "id", "n_bytes"],
                )

    return documents.select("row", "id", "text").mapInArrow(of, "row long, part string, n long, id long, n_bytes long")


def _common_words(documents: DataFrame, model: str) -> DataFrame:
    """The most frequent pre-tokens of a bounded sample, with their numbers of tokens."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                seen = Counter()
                for text in batch.column(0).slice(start, DOCUMENTS_AT_ONCE):
                    seen.update(part for part in pre_tokens(text.as_py()) if len(part) <= 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["part", "n"]
                )

    # A share of each file, since a limit would first bring all texts into one task.
    sample = documents.select("text").sample(min(1.0, SAMPLED_DOCUMENTS / max(1, documents.count())), seed=1)
    counted = sample.mapInArrow(words, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    top = counted.where("n > 1").orderBy(F.desc("n"), "part").limit(COMMON_WORDS).select("part")
    return top.mapInArrow(lambda batches: _counted(batches, model), "part string, pieces long")


def _counted(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = count_pieces(model, batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces, pa.int64())], ["part", "pieces"])


def token_counts(documents: DataFrame, model: str, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Number of tokens of every text as SentencePiece gives them, without start or end.

    Returns for each row the id, ``n_bytes`` (the text's size in UTF-8) and
    ``n_tokens``. Each text is cut into pre-tokens, whose frequencies in the
    text are joined to the pre-tokens' own token counts; the ids of the tokens
    are never kept. ``model`` is a file that every executor can open. A null or
    empty text has 0 tokens. Ids must be whole numbers. They may be null or
    repeated, as rows are told apart by a key of their own, given in the one
    pass that counts their words.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    found = _frequencies(texts, _common_words(texts, model))

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {None: 1}  # sums of common words count as they are
        for batch in batches:
            parts = batch.column(1).dictionary_encode(null_encoding="encode")
            distinct = parts.dictionary.to_pylist()
            new = [part for part in distinct if part not in last]
            pieces = last | dict(zip(new, count_pieces(model, new)))
            times = np.array([pieces[part] for part in distinct], dtype=np.int64)[parts.indices.to_numpy()]
            tokens = pa.array(times * batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, batch.column(3), batch.column(4)], ["row", "n", "id", "n_bytes"])
            last = {None: 1} | {part: pieces[part] for part in distinct[-1:]}

    # The rows of a pre-token meet in one sorted run, so that it is encoded once for all texts.
    met = found.repartition(F.coalesce("part", F.col("row").cast("string"))).sortWithinPartitions("part")
    sums = met.mapInArrow(weighted, "row long, n long, id long, n_bytes long").groupBy("row")
    sums = sums.agg(F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
    return sums.drop("row")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096
) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read(spark, folder, "documents"), model).withColumn("over_limit", F.col("n_tokens") > limit)
