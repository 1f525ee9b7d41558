"""Byte-pair encoding of texts of any length in constant memory, and decoding as tokens arrive.

Where a text is cut matters: the last tokens before a cut depend on what comes
after it, but only so far, because each merge that reaches across a boundary
can in turn only be prevented by an earlier merge. The farthest such chain of a
merge list is its sufficient lookahead. A token whose end lies that far behind
the last character read is final.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.tables import read

# Characters of a word that are read before its first tokens are given out.
WINDOW = 4096
# Words remembered in each of two generations by a worker process.
REMEMBERED = 250_000
# Words encoded together: the tokenizer's result for a word takes many times the space of its ids.
WORDS_AT_ONCE = 2048
# Bytes of text, at least one document, that are worked on together, and that are encoded together.
TEXT_AT_ONCE, ENCODED_AT_ONCE = 4_000_000, 1_000_000


def sufficient_lookahead(merges: Sequence[Sequence[str]], word_end: str = "") -> int:
    """Characters after a token's end that can still decide whether it is a token.

    ``merges`` lists pairs by priority. A boundary to the right of a piece
    falls if the piece, or the last part of it while it was still alone, merges
    with what follows; whether that happens depends on the boundary on the far
    side of what follows, and so on with ever earlier merges.
    """
    starting, farthest, making = defaultdict(list), defaultdict(list), defaultdict(list)

    def reach(piece: str, before: int) -> int:
        known = bisect_left(starting[piece], before)
        most = farthest[piece][known - 1] if known else 0
        for rule in making[piece]:
            if rule < before:
                most = max(most, reach(merges[rule][1], rule))
        return most

    for rule, (left, right) in enumerate(merges):
        length = len(right.removesuffix(word_end)) + reach(right, rule)
        starting[left].append(rule)
        farthest[left].append(max(length, farthest[left][-1] if farthest[left] else 0))
        making[left + right].append(rule)
    return 1 + max((reach(piece, len(merges)) for piece in [*starting, *making]), default=0)


def _may_cut(text: str, at: int) -> bool:
    """Whether normalising and splitting into words treat both sides of ``at`` alone."""
    before, after = text[at - 1], text[at]
    joined = unicodedata.normalize("NFC", before + after)
    apart = unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", after)
    return after != "'" and not unicodedata.combining(after) and joined == apart


class StreamingEncoder:
    """Turns text that arrives in parts into token ids, giving each out once it is final."""

    def __init__(self, tokenizer: Tokenizer, lookahead: int, window: int = WINDOW):
        self.tokenizer, self.lookahead, self.window, self.rest = tokenizer, lookahead, window, ""

    def feed(self, text: str) -> list[int]:
        """The ids that have become final with ``text``."""
        self.rest += text
        ids, start, window = [], 0, self.window + self.lookahead
        while len(self.rest) - start >= window:
            part = self.rest[start : start + window]
            found = self.tokenizer.encode(part, add_special_tokens=False)
            count, cut = self._final(part, found.offsets)
            if not count:
                window *= 2  # nowhere in this part can it be cut
                continue
            ids += found.ids[:count]
            start, window = start + cut, self.window + self.lookahead
        self.rest = self.rest[start:]
        return ids

    def finish(self) -> list[int]:
        """The ids of what is left; the encoder can then take another text."""
        rest, self.rest = self.rest, ""
        return self.tokenizer.encode(rest, add_special_tokens=False).ids

    def _final(self, part: str, offsets: list[tuple[int, int]]) -> tuple[int, int]:
        for count in range(len(offsets) - 1, 0, -1):
            end, following = offsets[count - 1][1], offsets[count][0]
            if end <= len(part) - self.lookahead and end <= following and _may_cut(part, end):
                return count, end
        return 0, 0


class StreamingDecoder:
    """Turns token ids that arrive in parts into text, as the tokenizer's own ``decode`` does.

    Byte-level tokens may end within a character: its first bytes wait for the
    rest. Tokenizers without a decoder join their tokens with spaces.
    """

    def __init__(self, description: dict):
        pieces = {i: piece for piece, i in description["model"]["vocab"].items()}
        added = {token["id"]: token["content"] for token in description["added_tokens"]}
        self.by_bytes = (description.get("decoder") or {}).get("type") == "ByteLevel"
        if self.by_bytes:
            letters = _byte_letters()
            pieces = {i: bytes(letters[c] for c in piece) for i, piece in pieces.items() if i not in added}
            added = {i: content.encode() for i, content in added.items()}
        elif description.get("decoder"):
            raise ValueError(f"can't decode as {description['decoder']['type']}")
        pieces |= added
        self.pieces = [pieces.get(i, b"" if self.by_bytes else "") for i in range(max(pieces) + 1)]
        self.start()

    def start(self) -> None:
        self.open, self.characters = False, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """The text that ``ids`` complete; ``last`` gives out unfinished characters and starts anew."""
        found = [self.pieces[i] for i in ids]
        if self.by_bytes:
            text = self.characters.decode(b"".join(found), final=last)
        else:
            text = (" " if self.open and found else "") + " ".join(found)
            self.open = self.open or bool(found)
        if last:
            self.start()
        return text


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words with a tokenizer and remembers those it met last."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self.description = json.load(file)
        model = self.description["model"]
        special = [len(token["content"]) for token in self.description["added_tokens"]]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.lookahead = max(sufficient_lookahead(merges, model.get("end_of_word_suffix") or ""), *special, 3)
        self.recent, self.older = {}, {}

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all distinct ``words`` one after the other, and their number for each."""
        found = [self.recent.get(word) or self.older.get(word) for word in words]
        new = [k for k, ids in enumerate(found) if ids is None]
        short = [k for k in new if len(words[k]) <= WINDOW]
        for start in range(0, len(short), WORDS_AT_ONCE):
            some = short[start : start + WORDS_AT_ONCE]
            for k, encoded in zip(some, self.tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)):
                found[k] = np.array(encoded.ids, dtype="<u4").tobytes()
        self.recent.update((words[k], found[k]) for k in short)
        for k in new:
            if found[k] is None:
                found[k] = np.array(self.long(words[k]), dtype="<u4").tobytes()
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        return np.frombuffer(b"".join(found), dtype="<u4"), np.array([len(ids) // 4 for ids in found], dtype=np.int64)

    def long(self, text: str) -> list[int]:
        stream = StreamingEncoder(self.tokenizer, self.lookahead)
        parts = (stream.feed(text[k : k + WINDOW]) for k in range(0, len(text), WINDOW))
        return [i for part in parts for i in part] + stream.finish()


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordEncoder(path)


def gathered(encoder: WordEncoder, words: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts given as words, and where each text's ids end.

    ``ends`` has the number of words up to the end of each text.
    """
    distinct = words.dictionary_encode()
    places = distinct.indices.to_numpy()
    ids, sizes = encoder.ids(distinct.dictionary.to_pylist())
    by_word = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(sizes)], pa.array(ids))
    ids_up_to = np.r_[0, np.cumsum(sizes[places])]
    return by_word.take(pa.array(places)).flatten().to_numpy(), ids_up_to[ends]


def in_parts(batch: pa.RecordBatch, text_column: int = 1, size: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that a part has about ``size`` bytes of text or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


def encoded_and_decoded(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    For tokenizers that drop white space, as word-level ones do. Returns the
    id, ``ids`` (little-endian unsigned 32-bit integers in a binary) and
    ``decoded``. ``tokenizer`` is a file that every executor can open. A null
    text is an empty one and has no ids. Repeated rows are encoded each.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        decoder = StreamingDecoder(encoder.description)
        for batch in batches:
            for part in in_parts(batch, size=ENCODED_AT_ONCE):
                words = pc.ascii_split_whitespace(pc.fill_null(part.column(1), ""))
                ids, ends = gathered(encoder, words.flatten(), np.cumsum(pc.list_value_length(words).to_numpy()))
                each = [ids[start:end] for start, end in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
                        pa.array([decoder.feed(x.tolist(), last=True) for x in each], pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def token_digests(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every row of ``documents``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_and_decoded(documents, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(read(spark, folder, "documents"))
