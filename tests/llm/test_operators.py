"""The operators on text tables, against plain versions of the same on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from matchday.llm import (
    bpe,
    exact_dedup,
    language_model,
    mixing,
    quality,
    simhash,
    token_counts,
    token_store,
    url_trust,
    warc,
)

# Odd texts, made up for the tests.
LONG_WORD = "".join(random.Random(1).choices("abcdefghinorst'é", k=20_000))
TEXTS = [
    "the cat sat on the mat and the dog ran after the cat on the mat",
    "the cat sat on the mat and the dog ran after the cat on the mat",
    None,
    "",
    " \t\n ",
    "Two  spaces,\n \n a line\r\nand a tab\tend ",
    "it's <|endoftext|> in the <|startoftext|>text ▁ and▁so </s>on",
    "日本語 テキスト 12345 é e\u0301 ﬁ ＡＢ \u3000 \xa0x\x85y \x1fz",
    LONG_WORD,
    " ".join(random.Random(2).choices(["alpha", "beta", "gamma,", "delta", "Epsilon"], k=30_000)),
    "😀 emoji \x00 zero \u200b width",
    "a",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double, word string"


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts with clashing extra columns, nulls and more than one source."""
    rows = [(k * 3, text, "en" if k % 2 else None, "ab"[k % 2] if k % 5 else None, None, "x", 1.0, "w") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def test_exact_duplicates(documents, none):
    found = by_id(exact_dedup.duplicate_groups(documents))
    groups = defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[text or ""].append(k * 3)
    for ids in groups.values():
        for key in ids:
            assert found[key][1:] == (max(ids), len(ids), key == max(ids))
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {max(ids) for ids in groups.values()}
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_equal_lengths_and_prefixes_are_not_copies(spark):
    rows = [(k, "x" * 300 + str(k % 5) + "é" * (k % 2)) for k in range(40)] + [(None, "x" * 300 + "0")]
    found = exact_dedup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes = Counter(text for _, text in rows)
    texts = dict(rows)
    assert len(found) == len(rows)
    assert all(row.group_size == sizes[texts[row.doc_id]] for row in found)
    assert sum(row.kept for row in found) == len(sizes)


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, simhash.drop_near_duplicates])
def test_one_copy_stays_whatever_the_ids(spark, drop):
    a, b, c, d, e = ("alpha beta gamma", "delta epsilon zeta", "eta theta iota", "kappa lambda mu", "nu xi omicron")
    rows = [(None, a), (1, a), (None, b), (2, c), (2, d), (3, c), (1, d), (4, e), (4, e), (None, b)]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    found = [tuple(row) for row in kept.collect()]
    assert sorted(text for _, text in found) == sorted([a, b, c, d, e])
    assert {(1, a), (None, b), (4, e)} <= set(found)


def test_fill_to_weights_matches_turn_by_turn_clamping(spark):
    sizes = [10, 1000, 0, 30, 5000, 7, 100]
    weights = [5.0, 1.0, 2.0, 0.5, 1.0, 9.0, 3.0]
    rows = [(str(k), size, weight) for k, (size, weight) in enumerate(zip(sizes, weights))]
    found = mixing.fill_to_weights(spark.createDataFrame(rows, "source string, size long, weight double")).collect()
    targets, full, rest = {}, set(), set(range(len(sizes)))
    while rest:
        left = sum(sizes) - sum(3 * sizes[k] for k in full)
        share = {k: left * weights[k] / sum(weights[j] for j in rest) for k in rest}
        over = {k for k in rest if share[k] >= 3 * sizes[k]}
        if not over:
            targets |= share
            break
        full, rest = full | over, rest - over
    targets |= {k: 3 * sizes[k] for k in full}
    assert {int(row.source): pytest.approx(row.target) for row in found} == targets


def test_mix_takes_each_source_to_its_target(spark, none):
    random_ = random.Random(3)
    rows = [(k, random_.choice(["a", "b", "é", None]) if k % 3 else "a", "w " * random_.randint(0, 60)) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found, again = (by_id(mixing.mix_sources(frame)) for frame in (table, table.repartition(7)))
    assert found == again
    taken, size = Counter(), Counter()
    for key, source, text in rows:
        row = found[key]
        assert row.size == len(text.split()) and 0 <= row.times <= 3
        taken[source] += row.size * row.times
        size[source] += row.size
    for key, source, _ in rows[:50]:
        assert found[key].source_size == size[source]
        assert abs(found[key].target - taken[source]) <= 60
    mixed = mixing.mixed_documents(table)
    assert Counter(row.doc_id for row in mixed.collect()) == Counter({k: row.times for k, row in found.items() if row.times})
    assert mixing.mixed_documents(none).columns == none.columns and mixing.mixed_documents(none).count() == 0


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version(documents, none):
    found = by_id(simhash.near_duplicates(documents))
    assert {key: row.fingerprint for key, row in found.items()} == {k * 3: f"{plain_fingerprint(t):016x}" for k, t in enumerate(TEXTS)}
    assert found[6].component_id == found[9].component_id == found[12].component_id == 6
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {row.component_id for row in found.values()}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    random_ = random.Random(distance)
    prints = {random_.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:40]:  # chains of small changes, and a dense cluster
        for _ in range(12):
            start ^= sum(1 << b for b in random_.sample(range(64), random_.randint(1, 9)))
            prints.add(start)
    core = random_.getrandbits(64)
    prints |= {core ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "print long").repartition(5), distance)
    found = {(row.node, row.other) for row in links.collect()}
    values = dict(zip(signed, prints))

    def roots(pairs):
        root = {x: x for x in signed}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[top(a)] = top(b)
        groups = defaultdict(set)
        for x in signed:
            groups[top(x)].add(x)
        return {frozenset(g) for g in groups.values()}

    close = [(a, b) for k, a in enumerate(signed) for b in signed[:k] if (values[a] ^ values[b]).bit_count() <= distance]
    assert roots(found) == roots(close)


def test_components_of_a_long_chain(spark):
    from matchday.operators.components import connected_components

    order = list(range(200))
    random.Random(5).shuffle(order)
    links = [*zip(order[:120], order[1:120]), *zip(order[120:], order[121:]), (3, 3)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {x: min(part) for part in (order[:120], order[120:]) for x in part}


def test_token_counts_match_the_library(documents, none):
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = by_id(token_counts.token_counts(documents, model))
    assert {key: row.n_tokens for key, row in found.items()} == {k * 3: len(library.encode(t or "")) for k, t in enumerate(TEXTS)}
    assert token_counts.token_counts(none, model).count() == 0


def test_token_counts_of_rows_without_or_with_repeated_ids(spark, tmp_path):
    rows = [(None, "one two"), (None, "three"), (1, "four five six"), (1, "four five six"), (1, "é"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    sizes = [(key, len((text or "").encode()), len(library.encode(text or ""))) for key, text in rows]
    found = token_counts.document_token_counts(spark, str(tmp_path), os.path.dirname(tokenizer("piece_bpe_32k.model")), limit=3)
    assert Counter(map(tuple, found.collect())) == Counter((*row, row[2] > 3) for row in sizes)


def test_encoding_and_decoding_match_the_library(documents, none):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for key, row in by_id(bpe.encoded_and_decoded(documents, path)).items():
        ids = library.encode(TEXTS[key // 3] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded_and_decoded(none, path).count() == 0


def test_words_are_encoded_in_lots():
    encoder, lots = bpe.WordEncoder(tokenizer("word_bpe_49k.json")), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, words, **options):
            lots.append(len(words))
            return library.encode_batch_fast(words, **options)

    encoder.tokenizer = Watched()
    words = [f"word{k}" for k in range(5000)]
    ids, sizes = encoder.ids(words)
    assert sum(lots) == 5000 and max(lots) <= 2048
    assert ids.tolist() == library.encode(" ".join(words), add_special_tokens=False).ids and sizes.sum() == len(ids)


def test_text_without_white_space_streams_in_bounded_memory():
    encoder = bpe.WordEncoder(tokenizer("word_bpe_49k.json"))
    stream = bpe.StreamingEncoder(encoder.tokenizer, encoder.lookahead, window=64)
    ids, longest = [], 0
    for k in range(0, len(LONG_WORD), 7):
        ids += stream.feed(LONG_WORD[k : k + 7])
        longest = max(longest, len(stream.rest))
    assert ids + stream.finish() == encoder.tokenizer.encode(LONG_WORD, add_special_tokens=False).ids
    assert longest < 4 * (64 + encoder.lookahead)


def test_lookahead_of_small_merge_lists():
    assert bpe.sufficient_lookahead([("a", "b")]) == 2
    # "a" joins "b" unless "b" joins "c" first, unless "c" joins "d" before that.
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4


def test_byte_level_decoder_waits_for_whole_characters():
    path = tokenizer("byte_bpe_50k.json")
    encoder = bpe.WordEncoder(path)
    text = TEXTS[7] + TEXTS[10]
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    decoder = bpe.StreamingDecoder(encoder.description)
    parts = [decoder.feed([i]) for i in ids] + [decoder.feed([], last=True)]
    assert "".join(parts) == text and all("\ufffd" not in part for part in parts)


def test_elias_fano_selects_what_it_encodes():
    random_ = np.random.default_rng(4)
    for count, top in [(1, 1), (1, 10**9), (1000, 1), (1000, 50), (5000, 10**7)]:
        values = np.cumsum(random_.integers(0, top, count, endpoint=True))
        sequence = token_store.EliasFano(count, *token_store.EliasFano.encode(values))
        assert sequence.values().tolist() == values.tolist()
        assert all(sequence.select(k) == values[k] for k in range(0, count, 37))
        bits = 8 * (len(sequence.low) + sequence.high.nbytes)
        assert bits <= count * (3 + np.log2(values[-1] / count + 1)) + 80


def test_token_store_gives_back_all_ids_in_order(spark, documents, none, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_store.write_tokens(documents, path, 2, str(tmp_path / "store"))
    found, start = by_id(token_store.read_tokens(spark, str(tmp_path / "store")), "key"), 0
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[k * 3].start == start
        assert np.frombuffer(found[k * 3].ids, "<u4").tolist() == ids
        start += len(ids)
    token_store.write_tokens(none, path, 2, str(tmp_path / "empty"))
    assert token_store.read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_new_words_are_encoded_together_for_the_token_store(monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    encoder, library, encoded = token_store.ByteEncoder(path), Tokenizer.from_file(path), []

    class Watched:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = encoder.plain.tokenizer = Watched()
    # Made-up texts that share words; some words end in other white space or hold a special token.
    random_ = random.Random(3)
    words = [f"{random_.choice('aéж日')}{k}{random_.choice(['', 's', '\n', '<|endoftext|>', '.\t'])}" for k in range(3000)]
    texts = [*(" ".join(random_.choices(words, k=2000)) for _ in range(10)), *TEXTS]
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    for remembered in (10**9, 10_000):
        monkeypatch.setattr(token_store, "REMEMBERED", remembered)
        for part in (texts[:5], texts[5:], texts[3:7]):
            found = encoder.texts(pa.array(part, pa.string()))
            assert [ids.tolist() for ids in found] == [expected[texts.index(text)] for text in part]
        if remembered == 10**9:
            assert len(encoded) < 100
    assert encoder.words.nbytes < 100_000


def test_archives_are_read_by_their_chain_of_records(spark, tmp_path):
    trap = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [None, "", "é" * 80, trap * 3, "é" * 80, "short", "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, trap * 3, "\r\n\r\n" * 9]
    rows = [(k, None if k == 4 else f"https://example.org/{k}\r\nX: y", body) for k, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_warc(pages, str(tmp_path / "pages"))
    found = by_id(warc.read_warc(spark, str(tmp_path / "pages")), "record_id")
    assert len(found) == len(rows)
    first = {}
    for key, _, body in rows:
        data, row = (body or "").encode(), found[f"<urn:page:{key}>"]
        other = first.setdefault(data, key) if len(data) >= 100 else key
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.record_type == ("response" if other == key else "revisit")
        assert row.refers_to == (None if other == key else f"<urn:page:{other}>")


def test_rules_and_links_decide_about_urls(spark):
    def link(*hosts):
        return "".join(f'<a href="https://{host}/x">' for host in hosts)

    rows = [
        (1, "https://Blog.Example.ORG/es/1?q=/de/", None, "example.org/es/", "block"),
        (2, "http://example.org/en/19#top", None, "example.org/en/1", "block"),
        (3, "http://notexample.org/es/", link("friend.net"), "org/", "allow"),
        (4, "http://a.com/de/1", None, "com/de/", "block"),
        (5, "http://friend.net/es/", None, None, "allow"),
        (6, "http://foe.net", link("a.com", "a.com/y"), None, "block"),
        (7, "http://unknown.net?x://y/z", "", None, "allow"),
        (8, None, link("a.com"), None, "allow"),
        (9, "no host", None, None, "allow"),
        (10, "http://com/fr/", None, "com/fr/", "allow"),
    ]
    found = by_id(url_trust.judge_pages(spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")), "page_id")
    assert {key: (row.rule, row.verdict) for key, row in found.items()} == {r[0]: r[3:] for r in rows}
    assert (found[1].host, found[1].path) == ("blog.example.org", "/es/1")
    assert (found[7].host, found[7].path, found[8].host, found[9].path) == ("unknown.net", "", "", "")


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    rows = [(1, "http://a.com/de/1", None), (2, "http://foe.net", '<a href="//A.com/x?u=http://b.org/">'), (3, "http://own.net", '<a href="/x//a.com">')]
    found = by_id(url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[key].verdict for key in (1, 2, 3)] == ["block", "block", "allow"]


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(0, "http://a.com/de/1", None), (1, "http://h1.net", '<a href="http://a.com/">')]
    rows += [(k, f"http://h{k}.net", f'<a href="http://h{k - 1}.net/">') for k in range(2, 14)]
    found = url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 14 and all(row.verdict == "block" for row in found)


def test_trust_settles_on_a_cycle(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "source string, target string, n long")
    seeds = spark.createDataFrame([("a", 1.0, 0.0)], "host string, trust double, distrust double")
    found = by_id(url_trust.spread(links, seeds, 0.5, 0.001), "host")
    assert (found["a"].trust, found["b"].trust) == (pytest.approx(2 / 3, abs=0.001), pytest.approx(1 / 3, abs=0.001))


def test_quality_counts_match_a_plain_version(spark, documents, none):
    # Made-up texts with repeated runs of words and repeated lines.
    more = ["a b c a b c", "a b c d", "x x x x", "l 1\nl 1\n \n \nl 2\nl 1", "# * $ a|b <c>", "a b a b a b c"]
    table = documents.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(more)], "doc_id long, text string"))
    texts = {k * 3: t for k, t in enumerate(TEXTS)} | {1000 + k: t for k, t in enumerate(more)}
    trusted = spark.createDataFrame([(0,), (27,)], "doc_id long")
    found = by_id(quality.judge_documents(table, trusted))
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[key]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words))), key
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(repeated), key
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.good_documents(documents, trusted).columns == documents.columns
    assert quality.good_documents(none, trusted).count() == 0


def test_quality_follows_the_trusted_documents(spark):
    random_ = random.Random(6)
    good, bad = ([f"{kind}{k}" for k in range(20)] for kind in ("word", "spam"))
    rows = [(k, " ".join(random_.choices(bad if k % 5 == 0 else good, k=120))) for k in range(400)]
    trusted = spark.createDataFrame([(k,) for k in range(0, 200) if k % 5], "doc_id long")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(quality.judge_documents(table, trusted, prior=0.1))  # for far fewer words than there are slots
    assert all(row.kept == (key % 5 > 0) for key, row in found.items())


def test_trusted_documents_are_sampled_only_beyond_the_bound(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    repeated = ids.union(ids).union(spark.createDataFrame([(None,)], "doc_id long"))
    assert quality.trusted_sample(repeated, 5000).count() == 5000
    some = {row.doc_id for row in quality.trusted_sample(repeated, 1000).collect()}
    assert 850 < len(some) < 1150
    assert some == {row.doc_id for row in quality.trusted_sample(ids, 1000).collect()}
    assert quality.trusted_sample(repeated.where("false")).count() == 0


def test_language_model_counts_and_held_out_accuracy(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet")
    found = by_id(language_model.document_scores(spark, small))
    texts = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", row.text or "") for row in table.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {key: [w.translate(lower) for w in words] + [""] for key, words in texts.items()}
    held = {key for key in tokens if zlib.crc32(str(key).encode()) % 7 == 2}
    counts = Counter(t for key, words in tokens.items() if key not in held for t in words)
    total = sum(counts.values())
    for key, words in tokens.items():
        row = found[key]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (key in held, len(words), total)
        assert row.n_known == sum(t in counts for t in words)
        assert row.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words))
    assert sum(found[key].score for key in held) > sum(found[key].base_score for key in held)


def test_language_model_is_a_distribution_after_every_word(spark):
    random_ = random.Random(7)
    counts = Counter(
        (random_.choices(range(10), weights=range(10, 0, -1))[0], language * language_model.SLOTS + random_.randrange(10))
        for language in (0, 1) * 300
    )
    # Words are dealt into two buckets, and neither has the last one.
    buckets = [[np.array(x) for x in zip(*sorted((*pair, n) for pair, n in counts.items() if pair[0] % 2 == k))] for k in (0, 1)]
    buckets = [(word.astype(np.uint64), context, n) for word, context, n in buckets]
    rows = [language_model.pack(k, *bucket) for k, bucket in enumerate(buckets)]
    model = language_model.fit(spark.createDataFrame(rows, language_model.PACKED), 3)
    assert (model.total, model.size) == (600, 10)
    predictors = [language_model.Predictor(model, language_model.Counts.of(*bucket)) for bucket in buckets]
    words = np.arange(11, dtype=np.uint64)
    for context in [language * language_model.SLOTS + before for language in range(3) for before in range(11)]:
        chances = [predictors[k].rate(words[k::2], np.full(len(words[k::2]), context))[1] for k in (0, 1)]
        assert np.concatenate(chances).sum() == pytest.approx(1)


def test_language_model_scores_alike_in_any_number_of_buckets(documents, monkeypatch):
    whole = by_id(language_model.score_texts(documents, documents.doc_id > 3))
    monkeypatch.setattr(language_model, "TEXT_IN_BUCKET", 1000)
    monkeypatch.setattr(language_model, "COMMON", 20)  # most tokens move to their bucket
    split = by_id(language_model.score_texts(documents, documents.doc_id > 3))
    for key, row in whole.items():
        assert split[key].n_known == row.n_known
        assert (split[key].base_score, split[key].score) == pytest.approx((row.base_score, row.score))


def test_language_model_gives_out_sums_by_share_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 20)  # most tokens move to their bucket
    texts = spark.range(600).selectExpr("id AS row", "0L AS language", "concat_ws(' ', sequence(id, id + 40)) AS text")
    pairs = language_model.count_pairs(texts, 8).cache()
    partial = language_model.rated_tokens(texts, pairs, language_model.fit(pairs, 1), 8, 5).cache()
    assert partial.count() <= 8 * 5 and partial.agg({"size": "sum"}).first()[0] > 4 * 600
    found = by_id(language_model.added_up(partial, 5), "row")
    assert len(found) == 600 and all((row.n, row.known) == (42, 42) for row in found.values())


def test_language_model_adds_up_sums_a_few_at_a_time(documents, monkeypatch):
    whole = by_id(language_model.score_texts(documents, documents.doc_id > 3))
    monkeypatch.setattr(language_model, "TEXT_IN_BUCKET", 1000)
    monkeypatch.setattr(language_model, "SUMS_AT_ONCE", 3)
    few = by_id(language_model.score_texts(documents, documents.doc_id > 3))
    for key, row in whole.items():
        assert few[key][1:4] == row[1:4]
        assert few[key][4:] == pytest.approx(row[4:])


def test_language_model_works_through_a_bucket_by_ranges_of_words(monkeypatch):
    monkeypatch.setattr(language_model, "PAIRS_AT_ONCE", 300)
    random_ = np.random.default_rng(5)
    words = random_.integers(0, 2**64, 200, dtype=np.uint64)
    found = [(np.sort(random_.choice(words, 500)), random_.integers(0, 40, 500), random_.integers(1, 9, 500)) for _ in range(4)]
    whole = language_model.added(*(np.concatenate(column) for column in zip(*found)))
    parts = list(language_model.added_in_parts(found))
    assert len(parts) > 4 and max(len(word) for word, _, _ in parts) < 600
    assert all((np.concatenate(column) == expected).all() for column, expected in zip(zip(*parts), whole))

    sizes = language_model.Sizes(np.full(language_model.SLOTS, 20.0), np.full(1, 800.0), 200.0)
    model = language_model.Model(np.full(language_model.SLOTS, 250.0), 200, language_model.Seating(0.8, 0.7, 0.6), [sizes] * 4)
    one, *several = [language_model.Predictor(model, language_model.Counts.of(*x)) for x in (whole, *parts)]
    asked = np.sort(np.r_[words, random_.integers(0, 2**64, 50, dtype=np.uint64)])
    context = random_.integers(0, 40, len(asked))
    for expected, got in zip(one.rate(asked, context), language_model.rate_in_parts(several, asked, context)):
        assert (expected == got).all()


def test_language_model_heeds_the_order_of_words(spark):
    rows = [(k, "one two three four", "x") for k in range(30)] + [(100, "one two three four", "x"), (101, "three one four two", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_model.score_texts(table, table.doc_id < 100))
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 1


def test_language_model_of_odd_or_no_texts(documents, none):
    found = by_id(language_model.score_texts(documents, documents.doc_id > 3))
    assert len(found) == len(TEXTS) and all(np.isfinite(row.score) and row.score <= 0 for row in found.values())
    assert all(row.score == 0 for row in language_model.score_texts(documents, documents.doc_id < 0).collect())
    assert language_model.score_texts(none, none.doc_id > 3).count() == 0


def test_pipeline_runs_all_stages(spark, small):
    import corpus_pipeline

    documents = spark.read.parquet(f"{small}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small)
        assert kept.columns == documents.columns
    assert corpus_pipeline.run(spark, small).count() == kept.count() > 0
