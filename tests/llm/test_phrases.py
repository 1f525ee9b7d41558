"""Firm phrases against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from matchday.llm import phrases

SCHEMA = "lang string, text string, a long, phrase string"


def plain_phrases(rows, top, least, inside):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        known, longest = {p: a for p, a in found.items() if a >= least}, Counter()
        for p, a in known.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}:
                longest[part] = max(longest[part], a)
        scores = []
        for p, a in known.items():
            if len(p) > 1 and 100 * longest[p] < inside * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scores.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scores)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("top,least,inside", [(3, 2, 80), (12, 3, 80), (40, 4, 60), (5000, 2, 80)])
def test_best_phrases_equal_a_full_count(spark, top, least, inside):
    chance = random.Random(top)
    fixed = ["New York City hall", "red herring", "as soon as possible", "the the the the", "ÉTÉ été", "a\x0bb", "x\x1fy z"]
    common = ["the", "of", "hall", "red", "soon", "as", "w1", "w2", "w3", "w4", "w5", "é", "x\x1fy"]
    rows = [(None, None, 1, "x"), ("en", "", 1, "x"), ("en", " \t. ,", 1, "x")]
    for k in range(400):
        words = chance.choices([*fixed, *common * 3, ".", "\n", "\t"], k=chance.randrange(1, 30))
        rows.append((chance.choice(["en", "en", "de", None]), " ".join(words), 1, "x"))
    found = phrases.firm_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), top, least, inside)
    assert {tuple(row) for row in found.collect()} == set(plain_phrases(rows, top, least, inside))


def test_scores_of_counts_beyond_64_bits(spark):
    counts = [("en", "a b", 4 * 10**17), ("en", "a", 5 * 10**17), ("en", "b", 5 * 10**17 + 1)]
    table = spark.createDataFrame(counts, "lang string, phrase string, a long")
    row = phrases.scored(table.where("phrase = 'a b'"), table).first()
    assert row.score == 2_000_000 * 4 * 10**17 // (10**18 + 1)


def test_no_texts(spark):
    assert not phrases.firm_phrases(spark.createDataFrame([], SCHEMA)).count()
