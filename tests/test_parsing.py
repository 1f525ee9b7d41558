"""Score and jersey parsing agree with a plain statement of the rule on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchday.functions.codes import score_parts
from matchday.plans.requests import jersey_number

TEXT = st.one_of(st.none(), st.text(alphabet="0123456789 -x.\n", max_size=12))


def digits(part: str | None) -> int | None:
    if part is None:
        return None
    part = part.strip(" ")
    if part and all(c in "0123456789" for c in part) and int(part) < 2**63:
        return int(part)
    return None


def expected_score(text: str | None) -> tuple[int | None, int | None]:
    if text is None:
        return None, None
    parts = text.split("-")
    return digits(parts[0]), digits(parts[1]) if len(parts) > 1 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_score_and_jersey_parsing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    g1, g2 = score_parts(F.col("t"))
    got = {r["i"]: (r["g1"], r["g2"], r["jersey"])
           for r in df.select("i", g1.alias("g1"), g2.alias("g2"), jersey_number(F.col("t")).alias("jersey")).collect()}
    for i, text in enumerate(texts):
        assert got[i][:2] == expected_score(text), text
        assert got[i][2] == digits(text), text
