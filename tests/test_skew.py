"""A club that plays most matches: adaptive execution splits its join partition, results unchanged."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from compare import spark_rows
from leagues import D, entry, league, match
from matchday.plans import teams, tournaments

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_club_league(spark):
    """Team 1 plays two thirds of 6000 matches and entered 39 tournaments (made-up data)."""
    matches = [match(i, D(2026, 1, 1 + i % 28), 1 if i % 3 else 2 + i % 50, 2 + (i * 7) % 50)
               for i in range(1, 6001)]
    return league(
        spark,
        team=[(i, f"T{i}") for i in range(1, 60)],
        tournament=[(t, f"C{t}", D(2026, 1, 1), None) for t in range(1, 40)],
        tournament_team=[entry(1, t) for t in range(1, 40)] + [entry(k, 1 + k % 39) for k in range(2, 60)],
        match_played=matches,
    )


def final_plan(df) -> tuple[list, str]:
    rows = spark_rows(df)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return rows, buf.getvalue()


def test_hot_club_join_is_split_and_rows_do_not_change(spark):
    db = hot_club_league(spark)
    plain = Counter(spark_rows(teams.team_matches(db)))
    with settings(spark, SKEW_CONF):
        rows, plan = final_plan(teams.team_matches(db))
        fixture_rows, fixture_plan = final_plan(tournaments.fixtures(db, ordered=False))
    assert "isFinalPlan=true" in plan and "skew=true" in plan
    assert Counter(rows) == plain
    memberships = Counter(r["team_id"] for r in db.tournament_team.collect())
    expected = sum(memberships[t] for m in db.match_played.collect() for t in {m["team_id1"], m["team_id2"]})
    assert sum(plain.values()) == expected
    assert Counter(fixture_rows) == Counter(spark_rows(tournaments.fixtures(db, ordered=False)))
