"""Properties: results do not depend on how the input tables are partitioned."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import spark_rows
from leagues import entry, league
from matchday.plans import matches, requests, results, tournaments
from matchday.sources.league import League, read_league
from matchday.sources.schemas import TABLES


@pytest.fixture(scope="module")
def leagues(spark, odd):
    plain = read_league(spark, odd)
    scattered = {}
    for i, name in enumerate(TABLES):
        scattered[name] = plain[name].repartition(3 + (i * 5) % 11)
    return plain, League(spark, None, scattered)


def test_split_tie_ranking_equals_one_window(leagues):
    plain, scattered = leagues
    for db in (plain, scattered):
        assert Counter(spark_rows(tournaments.standings(db, split_ties=True))) == Counter(
            spark_rows(tournaments.standings(db))
        )


def test_level_teams_are_ranked_by_id_across_blocks(spark):
    ids = [5, 9_999, 10_000, 10_001, 25_000, 7_000_000]
    db = league(spark, team=[(k, f"t{k}") for k in ids], tournament_team=[entry(k, 1) for k in reversed(ids)])
    assert {r.team_id: r.rank for r in tournaments.standings(db, split_ties=True).collect()} == {k: i for i, k in enumerate(ids, 1)}
