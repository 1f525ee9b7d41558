"""Nested pages hold exactly the rows of the flat queries they are built from."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from matchday.plans import matches, teams, tournaments
from matchday.sources.league import read_league


@pytest.fixture(scope="module")
def db(spark, odd):
    return read_league(spark, odd)


def test_tournament_reports_equal_flat_parts(db):
    reports = tournaments.tournament_reports(db)
    assert reports.count() == db.tournament.count()
    nested = reports.select("tr_id", F.inline("standings"))
    flat = tournaments.standings(db).join(db.tournament.select("tr_id"), "tr_id", "left_semi")
    assert Counter(spark_rows(nested)) == Counter(spark_rows(flat.select(*nested.columns)))
    fx = reports.select("tr_id", F.inline("fixtures"))
    flat_fx = tournaments.fixtures(db, ordered=False).join(db.tournament.select("tr_id"), "tr_id", "left_semi")
    assert Counter(spark_rows(fx)) == Counter(spark_rows(flat_fx.select(*fx.columns)))


def test_team_reports_equal_flat_parts(db):
    reports = teams.team_reports(db)
    assert reports.count() == db.team.count()
    goals = reports.select("team_id", F.inline("stats.goals"))
    flat = teams.player_goals(db).join(db.team.select("team_id"), "team_id", "left_semi")
    assert Counter(spark_rows(goals)) == Counter(
        spark_rows(flat.select("team_id", "player_id", F.col("player").alias("name"), "position",
                               "jersey_no", F.col("goals").alias("value")))
    )
    squad = reports.select("team_id", F.inline("players.goalkeepers"))
    flat_squad = teams.squad(db).filter(F.col("position") == "GK").join(db.team.select("team_id"), "team_id", "left_semi")
    assert squad.count() == flat_squad.count()
    red = reports.select("team_id", F.inline("stats.red")).select(F.sum("value")).first()[0]
    flat_red = teams.red_cards(db).join(db.team.select("team_id"), "team_id", "left_semi")
    assert red == flat_red.select(F.sum("total_red_cards")).first()[0]


def test_team_reports_hold_every_match(db):
    pages = teams.team_reports(db).select("team_id", "matches", F.explode("tournaments").alias("t"))
    rows = pages.select("team_id", F.col("t.tr_id"), F.col("t.tr_name").alias("tournament"), F.inline("matches"))
    flat = teams.team_matches(db).join(db.team.select("team_id"), "team_id", "left_semi")
    assert Counter(spark_rows(rows.select(*flat.columns))) == Counter(spark_rows(flat))


def test_match_reports_split_timelines_by_side(db):
    reports = matches.match_reports(db)
    assert reports.count() == matches.match_summary(db).count()
    ids = reports.select("match_no", "team1", "team2")
    side_goals = reports.select("match_no", F.size("goals.team1").alias("g1"), F.size("goals.team2").alias("g2"))
    flat = matches.goal_timeline(db).join(
        matches.match_summary(db).select("match_no", "team_id1", "team_id2"), "match_no"
    )
    g1 = flat.filter(F.col("team_id") == F.col("team_id1")).groupBy("match_no").count()
    got = {r["match_no"]: r["g1"] for r in side_goals.collect()}
    for r in g1.collect():
        assert got[r["match_no"]] == r["count"]
    assert ids.filter(F.col("team1.captain").isNull()).count() == 0
