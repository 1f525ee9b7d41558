"""Team ratings against a direct solution of the same least-squares problem. Leagues are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from leagues import D, league, match
from matchday.plans.ratings import team_ratings
from matchday.sources.league import read_league


def solved(teams: list, matches: list) -> dict:
    """Matches and rating of each team, from one dense matrix."""
    place = {team: k for k, team in enumerate(teams)}
    rows, leads, played = [], [], dict.fromkeys(teams, 0)
    for one, other, score in matches:
        goals = re.fullmatch(r" *([0-9]+) *- *([0-9]+) *(-.*)?", score or "", re.DOTALL)
        if one != other and one in place and other in place and goals:
            row = np.zeros(len(teams))
            row[place[one]], row[place[other]] = 1, -1
            rows.append(row)
            leads.append(int(goals[1]) - int(goals[2]))
            played[one] += 1
            played[other] += 1
    matrix = np.vstack([*rows, np.eye(len(teams))])
    strength = np.linalg.lstsq(matrix, np.r_[leads, np.zeros(len(teams))], rcond=None)[0]
    return {team: (played[team], 100 + strength[place[team]]) for team in teams}


def rated(db) -> dict:
    rows = team_ratings(db).collect()
    assert len(rows) == len({row.team_id for row in rows})
    return {row.team_id: (row.matches, row.rating) for row in rows}


def same(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for team, (matches, rating) in expected.items():
        assert found[team] == (matches, pytest.approx(rating, abs=1e-7))


def test_one_match_moves_both_teams_by_a_third_of_its_lead(spark):
    db = league(spark, team=[(1, "a"), (2, None), (3, "c")], match_played=[match(1, D(2026, 1, 1), 1, 2, score="3-0")])
    same(rated(db), {1: (1, 101.0), 2: (1, 99.0), 3: (0, 100.0)})


def test_unreadable_scores_and_unknown_teams_do_not_count(spark):
    scores = ["2-1", " 4 - 1 ", "1-0-7", "1-0\n", "x-1", "3", "", None, "-1-2", "0-0"]
    games = [(1 + k % 3, 2 + k % 2, score) for k, score in enumerate(scores)] + [(1, 9, "5-0"), (2, 2, "4-0")]
    db = league(spark, team=[(k, f"t{k}") for k in range(1, 6)],
                match_played=[match(k, D(2026, 1, 1), *game[:2], score=game[2]) for k, game in enumerate(games)])
    same(rated(db), solved(list(range(1, 6)), games))


def test_leagues_without_matches_or_teams(spark):
    assert rated(league(spark)) == {}
    assert rated(league(spark, team=[(1, "a")])) == {1: (0, 100.0)}
    drawn = league(spark, team=[(1, "a"), (2, "b")], match_played=[match(1, D(2026, 1, 1), 1, 2, score="1-1")])
    assert rated(drawn) == {1: (1, 100.0), 2: (1, 100.0)}


def test_a_club_in_most_matches_and_groups_that_never_meet(spark):
    chance = random.Random(5)
    games = [(1, chance.randint(2, 30), f"{chance.randint(0, 5)}-{chance.randint(0, 3)}") for _ in range(400)]
    games += [(k, k + 1, f"{chance.randint(0, 4)}-{chance.randint(0, 4)}") for k in range(31, 60)]
    db = league(spark, team=[(k, "t") for k in range(1, 62)],
                match_played=[match(k, D(2026, 1, 1), *game[:2], score=game[2]) for k, game in enumerate(games)])
    same(rated(db), solved(list(range(1, 62)), games))
    turned = [(other, one, "-".join(score.split("-")[::-1])) for one, other, score in games]
    db = db.replace(match_played=league(spark, match_played=[match(k, D(2026, 1, 1), *game[:2], score=game[2])
                                                             for k, game in enumerate(turned)]).match_played)
    same(rated(db), solved(list(range(1, 62)), games))


def test_given_league(spark, odd):
    db = read_league(spark, odd)
    found = rated(db)
    teams = [row.team_id for row in db.team.collect()]
    same(found, solved(teams, [(row.team_id1, row.team_id2, row.goal_score) for row in db.match_played.collect()]))
    assert np.mean([rating for _, rating in found.values()]) == pytest.approx(100, abs=1e-7)
