"""Hand-computed rows of the lists and counts, over one league made up for the tests.

Its odd rows: a team and a player without a name, ids that point to no row,
repeated rows, unknown position and status codes, and a person who is no player.
"""

from __future__ import annotations

import pytest

from leagues import D, entry, event, league, match, person, player
from matchday.plans import catalog, matches, requests, teams, tournaments

TODAY = D(2026, 9, 30)


@pytest.fixture(scope="module")
def db(spark):
    return league(
        spark,
        team=[(1, "Reds"), (2, None), (3, "Blues")],
        tournament=[(10, "Cup", D(2026, 9, 1), None), (11, "Shield", D(2026, 8, 1), D(2026, 8, 31))],
        tournament_team=[entry(1, 10), entry(1, 11), entry(2, 10), entry(9, 10), entry(3, 12)],
        venue=[(1, "Park", "Y"), (2, "Hall", "y"), (3, "Yard", "N"), (4, "Field", None), (5, None, "Y")],
        person=[
            player(1, "Ana", 1, "GK", "a@example.org"),
            player(2, "Bo", 2, "DF", "A@example.org"),
            player(3, None, 3, "MF", ""),
            player(4, "Dee", 4, "ST"),
            person(5, "Eli", "e@example.org"),
            player(6, "Ana", 6, "FD", "a@example.org"),
        ],
        team_player=[(1, 1, 10), (1, 1, 10), (1, 1, 11), (3, 1, 10), (4, 1, 10), (6, 1, 10), (99, 1, 10), (2, 2, 10), (5, 2, 10)],
        match_played=[match(100, TODAY, 1, 2), match(101, TODAY, 2, 9), match(102, D(2026, 10, 1), 1, 3), match(103, TODAY, 3, 3, results=None)],
        match_side=[(100, 1, 3, 1), (100, 1, 2, None), (100, 2, 5, 5), (100, 2, 99, None), (101, 2, 6, 4), (101, 2, 2, 2)],
        match_event=[
            event(100, "goal", 1, 1, event_id=1),
            event(100, "goal", 1, 1, event_id=1),
            event(100, "goal", 1, 6, event_id=2),
            event(100, "goal", 2, 1, event_id=3),
            event(100, "goal", 1, 3),
            event(100, "goal", 1, 4, event_id=4),
            event(100, "goal", 1, 5, event_id=5),
            event(100, "Goal", 1, 1, event_id=6),
            event(100, "assist", 1, 1, event_id=1),
            event(100, "assist", 1, 6, event_id=2),
            event(100, "assist", 1, 3, event_id=1),
            event(100, "assist", 1, 4, event_id=1),
            event(100, "assist", 1, 2),
            event(100, "assist", 2, 2, event_id=3),
            event(100, "assist", 9, 1, event_id=4),
            event(100, "assist", 1, 5, event_id=4),
            event(100, "booking", 1, 2, sent_off="N"),
            event(100, "booking", 1, 2, sent_off="N"),
            event(100, "booking", 1, 2, sent_off="n"),
            event(100, "booking", 1, 2),
            event(100, "booking", 1, 4, sent_off="N"),
            event(100, "booking", 1, 2, sent_off="Y"),
        ],
        player_request=[
            (1, "Flo", 7, "GK", 1, 10, "PENDING"),
            (2, "Flo", None, "ST", 2, 10, "APPROVED"),
            (3, None, 8, None, 1, 11, "PENDING"),
            (4, "Gus", 9, "DF", 9, 10, "PENDING"),
            (5, "Gus", 9, "DF", 3, 12, "PENDING"),
            (6, "Gus", 9, "FD", 3, 10, "pending"),
        ],
    )


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def same(df, expected: list[tuple]) -> None:
    assert rows(df) == sorted(expected, key=repr)


def test_catalogue_lists(db):
    same(catalog.tournament_teams(db), [(10, 1, "Reds"), (10, 2, None), (11, 1, "Reds"), (12, 3, "Blues")])
    same(catalog.available_venues(db), [(1, "Park", "Y"), (5, None, "Y")])
    same(
        catalog.team_players(db),
        [(1, 1, "Ana"), (1, 1, "Ana"), (1, 1, "Ana"), (1, 3, None), (1, 4, "Dee"), (1, 6, "Ana"), (2, 2, "Bo")],
    )
    cup, shield = ("Cup", D(2026, 9, 1), None), ("Shield", D(2026, 8, 1), D(2026, 8, 31))
    same(catalog.team_tournaments(db), [(1, 10, *cup), (1, 11, *shield), (2, 10, *cup), (9, 10, *cup)])


def test_squads_name_whoever_was_captain_of_that_team(db):
    same(
        teams.squad(db),
        [(1, "GK", 1, "Ana", 1, "Player"), (1, "MF", 3, None, 3, "Captain"), (1, "FD", 6, "Ana", 6, "Player"), (2, "DF", 2, "Bo", 2, "Captain")],
    )


def test_people_of_a_match_side(db):
    same(matches.match_captains(db), [(100, 1, "Bo"), (101, 2, "Bo")])
    same(matches.match_goalkeepers(db), [(100, 1, "Ana"), (101, 2, "Bo")])


def test_counts_by_player(db):
    ana, bo, nameless, other_ana = ("Ana", "Goalkeeper", 1), ("Bo", "Defender", 2), (None, "Midfielder", 3), ("Ana", "Forward", 6)
    same(teams.player_goals(db), [(1, 1, *ana, 2), (1, 6, *other_ana, 1), (2, 1, *ana, 1)])
    same(teams.player_assists(db), [(1, 1, *ana, 1), (1, 3, *nameless, 1), (1, 6, *other_ana, 1), (2, 2, *bo, 1), (9, 1, *ana, 1)])
    same(teams.yellow_cards(db), [(1, 2, *bo, 2)])
    same(
        teams.player_stat_lines(db),
        [
            (1, 1, *ana, 2, 1, 0, 0),
            (1, 2, *bo, 0, 0, 2, 1),
            (1, 3, *nameless, 0, 1, 0, 0),
            (1, 6, *other_ana, 1, 1, 0, 0),
            (2, 1, *ana, 1, 0, 0, 0),
            (2, 2, *bo, 0, 1, 0, 0),
            (9, 1, *ana, 0, 1, 0, 0),
        ],
    )


def test_assist_leaders_merge_namesakes_and_break_ties_by_name_then_team(db):
    same(
        tournaments.top_assists(db),
        [
            (10, 1, "Ana", 1, "Reds", 2), (10, 2, "Bo", 1, "Reds", 1), (10, 3, "Bo", 2, None, 1),
            (11, 1, "Ana", 1, "Reds", 2), (11, 2, "Bo", 1, "Reds", 1), (11, 3, "Dee", 1, "Reds", 1),
        ],
    )


def test_requests_of_known_teams_and_tournaments(db):
    first = ("Flo", 1, 10, "Cup", 1, "Reds", 7, "GK", "Goalkeeper", "PENDING")
    second = ("Flo", 2, 10, "Cup", 2, None, None, "ST", "ST", "APPROVED")
    third = (None, 3, 11, "Shield", 1, "Reds", 8, None, None, "PENDING")
    last = ("Gus", 6, 10, "Cup", 3, "Blues", 9, "FD", "Forward", "pending")
    same(requests.player_request_history(db), [first, second, third, last])
    assert [row.request_id for row in requests.pending_requests(db).collect()] == [3, 1]
    same(requests.pending_requests(db), [first, third])
