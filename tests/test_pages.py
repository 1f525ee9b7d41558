"""Hand-computed cases for the read-only pages, including odd rows.

Every name and id below is made up for the tests.
"""

from __future__ import annotations

from leagues import D, entry, event, league, match, person, player
from matchday.plans import matches, teams, tournaments


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_standings_ties_break_on_goal_difference_then_id(spark):
    db = league(
        spark,
        team=[(1, "A"), (2, "B"), (3, "C"), (4, None)],
        tournament_team=[entry(3, 1, points=4, goal_diff=1), entry(2, 1, points=4, goal_diff=1),
                         entry(1, 1, points=4, goal_diff=2), entry(4, 1, points=9), entry(5, 1, points=99)],
    )
    got = rows(tournaments.standings(db), "rank", "team_id")
    # Team 5 has no team row and drops out; team 4 has a null name but stays.
    assert got == [(1, 4), (2, 1), (3, 2), (4, 3)]


def test_fixtures_take_matches_of_either_entrant_once(spark):
    db = league(
        spark,
        team=[(1, "A"), (2, "B"), (3, "C")],
        tournament_team=[entry(1, 10), entry(2, 10), entry(3, 20)],
        match_played=[
            match(100, D(2026, 9, 1), 1, 2),
            match(101, D(2026, 10, 1), 1, 3),
            match(102, D(2026, 9, 30), 3, 3),
            match(103, D(2026, 9, 1), 1, 9),
        ],
    )
    got = rows(tournaments.fixtures(db, D(2026, 9, 30)), "tr_id", "match_no", "score", "status")
    assert got == [
        (10, 100, "1-0", "FT"),
        (10, 101, None, "Upcoming"),
        (20, 101, None, "Upcoming"),
        (20, 102, "1-0", "FT"),
    ]


def test_red_cards_count_once_per_membership_of_either_team(spark):
    db = league(
        spark,
        team=[(1, "A"), (2, "B")],
        person=[player(50, "Ann", position="DF"), player(51, "Bo", position="ST")],
        tournament=[(10, "Cup", D(2026, 1, 1), None), (11, "Shield", D(2026, 1, 1), None)],
        tournament_team=[entry(1, 10), entry(2, 10), entry(2, 11)],
        match_played=[match(1, D(2026, 5, 1), 1, 2)],
        match_event=[event(1, "booking", 1, 50, 30, sent_off="Y"),
                     event(1, "booking", 1, 51, 31, sent_off="Y"),
                     event(1, "booking", 1, 50, 40, sent_off="y")],
    )
    red = teams.red_cards(db).collect()
    assert len(red) == 1 and red[0]["total_red_cards"] == 3
    assert [d["competition"] for d in red[0]["details"]] == ["Shield", "Cup", "Cup"]
    assert {d["opponent"] for d in red[0]["details"]} == {"B"}
    once = teams.red_cards_once(db).collect()
    assert once[0]["total_red_cards"] == 1 and once[0]["details"][0]["competition"] == "Cup"


def test_substitutions_pair_with_latest_earlier_off_row(spark):
    db = league(
        spark,
        person=[player(1, "Off1"), player(2, "Off2"), player(3, "On1"), player(4, "On2"),
                player(5, None), player(6, "On3")],
        match_event=[
            event(9, "substitution", 1, 1, 10, in_out="O"),
            event(9, "substitution", 1, 2, 20, in_out="O"),
            event(9, "substitution", 1, 3, 20, in_out="I"),
            event(9, "substitution", 1, 4, 25, in_out="I"),
            event(9, "substitution", 1, 5, 60, in_out="O"),
            event(9, "substitution", 1, 6, 60, in_out="I"),
            event(9, "substitution", 1, 6, 70, in_out="i"),
            event(9, "substitution", 2, 3, 5, in_out="I"),
        ],
    )
    got = rows(matches.substitutions(db), "team_id", "seq", "player_in", "player_out")
    assert got == [
        (1, 1, "On1", "Off2"),
        (1, 2, "On2", "Off2"),
        (1, 3, "On3", "Unknown"),
        (2, 1, "On1", "Unknown"),
    ]


def test_timelines_label_null_minutes_and_names(spark):
    db = league(
        spark,
        person=[player(1, None), player(2, "Kai")],
        match_event=[event(3, "goal", 1, 1, None, event_id=8), event(3, "goal", 1, 2, 12, event_id=9),
                     event(3, "booking", 1, 2, 50, sent_off="Y"), event(3, "booking", 1, 2, 40, sent_off=None)],
    )
    goals = rows(matches.goal_timeline(db), "seq", "label")
    assert goals == [(1, "⚽ 12' Kai"), (2, "⚽ null' null")]
    bookings = rows(matches.booking_timeline(db), "seq", "label")
    assert bookings == [(1, "40' \U0001f7e8 Kai — Not Sent Off"), (2, "50' \U0001f7e5 Kai — Sent Off")]


def test_match_summary_uses_lowest_tournament_and_labels(spark):
    db = league(
        spark,
        team=[(1, "A"), (2, "B")],
        venue=[(1, "Ground", "N")],
        person=[player(7, None)],
        tournament=[(5, "Low", D(2026, 1, 1), None), (9, "High", D(2026, 1, 1), None)],
        tournament_team=[entry(2, 5), entry(1, 9)],
        match_played=[match(1, D(2026, 9, 30), 1, 2, best=7, decided=None, stop1=45),
                      match(2, D(2026, 9, 30), 1, 2, best=8)],
    )
    got = matches.match_summary(db, D(2026, 9, 30)).collect()
    assert len(got) == 1
    row = got[0]
    assert (row["tournament"], row["status"], row["method"], row["motm"]) == ("Low", "FT", "Penalties", "null (7)")
    assert row["stoppage"] == ["1st – 45s", "2nd – N/A"]


def test_team_staff_and_captain_fallbacks(spark):
    db = league(
        spark,
        team=[(1, "A"), (2, "")],
        person=[person(30, "Mia"), person(29, ""), player(40, "Cap"), player(41, "Old")],
        team_support=[(29, 1, 10, "AC"), (30, 1, 11, "AC"), (30, 1, 10, "ch"), (99, 1, 10, "CH")],
        match_side=[(5, 1, 41, None), (8, 1, 40, None), (8, 1, 41, None), (9, 1, 77, None)],
    )
    staff = rows(teams.team_staff(db, [1, 2, 3]), "team_id", "team_name", "manager", "coach")
    # The lowest AC support id names an empty name; 'ch' is no coach and 99 is nobody.
    assert staff == [(1, "A", "N/A", "N/A"), (2, "Unknown", "N/A", "N/A"), (3, "Unknown", "N/A", "N/A")]
    captains = rows(teams.current_captain(db), "team_id", "captain")
    assert captains == [(1, "Cap"), (2, "N/A")]


def test_leaderboards_merge_same_named_team_mates(spark):
    db = league(
        spark,
        team=[(1, "A"), (2, "B")],
        person=[player(1, "Sam"), player(2, "Sam"), player(3, "Lee"), player(4, None), person(5, "Coach")],
        tournament_team=[entry(1, 10), entry(2, 10)],
        match_event=[event(1, "goal", 1, 1), event(1, "goal", 1, 2), event(1, "goal", 2, 3),
                     event(1, "goal", 2, 3), event(1, "goal", 2, 4), event(1, "goal", 2, 5),
                     event(1, "goal", 3, 3)],
    )
    got = rows(tournaments.top_scorers(db, 3), "rank", "player", "team_id", "goals")
    assert got == [(1, "Lee", 2, 2), (2, "Sam", 1, 2), (3, None, 2, 1)]
