"""Hand-computed cases for the jobs that change tables: results, requests, decisions, teams.

Every name, address and id below is made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leagues import D, entry, league, match, person, player, post, request_post, result_post
from matchday.operators.ordering import next_ids, number_rows, quantile_bucket, running_offset
from matchday.plans import accounts, registration, requests, results


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def result_league(spark, posts):
    return league(
        spark,
        team=[(1, "A"), (2, "B"), (3, "C")],
        venue=[(1, "Ground", "Y"), (2, "Closed", "N"), (3, "Lower", "y")],
        person=[player(11, "a1"), player(12, "a2"), player(21, "b1"), person(22, "b2"), player(31, "c1")],
        team_player=[(11, 1, 10), (12, 1, 99), (21, 2, 10), (22, 2, 10), (31, 3, 20)],
        tournament_team=[entry(1, 10, points=3, goal_diff=7), entry(2, 10), entry(3, 20, goal_diff=5)],
        match_played=[match(500, D(2026, 1, 1), 1, 2)],
        form_post=posts,
    )


def test_result_rules_apply_in_order(spark):
    posts = [
        result_post(1, 10, 1, 2, 11, 21, 12, score="2 - 1"),
        result_post(2, 10, 1, 2, 11, 21, 12, score="2-"),
        result_post(3, 10, 1, 1, 11, 11, 11),
        result_post(4, 10, 1, 3, 11, 31, 11),
        result_post(5, 10, 1, 2, 11, 21, 11, venue=3),
        result_post(6, 10, 1, 2, 11, 22, 11),
        result_post(7, 10, 1, 2, 11, 21, 31),
        result_post(8, 10, 1, 2, 11, 21, 11, results="win"),
        result_post(9, 10, 1, 2, 11, 21, 11, audience=-1, results="win"),
        result_post(10, 10, 1, 2, 11, 21, 11, results=""),
        result_post(11, 10, 1, 2, 11, 21, 21, results="DRAW", score="0-0", decided="P"),
        result_post(11, 10, 1, 2, 11, 21, 21, results="DRAW", score="0-0", decided="P"),
    ]
    recorded = results.RecordedResults(result_league(spark, posts))
    got = by_seq(recorded.outcomes, "match_no", "error")
    assert got == {
        1: (501, None),
        2: (None, "bad_score"),
        3: (None, "same_team"),
        4: (None, "not_entrant"),
        5: (None, "bad_venue"),
        6: (None, "bad_captain"),
        7: (None, "bad_best_player"),
        8: (None, "bad_code"),
        9: (None, "bad_audience"),
        10: (None, "missing_field"),
        11: (502, None),
    }
    new = {r["match_no"]: r for r in recorded.new_matches.collect()}
    assert new[501]["goal_score"] == "2 - 1" and new[501]["play_stage"] == "G"
    sides = sorted((r["match_no"], r["team_id"], r["player_captain"]) for r in recorded.new_sides.collect())
    assert sides == [(501, 1, 11), (501, 2, 21), (502, 1, 11), (502, 2, 21)]
    table = {(r["team_id"], r["tr_id"]): r for r in recorded.tournament_team.collect()}
    one, two, three = table[(1, 10)], table[(2, 10)], table[(3, 20)]
    assert (one["match_played"], one["won"], one["draw"], one["points"], one["goal_diff"]) == (2, 1, 1, 7, 1)
    assert (two["match_played"], two["lost"], two["draw"], two["points"], two["goal_diff"]) == (2, 1, 1, 1, -1)
    # A row without deltas keeps its stored (stale) goal difference.
    assert three["goal_diff"] == 5


def test_result_codes_decide_points_alone(spark):
    posts = [
        result_post(1, 10, 1, 2, 11, 21, 12, score="0-3", results="WIN"),
        result_post(2, 10, 1, 2, 11, 21, 12, score="1-1", results="LOSS"),
        result_post(3, 10, 1, 2, 11, 21, 12, score="1-0", results="W"),
    ]
    deltas = {(r["seq"], r["side"]): (r["won"], r["draw"], r["lost"], r["points"], r["goal_for"])
              for r in results.result_deltas(result_league(spark, posts)).collect()}
    assert deltas == {
        (1, 1): (1, 0, 0, 3, 0), (1, 2): (0, 0, 1, 0, 3),
        (2, 1): (0, 0, 1, 0, 1), (2, 2): (1, 0, 0, 3, 1),
        (3, 1): (0, 0, 1, 0, 1), (3, 2): (0, 0, 1, 0, 0),
    }


def test_results_in_consecutive_ranges_equal_one_batch(spark):
    rng = random.Random(3)
    posts = [result_post(s, 10, 1, 2, 11, 21, rng.choice([11, 21, 31]),
                         score=rng.choice(["1-0", "2-2", "x-1", "3-1"]),
                         results=rng.choice(["WIN", "DRAW", "LOSS", "win"]))
             for s in range(1, 41)]
    db = result_league(spark, posts)
    whole = results.RecordedResults(db)
    step = db
    outcomes = []
    for lo, hi in [(1, 13), (13, 30), (30, 41)]:
        part = step.replace(form_post=db.form_post.filter((F.col("seq") >= lo) & (F.col("seq") < hi)))
        recorded = results.RecordedResults(part)
        outcomes += recorded.outcomes.collect()
        step = recorded.league(part)
    assert sorted(outcomes) == sorted(whole.outcomes.collect())
    assert sorted(step.tournament_team.collect()) == sorted(whole.tournament_team.collect())
    assert sorted(step.match_played.collect()) == sorted(whole.match_played.collect())


def request_league(spark, posts, stored=()):
    return league(
        spark,
        team=[(1, "A"), (2, "B")],
        tournament=[(10, "Cup", D(2026, 1, 1), None)],
        tournament_team=[entry(1, 10)],
        player_request=list(stored),
        form_post=posts,
    )


def test_request_rules_and_duplicates(spark):
    posts = [
        request_post(1, "Ann", 10, 1, jersey=" 007"),
        request_post(2, "Ann", 10, 1, jersey="8"),
        request_post(3, "Bea", 10, 1, jersey="7.5"),
        request_post(4, "Bea", 10, 1, jersey="100"),
        request_post(5, "Bea", 10, 1, position="gk"),
        request_post(6, "Bea", 11, 1),
        request_post(7, "Bea", 10, 2),
        request_post(8, "Bea", 10, 1, jersey=""),
        request_post(9, "Bea", 10, 1),
        request_post(10, None, 10, 1),
        request_post(11, None, 10, 1),
        request_post(12, "ann", 10, 1),
        request_post(13, "Cy", 10, 1),
    ]
    stored = [(40, "Cy", 5, "FD", 1, 10, "REJECTED")]
    submitted = requests.SubmittedRequests(request_league(spark, posts, stored))
    got = by_seq(submitted.outcomes, "request_id", "error")
    assert got == {
        1: (41, None),
        2: (None, requests.DUPLICATE),
        3: (None, requests.BAD_JERSEY),
        4: (None, requests.BAD_JERSEY),
        5: (None, requests.BAD_POSITION),
        6: (None, requests.NO_TOURNAMENT),
        7: (None, requests.NOT_IN_TOURNAMENT),
        8: (None, requests.MISSING),
        9: (42, None),
        10: (43, None),
        11: (44, None),
        12: (45, None),
        13: (None, requests.DUPLICATE),
    }
    jerseys = {r["request_id"]: r["jersey_no"] for r in submitted.new_requests.collect()}
    assert jerseys[41] == 7


def test_decisions_number_new_players_by_two(spark):
    posts = [
        post(1, "approve", decision=(40,)),
        post(2, "reject", decision=(41,)),
        post(3, "approve", decision=(99,)),
        post(4, "approve", decision=(40,)),
        post(5, "reject", decision=(40,)),
        post(6, "approve", decision=(None,)),
    ]
    db = league(
        spark,
        person=[person(100, "x")],
        player_request=[(40, "Ann", 9, "DF", 1, 10, "PENDING"), (41, "Bo", 3, "GK", 2, 10, "APPROVED")],
        form_post=posts,
    )
    decided = requests.Decisions(db)
    assert by_seq(decided.approvals, "person_id", "request_id") == {1: (102, 40), 4: (104, 40)}
    status = {r["request_id"]: r["request_status"] for r in decided.player_request.collect()}
    assert status == {40: "REJECTED", 41: "REJECTED"}
    new = {r["person_id"]: r for r in decided.new_people.collect()}
    assert new[102]["player"]["position_to_play"] == "DF" and new[102]["date_of_birth"] == D(2000, 1, 1)
    empty = league(spark, player_request=[(40, "Ann", 9, "DF", 1, 10, "PENDING")],
                   form_post=[post(1, "approve", decision=(40,))])
    assert by_seq(requests.Decisions(empty).approvals, "person_id") == {1: (1031,)}


def test_team_registration_numbers_people_in_order(spark):
    team_a = (10, "New A", "B", "Coach A", "Cap A", ["G1"], ["1"], None, None, ["M1", "M2"], ["8"], ["F1"], ["x9"])
    team_b = (10, "New B", None, "Coach B", "Cap B", None, None, ["D1"], ["4"], None, None, None, None)
    db = league(
        spark,
        team=[(5, "Old")],
        person=[person(200, "p")],
        form_post=[post(3, "team", team=team_b), post(1, "team", team=team_a)],
    )
    people = registration.register_teams(db, D(2026, 9, 30)).collect()
    got = sorted((r["person_id"], r["seq"], r["team_id"], r["name"], r["role"], r["position"], r["jersey_no"])
                 for r in people)
    assert got == [
        (201, 1, 6, "Coach A", "coach", None, None),
        (202, 1, 6, "Cap A", "captain", None, None),
        (203, 1, 6, "G1", "player", "GK", 1),
        (204, 1, 6, "M1", "player", "MF", 8),
        (205, 1, 6, "M2", "player", "MF", None),
        (206, 1, 6, "F1", "player", "FD", None),
        (207, 3, 7, "Coach B", "coach", None, None),
        (208, 3, 7, "Cap B", "captain", None, None),
        (209, 3, 7, "D1", "player", "DF", 4),
    ]
    changed = registration.RegisteredTeams(db).league(db)
    assert sorted(r["support_id"] for r in changed.team_support.collect()) == [201, 207]
    assert sorted(r["player_id"] for r in changed.team_player.collect()) == [203, 204, 205, 206, 209]
    entries = changed.tournament_team.collect()
    assert {(r["team_id"], r["points"], r["group_position"]) for r in entries} == {(6, 0, 1), (7, 0, 1)}


def test_accounts_are_case_sensitive_and_first_wins(spark):
    db = league(
        spark,
        form_post=[
            post(1, "signup", signup=("Ana_1", "Ana", "a@x")),
            post(2, "signup", signup=("ana_1", "ana", "b@x")),
            post(3, "signup", signup=("Ana_1", "Other", "c@x")),
            post(4, "signup", signup=(None, "Nobody", None)),
            post(5, "promotion", promotion=("ana_1",)),
            post(6, "promotion", promotion=("ghost",)),
            post(7, "promotion", promotion=("ana_1",)),
        ],
    )
    store = accounts.AccountStore(db)
    assert by_seq(store.signups, "accepted", "reason") == {
        1: (True, None), 2: (True, None), 3: (False, accounts.TAKEN), 4: (False, accounts.MISSING)
    }
    assert by_seq(store.promotions, "found") == {5: (True,), 6: (False,), 7: (True,)}
    listing = {r["username"]: (r["role_label"], r["can_promote"]) for r in accounts.directory(store.accounts).collect()}
    assert listing == {"Ana_1": ("User", True), "ana_1": ("Admin", False)}


def test_ordering_matches_a_plain_sort_for_any_bucket_count(spark):
    rng = random.Random(11)
    seqs = rng.sample(range(1, 100_000), 500)
    sizes = {s: rng.randint(0, 5) for s in seqs}
    df = spark.createDataFrame([(s, sizes[s]) for s in seqs], "seq bigint, size bigint").repartition(7)
    expected_n = {s: i + 1 for i, s in enumerate(sorted(seqs))}
    running, total = {}, 0
    for s in sorted(seqs):
        running[s] = total
        total += sizes[s]
    for buckets in (1, 3, 64, 1000):
        got_n = {r["seq"]: r["n"] for r in number_rows(df, "seq", buckets=buckets).collect()}
        assert got_n == expected_n
        got_off = {r["seq"]: r["offset"]
                   for r in running_offset(df, "seq", F.col("size"), buckets=buckets).collect()}
        assert got_off == running
    empty = spark.createDataFrame([], "id bigint")
    ids = next_ids(df.select("seq"), "seq", empty, "id", step=1, empty_base=0)
    assert sorted(r["id"] for r in ids.collect()) == list(range(1, 501))


def test_far_outlying_values_do_not_fill_one_bucket(spark):
    seqs = [-10**17, *range(1, 2001), *range(10**12, 10**12 + 2000), 10**18]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(5)
    sizes = [r["count"] for r in df.groupBy(quantile_bucket(df, "seq", 16)).count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 2 * len(seqs) / 16
    assert {r["seq"]: r["n"] for r in number_rows(df, "seq").collect()} == {s: i + 1 for i, s in enumerate(seqs)}


def test_signups_against_an_existing_store(spark):
    db = league(spark, form_post=[post(1, "signup", signup=("old", "Again", None)),
                                  post(2, "signup", signup=("new", "New", None)),
                                  post(3, "promotion", promotion=("old",))])
    existing = spark.createDataFrame([("old", "Old", None, "user")],
                                     "username string, fullname string, email string, role string")
    store = accounts.AccountStore(db, existing)
    assert by_seq(store.signups, "accepted", "reason") == {1: (False, accounts.TAKEN), 2: (True, None)}
    roles = {r["username"]: (r["fullname"], r["role"]) for r in store.accounts.collect()}
    assert roles == {"old": ("Old", "admin"), "new": ("New", "user")}


def _ranges(df, bounds):
    return [df.filter((F.col("seq") >= lo) & (F.col("seq") < hi)) for lo, hi in zip(bounds, bounds[1:])]


def test_requests_decisions_and_teams_in_ranges_equal_one_batch(spark, odd):
    from matchday.sources.league import read_league

    db = read_league(spark, odd)
    bounds = [0, 400, 900, 10**9]

    whole = requests.SubmittedRequests(db)
    step, outcomes = db, []
    for part in _ranges(db.form_post, bounds):
        submitted = requests.SubmittedRequests(step.replace(form_post=part))
        outcomes += submitted.outcomes.collect()
        step = step.replace(player_request=submitted.player_request)
    assert sorted(outcomes) == sorted(whole.outcomes.collect())

    whole_decisions = requests.Decisions(db)
    step, approvals = db, []
    for part in _ranges(db.form_post, bounds):
        decided = requests.Decisions(step.replace(form_post=part))
        approvals += decided.approvals.collect()
        step = step.replace(player_request=decided.player_request, person=decided.person,
                            team_player=decided.team_player)
    assert sorted(approvals) == sorted(whole_decisions.approvals.collect())
    assert sorted(step.player_request.collect()) == sorted(whole_decisions.player_request.collect())

    whole_teams = registration.RegisteredTeams(db)
    step, people = db, []
    for part in _ranges(db.form_post, bounds):
        current = step.replace(form_post=part)
        registered = registration.RegisteredTeams(current)
        people += registered.people.collect()
        step = registered.league(current)
    assert sorted(people, key=repr) == sorted(whole_teams.people.collect(), key=repr)
