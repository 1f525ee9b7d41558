"""The whole log of posts against a plain replay, one post after the other."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Row

from compare import spark_rows
from conftest import data_dir
from leagues import D, entry, league, person, player, post, request_post, result_post
from matchday import jobs
from matchday.plans.post_log import PostLog
from matchday.session import fresh_dir
from matchday.sources.league import read_league
from matchday.sources.snapshot import open_league


class Replay:
    """A league in dictionaries that takes one post at a time."""

    def __init__(self, db):
        def rows(name):
            return [row.asDict() for row in db[name].collect()]

        self.tournaments = {row["tr_id"] for row in rows("tournament")}
        self.last_team = max((row["team_id"] for row in rows("team")), default=0)
        self.entries = {(row["team_id"], row["tr_id"]) for row in rows("tournament_team")}
        self.roster = [(row["team_id"], row["player_id"], row["tr_id"]) for row in rows("team_player")]
        people = rows("person")
        self.person, self.players = max((row["person_id"] for row in people), default=None), {row["person_id"] for row in people if row["player"]}
        self.venues = {row["venue_id"] for row in rows("venue") if row["venue_status"] == "Y"}
        self.match = max((row["match_no"] for row in rows("match_played")), default=0)
        self.requests = {row["request_id"]: (row["player_name"], row["team_id"], row["tr_id"]) for row in rows("player_request")}
        self.accounts = set()

    def people(self, number, step=1, empty=0):
        self.person = (empty if self.person is None else self.person) + number * step
        return self.person

    def signup(self, p):
        if p.username is None or p.username in self.accounts:
            return False, None, "missing" if p.username is None else "Username already exists"
        self.accounts.add(p.username)
        return True, None, None

    def promotion(self, p):
        return p.username in self.accounts, None, None

    def tournament(self, p):
        self.tournaments.add(new := max(self.tournaments, default=0) + 1)
        return True, new, None

    def deletion(self, p):
        there = p.tr_id in self.tournaments
        self.tournaments -= {p.tr_id}
        if p.tr_id is not None:
            self.entries = {pair for pair in self.entries if pair[1] != p.tr_id}
            self.roster = [row for row in self.roster if row[2] != p.tr_id]
        return there, None, None

    def team(self, p):
        self.last_team += 1
        self.entries.add((self.last_team, p.tr_id))
        self.people(2)
        for names in (p.goalkeepers, p.defenders, p.midfielders, p.forwards):
            for _ in names or []:
                self.players.add(self.people(1))
                self.roster.append((self.last_team, self.person, p.tr_id))
        return True, self.last_team, None

    def request(self, p):
        digits = (p.jersey_no or "").strip(" ")
        key = (p.player_name, p.team_id, p.tr_id)
        error = None
        if p.tr_id is None or p.team_id is None or not p.jersey_no or not p.position_to_play:
            error = "All fields are required"
        elif not re.fullmatch("[0-9]+", digits) or not 1 <= int(digits) <= 99:
            error = "Jersey number must be between 1 and 99"
        elif p.position_to_play not in ("GK", "DF", "MF", "FD"):
            error = "Invalid position"
        elif p.tr_id not in self.tournaments:
            error = "Tournament not found"
        elif (p.team_id, p.tr_id) not in self.entries:
            error = "Team not found in this tournament"
        elif p.player_name is not None and key in self.requests.values():
            error = "You already have a request for this team in this tournament"
        if error:
            return False, None, error
        self.requests[new := max(self.requests, default=0) + 1] = key
        return True, new, None

    def approve(self, p):
        if p.request_id not in self.requests:
            return False, None, None
        _, team, tr = self.requests[p.request_id]
        self.players.add(self.people(2, empty=1029))
        self.roster.append((team, self.person, tr))
        return True, self.person, None

    def reject(self, p):
        return p.request_id in self.requests, None, None

    def result(self, p):
        listed = {(team, who) for team, who, _ in self.roster if who in self.players}
        parts = (p.goal_score or "").split("-")
        rules = [
            ("missing_field", lambda: any(value is None for value in p) or "" in (p.goal_score, p.results, p.decided_by)),
            ("bad_audience", lambda: p.audience < 0),
            ("bad_code", lambda: p.results not in ("WIN", "DRAW", "LOSS") or p.decided_by not in ("N", "P")),
            ("same_team", lambda: p.team1_id == p.team2_id),
            ("not_entrant", lambda: not {(p.team1_id, p.tr_id), (p.team2_id, p.tr_id)} <= self.entries),
            ("bad_venue", lambda: p.venue_id not in self.venues),
            ("bad_captain", lambda: not {(p.team1_id, p.captain1_id), (p.team2_id, p.captain2_id)} <= listed),
            ("bad_best_player", lambda: not {(p.team1_id, p.player_of_match), (p.team2_id, p.player_of_match)} & listed),
            ("bad_score", lambda: len(parts) < 2 or not all(re.fullmatch("[0-9]+", part.strip(" ")) for part in parts[:2])),
        ]
        for error, broken in rules:
            if broken():
                return False, None, error
        self.match += 1
        return True, self.match, None


def replayed(db):
    state, rows = Replay(db), {row.seq: row for row in db.form_post.collect()}
    for seq in sorted(rows):
        form = rows[seq].form
        field = "decision" if form in ("approve", "reject") else form
        names = db.form_post.schema[field].dataType.names
        payload = rows[seq][field] or Row(*names)(*[None] * len(names))
        yield seq, form, *getattr(state, form)(payload)


def team_post(seq, tr, *names):
    return post(seq, "team", team=(tr, "new", "A", "coach", "captain", list(names), ["1"], None, None, None, None, None, None))


def chained_league(spark, **rows):
    """Posts made up so that most depend on what earlier ones created or deleted."""
    log = [
        post(1, "tournament", tournament=("t", None, None)), post(2, "deletion", deletion=(8,)), post(3, "tournament", tournament=("u", None, None)),
        team_post(4, 8, "keeper", "other"), team_post(5, 8, "third"), request_post(6, "ana", 8, 21), post(7, "approve", decision=(1,)),
        result_post(8, 8, 21, 22, 53, 57, 59), result_post(9, 8, 21, 22, 53, 57, 53), result_post(10, 8, 21, 22, 59, 57, 59),
        post(11, "deletion", deletion=(8,)), post(12, "deletion", deletion=(7,)), result_post(13, 8, 21, 22, 59, 57, 59), post(14, "tournament", tournament=("v", None, None)),
        request_post(15, "ana", 8, 21), request_post(16, "eva", 3, 20), post(17, "approve", decision=(2,)), post(18, "reject", decision=(2,)), post(19, "approve", decision=(9,)),
        post(20, "promotion", promotion=("eva",)), post(21, "signup", signup=("eva", None, None)), post(22, "promotion", promotion=("eva",)), post(23, "signup", signup=("eva", None, None)),
        post(24, "deletion", deletion=(4,)), post(25, "deletion", deletion=(3,)), post(26, "tournament", tournament=("w", None, None)), post(27, "deletion", deletion=(None,)), team_post(28, None),
    ]
    tables = {"tournament": [(7, "old", D(2026, 1, 1), None), (3, "older", D(2026, 1, 1), None)], "team": [(20, "x")], "venue": [(1, "v", "Y")],
              "tournament_team": [entry(20, 3)], "person": [player(50, "p"), person(49, "q")], "team_player": [(50, 20, 3), (58, 20, 3)]}
    return league(spark, form_post=log, **{**tables, **rows})


@pytest.mark.parametrize("case", ["chained", "nobody", "sf0.001", "odd"])
def test_outcomes_equal_a_replay(spark, case):
    made_up = {"chained": {}, "nobody": {"person": [], "team_player": []}}
    db = chained_league(spark, **made_up[case]) if case in made_up else read_league(spark, data_dir(case))
    found = sorted(spark_rows(PostLog(db).outcomes))
    assert found == list(replayed(db)) and len({row[2] for row in found}) == 2


def test_log_in_two_parts_gives_the_same_rows(spark, small):
    db = read_league(spark, small)
    middle = db.form_post.approxQuantile("seq", [0.5], 0.0)[0]
    whole, first = PostLog(db), PostLog(db.replace(form_post=db.form_post.where(f"seq < {middle}")))
    grown = {name: db[name].unionByName(rows) for name, rows in first.added.items()}
    then = db.replace(**first.tables, **grown, form_post=db.form_post.where(f"seq >= {middle}"))
    second = PostLog(then, first.accounts)
    assert sorted(spark_rows(first.outcomes) + spark_rows(second.outcomes)) == sorted(spark_rows(whole.outcomes))
    for name, rows in whole.tables.items():
        assert sorted(spark_rows(second.tables[name]), key=repr) == sorted(spark_rows(rows), key=repr), name
    assert sorted(spark_rows(second.accounts), key=repr) == sorted(spark_rows(whole.accounts), key=repr)


def test_own_snapshot_has_nothing_left_to_apply(spark, small):
    target, again = fresh_dir(spark, "log"), fresh_dir(spark, "log")
    assert jobs.apply_all_posts(spark, small, target=target).count() and not jobs.apply_all_posts(spark, target, target=again).count()
    before, after = open_league(spark, target), open_league(spark, again)
    assert all(before[name].count() == after[name].count() for name in before.names())
    assert spark.read.parquet(f"{again}/accounts.parquet").count() == spark.read.parquet(f"{target}/accounts.parquet").count() > 0
