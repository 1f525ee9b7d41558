"""Tiny hand-made leagues for the semantic tests. All names and numbers are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from matchday.sources.league import League
from matchday.sources.schemas import TABLES

D = dt.date


def league(spark: SparkSession, **rows: list[tuple]) -> League:
    """A League whose tables hold the given rows; tables not given are empty."""
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}
    return League(spark, None, tables)


def player(pid, name, jersey=10, position="MF", email=None):
    return (pid, name, D(2000, 1, 1), email, (jersey, position))


def person(pid, name, email=None):
    return (pid, name, D(1980, 1, 1), email, None)


def match(no, day, t1, t2, results="WIN", score="1-0", venue=1, best=None,
          decided="N", stop1=None, stop2=None, stage="G", audience=100):
    return (no, stage, day, t1, t2, results, decided, score, venue, audience, best, stop1, stop2)


def entry(team, tr, points=0, goal_diff=0, played=0):
    return (team, tr, None, played, 0, 0, 0, 0, 0, goal_diff, points, 1)


def event(match_no, kind, team, player_id, minute=None, event_id=None, sent_off=None, in_out=None):
    return (match_no, event_id, kind, team, player_id, minute, sent_off, in_out)


def post(seq, form, **payload):
    """A form_post row with one payload struct set (given as a tuple in field order)."""
    fields = ["result", "request", "decision", "signup", "promotion", "tournament", "deletion", "team"]
    values = [payload.get(f) for f in fields]
    return (seq, dt.datetime(2026, 8, 1, 12, 0, 0), form, *values)


def result_post(seq, tr, team1, team2, captain1, captain2, best, score="2-1", results="WIN",
                decided="N", venue=1, audience=10, day=D(2026, 8, 1), stop1=30, stop2=40):
    return post(seq, "result", result=(tr, day, team1, team2, venue, captain1, captain2, best,
                                       audience, stop1, stop2, score, results, decided))


def request_post(seq, name, tr, team, jersey="7", position="MF"):
    return post(seq, "request", request=(name, tr, team, jersey, position))
