"""Join requests: submission with validation, decisions, and the request lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.codes import POSITION_CODES, digits_value, position_label_or_code
from matchday.functions.text import is_blank
from matchday.operators.ordering import next_ids
from matchday.operators.posts import posts
from matchday.operators.rules import first_failure
from matchday.session import materialize
from matchday.sources.league import League

MISSING = "All fields are required"
BAD_JERSEY = "Jersey number must be between 1 and 99"
BAD_POSITION = "Invalid position"
NO_TOURNAMENT = "Tournament not found"
NOT_IN_TOURNAMENT = "Team not found in this tournament"
DUPLICATE = "You already have a request for this team in this tournament"

PENDING, APPROVED, REJECTED = "PENDING", "APPROVED", "REJECTED"

# Birth date given to players created by an approval.
APPROVED_BIRTH_DATE = dt.date(2000, 1, 1)

REQUEST_KEY = ["player_name", "team_id", "tr_id"]
OUTCOME_COLUMNS = ["seq", "request_id", "error"]


def request_posts(db: League) -> DataFrame:
    """Join-request posts, one row per seq."""
    return posts(db.form_post, "request", "request")


def jersey_number(text: Column) -> Column:
    """Jersey typed as text: digits once blanks are trimmed (``'007'`` is 7), else null."""
    return digits_value(F.trim(text))


def check_fields(
    db: League, requests: DataFrame, tours: DataFrame | None = None, entries: DataFrame | None = None
) -> DataFrame:
    """Add ``error`` for the rules a request breaks on its own (all but the duplicate rule).

    Adds ``jersey`` (the parsed number) too. Only left joins to distinct key
    sets are used, so this also runs on a stream. ``tours`` (tr_id) and
    ``entries`` (team_id, tr_id) may be given with a ``seq``, if they hold for
    that post alone.
    """
    tours = db.tournament.select("tr_id").distinct() if tours is None else tours
    entries = db.tournament_team.select("team_id", "tr_id").distinct() if entries is None else entries
    jersey = jersey_number(F.col("jersey_no"))
    checked = (
        requests.withColumn("jersey", jersey)
        .join(tours.withColumn("_tour", F.lit(True)), tours.columns, "left")
        .join(entries.withColumn("_entry", F.lit(True)), entries.columns, "left")
    )
    error = first_failure(
        [
            (
                MISSING,
                F.col("tr_id").isNull()
                | F.col("team_id").isNull()
                | is_blank("jersey_no")
                | is_blank("position_to_play"),
            ),
            (BAD_JERSEY, F.coalesce(~F.col("jersey").between(1, 99), F.lit(True))),
            (BAD_POSITION, ~F.col("position_to_play").isin(POSITION_CODES)),
            (NO_TOURNAMENT, F.col("_tour").isNull()),
            (NOT_IN_TOURNAMENT, F.col("_entry").isNull()),
        ]
    )
    return checked.withColumn("error", error).drop("_tour", "_entry")


def judge_duplicates(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Apply the duplicate rule to requests that passed every other rule.

    A request is a duplicate when its (name, team, tournament) is stored in
    any status, or an earlier valid request with that key exists. So within a
    key only the lowest seq can be accepted. The lowest seq per key is an
    aggregate (combined before the shuffle), joined back on the key, so one
    key with very many requests is never gathered in a single task.
    """
    valid = checked.filter(F.col("error").isNull())
    named = valid.filter(F.col("player_name").isNotNull())
    first = named.groupBy(*REQUEST_KEY).agg(F.min("seq").alias("_first"))
    known = stored.select(*REQUEST_KEY).distinct().withColumn("_stored", F.lit(True))
    judged = valid.join(first, REQUEST_KEY, "left").join(known, REQUEST_KEY, "left")
    duplicate = F.col("player_name").isNotNull() & (
        F.col("_stored").isNotNull() | (F.col("seq") != F.col("_first"))
    )
    judged = judged.withColumn("error", F.when(duplicate, F.lit(DUPLICATE))).drop(
        "_first", "_stored"
    )
    return checked.filter(F.col("error").isNotNull()).unionByName(judged)


class SubmittedRequests:
    """Outcome of a batch of join-request posts judged in seq order.

    ``outcomes``: seq, request_id (null if rejected), error (null if accepted).
    ``player_request``: the stored table with the accepted posts appended as
    pending requests. ``checked`` may hold posts already passed through
    :func:`check_fields`, such as the log a stream has collected.
    """

    def __init__(self, db: League, checked: DataFrame | None = None):
        checked = check_fields(db, request_posts(db)) if checked is None else checked
        judged = materialize(judge_duplicates(checked, db.player_request))
        accepted = materialize(
            next_ids(judged.filter(F.col("error").isNull()), "seq", db.player_request, "request_id")
        )
        self.outcomes = judged.filter(F.col("error").isNotNull()).select(
            "seq", F.lit(None).cast("bigint").alias("request_id"), "error"
        ).unionByName(accepted.select(*OUTCOME_COLUMNS))
        self.new_requests = accepted.select(
            "request_id",
            "player_name",
            F.col("jersey").alias("jersey_no"),
            "position_to_play",
            "team_id",
            "tr_id",
            F.lit(PENDING).alias("request_status"),
        )
        self.player_request = db.player_request.unionByName(self.new_requests)


def submit_join_requests(db: League) -> DataFrame:
    """Per request post: the new request id, or the first rule's message."""
    return SubmittedRequests(db).outcomes


def found_decisions(db: League) -> DataFrame:
    """Decision posts with the request that each one names; others drop out."""
    return posts(db.form_post, ["approve", "reject"], "decision").join(
        db.player_request.select(
            "request_id", "player_name", "jersey_no", "position_to_play", "team_id", "tr_id"
        ),
        "request_id",
    )


class Decisions:
    """Approvals and rejections applied in seq order.

    Each approval that finds its request creates a new player (ids
    ``max + 2``, ``max + 4``, ... in seq order) on the requested roster; the
    final status of a request is that of its last decision. ``found`` may hold
    the decisions already joined with their requests, and in ``shift`` how many
    ids others have taken in the meantime.
    """

    def __init__(
        self, db: League, birth_date: dt.date = APPROVED_BIRTH_DATE, found: DataFrame | None = None
    ):
        found = found_decisions(db) if found is None else found
        approvals = materialize(
            next_ids(
                found.filter(F.col("form") == "approve"),
                "seq",
                db.person,
                "person_id",
                step=2,
                empty_base=1029,
            )
        )
        if "shift" in found.columns:
            approvals = approvals.withColumn("person_id", F.col("person_id") + F.col("shift"))
        self.approvals = approvals.select("seq", "request_id", "person_id", "team_id", "tr_id")
        last = found.groupBy("request_id").agg(F.max(F.struct("seq", "form"))["form"].alias("_last"))
        status = F.when(F.col("_last") == "approve", F.lit(APPROVED)).when(
            F.col("_last") == "reject", F.lit(REJECTED)
        )
        self.player_request = (
            db.player_request.join(last, "request_id", "left")
            .withColumn("request_status", F.coalesce(status, F.col("request_status")))
            .select(*db.player_request.columns)
        )
        self.new_people = approvals.select(
            "person_id",
            F.col("player_name").alias("name"),
            F.lit(birth_date).alias("date_of_birth"),
            F.lit(None).cast("string").alias("email"),
            F.struct("jersey_no", "position_to_play").alias("player"),
        )
        self.new_roster = approvals.select(F.col("person_id").alias("player_id"), "team_id", "tr_id")
        self.person = db.person.unionByName(self.new_people)
        self.team_player = db.team_player.unionByName(self.new_roster)


def decide_join_requests(db: League) -> DataFrame:
    """Per approval post that found its request: the new player's id and roster."""
    return Decisions(db).approvals


def player_request_history(db: League, status: str | None = None) -> DataFrame:
    """Requests with tournament and team names and a position label, newest id first.

    Requests whose tournament or team no longer exists drop out. ``status``
    keeps only requests with exactly that status.
    """
    requests = db.player_request
    if status is not None:
        requests = requests.filter(F.col("request_status") == status)
    return (
        requests.join(db.tournament.select("tr_id", "tr_name"), "tr_id")
        .join(db.team.select("team_id", "team_name"), "team_id")
        .select(
            "player_name",
            "request_id",
            "tr_id",
            "tr_name",
            "team_id",
            "team_name",
            "jersey_no",
            "position_to_play",
            position_label_or_code(F.col("position_to_play")).alias("position_label"),
            "request_status",
        )
        .orderBy(F.col("request_id").desc())
    )


def pending_requests(db: League) -> DataFrame:
    """The queue of requests still waiting for a decision, newest first."""
    return player_request_history(db, PENDING)
