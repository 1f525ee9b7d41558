"""Recording match results: validation, match rows, captain rows and standings counters.

Validation only looks up tables that results never change (entrants, rosters,
venues), so every post is judged on its own; only match numbers depend on the
order of the accepted posts. Applying posts in consecutive seq ranges, one
range after another, therefore gives the same tables as applying them at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.codes import METHOD_CODES, RESULT_CODES, score_parts
from matchday.functions.text import is_blank
from matchday.operators.ordering import next_ids
from matchday.operators.people import players
from matchday.operators.posts import posts
from matchday.operators.rules import first_failure
from matchday.plans.tournaments import rank_table
from matchday.session import materialize
from matchday.sources.league import League
from matchday.sources.schemas import RESULT_POST

RESULT_FIELDS = [f.name for f in RESULT_POST.fields]
COUNTERS = ["won", "draw", "lost", "goal_for", "goal_against", "points"]
OUTCOME_COLUMNS = ["seq", "match_no", "error"]


def result_posts(db: League) -> DataFrame:
    """Result posts, one row per seq, with the result fields flattened."""
    return posts(db.form_post, "result", "result")


def roster_pairs(db: League) -> DataFrame:
    """Distinct ``team_id, player_id`` of rostered players (any tournament)."""
    return (
        db.team_player.select("team_id", "player_id")
        .join(players(db.person).select(F.col("person_id").alias("player_id")), "player_id")
        .distinct()
    )


def entry_pairs(db: League) -> DataFrame:
    """Distinct ``team_id, tr_id`` of tournament entrants."""
    return db.tournament_team.select("team_id", "tr_id").distinct()


def referenced_pairs(results: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """The roster and entrant pairs a batch of result posts asks about, with the posts' columns ``keep``."""
    roster = results.select(*keep, F.inline(F.array(*[
        F.struct(F.col(team).alias("team_id"), F.col(person).alias("player_id"))
        for team, person in [("team1_id", "captain1_id"), ("team2_id", "captain2_id"),
                             ("team1_id", "player_of_match"), ("team2_id", "player_of_match")]
    ]))).distinct()
    entries = results.select(*keep, F.inline(F.array(*[
        F.struct(F.col(team).alias("team_id"), F.col("tr_id").alias("tr_id"))
        for team in ["team1_id", "team2_id"]
    ]))).distinct()
    return roster, entries


def validate_results(
    db: League,
    results: DataFrame,
    roster: DataFrame | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Add ``error``: the first rule a result post breaks, or null.

    Rules, in order: missing_field, bad_audience, bad_code, same_team,
    not_entrant, bad_venue, bad_captain, bad_best_player, bad_score. Each
    lookup is a left join to a distinct pair table, never a collected set, so
    a club with a huge roster is just many rows; this also runs on a stream.
    ``roster`` and ``entries`` may be given already cut to the pairs the posts
    ask about (see :func:`referenced_pairs`). If they have a ``seq``, each pair
    holds for that post alone.
    """
    roster = roster_pairs(db) if roster is None else roster
    entries = entry_pairs(db) if entries is None else entries
    open_venues = db.venue.filter(F.col("venue_status") == "Y").select("venue_id").distinct()

    checked = results
    for lookup, names, flag in [
        (entries, {"team_id": "team1_id", "tr_id": "tr_id"}, "_in1"),
        (entries, {"team_id": "team2_id", "tr_id": "tr_id"}, "_in2"),
        (open_venues, {"venue_id": "venue_id"}, "_venue_ok"),
        (roster, {"team_id": "team1_id", "player_id": "captain1_id"}, "_cap1"),
        (roster, {"team_id": "team2_id", "player_id": "captain2_id"}, "_cap2"),
        (roster, {"team_id": "team1_id", "player_id": "player_of_match"}, "_best1"),
        (roster, {"team_id": "team2_id", "player_id": "player_of_match"}, "_best2"),
    ]:
        names = names | {"seq": "seq"} if "seq" in lookup.columns else names
        marked = lookup.select(*[F.col(a).alias(b) for a, b in names.items()], F.lit(True).alias(flag))
        checked = checked.join(marked, list(names.values()), "left")
    goals1, goals2 = score_parts(F.col("goal_score"))
    missing = F.lit(False)
    for field in RESULT_FIELDS:
        missing = missing | F.col(field).isNull()
    for field in ["goal_score", "results", "decided_by"]:
        missing = missing | is_blank(field)

    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    error = first_failure(
        [
            ("missing_field", missing),
            ("bad_audience", F.col("audience") < 0),
            ("bad_code", ~F.col("results").isin(RESULT_CODES) | ~F.col("decided_by").isin(METHOD_CODES)),
            ("same_team", F.col("team1_id") == F.col("team2_id")),
            ("not_entrant", ~flag("_in1") | ~flag("_in2")),
            ("bad_venue", ~flag("_venue_ok")),
            ("bad_captain", ~flag("_cap1") | ~flag("_cap2")),
            ("bad_best_player", ~flag("_best1") & ~flag("_best2")),
            ("bad_score", goals1.isNull() | goals2.isNull()),
        ]
    )
    return checked.withColumn("error", error).drop(
        "_in1", "_in2", "_venue_ok", "_cap1", "_cap2", "_best1", "_best2"
    )


def _side_delta(seq: Column, side: int, team: Column, gf: Column, ga: Column,
                win: Column, draw: Column) -> Column:
    return F.struct(
        seq.alias("seq"),
        F.lit(side).cast("bigint").alias("side"),
        F.col("tr_id").alias("tr_id"),
        team.alias("team_id"),
        F.when(win, 1).otherwise(0).cast("bigint").alias("won"),
        F.when(draw, 1).otherwise(0).cast("bigint").alias("draw"),
        F.when(win | draw, 0).otherwise(1).cast("bigint").alias("lost"),
        gf.alias("goal_for"),
        ga.alias("goal_against"),
        F.when(win, 3).when(draw, 1).otherwise(0).cast("bigint").alias("points"),
    )


def deltas_of(results: DataFrame) -> DataFrame:
    """Two mirrored standings deltas per result whose teams, tournament and score are usable.

    Points follow the result code alone: exactly ``WIN`` or ``LOSS`` for team 1's
    side, ``DRAW`` for both; any other code makes both teams lose.
    """
    goals1, goals2 = score_parts(F.col("goal_score"))
    usable = results.filter(
        F.col("tr_id").isNotNull()
        & F.col("team1_id").isNotNull()
        & F.col("team2_id").isNotNull()
        & goals1.isNotNull()
        & goals2.isNotNull()
    ).withColumn("_g1", goals1).withColumn("_g2", goals2)
    code = F.col("results")
    draw = F.coalesce(code == "DRAW", F.lit(False))
    win1 = F.coalesce(code == "WIN", F.lit(False))
    win2 = F.coalesce(code == "LOSS", F.lit(False))
    seq = F.col("seq")
    return usable.select(
        F.inline(
            F.array(
                _side_delta(seq, 1, F.col("team1_id"), F.col("_g1"), F.col("_g2"), win1, draw),
                _side_delta(seq, 2, F.col("team2_id"), F.col("_g2"), F.col("_g1"), win2, draw),
            )
        )
    )


def result_deltas(db: League) -> DataFrame:
    """Deltas of every result post (accepted or not) whose score parses."""
    return deltas_of(result_posts(db))


def sum_deltas(deltas: DataFrame) -> DataFrame:
    """Deltas summed per (team, tournament), with the number of games they add."""
    return deltas.groupBy("team_id", "tr_id").agg(
        F.count(F.lit(1)).alias("_games"), *[F.sum(c).alias(f"_d_{c}") for c in COUNTERS]
    )


def apply_deltas(tournament_team: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add summed deltas to the stored counters; one more game per delta row.

    ``goal_diff`` is recomputed from the new totals; rows without deltas keep
    every value, a stale ``goal_diff`` included. ``deltas`` is aggregated to one
    row per (team, tournament) before it meets the table.
    """
    return apply_sums(tournament_team, sum_deltas(deltas))


def apply_sums(tournament_team: DataFrame, sums: DataFrame) -> DataFrame:
    """Add the output of :func:`sum_deltas` to the stored counters."""
    joined = tournament_team.join(sums, ["team_id", "tr_id"], "left")
    has = F.col("_games").isNotNull()

    def add(c: str) -> Column:
        return F.when(has, F.col(c) + F.col(f"_d_{c}")).otherwise(F.col(c)).cast("bigint").alias(c)

    new_for = F.col("goal_for") + F.col("_d_goal_for")
    new_against = F.col("goal_against") + F.col("_d_goal_against")
    return joined.select(
        "team_id",
        "tr_id",
        "team_group",
        F.when(has, F.col("match_played") + F.col("_games")).otherwise(F.col("match_played"))
        .cast("bigint").alias("match_played"),
        add("won"),
        add("draw"),
        add("lost"),
        add("goal_for"),
        add("goal_against"),
        F.when(has, new_for - new_against).otherwise(F.col("goal_diff")).cast("bigint").alias(
            "goal_diff"
        ),
        add("points"),
        "group_position",
    )


class RecordedResults:
    """Outcome of recording a batch of result posts.

    ``outcomes`` has one row per post (seq, match_no, error); ``new_matches``
    and ``new_sides`` are the rows appended to match_played and match_side;
    ``tournament_team`` is the updated standings table. The judged posts are
    computed once and stored, since every output is derived from them.
    ``checked`` may hold posts already passed through :func:`validate_results`.
    """

    def __init__(self, db: League, results: DataFrame | None = None, checked: DataFrame | None = None):
        if checked is None:
            results = materialize(result_posts(db) if results is None else results)
            # One pass over the rosters and entrants keeps only the pairs these
            # posts ask about; the rule joins then meet small stored tables.
            asked_roster, asked_entries = referenced_pairs(results)
            roster = materialize(roster_pairs(db).join(asked_roster, ["team_id", "player_id"], "left_semi"))
            entries = materialize(entry_pairs(db).join(asked_entries, ["team_id", "tr_id"], "left_semi"))
            checked = validate_results(db, results, roster, entries)
        checked = materialize(checked)
        accepted = materialize(
            next_ids(checked.filter(F.col("error").isNull()), "seq", db.match_played, "match_no")
        )
        self.accepted = accepted
        self.outcomes = checked.filter(F.col("error").isNotNull()).select(
            "seq", F.lit(None).cast("bigint").alias("match_no"), "error"
        ).unionByName(accepted.select(*OUTCOME_COLUMNS))
        self.new_matches = accepted.select(
            "match_no",
            F.lit("G").alias("play_stage"),
            "play_date",
            F.col("team1_id").alias("team_id1"),
            F.col("team2_id").alias("team_id2"),
            "results",
            "decided_by",
            "goal_score",
            "venue_id",
            "audience",
            "player_of_match",
            "stop1_sec",
            "stop2_sec",
        )
        self.new_sides = accepted.select(
            "match_no",
            F.inline(
                F.array(
                    F.struct(F.col("team1_id").alias("team_id"),
                             F.col("captain1_id").alias("player_captain")),
                    F.struct(F.col("team2_id").alias("team_id"),
                             F.col("captain2_id").alias("player_captain")),
                )
            ),
        ).withColumn("player_gk", F.lit(None).cast("bigint"))
        self.deltas = deltas_of(accepted)
        self.tournament_team = apply_deltas(db.tournament_team, self.deltas)
        self.match_played = db.match_played.unionByName(self.new_matches)
        self.match_side = db.match_side.unionByName(self.new_sides)

    def league(self, db: League) -> League:
        return db.replace(
            match_played=self.match_played,
            match_side=self.match_side,
            tournament_team=self.tournament_team,
        )


def record_match_results(db: League) -> DataFrame:
    """Per result post: the assigned match number, or the first rule it breaks."""
    return RecordedResults(db).outcomes


def recorded_matches(db: League) -> DataFrame:
    """The match rows that recording the accepted posts appends to match_played."""
    return RecordedResults(db).new_matches


def apply_results(db: League) -> DataFrame:
    """tournament_team after adding the deltas of the accepted result posts."""
    return RecordedResults(db).tournament_team


def standings_after_results(db: League) -> DataFrame:
    """League tables after applying the accepted result posts."""
    return rank_table(RecordedResults(db).tournament_team, db.team)
