"""Tournament pages: league tables, fixtures and leaderboards for every tournament at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.dates import DEFAULT_AS_OF, as_date
from matchday.operators.people import players
from matchday.operators.ranking import rank_within, top_k
from matchday.operators.sides import match_sides, named_matches
from matchday.sources.league import League

STANDINGS_COLUMNS = [
    "tr_id", "rank", "team_id", "team_name",
    "match_played", "won", "draw", "lost", "points", "goal_diff",
]

# Teams of one tournament that are level and ranked in one task, at most.
IDS_IN_BLOCK = 10_000


def rank_table(tournament_team: DataFrame, team: DataFrame, split_ties: bool = False) -> DataFrame:
    """Rank stored counters within each tournament: points, then goal difference, then id.

    Teams missing from ``team`` drop out; ``team_group`` is ignored. One
    window per tournament sorts each table in one task. With ``split_ties``
    a tournament is cut into its groups of equal points and goal difference,
    and these into blocks of ids: each block is numbered by team id in its own
    task and offset by the number of teams in earlier blocks (an aggregate per
    block), so a very large field is spread over many tasks even while all
    teams are level.
    """
    table = tournament_team.join(team.select("team_id", "team_name"), "team_id")
    if not split_ties:
        ranked = rank_within(
            table,
            ["tr_id"],
            [F.col("points").desc(), F.col("goal_diff").desc(), F.col("team_id").asc()],
        )
        return ranked.select(*STANDINGS_COLUMNS)
    table = table.withColumn("_block", F.floor(F.col("team_id") / IDS_IN_BLOCK))
    tie = ["tr_id", "points", "goal_diff", "_block"]
    groups = table.groupBy(*tie).agg(F.count(F.lit(1)).alias("_size"))
    better = (
        Window.partitionBy("tr_id")
        .orderBy(F.col("points").desc(), F.col("goal_diff").desc(), "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    groups = groups.withColumn("_before", F.coalesce(F.sum("_size").over(better), F.lit(0)))
    within = Window.partitionBy(*tie).orderBy("team_id")
    return (
        table.join(groups, tie)
        .withColumn("rank", (F.col("_before") + F.row_number().over(within)).cast("bigint"))
        .select(*STANDINGS_COLUMNS)
    )


def standings(db: League, split_ties: bool = False) -> DataFrame:
    """League table of every tournament from the stored counters, as they are."""
    return rank_table(db.tournament_team, db.team, split_ties)


def fixtures(
    db: League, as_of: dt.date = DEFAULT_AS_OF, ordered: bool = True, descending: bool = False
) -> DataFrame:
    """Each tournament's fixtures: every match in which either team is an entrant.

    A match later than ``as_of`` is ``Upcoming`` with no score; otherwise ``FT``
    with the stored score. Rows read by date within a tournament (newest
    first with ``descending``) unless ``ordered`` is false, for callers that
    regroup the rows anyway.
    """
    matches = named_matches(db.match_played, db.team)
    entrants = db.tournament_team.select("team_id", "tr_id")
    pairs = match_sides(matches).join(entrants, "team_id").select("tr_id", "match_no").distinct()
    upcoming = F.col("play_date") > as_date(as_of)
    out = pairs.join(matches, "match_no").select(
        "tr_id",
        "match_no",
        "play_date",
        "team1",
        "team2",
        F.when(upcoming, F.lit(None).cast("string")).otherwise(F.col("goal_score")).alias("score"),
        F.when(upcoming, F.lit("Upcoming")).otherwise(F.lit("FT")).alias("status"),
    )
    if not ordered:
        return out
    if descending:
        return out.orderBy("tr_id", F.col("play_date").desc(), F.col("match_no").desc())
    return out.orderBy("tr_id", "play_date", "match_no")


def _event_counts(db: League, kind: str, out: str) -> DataFrame:
    """Events of one kind per player name and existing team: ``player, team_id, team, out``.

    Rows are counted per (team_id, player_id) first, so a busy team's events
    are combined before any shuffle; the names are joined onto the small
    result, then same-named team-mates are merged.
    """
    per_player = (
        db.match_event.filter(F.col("kind") == kind)
        .groupBy("team_id", "player_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = players(db.person).select(F.col("person_id").alias("player_id"), "name")
    teams = db.team.select("team_id", F.col("team_name").alias("team"))
    return (
        per_player.join(names, "player_id")
        .join(teams, "team_id")
        .groupBy(F.col("name").alias("player"), "team_id", "team")
        .agg(F.sum("n").cast("bigint").alias(out))
    )


def _leaderboard(db: League, kind: str, out: str, k: int) -> DataFrame:
    best_first = [F.col(out).desc(), F.col("player").asc_nulls_last(), F.col("team_id").asc()]
    # No team places more than k players, so the others never meet the team's tournaments.
    leaders = top_k(_event_counts(db, kind, out), ["team_id"], best_first, k).drop("rank")
    entrants = db.tournament_team.select("team_id", "tr_id")
    board = top_k(leaders.join(entrants, "team_id"), ["tr_id"], best_first, k)
    return board.select("tr_id", "rank", "player", "team_id", "team", out)


def top_scorers(db: League, k: int = 3) -> DataFrame:
    """Top ``k`` scorers of every tournament over all goals of its entrant teams.

    Goals count for a tournament whenever the scoring team entered it, from any
    competition; team-mates sharing a name form one row.
    """
    return _leaderboard(db, "goal", "goals", k)


def top_assists(db: League, k: int = 3) -> DataFrame:
    """Top ``k`` assist providers of every tournament, counted like :func:`top_scorers`."""
    return _leaderboard(db, "assist", "assists", k)


def _nested(df: DataFrame, key: str, sort: list[str], fields: list[str], name: str) -> DataFrame:
    """One row per ``key``: ``name`` holds the rows' ``fields`` sorted by ``sort``."""
    packed = F.struct(*[F.col(c) for c in sort], F.struct(*fields).alias("_row"))
    return df.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda e: e["_row"]).alias(name)
    )


def tournament_reports(db: League, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One nested page per tournament: details, table, fixtures and both leaderboards.

    Each part is reduced to one row per tournament before the parts are joined,
    so they cannot multiply one another. Empty parts are ``[]``.
    """
    parts = [
        _nested(standings(db), "tr_id", ["rank"], STANDINGS_COLUMNS[1:], "standings"),
        _nested(
            fixtures(db, as_of, ordered=False),
            "tr_id",
            ["play_date", "match_no"],
            ["match_no", "play_date", "team1", "team2", "score", "status"],
            "fixtures",
        ),
        _nested(top_scorers(db), "tr_id", ["rank"], ["rank", "player", "team_id", "team", "goals"],
                "top_scorers"),
        _nested(top_assists(db), "tr_id", ["rank"],
                ["rank", "player", "team_id", "team", "assists"], "top_assists"),
    ]
    out = db.tournament.select("tr_id", "tr_name", "start_date", "end_date")
    for part in parts:
        out = out.join(part, "tr_id", "left")
    names = ["standings", "fixtures", "top_scorers", "top_assists"]
    schema = {f.name: f.dataType for f in out.schema.fields}
    return out.select(
        "tr_id", "tr_name", "start_date", "end_date",
        *[F.coalesce(F.col(n), F.array().cast(schema[n])).alias(n) for n in names],
    )
