"""Catalogue lookups: tournaments, entrants, venues, rosters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.people import players
from matchday.sources.league import League


def list_tournaments(db: League, order_by: str | None = None) -> DataFrame:
    """Every tournament's id and name; ``order_by`` is None, ``'id'`` or ``'name'``.

    The order changes only how the rows are read, never which rows there are.
    Names sort in binary order with nulls last.
    """
    out = db.tournament.select("tr_id", "tr_name")
    if order_by is None:
        return out
    if order_by == "id":
        return out.orderBy("tr_id")
    if order_by == "name":
        return out.orderBy(F.col("tr_name").asc_nulls_last(), "tr_id")
    raise ValueError(f"order_by must be None, 'id' or 'name', not {order_by!r}")


def tournament_info(db: League, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Details of the tournaments in ``ids`` (a list or a one-column DataFrame), or of all.

    Unknown ids give no row and a repeated id gives its row once: the ids act
    as a semi-join, never as a multiplier.
    """
    t = db.tournament.select("tr_id", "tr_name", "start_date", "end_date")
    if ids is None:
        return t
    if isinstance(ids, DataFrame):
        return t.join(ids.select(F.col(ids.columns[0]).alias("tr_id")), "tr_id", "left_semi")
    return t.filter(F.col("tr_id").isin(sorted(set(ids))))


def tournament_teams(db: League) -> DataFrame:
    """Entrants of every tournament with their names, read by name within a tournament."""
    return (
        db.tournament_team.select("tr_id", "team_id")
        .join(db.team, "team_id")
        .select("tr_id", "team_id", "team_name")
        .orderBy("tr_id", F.col("team_name").asc_nulls_last(), "team_id")
    )


def available_venues(db: League) -> DataFrame:
    """Venues whose status is exactly ``'Y'``."""
    return db.venue.filter(F.col("venue_status") == "Y").select(
        "venue_id", "venue_name", "venue_status"
    )


def team_players(db: League) -> DataFrame:
    """Roster rows with player names: one row per registration, repeats kept."""
    names = players(db.person).select(F.col("person_id").alias("player_id"), "name")
    return db.team_player.select("team_id", "player_id").join(names, "player_id").select(
        "team_id", "player_id", "name"
    )


def team_tournaments(db: League) -> DataFrame:
    """Tournaments each team entered, newest start first (no start date first)."""
    return (
        db.tournament_team.select("team_id", "tr_id")
        .join(db.tournament, "tr_id")
        .select("team_id", "tr_id", "tr_name", "start_date", "end_date")
        .orderBy("team_id", F.col("start_date").desc_nulls_first(), "tr_id")
    )
