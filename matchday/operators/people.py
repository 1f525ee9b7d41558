"""People as the pages see them: players, their names and known positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.codes import POSITION_CODES


def players(person: DataFrame) -> DataFrame:
    """Persons that are players (non-null player struct).

    Columns: person_id, name, jersey_no, position_to_play.
    """
    return person.filter(F.col("player").isNotNull()).select(
        "person_id",
        "name",
        F.col("player.jersey_no").alias("jersey_no"),
        F.col("player.position_to_play").alias("position_to_play"),
    )


def positioned_players(person: DataFrame) -> DataFrame:
    """Players whose position is exactly one of the four known codes."""
    return players(person).filter(F.col("position_to_play").isin(POSITION_CODES))


def player_names(person: DataFrame, key: str) -> DataFrame:
    """``key, name`` for every player, for joining a name onto an id column."""
    return players(person).select(F.col("person_id").alias(key), "name")
