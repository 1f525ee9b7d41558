"""League tables from the platform's own tables, which keep players, captains and each kind of event apart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.schemas import TABLES

# The platform's tables and the columns that are read of them.
PLATFORM_TABLES = {
    "goals": ["event_id", "match_no", "team_id", "player_id", "minute"],
    "assists": ["event_id", "team_id", "player_id"],
    "bookings": ["match_no", "team_id", "player_id", "minute", "sent_off"],
    "substitutions": ["match_no", "team_id", "player_id", "minute", "in_out"],
    "people": ["person_id", "name", "date_of_birth", "email"],
    "players": ["person_id", "jersey_no", "position_to_play"],
    "captains": ["match_no", "team_id", "player_captain"],
    "goalkeepers": ["match_no", "team_id", "player_gk"],
}


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the declared columns of league table ``name``; those that it lacks are null."""
    return df.select(*[
        (F.col(field.name) if field.name in df.columns else F.lit(None)).cast(field.dataType).alias(field.name)
        for field in TABLES[name].fields
    ])


class ImportedTables:
    """``match_event``, ``person`` and ``match_side`` from the tables named in PLATFORM_TABLES.

    Every event row stays, repeated ones too. An assist names only its goal;
    it gets the lowest match number among the goals with its id, and
    ``lost_assists`` keeps those without such a goal. A person is a player if
    the players name them, the first time they do so by jersey and position.
    A side has a row for each captain, or one if only a goalkeeper is known,
    with the lowest goalkeeper id that is given for it.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        goals, assists, bookings, substitutions, people, players, captains, goalkeepers = (
            tables[name].select(*columns) for name, columns in PLATFORM_TABLES.items()
        )
        matches = goals.where("event_id is not null").groupBy("event_id").agg(F.min("match_no").alias("match_no"))
        scored = assists.join(matches, "event_id", "left")
        self.lost_assists = scored.where("match_no is null").select(*assists.columns)
        kinds = {"goal": goals, "assist": scored.where("match_no is not null"), "booking": bookings, "substitution": substitutions}
        events = [_as_table(df.withColumn("kind", F.lit(kind)), "match_event") for kind, df in kinds.items()]
        self.match_event = reduce(DataFrame.union, events)

        player = players.groupBy("person_id").agg(F.min(F.struct("jersey_no", "position_to_play")).alias("player"))
        self.person = _as_table(people.join(player, "person_id", "left"), "person")

        side = ["match_no", "team_id"]
        keepers = goalkeepers.groupBy(*side).agg(F.min("player_gk").alias("player_gk"))
        self.match_side = _as_table(captains.join(keepers, side, "full"), "match_side")
