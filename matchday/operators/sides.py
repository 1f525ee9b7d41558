"""Matches seen from each side.

A match names its two teams in two columns. Conditions of the form
``team_id1 = x OR team_id2 = x`` would plan as nested-loop joins; exploding the
match into one row per distinct side turns them into equi-joins on team_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_sides(matches: DataFrame, *keep: str) -> DataFrame:
    """One row per match and distinct side team: ``match_no, team_id, *keep``.

    A team playing itself gives one row, so a membership matching both sides
    counts once.
    """
    return matches.select(
        "match_no",
        F.explode(F.array_distinct(F.array("team_id1", "team_id2"))).alias("team_id"),
        *keep,
    )


def named_matches(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Matches whose two teams both exist, with ``team1`` and ``team2`` names."""
    t1 = team.select(F.col("team_id").alias("team_id1"), F.col("team_name").alias("team1"))
    t2 = team.select(F.col("team_id").alias("team_id2"), F.col("team_name").alias("team2"))
    return matches.join(t1, "team_id1").join(t2, "team_id2")
