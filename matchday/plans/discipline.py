"""Players who were sent off, and the match that each must miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.sides import match_sides
from matchday.session import materialize
from matchday.sources.league import League


def next_matches(sides: DataFrame) -> DataFrame:
    """Each row of ``sides`` (match_no, team_id, play_date) with the team's ``next_match_no`` and ``next_date``.

    Matches are ordered within each month; the last one of a month is followed
    by the first of the team's next month. A club with very many matches is
    thus spread over its months.
    """
    rows = sides.withColumn("month", F.trunc("play_date", "month")).withColumn("at", F.struct("play_date", "match_no"))
    months = rows.groupBy("team_id", "month").agg(F.min("at").alias("first"))
    months = months.withColumn("later", F.lead("first").over(Window.partitionBy("team_id").orderBy("month")))
    within = F.lead("at").over(Window.partitionBy("team_id", "month").orderBy("at"))
    following = F.coalesce("following", "later")
    return rows.withColumn("following", within).join(months.drop("first"), ["team_id", "month"]).select(
        "match_no", "team_id", following["match_no"].alias("next_match_no"), following["play_date"].alias("next_date")
    )


def suspensions(db: League) -> DataFrame:
    """One row per sending-off: the team's next match, which the player must miss, and whether they were fielded in it."""
    red = (F.col("kind") == "booking") & (F.col("sent_off") == "Y") & F.col("player_id").isNotNull()
    sent_off = db.match_event.where(red).select("match_no", "team_id", "player_id").distinct()
    sides = match_sides(db.match_played, "play_date").join(sent_off.select("team_id").distinct(), "team_id", "left_semi")
    barred = materialize(sent_off.join(next_matches(sides), ["match_no", "team_id"]))

    appearance = ["next_match_no", "team_id", "player_id"]
    sheets = db.match_side.select("match_no", "team_id", F.explode(F.array("player_captain", "player_gk")))
    fielded = db.match_event.select("match_no", "team_id", "player_id").union(sheets).toDF(*appearance)
    fielded = fielded.join(barred, appearance, "left_semi").distinct().withColumn("_fielded", F.lit(True))
    names = db.person.select(F.col("person_id").alias("player_id"), F.col("name").alias("player"))
    return barred.join(fielded, appearance, "left").join(names, "player_id", "left").select(
        "match_no", "team_id", "player_id", "player", "next_match_no", "next_date",
        F.when(F.col("next_match_no").isNotNull(), F.coalesce("_fielded", F.lit(False))).alias("fielded"),
    )
