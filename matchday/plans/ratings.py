"""Strengths of all teams on one scale, from the goals of every match between them."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.codes import score_parts
from matchday.session import stored
from matchday.sources.league import League

AVERAGE = 100.0
# No strength is farther than this from the exact solution, in goals.
TOLERANCE = 1e-8


def goal_leads(db: League) -> DataFrame:
    """Each ``team_id`` with each ``opponent`` it met: their ``matches``, and by how many goals it ``led`` in all.

    Matches count if they have a readable score and two different teams that
    exist. Every pair appears from both sides.
    """
    goals, conceded = score_parts(F.col("goal_score"))
    matches = db.match_played.where("team_id1 <> team_id2").select("team_id1", "team_id2", (goals - conceded).cast("double").alias("led"))
    sides = F.array(
        F.struct(F.col("team_id1").alias("team_id"), F.col("team_id2").alias("opponent"), "led"),
        F.struct(F.col("team_id2").alias("team_id"), F.col("team_id1").alias("opponent"), (-F.col("led")).alias("led")),
    )
    pairs = matches.where("led is not null").select(F.inline(sides)).groupBy("team_id", "opponent")
    pairs = pairs.agg(F.count("*").alias("matches"), F.sum("led").alias("led"))
    teams = db.team.select("team_id")
    return pairs.join(teams, "team_id", "left_semi").join(teams.toDF("opponent"), "opponent", "left_semi")


def strengths(leads: DataFrame) -> DataFrame:
    """``team_id, matches, strength``: the least-squares fit of goal differences, with strengths kept small.

    At the minimum, a team's strength times one more than its matches, less
    the strengths of its opponents, is the number of goals it led by. Conjugate
    gradients solve these equations: each turn is one join of the pairs with
    the teams and one row of sums. How many turns there are depends on how the
    teams are linked, hardly on their number.
    """
    leads = stored(leads, "goal-leads")
    teams = leads.groupBy("team_id").agg(F.sum("matches").alias("matches"), F.sum("led").alias("rest"))
    weight = F.col("matches") + 1
    teams = stored(teams.withColumns({"strength": F.lit(0.0), "step": F.col("rest") / weight}), "strengths")
    while True:
        steps = teams.select(F.col("team_id").alias("opponent"), F.col("step").alias("pull"))
        pulls = leads.join(steps, "opponent").groupBy("team_id").agg(F.sum(F.col("matches") * F.col("pull")).alias("pull"))
        effect = (weight * F.col("step") - F.col("pull")).alias("effect")
        teams = stored(teams.join(pulls, "team_id").select(*teams.columns, effect), "strengths")
        sums = teams.agg(
            F.sum(F.col("rest") ** 2).alias("left"),
            F.sum(F.col("rest") ** 2 / weight).alias("rest_rest"),
            F.sum(F.col("rest") * F.col("effect") / weight).alias("rest_effect"),
            F.sum(F.col("effect") ** 2 / weight).alias("effect_effect"),
            F.sum(F.col("step") * F.col("effect")).alias("step_effect"),
        ).first()
        # The equations never shrink a vector, so the rest bounds the error.
        if sqrt(sums.left or 0.0) <= TOLERANCE:
            return teams.select("team_id", "matches", "strength")
        size = sums.rest_rest / sums.step_effect
        keep = max(0.0, 1 - 2 * size * sums.rest_effect / sums.rest_rest + size**2 * sums.effect_effect / sums.rest_rest)
        rest = F.col("rest") - size * F.col("effect")
        teams = teams.select(
            "team_id", "matches", rest.alias("rest"),
            (F.col("strength") + size * F.col("step")).alias("strength"),
            (rest / weight + keep * F.col("step")).alias("step"),
        )


def team_ratings(db: League) -> DataFrame:
    """Every team's ``rating``: 100 and its strength, so that one point is one goal of expected difference.

    Teams are comparable even if their tournaments never meet. A team without
    a counted match has the average rating.
    """
    return db.team.select("team_id", "team_name").join(strengths(goal_leads(db)), "team_id", "left").select(
        "team_id",
        "team_name",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        (AVERAGE + F.coalesce("strength", F.lit(0.0))).alias("rating"),
    )
