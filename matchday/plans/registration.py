"""Registering teams and squads, creating and deleting tournaments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.codes import COACH, digits_value
from matchday.functions.dates import DEFAULT_AS_OF
from matchday.operators.ordering import next_ids, running_offset
from matchday.operators.posts import posts
from matchday.session import materialize
from matchday.sources.league import League

# Squad lists of a team post, in the order their players are numbered.
SQUAD_LISTS = [
    ("GK", "goalkeepers", "goalkeeper_jerseys"),
    ("DF", "defenders", "defender_jerseys"),
    ("MF", "midfielders", "midfielder_jerseys"),
    ("FD", "forwards", "forward_jerseys"),
]

PERSON_COLUMNS = ["seq", "team_id", "person_id", "name", "role", "position", "jersey_no"]


def _squad(position: str, names: str, jerseys: str) -> Column:
    """Players of one position list; the i-th name takes the i-th jersey, if it is digits."""
    return F.transform(
        F.coalesce(F.col(names), F.array().cast("array<string>")),
        lambda name, i: F.struct(
            name.alias("name"),
            F.lit(position).alias("position"),
            digits_value(F.get(F.col(jerseys), i)).alias("jersey_no"),
        ),
    )


class RegisteredTeams:
    """Teams registered from team posts in seq order.

    Each post gets the next team id, a zeroed standings row, a coach (stored
    as support type CH), a captain person linked to nothing, and its squad by
    position. Person ids continue in seq order: coach, captain, then the squad
    in the order goalkeepers, defenders, midfielders, forwards. ``shifts`` (seq,
    shift) may say how many person ids others have taken before a post.
    """

    def __init__(self, db: League, as_of: dt.date = DEFAULT_AS_OF, shifts: DataFrame | None = None):
        team_posts = materialize(posts(db.form_post, "team", "team"))
        squad = F.concat(*[_squad(*lists) for lists in SQUAD_LISTS])
        numbered = next_ids(team_posts, "seq", db.team, "team_id").withColumn("squad", squad)
        first_person = F.coalesce(db.person.select(F.max("person_id")).scalar(), F.lit(0))
        sized = running_offset(numbered, "seq", F.size("squad") + F.lit(2), out="_before")
        sized = sized.withColumn("_base", first_person + F.col("_before"))
        if shifts is not None:
            sized = sized.join(shifts, "seq").withColumn("_base", F.col("_base") + F.col("shift"))
        sized = materialize(sized)
        base = F.col("_base")
        people = sized.select(
            "seq",
            "team_id",
            "tr_id",
            F.inline(
                F.concat(
                    F.array(
                        F.struct(
                            (base + 1).alias("person_id"), F.col("coach_name").alias("name"),
                            F.lit("coach").alias("role"), F.lit(None).cast("string").alias("position"),
                            F.lit(None).cast("bigint").alias("jersey_no"),
                        ),
                        F.struct(
                            (base + 2).alias("person_id"), F.col("captain_name").alias("name"),
                            F.lit("captain").alias("role"), F.lit(None).cast("string").alias("position"),
                            F.lit(None).cast("bigint").alias("jersey_no"),
                        ),
                    ),
                    F.transform(
                        F.col("squad"),
                        lambda p, i: F.struct(
                            (base + 3 + i).alias("person_id"), p["name"].alias("name"),
                            F.lit("player").alias("role"), p["position"].alias("position"),
                            p["jersey_no"].alias("jersey_no"),
                        ),
                    ),
                )
            ),
        )
        self.people = people
        self.new_team = sized.select("team_id", "team_name")
        self.new_entries = sized.select(
            "team_id",
            "tr_id",
            "team_group",
            *[F.lit(0).cast("bigint").alias(c) for c in
              ["match_played", "won", "draw", "lost", "goal_for", "goal_against", "goal_diff", "points"]],
            F.lit(1).cast("bigint").alias("group_position"),
        )
        is_player = F.col("role") == "player"
        self.new_person = people.select(
            "person_id",
            "name",
            F.lit(as_of).alias("date_of_birth"),
            F.lit(None).cast("string").alias("email"),
            F.when(
                is_player,
                F.struct("jersey_no", F.col("position").alias("position_to_play")),
            ).alias("player"),
        )
        self.new_support = people.filter(F.col("role") == "coach").select(
            F.col("person_id").alias("support_id"), "team_id", "tr_id",
            F.lit(COACH).alias("support_type"),
        )
        self.new_roster = people.filter(is_player).select(
            F.col("person_id").alias("player_id"), "team_id", "tr_id"
        )

    def league(self, db: League) -> League:
        return db.replace(
            team=db.team.unionByName(self.new_team),
            tournament_team=db.tournament_team.unionByName(self.new_entries),
            person=db.person.unionByName(self.new_person),
            team_support=db.team_support.unionByName(self.new_support),
            team_player=db.team_player.unionByName(self.new_roster),
        )


def register_teams(db: League, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every person a batch of team posts creates, with their new ids and roles."""
    return RegisteredTeams(db, as_of).people.select(*PERSON_COLUMNS)


def added_tournaments(db: League) -> DataFrame:
    """Tournament posts numbered in seq order after the highest stored id (1 if none)."""
    return next_ids(posts(db.form_post, "tournament", "tournament"), "seq", db.tournament, "tr_id").select(
        "seq", "tr_id", "tr_name", "start_date", "end_date"
    )


def add_tournaments(db: League) -> League:
    """The league with the posted tournaments appended, names and dates as posted."""
    new = added_tournaments(db).drop("seq")
    return db.replace(tournament=db.tournament.unionByName(new))


# The tables a tournament deletion removes rows from, and nothing else.
DELETION_TABLES = ["team_support", "team_player", "tournament_team", "tournament"]


def deleted_ids(db: League) -> DataFrame:
    """Distinct tournament ids named by deletion posts."""
    return (
        db.form_post.filter(F.col("form") == "deletion")
        .select(F.col("deletion.tr_id").alias("tr_id"))
        .filter(F.col("tr_id").isNotNull())
        .distinct()
    )


def delete_tournaments(db: League) -> League:
    """The league without the rows of deleted tournaments in the four tables that hold them.

    Teams, persons, matches, events and join requests stay. An anti-join keeps
    repeated rows repeated.
    """
    gone = deleted_ids(db)
    return db.replace(**{name: db[name].join(gone, "tr_id", "left_anti") for name in DELETION_TABLES})


def deletion_counts(before: League, after: League) -> DataFrame:
    """``table, rows_before, rows_after`` for the four tables a deletion touches."""
    spark = before.spark
    rows = None
    for name in DELETION_TABLES:
        row = spark.range(1).select(
            F.lit(name).alias("table"),
            before[name].select(F.count(F.lit(1))).scalar().alias("rows_before"),
            after[name].select(F.count(F.lit(1))).scalar().alias("rows_after"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
