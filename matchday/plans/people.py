"""People entered several times: finding them, and merging them into one person each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.text import is_blank
from matchday.operators.components import connected_components
from matchday.session import materialize
from matchday.sources.league import League

# Columns that hold a person's id, by table.
PERSON_IDS = {
    "team_player": ["player_id"],
    "team_support": ["support_id"],
    "match_played": ["player_of_match"],
    "match_side": ["player_captain", "player_gk"],
    "match_event": ["player_id"],
}


def _plain(text: str) -> Column:
    """``text`` in lower case without outer or repeated blanks; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, " +", " "))), F.lit(""))


def duplicate_people(db: League) -> DataFrame:
    """Groups of people with the same name who share a team or an e-mail address, also by way of others.

    Everyone who shares a name and a team (or address) is linked to the one
    with the lowest id among them, so a club full of namesakes gives a link
    for each, not one for each pair.
    """
    people = db.person.select("person_id", _plain("name").alias("name"), _plain("email").alias("email")).where("name is not null")
    teams = db.team_player.select(F.col("player_id").alias("person_id"), F.lit("team").alias("kind"), F.col("team_id").cast("string").alias("shared"))
    shared = people.join(teams.distinct(), "person_id").select("person_id", "name", "kind", "shared").union(
        people.where("email is not null").select("person_id", "name", F.lit("email"), "email")
    )
    key = ["name", "kind", "shared"]
    least = shared.groupBy(*key).agg(F.min("person_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(least, key).select(F.col("person_id").alias("node"), F.col("least").alias("other"))
    groups = connected_components(links)
    sizes = groups.groupBy("root").agg(F.count("*").alias("n_people"))
    return groups.join(sizes, "root").select(F.col("node").alias("person_id"), F.col("root").alias("group_id"), "n_people")


class MergedPeople:
    """The league after each group of :func:`duplicate_people` became its lowest person.

    ``people`` is the person table with ``n_merged``, the number of people
    merged into each; ``tables`` holds all tables that name people, with as
    many rows as before. What the one who stays lacks (date of birth, player,
    e-mail) comes from the lowest person of the group that has it.
    """

    def __init__(self, db: League, groups: DataFrame | None = None):
        groups = materialize(duplicate_people(db) if groups is None else groups)
        has = {"date_of_birth": F.col("date_of_birth").isNotNull(), "player": F.col("player").isNotNull(), "email": ~is_blank(F.trim("email"))}
        found = db.person.join(groups, "person_id").groupBy(F.col("group_id").alias("person_id")).agg(
            (F.first("n_people") - 1).alias("n_merged"),
            *[F.min_by(name, F.when(there, F.col("person_id"))).alias(f"_{name}") for name, there in has.items()],
        )
        gone = groups.where("person_id <> group_id").select("person_id", "group_id")
        stay = db.person.join(gone, "person_id", "left_anti").join(found, "person_id", "left")
        self.people = stay.select(
            "person_id", "name",
            *[F.coalesce(f"_{name}", name).alias(name) for name in ("date_of_birth", "email", "player")],
            F.coalesce("n_merged", F.lit(0)).cast("bigint").alias("n_merged"),
        )
        self.tables = {"person": self.people.drop("n_merged")}
        for name, columns in PERSON_IDS.items():
            table = db[name]
            for column in columns:
                table = table.join(gone.toDF(column, "_stays"), column, "left").withColumn(column, F.coalesce("_stays", column)).drop("_stays")
            self.tables[name] = table.select(*db[name].columns)


def merge_people(db: League) -> DataFrame:
    """One row per person who stays after merging, with the number of people merged into each."""
    return MergedPeople(db).people
