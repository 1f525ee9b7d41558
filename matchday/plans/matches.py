"""Match pages: summary, captains, goalkeepers and the event timelines of each side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.dates import DEFAULT_AS_OF, MIDNIGHT, as_date
from matchday.functions.text import null_text, or_default
from matchday.operators.people import players
from matchday.operators.sides import named_matches
from matchday.plans.teams import with_first_tournament
from matchday.sources.league import League

# Marks used in the timeline labels.
BALL = "⚽"
RED = "\U0001f7e5"
YELLOW = "\U0001f7e8"
EN_DASH = "–"
EM_DASH = "—"


def _stoppage(label: str, seconds: Column) -> Column:
    return F.concat(
        F.lit(f"{label} {EN_DASH} "),
        F.when(seconds.isNull(), F.lit("N/A")).otherwise(F.concat(seconds.cast("string"), F.lit("s"))),
    )


def match_summary(db: League, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Header of every match page.

    A match appears only when its teams, venue and best player resolve and one
    of its teams entered an existing tournament; the lowest such tournament
    names the competition.
    """
    matches = named_matches(db.match_played, db.team)
    best = players(db.person).select(
        F.col("person_id").alias("player_of_match"), F.col("name").alias("motm_name")
    )
    venues = db.venue.select("venue_id", F.col("venue_name").alias("venue"))
    resolved = matches.join(venues, "venue_id").join(best, "player_of_match")
    return with_first_tournament(db, resolved).select(
        "match_no",
        "team_id1",
        "team1",
        "team_id2",
        "team2",
        F.col("tr_name").alias("tournament"),
        "play_stage",
        "play_date",
        F.lit(MIDNIGHT).alias("kickoff"),
        "venue",
        F.col("goal_score").alias("score"),
        F.when(F.col("play_date") > as_date(as_of), F.lit("Upcoming")).otherwise(F.lit("FT")).alias(
            "status"
        ),
        F.when(F.col("decided_by") == "N", F.lit("Normal")).otherwise(F.lit("Penalties")).alias(
            "method"
        ),
        F.format_string("%s (%s)", null_text("motm_name"), F.col("player_of_match").cast("string"))
        .alias("motm"),
        "audience",
        F.array(_stoppage("1st", F.col("stop1_sec")), _stoppage("2nd", F.col("stop2_sec"))).alias(
            "stoppage"
        ),
    )


def _together(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by match alone, so that what is made of them per side or match joins where it is."""
    return rows.repartition("match_no")


def _side_person(db: League, id_col: str, out: str) -> DataFrame:
    """Name of the lowest ``id_col`` player recorded per match side."""
    sides = db.match_side.filter(F.col(id_col).isNotNull()).join(
        players(db.person).select(F.col("person_id").alias(id_col), "name"), id_col
    )
    return _together(sides).groupBy("match_no", "team_id").agg(
        F.min(F.struct(id_col, "name"))["name"].alias(out)
    )


def match_captains(db: League) -> DataFrame:
    """Captain's name per match side; the lowest id when a side names several."""
    return _side_person(db, "player_captain", "captain")


def match_goalkeepers(db: League) -> DataFrame:
    """Goalkeeper's name per match side; the lowest id when a side names several."""
    return _side_person(db, "player_gk", "goalkeeper")


def _side_events(db: League, kind: str) -> DataFrame:
    names = players(db.person).select(F.col("person_id").alias("player_id"), "name")
    return _together(db.match_event.filter(F.col("kind") == kind).join(names, "player_id"))


def _by_side(*order: Column) -> Window:
    return Window.partitionBy("match_no", "team_id").orderBy(*order)


def goal_timeline(db: League) -> DataFrame:
    """Each side's goals in minute order, labelled ``⚽ {minute}' {scorer}``."""
    w = _by_side(F.col("minute").asc_nulls_last(), F.col("event_id").asc_nulls_last(),
                 F.col("player_id").asc_nulls_last())
    return _side_events(db, "goal").select(
        "match_no",
        "team_id",
        F.row_number().over(w).cast("bigint").alias("seq"),
        F.col("minute").alias("goal_time"),
        F.col("name").alias("scorer"),
        F.format_string(f"{BALL} %s' %s", null_text("minute"), null_text("name")).alias("label"),
    )


def booking_timeline(db: League) -> DataFrame:
    """Each side's bookings in minute order; exactly ``Y`` is a sending-off."""
    w = _by_side(F.col("minute").asc_nulls_last(), F.col("sent_off").asc_nulls_last(),
                 F.col("player_id").asc_nulls_last())
    red = F.col("sent_off") == "Y"
    return _side_events(db, "booking").select(
        "match_no",
        "team_id",
        F.row_number().over(w).cast("bigint").alias("seq"),
        F.col("minute").alias("booking_time"),
        F.col("name").alias("player"),
        "sent_off",
        F.when(
            red,
            F.format_string(f"%s' {RED} %s {EM_DASH} Sent Off", null_text("minute"), null_text("name")),
        )
        .otherwise(
            F.format_string(
                f"%s' {YELLOW} %s {EM_DASH} Not Sent Off", null_text("minute"), null_text("name")
            )
        )
        .alias("label"),
    )


def substitutions(db: League) -> DataFrame:
    """Pair each player coming on with the side's latest earlier player going off.

    An off row is not used up, so two players coming on after one going off
    both name it; with none earlier, or no name, the partner is ``Unknown``.
    """
    order = [
        F.col("minute").asc_nulls_last(),
        F.when(F.col("in_out") == "O", F.lit(0)).otherwise(F.lit(1)),
        F.col("player_id").asc_nulls_last(),
    ]
    # The struct keeps an off row with a null name distinct from no off row at all.
    off = F.when(F.col("in_out") == "O", F.struct(F.col("name").alias("out_name")))
    earlier = _by_side(*order).rowsBetween(Window.unboundedPreceding, -1)
    paired = _side_events(db, "substitution").withColumn(
        "last_off", F.last(off, ignorenulls=True).over(earlier)
    )
    ons = paired.filter(F.col("in_out") == "I")
    return ons.select(
        "match_no",
        "team_id",
        F.row_number().over(_by_side(*order)).cast("bigint").alias("seq"),
        "minute",
        F.col("name").alias("player_in"),
        or_default(F.col("last_off")["out_name"], "Unknown").alias("player_out"),
    )


def _per_match(df: DataFrame, fields: list[str], name: str, order: str = "team_id") -> DataFrame:
    """One row per match: ``name`` holds the ``fields`` of both sides' rows by ``order``, each with its team."""
    packed = F.struct(order, F.col("team_id").alias("_team"), F.struct(*fields).alias("_row"))
    return df.groupBy("match_no").agg(F.array_sort(F.collect_list(packed)).alias(name))


def match_reports(db: League, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One nested match page per match of :func:`match_summary`.

    Captains, goalkeepers and the three timelines are reduced to one row per
    match, joined to the match and only then split into its sides, so that no
    finished list is moved or made twice; events of a team that is not a side
    of the match are dropped. Missing names are ``N/A``, missing lists ``[]``.
    """
    out = _together(match_summary(db, as_of))
    for part in [
        _per_match(match_captains(db), ["captain"], "captain"),
        _per_match(match_goalkeepers(db), ["goalkeeper"], "goalkeeper"),
        _per_match(goal_timeline(db), ["seq", "goal_time", "scorer", "label"], "goals", "seq"),
        _per_match(booking_timeline(db), ["seq", "booking_time", "player", "sent_off", "label"], "bookings", "seq"),
        _per_match(substitutions(db), ["seq", "minute", "player_in", "player_out"], "subs", "seq"),
    ]:
        out = out.join(part, "match_no", "left")

    def rows(name: str, n: int) -> Column:
        own = F.filter(name, lambda e: e["_team"] == F.col(f"team_id{n}"))
        found = F.transform(own, lambda e: e["_row"])
        return F.coalesce(found, F.array())

    def team(n: int) -> Column:
        return F.struct(
            F.col(f"team{n}").alias("name"),
            *[or_default(F.get(rows(x, n), F.lit(0))[x], "N/A").alias(x) for x in ("captain", "goalkeeper")],
        )

    return out.select(
        "match_no",
        team(1).alias("team1"),
        team(2).alias("team2"),
        "tournament", "play_stage", "play_date", "kickoff", "venue", "score", "status", "method",
        "motm", "audience", "stoppage",
        *[F.struct(*[rows(x, n).alias(f"team{n}") for n in (1, 2)]).alias(x) for x in ("goals", "bookings", "subs")],
    )
