"""Team pages: staff, captain, squad, player statistics, discipline and match lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.codes import COACH, MANAGER, position_label
from matchday.functions.dates import DEFAULT_AS_OF, MIDNIGHT, as_date, long_date, padded_day_label
from matchday.functions.text import or_default
from matchday.operators.people import players, positioned_players
from matchday.operators.sides import match_sides, named_matches
from matchday.sources.league import League

STAT_COLUMNS = ["team_id", "player_id", "player", "position", "jersey_no"]


def team_staff(db: League, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Manager and coach of each team (of ``ids``, or of every team row).

    Each role is the person with the lowest support id among the team's
    support rows of exactly that type, in any tournament. Missing people and
    empty names show as ``N/A``; a missing or unnamed team as ``Unknown``.
    """
    people = db.person.select(F.col("person_id").alias("support_id"), "name")
    support = db.team_support.filter(F.col("support_type").isin(MANAGER, COACH)).join(
        people, "support_id"
    )

    def lowest(kind: str):
        pick = F.when(F.col("support_type") == kind, F.struct("support_id", "name"))
        return F.min(pick)["name"]

    staff = support.groupBy("team_id").agg(
        lowest(MANAGER).alias("manager"), lowest(COACH).alias("coach")
    )
    if ids is None:
        keys = db.team.select("team_id")
    elif isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("team_id")).distinct()
    else:
        keys = db.spark.createDataFrame([(int(i),) for i in sorted(set(ids))], "team_id bigint")
    return (
        keys.join(db.team, "team_id", "left")
        .join(staff, "team_id", "left")
        .select(
            "team_id",
            or_default("team_name", "Unknown").alias("team_name"),
            or_default("manager", "N/A").alias("manager"),
            or_default("coach", "N/A").alias("coach"),
        )
    )


def current_captain(db: League) -> DataFrame:
    """Captain in each team's highest-numbered match (lowest id on a tie), else ``N/A``."""
    captains = db.match_side.join(
        players(db.person).select(F.col("person_id").alias("player_captain"), "name"),
        "player_captain",
    )
    latest = captains.groupBy("team_id").agg(
        F.max(
            F.struct("match_no", (-F.col("player_captain")).alias("lowest_id"), "name")
        )["name"].alias("captain")
    )
    return db.team.select("team_id").join(latest, "team_id", "left").select(
        "team_id", or_default("captain", "N/A").alias("captain")
    )


def squad(db: League) -> DataFrame:
    """Each team's players once each, by known position, marked if they ever captained it."""
    roster = db.team_player.select("team_id", "player_id").distinct()
    people = positioned_players(db.person).select(
        F.col("person_id").alias("player_id"),
        F.col("position_to_play").alias("position"),
        F.col("name").alias("player"),
        "jersey_no",
    )
    ever = (
        db.match_side.select("team_id", F.col("player_captain").alias("player_id"))
        .distinct()
        .withColumn("captained", F.lit(True))
    )
    return (
        roster.join(people, "player_id")
        .join(ever, ["team_id", "player_id"], "left")
        .select(
            "team_id",
            "position",
            "player_id",
            "player",
            "jersey_no",
            F.when(F.col("captained"), F.lit("Captain")).otherwise(F.lit("Player")).alias("role"),
        )
    )


def _with_player(counts: DataFrame, db: League) -> DataFrame:
    """Attach name, position label and jersey of players with a known position."""
    people = positioned_players(db.person).select(
        F.col("person_id").alias("player_id"),
        F.col("name").alias("player"),
        position_label(F.col("position_to_play")).alias("position"),
        "jersey_no",
    )
    return counts.join(people, "player_id")


def _event_stat(db: League, events: DataFrame, out: str) -> DataFrame:
    """Count ``events`` per (team, player) before joining the player details."""
    counts = events.groupBy("team_id", "player_id").agg(F.count(F.lit(1)).alias(out))
    return _with_player(counts, db).select(*STAT_COLUMNS, out)


def goal_rows(db: League) -> DataFrame:
    me = db.match_event
    return me.filter((F.col("kind") == "goal") & F.col("event_id").isNotNull())


def assist_rows(db: League) -> DataFrame:
    me = db.match_event
    return me.filter((F.col("kind") == "assist") & F.col("event_id").isNotNull())


def yellow_rows(db: League) -> DataFrame:
    return db.match_event.filter((F.col("kind") == "booking") & (F.col("sent_off") == "N"))


def red_rows(db: League) -> DataFrame:
    return db.match_event.filter((F.col("kind") == "booking") & (F.col("sent_off") == "Y"))


def player_goals(db: League) -> DataFrame:
    """Goals per event team and player; read by goals descending, then name."""
    return _event_stat(db, goal_rows(db), "goals").orderBy(
        F.col("goals").desc(), F.col("player").asc_nulls_last(), "team_id", "player_id"
    )


def player_assists(db: League) -> DataFrame:
    """Assists per event team and player; read by assists descending, then name."""
    return _event_stat(db, assist_rows(db), "assists").orderBy(
        F.col("assists").desc(), F.col("player").asc_nulls_last(), "team_id", "player_id"
    )


def yellow_cards(db: League) -> DataFrame:
    """Yellow cards (``sent_off`` exactly ``N``) per event team and player."""
    return _event_stat(db, yellow_rows(db), "yellow").orderBy(
        F.col("yellow").desc(), F.col("player").asc_nulls_last(), "team_id", "player_id"
    )


def _cards_in_matches(db: League) -> DataFrame:
    """Red cards of positioned players in existing matches, with date and opponent."""
    matches = named_matches(db.match_played, db.team).select(
        "match_no", "play_date", "team_id1", "team_id2", "team1", "team2"
    )
    cards = red_rows(db).select("match_no", "team_id", "player_id").join(matches, "match_no")
    return cards.withColumn(
        "opponent",
        F.when(F.col("team_id") == F.col("team_id1"), F.col("team2")).otherwise(F.col("team1")),
    )


def _card_lines(db: League, entries: DataFrame) -> DataFrame:
    """Group card entries (with date, opponent, competition) per team and player."""
    detail = F.struct(
        F.col("play_date").alias("date"), "opponent", F.col("tr_name").alias("competition")
    )
    lines = entries.groupBy("team_id", "player_id").agg(
        F.count(F.lit(1)).alias("total_red_cards"),
        F.sort_array(F.collect_list(detail), asc=False).alias("details"),
    )
    return _with_player(lines, db).select(*STAT_COLUMNS, "total_red_cards", "details")


def red_cards(db: League, dedupe: bool = False) -> DataFrame:
    """Red cards counted once per membership of either team of the match.

    A card in a match between two entrants of one tournament counts twice, as
    on the application's team page. Read by count descending. With ``dedupe``
    each booking counts once instead (see :func:`red_cards_once`).
    """
    if dedupe:
        return red_cards_once(db)
    memberships = db.tournament_team.select("team_id", "tr_id").join(
        db.tournament.select("tr_id", "tr_name"), "tr_id"
    )
    cards = _cards_in_matches(db).withColumn(
        "side", F.explode(F.array_distinct(F.array("team_id1", "team_id2")))
    )
    entries = cards.join(
        memberships.select(F.col("team_id").alias("side"), "tr_name"), "side"
    )
    return _card_lines(db, entries).orderBy(
        F.col("total_red_cards").desc(), "team_id", "player_id"
    )


def with_first_tournament(db: League, matches: DataFrame) -> DataFrame:
    """``matches`` with ``tr_id, tr_name`` of the lowest existing tournament either team entered.

    Rows need both team ids; those whose teams entered none drop out. Each
    team's lowest tournament is found once, so a row needs two lookups instead
    of a join with every membership of both teams.
    """
    lowest = (
        db.tournament_team.select("team_id", "tr_id")
        .join(db.tournament.select("tr_id"), "tr_id", "left_semi")
        .groupBy("team_id")
        .agg(F.min("tr_id").alias("first_tr"))
    )
    l1 = lowest.select(F.col("team_id").alias("team_id1"), F.col("first_tr").alias("tr1"))
    l2 = lowest.select(F.col("team_id").alias("team_id2"), F.col("first_tr").alias("tr2"))
    return (
        matches.join(l1, "team_id1", "left")
        .join(l2, "team_id2", "left")
        .select(*matches.columns, F.least("tr1", "tr2").alias("tr_id"))
        .filter(F.col("tr_id").isNotNull())
        .join(db.tournament.select("tr_id", "tr_name"), "tr_id")
    )


def _red_cards_once_lines(db: League) -> DataFrame:
    return _card_lines(db, with_first_tournament(db, _cards_in_matches(db)))


def red_cards_once(db: League) -> DataFrame:
    """Red cards counted once per booking, each with its match's first tournament."""
    return _red_cards_once_lines(db).orderBy(
        F.col("total_red_cards").desc(), "team_id", "player_id"
    )


def _event_counts_by_player(db: League, with_player: bool = True) -> DataFrame:
    """Goals, assists and yellow cards per (team, player) from one pass over the events."""
    counted = {
        "goals": (F.col("kind") == "goal") & F.col("event_id").isNotNull(),
        "assists": (F.col("kind") == "assist") & F.col("event_id").isNotNull(),
        "yellow": (F.col("kind") == "booking") & (F.col("sent_off") == "N"),
    }
    any_kind = counted["goals"] | counted["assists"] | counted["yellow"]
    counts = (
        db.match_event.filter(any_kind)
        .groupBy("team_id", "player_id")
        .agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in counted.items()])
    )
    if not with_player:
        return counts
    return _with_player(counts, db).select(*STAT_COLUMNS, *counted)


def player_stat_lines(db: League) -> DataFrame:
    """Goals, assists, yellow and red cards (once per booking) per team and player.

    Goals, assists and yellow cards come from one pass over the events with
    conditional counts; red cards need the match and tournament joins of
    :func:`red_cards_once`. Players are attached once, at the end.
    """
    zero = F.lit(0).cast("bigint")
    others = _event_counts_by_player(db, with_player=False).withColumn("red", zero)
    red = _red_cards_once_lines(db).select(
        "team_id", "player_id", zero.alias("goals"), zero.alias("assists"), zero.alias("yellow"),
        F.col("total_red_cards").alias("red"),
    )
    totals = others.unionByName(red).groupBy("team_id", "player_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("goals", "assists", "yellow", "red")]
    )
    return _with_player(totals, db).select(*STAT_COLUMNS, "goals", "assists", "yellow", "red")


def _matches_by_side(db: League, as_of: dt.date) -> DataFrame:
    """One row per match and side, with the match's labels, score and status on ``as_of``."""
    played = F.col("play_date") < as_date(as_of)
    matches = named_matches(db.match_played, db.team)
    return match_sides(matches, "play_date", "team1", "team2", "play_stage", "goal_score").select(
        "team_id",
        "match_no",
        "play_date",
        padded_day_label(F.col("play_date")).alias("formatted_date"),
        long_date(F.col("play_date")).alias("date_readable"),
        "team1",
        "team2",
        "play_stage",
        F.when(played, F.col("goal_score")).otherwise(F.lit(MIDNIGHT)).alias("score"),
        F.when(played, F.lit("FT")).otherwise(F.lit("Upcoming")).alias("status"),
    )


def team_matches(
    db: League, as_of: dt.date = DEFAULT_AS_OF, ordered: bool = False, descending: bool = False
) -> DataFrame:
    """Every match of each team, repeated for every tournament the team entered.

    A match before ``as_of`` is ``FT`` with its score; otherwise ``Upcoming``
    with the kick-off time shown as the score. With ``ordered`` a team's rows
    read by date (newest first with ``descending``).
    """
    memberships = db.tournament_team.select("team_id", "tr_id").join(
        db.tournament.select("tr_id", F.col("tr_name").alias("tournament")), "tr_id"
    )
    out = _matches_by_side(db, as_of).join(memberships, "team_id").select(
        "team_id", "match_no", "tr_id", "play_date", "formatted_date", "date_readable",
        "tournament", "team1", "team2", "play_stage", "score", "status",
    )
    if not ordered:
        return out
    date = F.col("play_date").desc() if descending else F.col("play_date").asc()
    return out.orderBy("team_id", date, "match_no", "tr_id")


def _per_team(df: DataFrame, sort: list[Column], fields: list[str], lists: dict[str, Column]) -> DataFrame:
    """One row per team with one sorted list per entry of ``lists``.

    ``lists`` maps a list name to the condition its rows meet, so several
    lists come from one aggregation. ``sort`` holds plain values compared
    ascending (nulls first): a descending key is given negated and a
    nulls-last key is preceded by its ``isNull()``.
    """
    packed = F.struct(*sort, F.struct(*fields).alias("_row"))
    return df.groupBy("team_id").agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.when(cond, packed))), lambda e: e["_row"]
            ).alias(name)
            for name, cond in lists.items()
        ]
    )


def team_reports(db: League, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One nested team page per team row: staff, captain, squad, tournaments, matches and statistics.

    Each part is reduced to one row per team before the parts are joined, so
    they cannot multiply one another; empty parts are ``[]``. The four
    position lists come from one aggregation of the squad, and the goal,
    assist and yellow-card lists from one pass over the events. ``matches``
    holds each match once, by date and as it stands on ``as_of``; with every
    entry of ``tournaments`` it gives the rows of :func:`team_matches`.
    """
    positions = {"goalkeepers": "GK", "defenders": "DF", "midfielders": "MF", "forwards": "FD"}
    squads = _per_team(
        squad(db).select("team_id", "position", "player_id", F.col("player").alias("name"),
                         F.col("jersey_no").alias("jersey"), "role"),
        [F.col("player_id")],
        ["player_id", "name", "jersey", "role"],
        {name: F.col("position") == code for name, code in positions.items()},
    )
    tours = _per_team(
        db.tournament_team.select("team_id", "tr_id").join(
            db.tournament.select("tr_id", "tr_name", "start_date"), "tr_id"
        ),
        [F.col("start_date").isNotNull(), -F.unix_date(F.col("start_date")), F.col("tr_id")],
        ["tr_id", "tr_name"],
        {"tournaments": F.lit(True)},
    )
    match_fields = [
        "match_no", "play_date", "formatted_date", "date_readable", "team1", "team2", "play_stage", "score", "status",
    ]
    played = _per_team(
        _matches_by_side(db, as_of), [F.col("play_date"), F.col("match_no")], match_fields, {"matches": F.lit(True)}
    )
    stat_sort = [-F.col("value"), F.col("name").isNull(), F.col("name"), F.col("player_id")]
    stat_fields = ["player_id", "name", "position", "jersey_no", "value"]
    counts = _event_counts_by_player(db).select(
        "team_id", "player_id", F.col("player").alias("name"), "position", "jersey_no",
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"))
            for kind in ("goals", "assists", "yellow")
        ])).alias("_stat"),
    ).select("*", "_stat.kind", "_stat.value").drop("_stat")
    counted = _per_team(
        counts.filter(F.col("value") > 0), stat_sort, stat_fields,
        {kind: F.col("kind") == kind for kind in ("goals", "assists", "yellow")},
    )
    reds = _per_team(
        red_cards(db).select("team_id", "player_id", F.col("player").alias("name"), "position",
                             "jersey_no", F.col("total_red_cards").alias("value"), "details"),
        stat_sort, [*stat_fields, "details"], {"red": F.lit(True)},
    )
    out = team_staff(db).join(current_captain(db), "team_id", "left")
    for part in [squads, tours, played, counted, reds]:
        out = out.join(part, "team_id", "left")
    types = {f.name: f.dataType for f in out.schema.fields}

    def listed(name: str) -> Column:
        return F.coalesce(F.col(name), F.array().cast(types[name]))

    return out.select(
        "team_id",
        F.col("team_name").alias("name"),
        "manager",
        "coach",
        "captain",
        F.struct(*[listed(n).alias(n) for n in positions]).alias("players"),
        listed("tournaments").alias("tournaments"),
        listed("matches").alias("matches"),
        F.struct(*[listed(n).alias(n) for n in ["goals", "assists", "yellow", "red"]]).alias("stats"),
    )
