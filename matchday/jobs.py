"""Runnable jobs: each takes a Spark session and a league folder and returns a DataFrame.

A league folder holds one Parquet table per name (``{folder}/match_played.parquet``
and so on), or is a snapshot another job published, which builds on the
folder it names. These functions open it with declared schemas and call the
plan functions; parameters keep the defaults the pages use. Jobs that publish
tables take a ``target`` folder and default to a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.dates import DEFAULT_AS_OF
from matchday.plans import (
    accounts,
    catalog,
    discipline,
    forecasts,
    matches,
    people,
    post_log,
    ratings,
    registration,
    requests,
    results,
    schedule,
    teams,
    tournaments,
    upkeep,
)
from matchday.session import fresh_dir, materialize
from matchday.sources.accounts import read_accounts, write_accounts
from matchday.sources.platform import ImportedTables
from matchday.sources.schemas import TABLES
from matchday.sources.snapshot import (
    APPLIED,
    applied_posts,
    export_json,
    open_league,
    path_exists,
    publish,
    read_snapshot,
    snapshot_chain,
)
from matchday.streaming import requests as request_stream
from matchday.streaming import scoreboard as scoreboard_stream
from matchday.streaming import standings as standings_stream


def _publish_one(spark: SparkSession, job: str, name: str, df: DataFrame, target: str | None):
    """Publish ``df`` as table ``name`` of a new folder and return it read back from there."""
    target = target or fresh_dir(spark, job)
    publish(spark, {name: df}, target)
    return spark.read.parquet(f"{target}/{name}.parquet")


# Catalogue


def list_tournaments(spark: SparkSession, source: str, order_by: str | None = None) -> DataFrame:
    """Run :func:`matchday.plans.catalog.list_tournaments` on the league at ``source``."""
    return catalog.list_tournaments(open_league(spark, source), order_by)


def tournament_info(spark: SparkSession, source: str, ids=None) -> DataFrame:
    """Run :func:`matchday.plans.catalog.tournament_info` on the league at ``source``."""
    return catalog.tournament_info(open_league(spark, source), ids)


def tournament_teams(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.catalog.tournament_teams` on the league at ``source``."""
    return catalog.tournament_teams(open_league(spark, source))


def available_venues(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.catalog.available_venues` on the league at ``source``."""
    return catalog.available_venues(open_league(spark, source))


def team_players(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.catalog.team_players` on the league at ``source``."""
    return catalog.team_players(open_league(spark, source))


def team_tournaments(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.catalog.team_tournaments` on the league at ``source``."""
    return catalog.team_tournaments(open_league(spark, source))


# Tournament pages


def standings(spark: SparkSession, source: str, split_ties: bool = False) -> DataFrame:
    """Run :func:`matchday.plans.tournaments.standings` on the league at ``source``."""
    return tournaments.standings(open_league(spark, source), split_ties)


def fixtures(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, descending: bool = False
) -> DataFrame:
    """Run :func:`matchday.plans.tournaments.fixtures` on the league at ``source``."""
    return tournaments.fixtures(open_league(spark, source), as_of, descending=descending)


def top_scorers(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Run :func:`matchday.plans.tournaments.top_scorers` on the league at ``source``."""
    return tournaments.top_scorers(open_league(spark, source), k)


def top_assists(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Run :func:`matchday.plans.tournaments.top_assists` on the league at ``source``."""
    return tournaments.top_assists(open_league(spark, source), k)


# Day view, calendar and reminders


def match_schedule(spark: SparkSession, source: str, on: dt.date | None = None) -> DataFrame:
    """Run :func:`matchday.plans.schedule.match_schedule` on the league at ``source``."""
    return schedule.match_schedule(open_league(spark, source), on)


def match_cards(spark: SparkSession, source: str, on: dt.date | None = None) -> DataFrame:
    """Run :func:`matchday.plans.schedule.match_cards` on the league at ``source``."""
    return schedule.match_cards(open_league(spark, source), on)


def match_calendar(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 20
) -> DataFrame:
    """Run :func:`matchday.plans.schedule.match_calendar` on the league at ``source``."""
    return schedule.match_calendar(open_league(spark, source), as_of, days)


def matches_due(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run :func:`matchday.plans.schedule.matches_due` on the league at ``source``."""
    return schedule.matches_due(open_league(spark, source), as_of)


def reminder_recipients(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Run :func:`matchday.plans.schedule.reminder_recipients` on the league at ``source``."""
    return schedule.reminder_recipients(open_league(spark, source), as_of)


def daily_reminder_outbox(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Build the day's outbox and write it as table ``reminder_outbox`` of ``target``."""
    outbox = schedule.daily_reminder_outbox(open_league(spark, source), as_of)
    return _publish_one(spark, "reminder-outbox", "reminder_outbox", outbox, target)


def reminder_outbox_all_days(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Every day's reminder rows; with ``target`` also written there, one folder per play date.

    A backfill can then hand each day's folder to the mailer exactly as the
    daily job would have written it.
    """
    outbox = schedule.reminder_outbox_all_days(open_league(spark, source))
    if target is None:
        return outbox
    outbox.write.mode("errorifexists").partitionBy("play_date").parquet(target)
    return spark.read.parquet(target).select(*outbox.columns)


# Team pages


def team_staff(spark: SparkSession, source: str, ids=None) -> DataFrame:
    """Run :func:`matchday.plans.teams.team_staff` on the league at ``source``."""
    return teams.team_staff(open_league(spark, source), ids)


def current_captain(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.current_captain` on the league at ``source``."""
    return teams.current_captain(open_league(spark, source))


def squad(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.squad` on the league at ``source``."""
    return teams.squad(open_league(spark, source))


def player_goals(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.player_goals` on the league at ``source``."""
    return teams.player_goals(open_league(spark, source))


def player_assists(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.player_assists` on the league at ``source``."""
    return teams.player_assists(open_league(spark, source))


def yellow_cards(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.yellow_cards` on the league at ``source``."""
    return teams.yellow_cards(open_league(spark, source))


def red_cards(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.red_cards` on the league at ``source``."""
    return teams.red_cards(open_league(spark, source))


def red_cards_once(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.red_cards_once` on the league at ``source``."""
    return teams.red_cards_once(open_league(spark, source))


def player_stat_lines(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.teams.player_stat_lines` on the league at ``source``."""
    return teams.player_stat_lines(open_league(spark, source))


def team_matches(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, descending: bool = False
) -> DataFrame:
    """Run :func:`matchday.plans.teams.team_matches` on the league at ``source``.

    Rows come in no set order unless ``descending`` asks for the newest first.
    """
    return teams.team_matches(open_league(spark, source), as_of, ordered=descending, descending=descending)


def team_reports(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run :func:`matchday.plans.teams.team_reports` on the league at ``source``."""
    return teams.team_reports(open_league(spark, source), as_of)


# Match pages


def match_summary(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run :func:`matchday.plans.matches.match_summary` on the league at ``source``."""
    return matches.match_summary(open_league(spark, source), as_of)


def match_captains(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.matches.match_captains` on the league at ``source``."""
    return matches.match_captains(open_league(spark, source))


def match_goalkeepers(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.matches.match_goalkeepers` on the league at ``source``."""
    return matches.match_goalkeepers(open_league(spark, source))


def goal_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.matches.goal_timeline` on the league at ``source``."""
    return matches.goal_timeline(open_league(spark, source))


def booking_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.matches.booking_timeline` on the league at ``source``."""
    return matches.booking_timeline(open_league(spark, source))


def substitutions(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.matches.substitutions` on the league at ``source``."""
    return matches.substitutions(open_league(spark, source))


def match_reports(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run :func:`matchday.plans.matches.match_reports` on the league at ``source``."""
    return matches.match_reports(open_league(spark, source), as_of)


# Results


def result_deltas(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.results.result_deltas` on the league at ``source``."""
    return results.result_deltas(open_league(spark, source))


def record_match_results(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Validate and record result posts; publish a snapshot with the changed tables.

    The snapshot holds tournament_team after the batch, the rows appended to
    match_played and match_side, and ``result_outcomes`` (seq, match_no,
    error) for every post, rejected ones included. Its other tables come
    from ``source``.
    """
    db = open_league(spark, source)
    recorded = results.RecordedResults(db)
    target = target or fresh_dir(spark, "record-match-results")
    publish(
        spark,
        {
            "tournament_team": recorded.tournament_team,
            "result_outcomes": recorded.outcomes,
            APPLIED: applied_posts(db, "result"),
        },
        target,
        base=source,
        added={"match_played": recorded.new_matches, "match_side": recorded.new_sides},
    )
    return spark.read.parquet(f"{target}/result_outcomes.parquet")


def recorded_matches(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.results.recorded_matches` on the league at ``source``."""
    return results.recorded_matches(open_league(spark, source))


def apply_results(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.results.apply_results` on the league at ``source``."""
    return results.apply_results(open_league(spark, source))


def standings_after_results(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.results.standings_after_results` on the league at ``source``."""
    return results.standings_after_results(open_league(spark, source))


# Join requests


def submit_join_requests(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Judge request posts; publish the accepted ones as pending rows added to player_request.

    ``request_outcomes`` (seq, request_id, error) in the snapshot keeps every
    post, rejected ones with their message.
    """
    db = open_league(spark, source)
    submitted = requests.SubmittedRequests(db)
    target = target or fresh_dir(spark, "submit-join-requests")
    publish(
        spark,
        {"request_outcomes": submitted.outcomes, APPLIED: applied_posts(db, "request")},
        target,
        base=source,
        added={"player_request": submitted.new_requests},
    )
    return spark.read.parquet(f"{target}/request_outcomes.parquet")


def decide_join_requests(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply approvals and rejections; publish player_request and the added people and roster rows."""
    db = open_league(spark, source)
    decided = requests.Decisions(db)
    target = target or fresh_dir(spark, "decide-join-requests")
    publish(
        spark,
        {
            "player_request": decided.player_request,
            "approvals": decided.approvals,
            APPLIED: applied_posts(db, "approve", "reject"),
        },
        target,
        base=source,
        added={"person": decided.new_people, "team_player": decided.new_roster},
    )
    return spark.read.parquet(f"{target}/approvals.parquet")


def player_request_history(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.requests.player_request_history` on the league at ``source``."""
    return requests.player_request_history(open_league(spark, source))


def pending_requests(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.requests.pending_requests` on the league at ``source``."""
    return requests.pending_requests(open_league(spark, source))


# Registration


def register_teams(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Register posted teams; publish the rows added to five tables and the new people."""
    db = open_league(spark, source)
    registered = registration.RegisteredTeams(db, as_of)
    target = target or fresh_dir(spark, "register-teams")
    publish(
        spark,
        {
            "registered_people": registered.people.select(*registration.PERSON_COLUMNS),
            APPLIED: applied_posts(db, "team"),
        },
        target,
        base=source,
        added={
            "team": registered.new_team,
            "tournament_team": registered.new_entries,
            "person": registered.new_person,
            "team_support": registered.new_support,
            "team_player": registered.new_roster,
        },
    )
    return spark.read.parquet(f"{target}/registered_people.parquet")


def add_tournaments(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Create posted tournaments; publish them as rows added to the tournament table."""
    db = open_league(spark, source)
    added = registration.added_tournaments(db)
    target = target or fresh_dir(spark, "add-tournaments")
    publish(
        spark,
        {"added_tournaments": added, APPLIED: applied_posts(db, "tournament")},
        target,
        base=source,
        added={"tournament": added.drop("seq")},
    )
    return spark.read.parquet(f"{target}/added_tournaments.parquet")


def delete_tournaments(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Delete posted tournaments from the four tables that hold them; publish those tables."""
    db = open_league(spark, source)
    after = registration.delete_tournaments(db)
    target = target or fresh_dir(spark, "delete-tournaments")
    tables = {name: after[name] for name in registration.DELETION_TABLES}
    publish(spark, tables | {APPLIED: applied_posts(db, "deletion")}, target, base=source)
    return registration.deletion_counts(db, read_snapshot(spark, target))


# All forms together


def apply_all_posts(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Apply every post of every form in order; publish all changed tables, the accounts and each post's outcome.

    Accounts are those of the newest snapshot under ``source`` that has any.
    """
    db = open_league(spark, source)
    stores = [path for folder in snapshot_chain(spark, source) if path_exists(spark, path := f"{folder}/accounts.parquet")]
    log = post_log.PostLog(db, spark.read.parquet(stores[0]) if stores else None, as_of)
    target = target or fresh_dir(spark, "apply-all-posts")
    publish(
        spark,
        {**log.tables, "accounts": log.accounts, "post_outcomes": log.outcomes, APPLIED: applied_posts(db, *post_log.FORMS)},
        target,
        base=source,
        added=log.added,
    )
    return spark.read.parquet(f"{target}/post_outcomes.parquet")


# Upkeep


def dangling_references(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.upkeep.dangling_references` on the league at ``source``."""
    return upkeep.dangling_references(open_league(spark, source))


def rebuild_standings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild all standings counters from the matches; publish tournament_team and the report on what had drifted."""
    db = open_league(spark, source)
    rebuilt = materialize(upkeep.rebuilt_counters(db))
    target = target or fresh_dir(spark, "rebuild-standings")
    publish(
        spark,
        {"tournament_team": rebuilt.drop("stored"), "standings_drift": upkeep.drift(rebuilt)},
        target,
        base=source,
    )
    return spark.read.parquet(f"{target}/standings_drift.parquet")


def duplicate_people(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.people.duplicate_people` on the league at ``source``."""
    return people.duplicate_people(open_league(spark, source))


def merge_people(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge people entered several times; publish all tables that name people, and who absorbed how many."""
    merged = people.MergedPeople(open_league(spark, source))
    target = target or fresh_dir(spark, "merge-people")
    publish(spark, {**merged.tables, "merged_people": merged.people}, target, base=source)
    return spark.read.parquet(f"{target}/merged_people.parquet")


# Planning and discipline


def suspensions(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.discipline.suspensions` on the league at ``source``."""
    return discipline.suspensions(open_league(spark, source))


def draw_fixtures(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.forecasts.draw_fixtures` on the league at ``source``."""
    return forecasts.draw_fixtures(open_league(spark, source))


def title_odds(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.forecasts.title_odds` on the league at ``source``."""
    return forecasts.title_odds(open_league(spark, source))


def team_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.ratings.team_ratings` on the league at ``source``."""
    return ratings.team_ratings(open_league(spark, source))


# Accounts


def register_accounts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply sign-ups to an empty store; write the store and the judged sign-ups."""
    store = accounts.AccountStore(open_league(spark, source))
    target = target or fresh_dir(spark, "register-accounts")
    write_accounts(store.registered, f"{target}/accounts")
    publish(spark, {"signups": store.signups}, f"{target}/outcomes")
    return spark.read.parquet(f"{target}/outcomes/signups.parquet")


def promote_accounts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply promotions after all sign-ups; write the updated store."""
    store = accounts.AccountStore(open_league(spark, source))
    target = target or fresh_dir(spark, "promote-accounts")
    write_accounts(store.accounts, f"{target}/accounts")
    publish(spark, {"promotions": store.promotions}, f"{target}/outcomes")
    return spark.read.parquet(f"{target}/outcomes/promotions.parquet")


def account_directory(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`matchday.plans.accounts.account_directory` on the league at ``source``."""
    return accounts.account_directory(open_league(spark, source))


def load_account_store(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the store from the posts, write it as JSON arrays and read it back.

    The read uses the declared account schema, as any copy of the
    application's JSON store would be read.
    """
    store = accounts.AccountStore(open_league(spark, source))
    target = target or fresh_dir(spark, "account-store")
    write_accounts(store.accounts, f"{target}/accounts")
    return read_accounts(spark, f"{target}/accounts")


# Snapshots and exports


def load_league_snapshot(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Read the twelve tables strictly by their declared schemas and publish them together.

    A file whose columns or types differ from the declaration fails the job.
    Returns ``table, row_count`` counted from the published files.
    """
    db = read_snapshot(spark, source, strict=True)
    tables = {name: db[name] for name in TABLES}
    target = target or fresh_dir(spark, "league-snapshot")
    publish(spark, tables, target)
    rows = None
    for name in TABLES:
        row = spark.read.parquet(f"{target}/{name}.parquet").select(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("row_count")
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def import_platform_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Publish the league tables that the platform's own ``tables`` hold, and the assists whose goal is missing.

    See :class:`matchday.sources.platform.ImportedTables`. Returns the
    imported match events.
    """
    found = ImportedTables(tables)
    target = target or fresh_dir(spark, "import-platform-tables")
    names = ["match_event", "person", "match_side", "lost_assists"]
    publish(spark, {name: getattr(found, name) for name in names}, target)
    return spark.read.parquet(f"{target}/match_event.parquet")


def publish_tournament_reports(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Build every tournament page, store it, and export it as JSON with nulls kept."""
    reports = tournaments.tournament_reports(open_league(spark, source), as_of)
    target = target or fresh_dir(spark, "tournament-reports")
    publish(spark, {"tournament_reports": reports}, target)
    stored = spark.read.parquet(f"{target}/tournament_reports.parquet")
    export_json(stored, f"{target}/json")
    return stored


# Streams


def stream_standings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run the standings stream over the posts available now; rerun with ``target`` to resume."""
    return standings_stream.stream_standings(spark, source, target)


def stream_join_requests(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run the join-request stream over the posts available now; rerun with ``target`` to resume."""
    return request_stream.stream_join_requests(spark, source, target)


def stream_scoreboard(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run the scoreboard stream over the match events available now; rerun with ``target`` to resume."""
    return scoreboard_stream.stream_scoreboard(spark, source, target)
