"""Round trips of the sources and sinks: strict reads, snapshots, JSON exports, account store."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import LEAGUE_TABLES
from leagues import league, post
from matchday import jobs
from matchday.plans import accounts
from matchday.sources.accounts import read_accounts, write_accounts
from matchday.sources.league import SchemaMismatch, read_table, table_path
from matchday.sources.snapshot import export_json, publish, read_snapshot


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_strict_read_rejects_a_changed_type(spark):
    folder = scratch()
    spark.createDataFrame([(1, "x")], "team_id int, team_name string").write.parquet(
        table_path(folder, "team")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "team", strict=True)


def test_snapshot_keeps_every_row_and_refuses_to_overwrite(spark, odd):
    target = scratch() + "/snap"
    counts = {r["table"]: r["row_count"] for r in jobs.load_league_snapshot(spark, odd, target).collect()}
    for name in LEAGUE_TABLES:
        assert counts[name] == spark.read.parquet(table_path(odd, name)).count()
    assert not [p for p in os.listdir(os.path.dirname(target)) if "staging" in p]
    with pytest.raises(FileExistsError):
        publish(spark, {"team": read_table(spark, odd, "team")}, target)
    again = read_snapshot(spark, target)
    assert Counter(spark_rows(again.match_event)) == Counter(spark_rows(read_table(spark, odd, "match_event")))


def test_layered_snapshot_reads_unchanged_tables_from_its_base(spark, small):
    target = scratch() + "/added"
    added = jobs.add_tournaments(spark, small, target)
    snap = read_snapshot(spark, target)
    before = read_table(spark, small, "tournament").count()
    assert snap.tournament.count() == before + added.count()
    assert snap.match_event.count() == read_table(spark, small, "match_event").count()


def test_json_export_writes_nulls(spark):
    out = scratch() + "/json"
    df = spark.createDataFrame([(1, None, [])], "tr_id bigint, tr_name string, fixtures array<string>")
    export_json(df, out)
    lines = [line for f in os.listdir(out) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert json.loads(lines[0]) == {"tr_id": 1, "tr_name": None, "fixtures": []}


def test_reports_export_as_json_with_the_stored_rows(spark, small):
    target = scratch() + "/reports"
    reports = jobs.publish_tournament_reports(spark, small, target=target)
    exported = spark.read.json(f"{target}/json")
    assert exported.count() == reports.count() == read_table(spark, small, "tournament").count()
    flat = jobs.standings(spark, small).groupBy("tr_id").count()
    nested = reports.select("tr_id", F.size("standings").alias("count"))
    assert Counter(spark_rows(flat)) == Counter(spark_rows(nested.filter(F.col("count") > 0)))


def test_account_store_round_trip(spark):
    # Made-up sign-ups for the test.
    db = league(
        spark,
        form_post=[post(1, "signup", signup=("u1", "User One", None)),
                   post(2, "signup", signup=("u2", None, "u2@example.org")),
                   post(3, "promotion", promotion=("u2",))],
    )
    store = accounts.AccountStore(db).accounts
    path = scratch() + "/accounts"
    write_accounts(store.repartition(2), path)
    for name in os.listdir(path):
        if name.startswith("part-"):
            json.load(open(os.path.join(path, name)))
    back = read_accounts(spark, path)
    assert Counter(spark_rows(back)) == Counter(spark_rows(store))


def test_account_reader_ignores_extra_fields(spark):
    path = os.path.join(scratch(), "users.json")
    # Made-up account records; the password field must not be read.
    with open(path, "w") as fh:
        json.dump([{"username": "a", "password": "not-a-real-secret", "fullname": "A", "email": None,
                    "role": "admin"}], fh)
    back = read_accounts(spark, path)
    assert back.columns == ["username", "fullname", "email", "role"]
    assert back.collect()[0]["role"] == "admin"


def test_delete_tournaments_touches_only_four_tables(spark, small):
    target = scratch() + "/deleted"
    counts = {r["table"]: (r["rows_before"], r["rows_after"])
              for r in jobs.delete_tournaments(spark, small, target).collect()}
    assert set(counts) == {"team_support", "team_player", "tournament_team", "tournament"}
    snap = read_snapshot(spark, target)
    assert snap.match_played.count() == read_table(spark, small, "match_played").count()
    assert snap.tournament.count() == counts["tournament"][1]


def test_backfill_outbox_is_written_per_play_date(spark, small):
    target = scratch() + "/outbox"
    written = jobs.reminder_outbox_all_days(spark, small, target)
    assert Counter(spark_rows(written)) == Counter(spark_rows(jobs.reminder_outbox_all_days(spark, small)))
    assert any(name.startswith("play_date=") for name in os.listdir(target))


def test_snapshots_chain_added_rows_onto_their_base(spark, small):
    first = scratch() + "/results"
    jobs.record_match_results(spark, small, first)
    assert not os.path.exists(f"{first}/match_played.parquet")
    assert os.path.exists(f"{first}/match_played.added.parquet")
    second = scratch() + "/teams"
    jobs.register_teams(spark, first, target=second)
    snap = read_snapshot(spark, second)
    recorded = jobs.recorded_matches(spark, small).count()
    assert snap.match_played.count() == read_table(spark, small, "match_played").count() + recorded
    registered_teams = spark.read.parquet(f"{second}/registered_people.parquet").select("team_id").distinct().count()
    assert snap.team.count() == read_table(spark, small, "team").count() + registered_teams


def test_a_job_run_again_on_its_own_snapshot_applies_no_post_twice(spark, small):
    folder = scratch()
    first, second = f"{folder}/first", f"{folder}/second"
    for job in [jobs.record_match_results, jobs.decide_join_requests]:
        assert job(spark, small, f"{first}-{job.__name__}").count() > 0
        assert job(spark, f"{first}-{job.__name__}", f"{second}-{job.__name__}").count() == 0
        once, twice = (read_snapshot(spark, f"{at}-{job.__name__}") for at in [first, second])
        for name in ["tournament_team", "match_played", "person", "player_request"]:
            assert Counter(spark_rows(twice[name])) == Counter(spark_rows(once[name]))


def test_posts_that_arrive_after_a_snapshot_still_apply(spark, small):
    folder = scratch()
    everything = read_table(spark, small, "form_post")
    half = everything.where("form = 'result'").selectExpr("percentile(seq, 0.5)").first()[0]
    base = f"{folder}/base"
    publish(spark, {"form_post": everything.where(F.col("seq") <= half)}, base, base=small)
    early = jobs.record_match_results(spark, base, f"{folder}/early")
    everything.where(F.col("seq") > half).write.mode("append").parquet(table_path(base, "form_post"))
    late = jobs.record_match_results(spark, f"{folder}/early", f"{folder}/late")
    assert early.count() and late.count()
    assert Counter(spark_rows(early.union(late))) == Counter(spark_rows(jobs.record_match_results(spark, small)))
    assert Counter(spark_rows(read_snapshot(spark, f"{folder}/late").tournament_team)) == Counter(
        spark_rows(jobs.apply_results(spark, small))
    )


def test_streams_and_the_snapshot_loader_open_a_chained_snapshot(spark, small):
    snapshot = scratch() + "/results"
    jobs.record_match_results(spark, small, snapshot)
    assert Counter(spark_rows(jobs.stream_standings(spark, snapshot))) == Counter(
        spark_rows(jobs.standings(spark, snapshot))
    )
    assert Counter(spark_rows(jobs.stream_join_requests(spark, snapshot))) == Counter(
        spark_rows(jobs.submit_join_requests(spark, small))
    )
    counts = {row["table"]: row["row_count"] for row in jobs.load_league_snapshot(spark, snapshot).collect()}
    assert counts["match_played"] == read_snapshot(spark, snapshot).match_played.count()


def test_a_chain_compacts_into_one_snapshot(spark, small):
    from matchday.sources.snapshot import open_league, write_league

    first = scratch() + "/added"
    jobs.add_tournaments(spark, small, first)
    compact = scratch() + "/compact"
    write_league(open_league(spark, first), compact)
    assert not os.path.exists(f"{compact}/_base")
    assert Counter(spark_rows(read_table(spark, compact, "tournament"))) == Counter(
        spark_rows(open_league(spark, first).tournament)
    )


def test_load_account_store_reads_back_the_posted_store(spark, small):
    from matchday.sources.league import read_league

    loaded = jobs.load_account_store(spark, small, scratch() + "/store")
    expected = accounts.AccountStore(read_league(spark, small)).accounts
    assert Counter(spark_rows(loaded)) == Counter(spark_rows(expected))
    assert loaded.columns == ["username", "fullname", "email", "role"]


def test_command_line_writes_a_job_result(spark, small):
    from matchday.__main__ import job_names, main

    assert "standings" in job_names() and "record_match_results" in job_names()
    out = scratch() + "/cli"
    main(["standings", small, "--out", out])
    assert Counter(spark_rows(spark.read.parquet(out))) == Counter(spark_rows(jobs.standings(spark, small)))


def test_strict_read_checks_every_file_of_a_table(spark):
    folder = scratch()
    path = table_path(folder, "team")
    spark.createDataFrame([(1, "x")], "team_id bigint, team_name string").write.parquet(path)
    spark.createDataFrame([(2, "y", 3)], "team_id bigint, team_name string, extra int").write.mode(
        "append"
    ).parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "team", strict=True)


def test_strict_read_names_a_file_that_lacks_a_column(spark):
    folder = scratch()
    path = table_path(folder, "team")
    spark.createDataFrame([(1, "x")], "team_id bigint, team_name string").write.parquet(path)
    spark.createDataFrame([(2,)], "team_id bigint").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="part-.*parquet: expected"):
        read_table(spark, folder, "team", strict=True)


def test_a_failed_publish_leaves_no_folder(spark):
    parent = scratch()
    bad = spark.range(3).selectExpr("raise_error('made-up failure for the test') AS x")
    with pytest.raises(Exception):
        publish(spark, {"team": spark.range(2), "broken": bad}, f"{parent}/snap")
    assert os.listdir(parent) == []
