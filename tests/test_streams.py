"""The streaming jobs equal their batch twins for any split, order, replay and restart."""

from __future__ import annotations

import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import LEAGUE_TABLES
from matchday import jobs
from matchday.sources.league import read_table, table_path
from matchday.streaming.requests import RequestVersions


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.fixture(scope="module")
def split_league(spark, medium):
    """A copy of the sf0.01 league whose posts come in several files, plus held-back files.

    Posts are cut into contiguous seq ranges; the ranges are written in a
    shuffled order (so files arrive out of seq order) and one extra file
    replays rows of an earlier range with the same seq.
    """
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LEAGUE_TABLES:
        if name != "form_post":
            read_table(spark, medium, name).write.parquet(table_path(folder, name))
    form_post = read_table(spark, medium, "form_post")
    bounds = form_post.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    cuts = 6
    width = (hi - lo) // cuts + 1
    pieces = [
        form_post.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        for i in range(cuts)
    ]
    order = list(range(cuts))
    random.Random(7).shuffle(order)
    replay = pieces[order[0]].limit(40)
    batches = [pieces[i] for i in order] + [replay]
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, piece in enumerate(batches):
        piece.coalesce(1).write.parquet(f"{staged}/part-{i}")
    return folder, staged, len(batches)


def _deliver(spark, staged, folder, indexes):
    """Append staged files to the league's form_post folder, as new arrivals."""
    for i in indexes:
        spark.read.parquet(f"{staged}/part-{i}").coalesce(1).write.mode("append").parquet(
            table_path(folder, "form_post")
        )


def test_streams_equal_batch_across_restart(spark, split_league, medium):
    folder, staged, n = split_league
    _deliver(spark, staged, folder, range(0, 3))
    standings_target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/standings"
    requests_target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/requests"
    first = jobs.stream_standings(spark, folder, standings_target)
    first.count()
    jobs.stream_join_requests(spark, folder, requests_target).count()
    # Stop, deliver the rest (late ranges and a replay), restart from the checkpoints.
    _deliver(spark, staged, folder, range(3, n))
    final_standings = jobs.stream_standings(spark, folder, standings_target)
    final_requests = jobs.stream_join_requests(spark, folder, requests_target)
    _same(final_standings, jobs.standings_after_results(spark, medium))
    _same(final_requests, jobs.submit_join_requests(spark, medium))


def test_rerun_without_new_posts_changes_nothing(spark, small):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/standings"
    once = spark_rows(jobs.stream_standings(spark, small, target))
    again = spark_rows(jobs.stream_standings(spark, small, target))
    assert sorted(once, key=repr) == sorted(again, key=repr)


def test_in_order_batches_publish_deltas_then_a_late_post_restates(spark, medium):
    from matchday.streaming import requests as request_stream

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LEAGUE_TABLES:
        if name != "form_post":
            read_table(spark, medium, name).write.parquet(table_path(folder, name))
    posts = read_table(spark, medium, "form_post")
    cuts = [0, 100, 200, 300, 400, 10**9]
    pieces = [posts.filter((F.col("seq") >= lo) & (F.col("seq") < hi)) for lo, hi in zip(cuts, cuts[1:])]
    late = pieces.pop(2)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/requests"
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(table_path(folder, "form_post"))
    got = request_stream.stream_join_requests(spark, folder, target, max_files_per_trigger=1)
    _same(got, jobs.submit_join_requests(spark, folder))
    versions = request_stream.RequestVersions(spark, target)
    kinds = [versions.kind(v) for v in versions.ids()]
    assert kinds[0] == "full" and set(kinds[1:]) == {"delta"}
    # What a driver that was killed while it wrote a log leaves behind.
    shutil.copytree(f"{target}/log/0", f"{target}/log/.9.staging-killed")
    late.coalesce(1).write.mode("append").parquet(table_path(folder, "form_post"))
    got = request_stream.stream_join_requests(spark, folder, target, max_files_per_trigger=1)
    _same(got, jobs.submit_join_requests(spark, medium))
    assert versions.kind(versions.ids()[-1]) == "full"


def test_scoreboard_ignores_order_repeats_and_restarts(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LEAGUE_TABLES:
        if name != "match_event":
            read_table(spark, small, name).write.parquet(table_path(folder, name))
    parts = read_table(spark, small, "match_event").randomSplit([1.0, 1.0, 1.0], seed=3)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/scores"
    for part in [*parts, parts[0]]:
        part.coalesce(1).write.mode("append").parquet(table_path(folder, "match_event"))
        board = jobs.stream_scoreboard(spark, folder, target)
    _same(board, jobs.stream_scoreboard(spark, small))
