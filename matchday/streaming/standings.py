"""League tables kept current while result posts stream in.

Each post is validated on its own against tables results never change, so
the state is just one running sum per (team, tournament) plus the set of seq
values seen, which makes a replayed post harmless. The sums are order-free,
so posts arriving out of seq order give the same table. Every micro-batch
publishes a complete ranked table under ``versions/{batch_id}``; a batch id
that is already published is skipped, so a retried batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.operators.posts import posts
from matchday.plans.results import apply_sums, deltas_of, sum_deltas, validate_results
from matchday.plans.tournaments import rank_table
from matchday.session import fresh_dir
from matchday.sources.league import League
from matchday.sources.snapshot import numbered_children, open_league, path_exists, publish
from matchday.streaming.source import post_stream

TABLE = "standings"


def standings_totals(db: League, stream: DataFrame) -> DataFrame:
    """Streaming per (team, tournament) sums of the deltas of accepted result posts."""
    results = posts(stream, "result", "result")
    accepted = validate_results(db, results).filter(F.col("error").isNull())
    return sum_deltas(deltas_of(accepted))


def table_from_totals(db: League, totals: DataFrame) -> DataFrame:
    """Ranked league tables from the stored counters plus streamed totals."""
    return rank_table(apply_sums(db.tournament_team, totals), db.team)


def start_standings_stream(
    db: League,
    stream: DataFrame,
    target: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the query; each trigger publishes ``{target}/versions/{batch_id}``."""
    spark = db.spark

    def publish_batch(totals: DataFrame, batch_id: int) -> None:
        out = f"{target}/versions/{batch_id}"
        if path_exists(spark, out):
            return
        publish(spark, {TABLE: table_from_totals(db, totals)}, out)

    writer = (
        standings_totals(db, stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
        .foreachBatch(publish_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_standings(db: League, target: str) -> DataFrame:
    """The most recently published table, or the stored one before any post arrived."""
    versions = numbered_children(db.spark, f"{target}/versions")
    if not versions:
        return rank_table(db.tournament_team, db.team)
    return db.spark.read.parquet(f"{target}/versions/{versions[-1]}/{TABLE}.parquet")


def stream_standings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the standings stream over the posts available now and return the current table.

    Calling it again with the same ``target`` resumes from the checkpoint
    there and only takes in posts that arrived since.
    """
    db = open_league(spark, source)
    target = target or fresh_dir(spark, "stream-standings")
    query = start_standings_stream(
        db, post_stream(spark, source, max_files_per_trigger), target, available_now=True
    )
    query.awaitTermination()
    return latest_standings(db, target)
