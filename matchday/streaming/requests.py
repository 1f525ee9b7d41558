"""Join requests judged continuously as posts stream in.

Rules that look at one post alone run on the stream (stream-static joins),
and replayed seq values are dropped by the stream's state. Each micro-batch
first appends its checked posts to a log under ``log/{batch_id}``.

The duplicate rule and the request ids depend on every earlier post in seq
order. When a batch only holds posts later than everything judged so far,
its posts are judged against the current request table (stored requests
plus those accepted earlier), and the batch is published as a *delta*
version: its own outcomes and accepted requests. A batch that holds a late
post can change verdicts and ids of later posts already judged, so then the log
is judged again from that post on, and published with the earlier outcomes as a
*full* version. Every ``compact_every`` deltas the outcomes so far are joined
into a full version too, which keeps the number of small files bounded. The
current state is the latest full version plus the deltas after it. Published folders are never rewritten: a retried batch finds them in
place and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.operators.posts import posts
from matchday.plans.requests import SubmittedRequests, check_fields
from matchday.session import fresh_dir
from matchday.sources.league import League
from matchday.sources.snapshot import (
    marker_text,
    numbered_children,
    open_league,
    path_exists,
    publish,
)
from matchday.streaming.source import post_stream

LOG = "checked_requests"
OUTCOMES = "request_outcomes"
ACCEPTED = "new_requests"
KIND_FILE = "_kind"
MAX_SEQ_FILE = "_max_seq"


def checked_request_stream(db: League, stream: DataFrame) -> DataFrame:
    """Request posts, replays dropped, with the single-post rules applied."""
    return check_fields(db, posts(stream, "request", "request"))


class RequestVersions:
    """The published versions under ``{target}/versions`` and the state they add up to."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.root = f"{target}/versions"

    def ids(self) -> list[int]:
        return [v for v in numbered_children(self.spark, self.root)
                if path_exists(self.spark, f"{self.root}/{v}/{KIND_FILE}")]

    def _folder(self, version: int) -> str:
        return f"{self.root}/{version}"

    def kind(self, version: int) -> str:
        return marker_text(self.spark, f"{self._folder(version)}/{KIND_FILE}")

    def max_seq(self, version: int) -> int | None:
        text = marker_text(self.spark, f"{self._folder(version)}/{MAX_SEQ_FILE}")
        return int(text) if text else None

    def current(self) -> list[int]:
        """The latest full version and every delta after it, oldest first."""
        chosen: list[int] = []
        for version in reversed(self.ids()):
            chosen.append(version)
            if self.kind(version) == "full":
                break
        return list(reversed(chosen))

    def read(self, table: str, versions: list[int]) -> DataFrame | None:
        if not versions:
            return None
        paths = [f"{self._folder(v)}/{table}.parquet" for v in versions]
        return self.spark.read.parquet(*paths)


def _publish_version(
    spark: SparkSession,
    folder: str,
    kind: str,
    max_seq: int | None,
    outcomes: DataFrame,
    accepted: DataFrame,
) -> None:
    markers = {KIND_FILE: kind, MAX_SEQ_FILE: "" if max_seq is None else str(max_seq)}
    publish(spark, {OUTCOMES: outcomes, ACCEPTED: accepted}, folder, markers=markers)


def start_request_stream(
    db: League,
    stream: DataFrame,
    target: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the query; each trigger logs its posts and publishes a delta or a full version."""
    spark = db.spark
    versions = RequestVersions(spark, target)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        log = f"{target}/log/{batch_id}"
        if not path_exists(spark, log):
            publish(spark, {LOG: batch}, log)
        folder = f"{target}/versions/{batch_id}"
        if path_exists(spark, folder):
            return
        logged = spark.read.parquet(f"{log}/{LOG}.parquet")
        lo, hi = logged.agg(F.min("seq"), F.max("seq")).first()
        current = [v for v in versions.current() if v < batch_id]
        previous_max = versions.max_seq(current[-1]) if current else None
        in_order = current and (lo is None or previous_max is None or lo > previous_max)
        if in_order:
            accepted = versions.read(ACCEPTED, current)
            table = db.player_request.unionByName(accepted)
            judged = SubmittedRequests(db.replace(player_request=table), checked=logged)
            seen = [x for x in (previous_max, hi) if x is not None]
            top = max(seen) if seen else None
            if len(current) <= compact_every:
                _publish_version(spark, folder, "delta", top, judged.outcomes, judged.new_requests)
                return
            outcomes = versions.read(OUTCOMES, current).unionByName(judged.outcomes)
            _publish_version(spark, folder, "full", top, outcomes, accepted.unionByName(judged.new_requests))
            return
        # Named one by one: a run that was killed may have left a half-written log beside them.
        logs = [f"{target}/log/{number}/{LOG}.parquet" for number in range(batch_id + 1)]
        everything = spark.read.parquet(*[path for path in logs if path_exists(spark, path)])
        top = everything.agg(F.max("seq")).first()[0]
        if not current:
            judged = SubmittedRequests(db, checked=everything)
            _publish_version(spark, folder, "full", top, judged.outcomes, judged.new_requests)
            return
        # Ids follow seq, so the requests accepted before the late post are those up to its last id.
        settled = versions.read(OUTCOMES, current).where(F.col("seq") < lo)
        last_id = settled.agg(F.max("request_id")).first()[0]
        accepted = versions.read(ACCEPTED, current).where(F.col("request_id") <= F.lit(last_id).cast("bigint"))
        table = db.player_request.unionByName(accepted)
        judged = SubmittedRequests(db.replace(player_request=table), checked=everything.where(F.col("seq") >= lo))
        outcomes = settled.unionByName(judged.outcomes)
        _publish_version(spark, folder, "full", top, outcomes, accepted.unionByName(judged.new_requests))

    writer = (
        checked_request_stream(db, stream)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
        .foreachBatch(handle_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_outcomes(spark: SparkSession, target: str) -> DataFrame | None:
    """Outcome of every post judged so far: the latest full version plus later deltas."""
    versions = RequestVersions(spark, target)
    return versions.read(OUTCOMES, versions.current())


def current_requests(db: League, target: str) -> DataFrame:
    """player_request as the stream has left it: stored rows plus every accepted request."""
    versions = RequestVersions(db.spark, target)
    accepted = versions.read(ACCEPTED, versions.current())
    return db.player_request if accepted is None else db.player_request.unionByName(accepted)


def stream_join_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the request stream over the posts available now and return every post's outcome."""
    db = open_league(spark, source)
    target = target or fresh_dir(spark, "stream-join-requests")
    query = start_request_stream(
        db, post_stream(spark, source, max_files_per_trigger), target, available_now=True
    )
    query.awaitTermination()
    latest = current_outcomes(spark, target)
    if latest is None:
        return spark.createDataFrame([], "seq bigint, request_id bigint, error string")
    return latest
