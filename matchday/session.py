"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution (runtime coalescing of
# small partitions, splitting of skewed join partitions) and UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, app_name: str = "matchday", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` and then the given settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and stage their outputs there, never in a
    machine-local temporary folder, so that a lost executor cannot take
    written data with it. Only a local-mode session, whose executors all run
    on this machine, gets a fresh temporary folder when none is configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="matchday-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/matchday/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at :func:`shared_dir` if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several outputs: each output
    then reads the stored rows instead of recomputing the plan, and the
    stored copy survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under :func:`fresh_dir` and read back.

    Like :func:`materialize`, but only the columns that a later step uses are
    read again, and Spark knows the table's size when it picks a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
