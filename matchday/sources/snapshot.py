"""Publishing tables: snapshot folders that appear only when complete, and JSON exports.

Parquet tables cannot be updated in place, so every job that changes tables
writes a new snapshot folder. Tables are first written into a hidden staging
folder beside the target; the staging folder is renamed to the target only
after every table is written. Readers therefore see either no snapshot or a
whole one. A snapshot may hold only the tables a job changed: its ``_base``
file then names the snapshot the other tables are read from. A table that a
job only appends to is stored as its new rows alone (``{name}.added.parquet``)
and read as the base snapshot's rows plus these, so a batch of results does
not copy every match ever played. A job also stores which form posts it took
in (``applied_posts``), and a snapshot's ``form_post`` leaves those out, so that
a job run again on its own snapshot applies no post twice.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.league import League, read_parquet, read_table, table_path
from matchday.sources.schemas import TABLES

BASE_FILE = "_base"
ADDED = ".added"
APPLIED = "applied_posts"

# Keys each table is sorted by within its files, so that Parquet row-group
# statistics let date and match filters skip data (no shuffle is added).
WRITE_ORDER = {
    "match_played": ["play_date", "match_no"],
    "match_side": ["match_no", "team_id"],
    "match_event": ["match_no", "team_id"],
    "form_post": ["seq"],
    "player_request": ["request_id"],
    "team_player": ["team_id", "tr_id"],
    "tournament_team": ["tr_id", "team_id"],
    "person": ["person_id"],
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def numbered_children(spark: SparkSession, path: str) -> list[int]:
    """Names of the sub-folders of ``path`` that are plain numbers, ascending."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(int(n) for n in names if n.isdigit())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def marker_text(spark: SparkSession, path: str) -> str:
    """Text of a one-line marker file written by :func:`publish`."""
    return _read_line(spark, path)


def _read_line(spark: SparkSession, path: str) -> str:
    """First line of a small marker file (Spark's readers skip names starting with ``_``)."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return (reader.readLine() or "").strip()
    finally:
        reader.close()


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    base: str | None = None,
    markers: Mapping[str, str] | None = None,
    added: Mapping[str, DataFrame] | None = None,
) -> str:
    """Write ``tables`` as ``{target}/{name}.parquet`` and make the folder appear at once.

    ``target`` must not exist yet; inputs are never overwritten. ``base``
    names the snapshot that supplies every table not in ``tables``;
    ``added`` holds rows appended to a base table; ``markers`` are small
    one-line files written beside the tables.
    """
    if added and base is None:
        raise ValueError("appended rows need the base snapshot they are appended to")
    target = target.rstrip("/")
    if path_exists(spark, target):
        raise FileExistsError(f"snapshot {target} exists already")
    parent, leaf = posixpath.split(target)
    staging = f"{parent}/.{leaf}.staging-{uuid.uuid4().hex}"

    def write(name: str, df: DataFrame) -> None:
        order = WRITE_ORDER.get(name.removesuffix(ADDED))
        if order:
            df = df.sortWithinPartitions(*order)
        df.write.mode("errorifexists").parquet(table_path(staging, name))

    # Each table is an independent Spark job; submitting them together lets
    # small tables share the cluster instead of waiting for one another.
    outputs = dict(tables)
    outputs.update({f"{name}{ADDED}": df for name, df in (added or {}).items()})
    fs, src = _fs(spark, staging)
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(len(outputs), 8))) as pool:
            for done in [pool.submit(write, name, df) for name, df in outputs.items()]:
                done.result()
        if base is not None:
            _write_text(spark, f"{staging}/{BASE_FILE}", base.rstrip("/") + "\n")
        for name, text in (markers or {}).items():
            _write_text(spark, f"{staging}/{name}", text + "\n")
    except Exception:
        # The staging folder was made by this call alone; a failed run leaves nothing.
        fs.delete(src, True)
        raise
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")
    return target


def write_league(db: League, target: str, names: list[str] | None = None, base: str | None = None) -> str:
    """Publish the tables ``names`` of a league bundle (all of them by default) as a snapshot."""
    chosen = list(TABLES) if names is None else names
    return publish(db.spark, {name: db[name] for name in chosen}, target, base=base)


def snapshot_chain(spark: SparkSession, source: str) -> list[str]:
    """``source`` and the folders it builds on, newest first; a plain league folder is alone."""
    chain = [source.rstrip("/")]
    while path_exists(spark, f"{chain[-1]}/{BASE_FILE}"):
        chain.append(_read_line(spark, f"{chain[-1]}/{BASE_FILE}"))
    return chain


def applied_posts(db: League, *forms: str) -> DataFrame:
    """``form`` and ``seq`` of the posts that a job over ``forms`` takes in."""
    return db.form_post.where(F.col("form").isin(*forms)).select("form", "seq").distinct()


def open_posts(spark: SparkSession, chain: list[str], form_post: DataFrame) -> DataFrame:
    """The rows of ``form_post``, a table or a stream, that no snapshot of ``chain`` has applied."""
    applied = [path for folder in chain if path_exists(spark, path := table_path(folder, APPLIED))]
    if not applied:
        return form_post
    return form_post.join(spark.read.parquet(*applied), ["form", "seq"], "left_anti").select(*form_post.columns)


def read_snapshot(spark: SparkSession, snapshot: str, strict: bool = False) -> League:
    """Open a published snapshot, following ``_base`` for tables it does not hold whole.

    Appended rows found on the way are added to the table the chain ends in.
    With ``strict`` every file must have the declared columns and types.
    """
    tables = {}
    chain = snapshot_chain(spark, snapshot)
    for name in TABLES:
        parts = []
        for at, folder in enumerate(chain):
            if path_exists(spark, table_path(folder, name)):
                parts.append(read_table(spark, folder, name, strict))
                break
            appended = table_path(folder, f"{name}{ADDED}")
            if path_exists(spark, appended):
                parts.append(read_parquet(spark, appended, TABLES[name], strict))
        if parts:
            whole = parts[-1]
            for part in reversed(parts[:-1]):
                whole = whole.unionByName(part)
            # A folder that holds all posts itself was written without those applied before it.
            tables[name] = open_posts(spark, chain[: at + 1], whole) if name == "form_post" else whole
    return League(spark, None, tables)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, writing null fields as ``null`` instead of leaving them out."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def open_league(spark: SparkSession, source: str) -> League:
    """Open a league folder, or a published snapshot that builds on another one."""
    if path_exists(spark, f"{source.rstrip('/')}/{BASE_FILE}"):
        return read_snapshot(spark, source)
    return League(spark, source)
