"""Secrets in texts, with weak candidates believed only where the other parts of a credential stand near.

Some strings are secrets by themselves: keys with a known prefix, long random
digits, long values of a password. A short value or a bare user name is one
only in company. Identifiers, secrets and endpoints are therefore found as
intervals of a text, and joined with one another where they lie in one scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.tables import read, stored

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Each kind's pattern, in the order in which kinds are listed. A value is the last group.
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))" + VALUE
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "identifier": r"((?i:user(?:name)?|login|client_?id|account))" + VALUE,
    "key": r"(?<![A-Za-z0-9+/=])(?=[0-9a-f]*[A-Zg-z+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{1,15}+://[^\x20\x09-\x0D"'<>]+|(?i:host|endpoint|server)""" + VALUE,
}
KINDS = [*PATTERNS, "short"]
ALONE = ("assign", "access", "hex")
# Characters of an assigned value from which it is a secret by itself, or a weak candidate.
LONG_VALUE, SHORT_VALUE = 12, 6


def _matches(text: Column, kind: str) -> Column:
    """An array of the matches in ``text``: their lengths and those of the text between them."""
    pattern = PATTERNS[kind]
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")),
    )
    lengths = F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair, place: F.struct(
            F.lit(kind).alias("kind"),
            place.alias("place"),
            pair["gap"].alias("gap"),
            F.char_length(pair["match"]).alias("size"),
            F.char_length(F.regexp_extract(pair["match"], pattern, 2) if kind == "assign" else F.lit("")).alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), lengths).otherwise(F.array().cast("array<struct<kind:string,place:int,gap:int,size:int,value:int>>"))


def _near(spans: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """The ``spans`` that start within ``reach`` characters of one of the ``others`` in their text.

    Both are met by text and stretch of text, so that a stretch bounds what
    is compared, however many spans a text has.
    """
    stretch = F.floor(F.col("start") / reach)
    sought = others.select(
        F.col("_row").alias("_other_row"),
        F.col("start").alias("_other_start"),
        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("_stretch"),
    )
    within = F.abs(F.col("start") - F.col("_other_start")) <= reach
    same = (F.col("_row") == F.col("_other_row")) & (stretch == F.col("_stretch"))
    return spans.join(sought, same & within, "left_semi")


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", reach: int = 200) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``start``, ``end`` (exclusive) and ``kind``.

    Positions count characters (code points) from 0. The kinds of ``ALONE``
    are reported wherever they are found. Of the others, an ``identifier``
    needs a secret within ``reach`` characters, a ``short`` value or a bare
    ``key`` needs an identifier or an ``access`` key, and an ``endpoint``
    needs a secret that has one. A null text is an empty one; ids may be null
    or repeated, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = F.flatten(F.array(*[_matches(text, kind) for kind in PATTERNS]))
    rows = documents.select(F.col(id_column).alias("_id"), F.monotonically_increasing_id().alias("_row"), found.alias("found"))
    rows = stored(rows, "secret-matches")

    earlier = Window.partitionBy("_row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap").cast("long") + F.col("size")).over(earlier)
    spans = rows.select("_row", F.inline("found")).withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    weak = (F.col("kind") == "assign") & (F.col("value") < LONG_VALUE)
    spans = spans.where(~weak | (F.col("value") >= SHORT_VALUE)).select(
        "_row", "start", "end", F.when(weak, F.lit("short")).otherwise(F.col("kind")).alias("kind")
    )
    spans = stored(spans, "secret-parts")

    identifiers = spans.where(F.col("kind").isin("identifier", "access"))
    secrets = spans.where(F.col("kind").isin("assign", "short", "key"))
    linked = _near(secrets, identifiers, reach)
    believed = [
        spans.where(F.col("kind").isin(*ALONE)),
        _near(identifiers.where("kind = 'identifier'"), secrets, reach),
        linked.where("kind <> 'assign'"),
        _near(spans.where("kind = 'endpoint'"), linked, reach),
    ]
    every = believed[0].union(believed[1]).union(believed[2]).union(believed[3])
    order = F.array_position(F.lit(KINDS), F.col("kind"))
    lists = every.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("list"))
    spans = F.transform("list", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return rows.select("_id", "_row").join(lists, "_row", "left").select(
        F.col("_id").alias(id_column), F.coalesce(spans, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")).alias("spans")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of secrets in every document, and where they and the parts of credentials are."""
    alone = F.filter("spans", lambda span: span["kind"].isin(*ALONE))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *[number(kind) for kind in ALONE], F.sha2(listed(alone).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
