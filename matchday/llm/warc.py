"""Web archives: writing WARC files from pages, and reading only what are truly records.

The text that opens a record may also stand inside a page. Tasks therefore
note every place where a record could begin and where its successor would be;
pointer jumping from the start of each file then keeps the places that the
chain of records reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import read, stored
from matchday.session import fresh_dir

END = "\r\n\r\n"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
PAGE = "urn:page:"
# Pages with smaller payloads are stored in full even if another page has the same.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 4000


def revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages whose payload another page with a smaller id already has, and that page's id."""
    payload = F.coalesce("html", F.lit(""))
    digests = stored(
        pages.where(F.octet_length(payload) >= least_bytes).select(
            "page_id", F.sha2(payload.cast("binary"), 256).alias("digest")
        ),
        "payload-digests",
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeated = digests.join(first, "digest").where("page_id > refers_to")
    return stored(repeated.select(F.col("page_id").alias("again"), "refers_to").distinct(), "revisits")


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Equal payloads of at least LEAST_SHARED_BYTES are stored once, with the
    smallest ``page_id``; the other pages get revisit records. A null ``html``
    is an empty payload, a null ``url`` leaves out the target, and rows that
    repeat a page are written each.
    """
    again = F.col("refers_to").isNotNull()
    payload = F.coalesce("html", F.lit(""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(payload))

    def field(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value)

    def page(column: str) -> F.Column:
        return F.concat(F.lit(f"<{PAGE}"), F.col(column).cast("string"), F.lit(">"))

    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", F.coalesce(page("page_id"), F.lit(f"<{PAGE}>"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(payload.cast("binary"), 256))),
        field("WARC-Refers-To", page("refers_to")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")),
    )
    records = (
        pages.select("page_id", "url", "html")
        .join(revisits(pages), F.col("page_id") == F.col("again"), "left")
        .withColumn("block", block)
        .select(F.concat(head, F.lit(END), "block").alias("value"))
    )
    # Two line ends close a record, as one closes a line.
    records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _candidates(data: bytes) -> Iterator[dict]:
    """What would be a record at each place in a file that looks like the start of one."""
    for found in MAGIC.finditer(data):
        head_end = data.find(b"\r\n\r\n", found.end())
        lines = data[found.end() : head_end].split(b"\r\n") if head_end >= 0 else []
        fields = {name.lower(): value.strip().decode("utf-8", "replace") for name, _, value in (x.partition(b":") for x in lines)}
        length = fields.get(b"content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length):
            continue
        start, end = head_end + 4, head_end + 4 + int(length)
        if data[end : end + 4] != b"\r\n\r\n":
            continue
        http_end = data.find(b"\r\n\r\n", start, end)
        payload_start = http_end + 4 if http_end >= 0 else start
        record = {"offset": found.start(), "following": end + 4, "record_type": fields.get(b"warc-type")}
        record |= {"record_id": fields.get(b"warc-record-id"), "refers_to": fields.get(b"warc-refers-to")}
        if record["record_type"] == "revisit":
            size = re.search(rb"(?i)\ncontent-length: *([0-9]{1,18})\r", data[start:payload_start])
            digest = fields.get(b"warc-payload-digest", "").removeprefix("sha256:")
            yield record | {"payload_bytes": int(size[1]) if size else None, "payload_digest": digest or None}
        else:
            digest = hashlib.sha256(memoryview(data)[payload_start:end]).hexdigest()
            yield record | {"payload_bytes": end - payload_start, "payload_digest": digest}


def reachable(steps: DataFrame) -> DataFrame:
    """The places ``file``, ``offset`` that are reached from offset 0 of their file.

    ``steps`` has a row for each place with the place ``following`` it. Each
    turn doubles how far a step leads, so a file of n records takes about
    log2(n) turns.
    """
    steps = stored(steps.select("file", "offset", "following"), "record-steps")
    reached, count = stored(steps.where("offset = 0").select("file", "offset"), "reached"), -1
    while (now := reached.count()) != count:
        count = now
        onward = reached.join(steps, ["file", "offset"]).select("file", F.col("following").alias("offset"))
        reached = stored(reached.union(onward).distinct(), "reached")
        farther = steps.select("file", F.col("offset").alias("following"), F.col("following").alias("next"))
        steps = stored(steps.join(farther, ["file", "following"]).select("file", "offset", F.col("next").alias("following")), "record-steps")
    return reached


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``.

    Columns: ``file``, ``offset``, ``record_type``, ``record_id``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-256), both of
    the full payload, also for revisits. Bytes after a broken record are not
    read as records.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = [{"file": name.as_py()} | record for record in _candidates(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        {"file": text, "offset": number, "following": number, "record_type": text, "record_id": text}
        | {"refers_to": text, "payload_bytes": number, "payload_digest": text}
    )
    kinds = ", ".join(f"{x.name} {'string' if x.type == text else 'long'}" for x in schema)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = stored(files.mapInArrow(of, kinds), "record-candidates")
    return found.join(reachable(found), ["file", "offset"]).drop("following")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records that the archives then hold."""
    path = fresh_dir(spark, "warc")
    write_warc(read(spark, folder, "pages"), path)

    def page(column: str) -> F.Column:
        return F.expr(f"try_cast(regexp_extract({column}, '<{PAGE}(.*)>', 1) AS bigint)").alias

    return read_warc(spark, path).select(
        page("record_id")("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to")("refers_to")
    )
