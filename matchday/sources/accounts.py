"""The account store as JSON: files that each hold one JSON array of user records."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.schemas import ACCOUNT


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read account records with the declared schema.

    ``path`` may be one JSON array file or a folder of them; records may carry
    more fields (a password, say), which are not read.
    """
    return spark.read.schema(ACCOUNT).option("multiLine", "true").json(path)


def _as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    records = [r for pdf in batches for r in pdf["record"].tolist()]
    if records:
        body = ",\n".join(f"  {r}" for r in records)
        yield pd.DataFrame({"value": [f"[\n{body}\n]"]})


def write_accounts(accounts: DataFrame, path: str) -> None:
    """Write accounts as JSON array files, one per partition, with nulls kept.

    Each task formats only its own partition, so the store is written in
    parallel and any file can be read on its own.
    """
    records = accounts.select(
        F.to_json(F.struct(*[F.col(f.name) for f in ACCOUNT.fields]),
                  {"ignoreNullFields": "false"}).alias("record")
    )
    records.mapInPandas(_as_array, "value string").write.mode("errorifexists").text(path)

