"""Reading text tables and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import stored

# Words are separated by the six ASCII white-space characters only, so that
# every language and every engine agrees on where a word ends.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as Parquet: a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` with a whole number ``_row`` that no other row has, stored so that every later read finds the same one."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")
