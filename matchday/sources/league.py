"""The league bundle: one DataFrame per table, read lazily with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchday.sources.schemas import TABLES, same_shape


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(source: str, name: str) -> str:
    """Location of one table under a league folder: ``{source}/{name}.parquet``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, declared: StructType, strict: bool = False) -> DataFrame:
    """Read the Parquet files at ``path`` with their declared schema.

    With ``strict`` the schema of every file is compared first, so a column
    that is missing, renamed or of another type in one of them fails the read
    instead of turning into nulls.
    """
    if strict:
        files = spark.read.schema(declared).parquet(path).inputFiles()
        with ThreadPoolExecutor(16) as pool:
            for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
                if not same_shape(found, declared):
                    raise SchemaMismatch(
                        f"{file}: expected {declared.simpleString()}, found {found.simpleString()}"
                    )
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, source: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table of a league folder; see :func:`read_parquet`."""
    return read_parquet(spark, table_path(source, name), TABLES[name], strict)


class League:
    """Immutable bundle of league tables.

    Tables are read on first use, so a job touching three tables scans three.
    ``replace`` returns a new bundle, which is how the maintenance jobs hand
    their changed tables on without touching the inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = source
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in TABLES:
                raise KeyError(name)
            if self.source is None:
                raise KeyError(f"table {name} is not in this league bundle")
            self._tables[name] = read_table(self.spark, self.source, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **tables: DataFrame) -> League:
        merged = dict(self._tables)
        merged.update(tables)
        return League(self.spark, self.source, merged)

    def names(self) -> Iterable[str]:
        return TABLES.keys()


def read_league(spark: SparkSession, source: str) -> League:
    """Open the league stored under ``source`` (one Parquet table per name)."""
    return League(spark, source)
