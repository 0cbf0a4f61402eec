"""Read and stage source extracts: successive table snapshots identified by `extract_date`."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.operators.joins import union_all
from cardmart.operators.small_tables import create_local_df
from cardmart.schemas import RAW_TABLES, SOURCE_TABLES
from cardmart.session import enable_concurrent_writers
from cardmart.storage.files import Files, TemporaryFolder, zstd_writer
from cardmart.storage.scratch import create_scratch_folder

_PARTITION_PREFIX = "extract_date="


class Source(Protocol):
    """Interface for reading the four raw tables with their declared schemas."""

    def has(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the file or folder `<table>.parquet` in `source_dir` with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[table]).parquet(
        f"{source_dir}/{table}.parquet"
    )


@dataclass(frozen=True)
class ParquetSource:
    """Source backed by a folder with one Parquet file or subfolder per raw table."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        return table in RAW_TABLES and Files(self.spark, self.folder).exists(
            f"{self.folder}/{table}.parquet"
        )

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)


@dataclass(frozen=True)
class SingleExtractSource:
    """Source filtered to a single extract date."""

    source: Source
    day: date

    def has(self, table: str) -> bool:
        return self.source.has(table)

    def read(self, table: str) -> DataFrame:
        return self.source.read(table).filter(F.col("extract_date") == self.day)


def select_extract_dates(*dfs: DataFrame) -> DataFrame:
    """Return the distinct `extract_date` values across all the DataFrames."""
    return union_all(df.select("extract_date") for df in dfs).distinct()


def collect_extract_dates(*dfs: DataFrame) -> list[date]:
    """Collect the sorted extract dates. There is at most one per day, so the result is small at any data volume."""
    return sorted(row.extract_date for row in select_extract_dates(*dfs).collect())


def is_in_extracts(extract_dates: Iterable[date]) -> Column:
    """Return a predicate matching rows whose `extract_date` is in `extract_dates`."""
    date_literals = ", ".join(
        f"DATE '{extract_date}'" for extract_date in extract_dates
    )
    return F.expr(f"extract_date IN ({date_literals})" if date_literals else "false")


def extract_partition_path(base_path: str, extract_date: date) -> str:
    """Return the path of an `extract_date` partition under `base_path`."""
    return f"{base_path}/{_PARTITION_PREFIX}{extract_date}"


def list_extract_partitions(spark: SparkSession, base_path: str) -> list[date]:
    """Return the sorted dates of the `extract_date` partitions under `base_path`."""
    names = Files(spark, base_path).names_in(base_path)
    return sorted(
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    )


class StagedExtracts:
    """Rows staged once in a scratch folder, partitioned by `extract_date` so each load reads only its partition.

    Iterating yields `(extract_date, DataFrame)` pairs in date order. When used as a context manager,
    it deletes the scratch folder on exit.
    """

    def __init__(self, rows: DataFrame, scratch: TemporaryFolder | None = None):
        spark = rows.sparkSession
        self._scratch = scratch or create_scratch_folder(spark, "extracts")
        self.path = f"{self._scratch.path}/data"
        enable_concurrent_writers(spark)
        zstd_writer(rows).partitionBy("extract_date").parquet(self.path)
        self.days = list_extract_partitions(spark, self.path)
        self._spark = spark
        self._schema = rows.schema

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._scratch.discard()

    def __iter__(self) -> Iterator[tuple[date, DataFrame]]:
        return ((extract_date, self.read(extract_date)) for extract_date in self.days)

    def read_all(self) -> DataFrame:
        """Read all staged extracts."""
        return self._spark.read.schema(self._schema).parquet(self.path)

    def read(self, extract_date: date) -> DataFrame:
        """Read one extract, or return an empty DataFrame if `extract_date` is not in `days`."""
        if extract_date not in self.days:
            return create_local_df(self._spark, [], self._schema)
        # Read the partition directly instead of filtering the table, so the optimizer gets an accurate size estimate.
        reader = self._spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(extract_partition_path(self.path, extract_date))
