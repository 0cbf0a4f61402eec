"""Reader for a one-off CSV export of the source system, with one file per table and no extract date column."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.schemas import RAW_TABLES
from cardmart.sources.columns import in_declared_layout
from cardmart.storage.files import Files


@dataclass(frozen=True)
class CsvExportSource:
    """`customers.csv`, `cards.csv`, `merchants.csv` and `transactions.csv`, taken on `extract_date`.

    Each may be a file or a folder of files with the same header. Set `multi_line` only if values
    hold line breaks, because such files cannot be split between tasks.
    """

    spark: SparkSession
    folder: str
    extract_date: date
    multi_line: bool = False

    def has(self, table: str) -> bool:
        return table in RAW_TABLES and Files(self.spark, self.folder).exists(
            self._path(table)
        )

    def read(self, table: str) -> DataFrame:
        raw_df = self.spark.read.csv(
            self._path(table),
            header=True,
            enforceSchema=False,
            multiLine=self.multi_line,
        )
        return in_declared_layout(raw_df, table, self.extract_date)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table.removeprefix('raw_')}.csv"
