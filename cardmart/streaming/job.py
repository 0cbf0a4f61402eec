"""Base classes for streaming jobs.

Duplicates and late rows must be handled however late they arrive, so no watermark could evict state.
The jobs therefore keep their state in warehouse tables instead of on the executors, and make every
write idempotent. Combined with the streaming checkpoint, this processes each file exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardmart.errors import LoadOrderError
from cardmart.operators.increments import iter_pending_dates
from cardmart.plans.cleansing import TRANSACTIONS, Entity, cleanse
from cardmart.schemas import RAW_TABLES
from cardmart.sources.extracts import (
    StagedExtracts,
    extract_partition_path,
    list_extract_partitions,
    is_in_extracts,
    read_table,
)
from cardmart.storage.files import Files, TemporaryFolder
from cardmart.storage.warehouse import Warehouse


class StreamJob(ABC):
    """Ingests the Parquet files of one raw table as they arrive in the `inbox` landing directory.

    The inbox holds either unpartitioned files or one `extract_date=<day>` partition per extract.
    It defaults to a job-specific directory in the warehouse, next to the checkpoint.
    """

    # Limit the micro-batch size when processing a backlog.
    source_options = {"maxBytesPerTrigger": str(256 << 30)}

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        inbox: str | None,
        entity: Entity = TRANSACTIONS,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.entity = entity
        self.home = f"{warehouse.root}/streams/{name}"
        self.inbox = inbox or f"{self.home}/inbox"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as the batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        Files(self.spark, self.inbox).make_folder(self.inbox)
        # By default Spark would skip files last modified over a week before the newest it has seen.
        reader = self.spark.readStream.schema(RAW_TABLES[self.entity.raw_table]).option(
            "maxFileAge", "36500d"
        )
        stream_df = reader.options(**self.source_options).parquet(self.inbox)
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.home}/checkpoint")

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(
        self, source_dir: str, extracts_per_run: int | None = None
    ) -> DataFrame:
        """Ingest the archived extracts missing from the inbox, in date order, and return the job's result.

        The job stops after every `extracts_per_run` extracts (by default half of them) and resumes from
        its checkpoint. Each extract is moved into the inbox atomically.
        """
        if delivered_dates := list_extract_partitions(self.spark, self.inbox):
            self.catch_up()
        pending_df = read_table(self.spark, source_dir, self.entity.raw_table).filter(
            ~is_in_extracts(delivered_dates)
        )
        fs = Files(self.spark, self.inbox)
        fs.make_folder(self.inbox)
        with StagedExtracts(
            pending_df, TemporaryFolder(self.spark, self.home, "delivery")
        ) as extracts:
            run_size = extracts_per_run or ceil(len(extracts.days) / 2)
            for extract_count, extract_date in enumerate(
                self.deliverable(extracts.days, delivered_dates), start=1
            ):
                fs.move(
                    extract_partition_path(extracts.path, extract_date),
                    extract_partition_path(self.inbox, extract_date),
                )
                if extract_count % run_size == 0 or extract_date == extracts.days[-1]:
                    self.catch_up()
        return self.result()

    def deliverable(
        self, extract_dates: Sequence[date], delivered_dates: Sequence[date]
    ) -> Iterable[date]:
        """Return the new extract dates that can be loaded after `delivered_dates`. Overrides raise for any others."""
        return extract_dates


class ExtractStreamJob(StreamJob):
    """A job that requires complete extracts in date order. Extracts that arrive together load sequentially.

    Stage a multi-file extract elsewhere and move its directory into the inbox so that it appears atomically.
    """

    # The silver columns that `load` requires, or None for all columns.
    columns: Collection[str] | None = None
    # No micro-batch size limit, since it could split an extract across batches.
    source_options = {}

    def deliverable(
        self, extract_dates: Sequence[date], delivered_dates: Sequence[date]
    ) -> Iterable[date]:
        return iter_pending_dates(extract_dates, delivered_dates, self.home)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with StagedExtracts(
            cleanse(batch_df, self.entity, self.columns, from_files=True)
        ) as extracts:
            if extracts.days:
                self._claim(extracts.days, batch_id)
            for extract_date, extract_df in extracts:
                self.load(extract_df, extract_date)

    def _claim(self, extract_dates: list[date], batch_id: int) -> None:
        """Record this batch's high-water mark, rejecting extracts dated on or before the previous mark."""
        fs = Files(self.spark, self.home)
        progress_dir = f"{self.home}/reached"
        recorded_ids = fs.numbered_entries(progress_dir)
        if previous_ids := [
            recorded_id for recorded_id in recorded_ids if recorded_id < batch_id
        ]:
            high_water_mark = date.fromisoformat(
                fs.read_text(f"{progress_dir}/{max(previous_ids)}")
            )
            if extract_dates[0] <= high_water_mark:
                raise LoadOrderError(
                    f"rows of the extract of {extract_dates[0]} arrived after that of {high_water_mark} was loaded"
                )
        if batch_id not in recorded_ids:
            fs.publish_text(f"{progress_dir}/{batch_id}", extract_dates[-1].isoformat())

    @abstractmethod
    def load(self, extract_df: DataFrame, extract_date: date) -> None:
        """Load one extract's silver rows. Must be idempotent, as the extract may be replayed after a restart."""
