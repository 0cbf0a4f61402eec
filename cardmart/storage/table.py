"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and a folder cannot be overwritten while it is being read. Each write
therefore goes to a new numbered folder and is committed by adding a small `_version.json` manifest:

    dim_card/3/part=settled/   immutable rows, which later versions continue to reference
    dim_card/3/part=open/      mutable rows, which the next write replaces
    dim_card/3/_version.json   manifest with the table's data folders, row counts and maximum key

A table may instead consist of named partitions (slices), such as weeks, that are replaced selectively.
Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.errors import TableConflictError
from cardmart.functions.logic import is_true
from cardmart.schemas import TableSpec
from cardmart.session import enable_concurrent_writers
from cardmart.storage import catalog
from cardmart.storage.files import Files, zstd_writer

log = logging.getLogger(__name__)

# Identifies the input of a write: one or more ISO extract dates, or a streaming batch ID.
Label = str | list[str] | int

_VERSION_FILE = "_version.json"
_SETTLED = "settled"
_OPEN = "open"


@dataclass(frozen=True)
class Version:
    """Snapshot of a table's metadata after a write. Schema, sort order and bucketing are fixed at table creation."""

    number: int
    columns: str
    sorted_by: str | None = None
    bucketed_by: str | None = None
    buckets: int = 0
    settled_folders: list[int] = field(default_factory=list)
    open_folder: int | None = None
    settled_rows: int = 0
    open_rows: int = 0
    max_key: int = 0
    label: str | int | None = None
    extracts: list[str] = field(default_factory=list)
    lineage: str = ""
    slice_folders: dict[str, int] = field(default_factory=dict)
    slice_rows: dict[str, int] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return self.settled_rows + self.open_rows + sum(self.slice_rows.values())

    @property
    def file_columns(self) -> str:
        return f"{self.columns}, {self.lineage}" if self.lineage else self.columns

    def labelled(self, label: Label | None) -> "Version":
        """Return this version with `label` recorded. All extract dates are kept so late arrivals are seen as new."""
        if label is None or isinstance(label, int):
            return self if label is None else replace(self, label=label)
        extracts = sorted(
            {*self.extracts, *([label] if isinstance(label, str) else label)}
        )
        return replace(self, extracts=extracts, label=max(extracts, default=None))

    @property
    def definition(self) -> str:
        bucket_clause = (
            f" CLUSTERED BY ({self.bucketed_by}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        return f"({self.columns}) USING parquet{bucket_clause}"


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a single write to a table."""

    table_name: str
    rows_written: int
    rows_expired: int
    rows_after: int

    def __str__(self) -> str:
        return f"{self.table_name}: {self.rows_written} written, {self.rows_expired} expired, {self.rows_after} held"


@dataclass(frozen=True)
class StagedWrite:
    """A write whose data files exist but are not yet committed."""

    base: Version
    version: Version
    report: LoadReport


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )


def read_stored_schema(fs: Files, path: str) -> StructType | None:
    """Return the schema of the table at `path`, or None if the table does not exist."""
    manifest_path = f"{path}/0/{_VERSION_FILE}"
    return (
        StructType.fromDDL(json.loads(fs.read_text(manifest_path))["columns"])
        if fs.exists(manifest_path)
        else None
    )


class Table:
    """A versioned Parquet table. If `catalog_name` is set, it can also be queried by that name in SQL."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.catalog_name = catalog_name
        self._files = Files(spark, path)
        self._highest_seen = max(self._files.numbered_entries(path), default=0)

    def create(self, buckets: int = 0) -> "Table":
        """Create an empty table from the spec if none exists. An existing table keeps its data and bucketing."""
        spec = self.spec
        columns = _schema_to_ddl(spec.schema)
        lineage = _schema_to_ddl(spec.lineage or StructType())
        if not self._files.exists(self._record(0)):
            buckets = buckets if spec.bucketed_by and self.catalog_name else 0
            initial_version = Version(
                0, columns, spec.sorted_by, spec.bucketed_by, buckets, lineage=lineage
            )
            self._files.publish_text(
                self._record(0), json.dumps(asdict(initial_version))
            )
        version = self.version()
        if version.columns != columns or lineage not in ("", version.lineage):
            raise TableConflictError(
                f"{self.path} holds ({version.file_columns}), not ({columns}) and ({lineage})"
            )
        if self.catalog_name:
            catalog.create_table(
                self.spark,
                self.catalog_name,
                version.definition,
                self.path,
                f"{self.path}/0",
            )
            self._publish(version)
        return self

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Uncommitted folders from aborted writes are skipped."""
        if number is None:
            newest_first = range(self._highest_folder(), 0, -1)
            number = next(
                (
                    candidate
                    for candidate in newest_first
                    if self._files.exists(self._record(candidate))
                ),
                0,
            )
        return Version(**json.loads(self._files.read_text(self._record(number))))

    def has_applied(self, label: str | int) -> bool:
        """Check whether `label` is committed. Extract dates match exactly; ordered batch IDs use a high-water mark."""
        version = self.version()
        if isinstance(label, str):
            return label in version.extracts
        return version.label is not None and label <= version.label

    def read(self, number: int | None = None, with_lineage: bool = False) -> DataFrame:
        """Read a snapshot of the given version, or the latest by default. Later writes do not affect the result."""
        version = self.version(number)
        if (
            version.buckets
            and version.rows
            and self.catalog_name
            and number is None
            and not with_lineage
        ):
            # Spark only picks up bucketing metadata from the catalog.
            self._publish(version)
            return self.spark.table(self.catalog_name)
        return self._scan(
            version.file_columns if with_lineage else version.columns,
            self._folders(version),
        )

    def read_open(self) -> DataFrame:
        """Read the open rows, which the next `revise` replaces."""
        version = self.version()
        return self._scan(
            version.file_columns,
            self._folders(replace(version, settled_folders=[], slice_folders={})),
        )

    def read_slices(self, partitions: Collection[str]) -> DataFrame:
        """Read the named partitions, ignoring any that do not exist."""
        version = self.version()
        folders = [
            self._folder(number, name)
            for name, number in version.slice_folders.items()
            if name in partitions
        ]
        return self._scan(version.file_columns, folders)

    def replace(
        self, rows: DataFrame, label: Label | None = None, settled: Column | None = None
    ) -> LoadReport:
        """Overwrite the table with `rows`. Rows that do not match `settled` stay open for a later `revise`."""
        base = self.version()
        truncated_base = replace(
            base, settled_folders=[], settled_rows=0, slice_folders={}, slice_rows={}
        )
        version = self._write(
            truncated_base,
            rows,
            _OPEN if settled is None else _partition_column(settled),
            label,
        )
        return self.commit(
            StagedWrite(base, version, self._report(version, version.rows))
        )

    def replace_where(
        self, condition: Column, rows: DataFrame, label: Label | None = None
    ) -> LoadReport:
        """Replace the settled rows matching `condition` with `rows`. Only folders with matches are rewritten."""
        base = self.version()
        folder_number = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3)).cast(
            "int"
        )
        affected_df = (
            self._settled(base, base.settled_folders)
            .filter(condition)
            .select(folder_number)
            .distinct()
        )
        affected_folders = [number for (number,) in affected_df.collect()]
        existing_df = self._settled(base, affected_folders)
        pruned_base = replace(
            base,
            settled_folders=[
                number
                for number in base.settled_folders
                if number not in affected_folders
            ],
            settled_rows=base.settled_rows - existing_df.count(),
        )
        rows = existing_df.filter(~is_true(condition)).unionByName(
            rows.select(*existing_df.columns)
        )
        version = self._write(pruned_base, rows, _SETTLED, label)
        return self.commit(
            StagedWrite(base, version, self._report(version, version.rows - base.rows))
        )

    def replace_slices(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        partition_by: Column,
        label: Label | None = None,
        rebalance: bool = True,
    ) -> LoadReport:
        """Overwrite the named partitions and any others present in `rows`. All other partitions keep their files.

        Set `rebalance=False` to skip the shuffle when the input is already mostly clustered by partition.
        """
        base = self.version()
        number = self._highest_folder() + 1
        output_path = f"{self.path}/{number}"
        output_df = _conform_to_schema(rows, base).withColumn(
            "part", partition_by.cast("string")
        )
        if rebalance:
            output_df = output_df.hint("rebalance", "part")
        else:
            enable_concurrent_writers(output_df.sparkSession)
        zstd_writer(output_df).partitionBy("part").parquet(output_path)
        counts = dict(
            self.spark.read.schema(output_df.schema)
            .parquet(output_path)
            .groupBy("part")
            .count()
            .collect()
        )
        retained_partitions = base.slice_folders.keys() - set(partitions)
        version = replace(
            base.labelled(label),
            number=number,
            slice_folders={
                name: base.slice_folders[name] for name in retained_partitions
            }
            | dict.fromkeys(counts, number),
            slice_rows={name: base.slice_rows[name] for name in retained_partitions}
            | counts,
        )
        return self.commit(
            StagedWrite(base, version, self._report(version, sum(counts.values())))
        )

    def append(self, rows: DataFrame, label: Label | None = None) -> LoadReport:
        """Append `rows` as settled (immutable) rows."""
        base = self.version()
        version = self._write(base, rows, _SETTLED, label)
        return self.commit(
            StagedWrite(base, version, self._report(version, version.rows - base.rows))
        )

    def revise(
        self, rows: DataFrame, settled: Column, label: Label | None = None
    ) -> LoadReport:
        """Replace the open rows with `rows`. Rows matching `settled` are not rewritten by later revisions."""
        return self.commit(self.stage_revision(rows, settled, label))

    def stage_revision(
        self, rows: DataFrame, settled: Column, label: Label | None = None
    ) -> StagedWrite:
        """Write the data files for `revise`. They are not visible to readers until `commit`."""
        base = self.version()
        version = self._write(base, rows, _partition_column(settled), label)
        rows_expired = version.settled_rows - base.settled_rows
        return StagedWrite(
            base, version, self._report(version, version.rows - base.rows, rows_expired)
        )

    def compact(self) -> None:
        """Compact the settled rows from multiple loads into one folder of evenly sized files."""
        base = self.version()
        if len(base.settled_folders) > 1:
            settled_df = self._settled(base, base.settled_folders)
            if base.sorted_by:
                settled_df = settled_df.repartitionByRange(
                    base.sorted_by, F.hash(*settled_df.columns)
                )
            elif not base.buckets:
                settled_df = settled_df.hint("rebalance")
            version = self._write(
                replace(base, settled_folders=[], settled_rows=0),
                settled_df,
                _SETTLED,
                None,
            )
            self.commit(StagedWrite(base, version, self._report(version, 0)))

    def superseded_folders(self) -> list[str]:
        """List older data folders the latest version does not reference. They can be deleted once no longer read."""
        version = self.version()
        active_folders = set(self._folders(version))
        older_folders = (
            f"{self.path}/{number}/{name}"
            for number in range(1, version.number)
            for name in sorted(self._files.names_in(f"{self.path}/{number}"))
            if name.startswith("part=")
        )
        return [folder for folder in older_folders if folder not in active_folders]

    def commit(self, staged: StagedWrite) -> LoadReport:
        """Commit a staged write as the table's latest version."""
        if self.version().number != staged.base.number:
            raise TableConflictError(f"{self.path} was changed by another writer")
        self._files.publish_text(
            self._record(staged.version.number), json.dumps(asdict(staged.version))
        )
        self._publish(staged.version)
        log.info("%s", staged.report)
        return staged.report

    def _write(
        self,
        base: Version,
        rows: DataFrame,
        partition: str | Column,
        label: Label | None,
    ) -> Version:
        """Write `rows` to a new folder, collecting row counts, and return the uncommitted version.

        `partition` is either one partition name for all rows or a column that assigns one per row.
        The existing open rows are replaced unless `partition` is `_SETTLED`.
        """
        number = self._highest_folder() + 1
        observation = Observation()
        output_df = _conform_to_schema(rows, base)
        if base.buckets:
            output_df = output_df.repartition(base.buckets, base.bucketed_by)
        elif base.sorted_by:
            output_df = output_df.sortWithinPartitions(base.sorted_by)
        observed_df = output_df.withColumn("part", F.lit(partition)).observe(
            observation, *_load_metrics(self.spec.key)
        )
        if base.buckets:
            self._write_buckets(base, observed_df, number)
        elif isinstance(partition, Column):
            zstd_writer(observed_df).partitionBy("part").parquet(
                f"{self.path}/{number}"
            )
        else:
            zstd_writer(observed_df.drop("part")).parquet(
                self._folder(number, partition)
            )

        metrics = observation.get
        version = replace(
            base.labelled(label),
            number=number,
            settled_folders=base.settled_folders
            + ([number] if metrics[_SETTLED] else []),
            settled_rows=base.settled_rows + metrics[_SETTLED],
            max_key=max(base.max_key, metrics["max_key"] or 0),
        )
        if isinstance(partition, Column) or partition == _OPEN:
            return replace(
                version,
                open_folder=number if metrics[_OPEN] else None,
                open_rows=metrics[_OPEN],
            )
        return version

    def _write_buckets(self, base: Version, rows: DataFrame, number: int) -> None:
        if not self.catalog_name:
            raise TableConflictError(
                f"{self.path} has buckets, which can only be written through the catalog"
            )
        writer = (
            zstd_writer(rows)
            .partitionBy("part")
            .bucketBy(base.buckets, base.bucketed_by)
        )
        writer = writer.sortBy(base.sorted_by or base.bucketed_by)
        catalog.write_bucketed(
            self.spark, writer, self.catalog_name, f"{self.path}/{number}"
        )

    def _settled(self, version: Version, folder_numbers: list[int]) -> DataFrame:
        return self._scan(
            version.file_columns,
            [self._folder(number, _SETTLED) for number in folder_numbers],
        )

    def _scan(self, schema_ddl: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema_ddl)
        if folders:
            return reader.parquet(*folders)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return reader.parquet(f"{self.path}/0").limit(0)

    def _publish(self, version: Version) -> None:
        """Set the catalog location to exactly the data folders of `version`, using a glob if there are several."""
        if self.catalog_name and version.number > 0:
            folders = self._folders(version) or [f"{self.path}/0"]
            relative_paths = ",".join(
                folder.removeprefix(f"{self.path}/") for folder in folders
            )
            location = (
                folders[0] if len(folders) == 1 else f"{self.path}/{{{relative_paths}}}"
            )
            catalog.set_location(self.spark, self.catalog_name, location)

    def _report(
        self, version: Version, rows_written: int, rows_expired: int = 0
    ) -> LoadReport:
        return LoadReport(self.spec.full_name, rows_written, rows_expired, version.rows)

    def _highest_folder(self) -> int:
        """Return the highest folder number, probing forward from the cached value.

        This avoids a directory listing, which gets slow after thousands of micro-batches.
        """
        number = self._highest_seen
        while self._files.exists(f"{self.path}/{number + 1}"):
            number += 1
        self._highest_seen = number
        return number

    def _folders(self, version: Version) -> list[str]:
        folders = [self._folder(number, _SETTLED) for number in version.settled_folders]
        folders += [
            self._folder(number, name) for name, number in version.slice_folders.items()
        ]
        return (
            folders
            if version.open_folder is None
            else [*folders, self._folder(version.open_folder, _OPEN)]
        )

    def _folder(self, number: int, partition: str) -> str:
        return f"{self.path}/{number}/part={partition}"

    def _record(self, number: int) -> str:
        return f"{self.path}/{number}/{_VERSION_FILE}"


def _conform_to_schema(rows: DataFrame, version: Version) -> DataFrame:
    schema = StructType.fromDDL(version.file_columns)
    return rows.selectExpr(*schema.names).to(schema)


def _partition_column(settled: Column) -> Column:
    return F.when(settled, _SETTLED).otherwise(_OPEN)


def _load_metrics(key_column: str | None) -> list[Column]:
    counts = [
        F.expr(f"count_if(part = '{partition}') AS `{partition}`")
        for partition in (_SETTLED, _OPEN)
    ]
    return [*counts, F.expr(f"max({key_column or 0}) AS max_key")]
