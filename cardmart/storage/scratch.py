"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardmart.storage.files import TemporaryFolder

# Thread-local Spark property, inherited by any concurrent jobs the thread starts.
_SCOPE_PROPERTY = "cardmart.scratch.scope"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir` that lasts until its `scratch_scope` or the application ends."""
    parent = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_checkpoint_dir(spark)
    return TemporaryFolder(spark, parent, f"cardmart-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch folders created inside the block on exit. Unrelated threads are unaffected.

    A job's result may depend on scratch files, so write or collect it inside the block. Scopes can be nested.
    """
    sc = spark.sparkContext
    folder = create_scratch_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them.

    This truncates lineage, keeps nondeterministic values stable, and gives the optimizer
    accurate size statistics and column pruning for downstream queries.
    """
    return _materialize_to(create_scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy on exit so that long-running jobs do not accumulate scratch files."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _materialize_to(folder, rows)
    finally:
        folder.discard()


class RollingCheckpoint:
    """Checkpoint for iterative computations that stores at most two iterations at a time."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint. `rows` may read it, but later queries must not."""
        folder = create_scratch_folder(rows.sparkSession, "rows")
        materialized_df = _materialize_to(folder, rows)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return materialized_df

    def advance_counted(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `advance`, but also return the metrics described in `materialize_with_metrics`."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return (
            self.advance(
                rows.observe(observation, F.count("*").alias("rows"), *metric_columns)
            ),
            observation.get,
        )


def _materialize_to(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the row count (key `rows`) and `metrics`, observed during the write."""
    return RollingCheckpoint().advance_counted(rows, **metrics)
