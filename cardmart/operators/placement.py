"""Join wide rows to several large tables while shuffling the wide rows only once.

Each row is first assigned a target partition. Each lookup uses only that partition ID and one join key, and its
results are shuffled to the same partition. The input is scanned once per table, so it should be file-backed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from cardmart.operators.skew import get_shuffle_partitions

TASK_COLUMN = "_task"

# Each task holds its lookup results in memory, so larger inputs get more tasks rather than larger ones.
MOST_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 10_000


def choose_task_count(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks for `row_count` rows. Small inputs get fewer tasks if AQE coalescing is enabled.

    For large inputs, the count is rounded up to full waves of tasks so that no cores are idle in the last wave.
    """
    spark = df.sparkSession
    num_tasks = get_shuffle_partitions(df)
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        num_tasks = min(
            num_tasks,
            spark.sparkContext.defaultParallelism,
            row_count // _MIN_ROWS_PER_TASK,
        )
    # Use at least two partitions, since Spark would reshuffle a single partition for a join.
    tasks_per_wave = max(num_tasks, 2)
    return tasks_per_wave * max(
        ceil(row_count / (tasks_per_wave * MOST_ROWS_PER_TASK)), 1
    )


@dataclass(frozen=True)
class PartitionAssignment:
    """A DataFrame whose `TASK_COLUMN` deterministically assigns each row to one of `tasks` partitions."""

    rows: DataFrame
    tasks: int

    def questions(self, *join_keys: str) -> DataFrame:
        """Select only `TASK_COLUMN` and `join_keys`, for joining to a lookup table."""
        return self.rows.select(TASK_COLUMN, *join_keys)

    def without(self, excluded_keys_df: DataFrame) -> DataFrame:
        """Repartition the rows as assigned and drop those matching `excluded_keys_df`, a subset of `questions()`."""
        exclusion_flags_df = (
            self._in_tasks(excluded_keys_df)
            .selectExpr("*", "true AS _unwanted")
            .hint("shuffle_hash")
        )
        # Use a left join and filter: Spark would push an anti join below the repartition and shuffle the rows twice.
        flagged_df = self._in_tasks(self.rows).join(
            exclusion_flags_df, excluded_keys_df.columns, "left"
        )
        return flagged_df.filter("_unwanted IS NULL").drop("_unwanted")

    def joined(
        self, df: DataFrame, lookup_results: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Left-join lookup results to `df`, which must already be partitioned by `TASK_COLUMN`.

        `lookup_results` maps each join key to the result of joining its `questions()` to a table.
        Rows with the same partition ID and key value must have identical results.
        """
        for join_key, lookup_df in lookup_results.items():
            df = df.join(
                self._in_tasks(lookup_df).distinct().hint("shuffle_hash"),
                [TASK_COLUMN, join_key],
                "left",
            )
        return df

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.tasks, TASK_COLUMN)
