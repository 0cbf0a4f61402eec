"""Mitigate join skew by salting hot keys.

Adaptive query execution (AQE) splits a skewed partition only once it reaches hundreds of megabytes, and with
thousands of partitions it sees only average sizes. Salting the few hot keys avoids both limitations.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"

_SAMPLE_FRACTION = 0.01
# A hot key is split into salt buckets small enough that at least this many fit in an average partition.
_PARTS_PER_PARTITION = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


class SkewStrategy:
    """Salts hot join keys by hashing the `spread_by` column, which must vary within a key.

    Hot keys are detected from a sample of `source`, which should be cheap to scan and have roughly the
    same keys as the rows being joined. The sample affects only partitioning, never the result.
    """

    def __init__(self, source: DataFrame, spread_by: str):
        self.spread_by = spread_by
        self._source = source
        self._found: dict[tuple[str, ...], dict[int, list[int]]] = {}

    def needs_salt(self, lookup_df: DataFrame, on: Sequence[str]) -> bool:
        """Return whether a join with `lookup_df` would shuffle a hot key."""
        return not _is_broadcastable(lookup_df) and bool(self._hot_hashes(tuple(on)))

    def salted(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add the extra join key `SALT_COLUMN` to both sides. Only lookup rows for hot keys are replicated per salt."""
        key_hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
        salt_tiers = self._hot_hashes(tuple(on)).items()
        when_clauses = (
            f"WHEN {key_hash_sql} IN ({', '.join(map(str, hashes))}) THEN {count}"
            for count, hashes in salt_tiers
        )
        num_salts = F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        return df.withColumn(
            SALT_COLUMN, F.pmod(F.hash(self.spread_by), num_salts)
        ), lookup_df.withColumn(SALT_COLUMN, all_salts)

    def _hot_hashes(self, on: tuple[str, ...]) -> dict[int, list[int]]:
        """Return the hashes of hot keys, grouped by salt count.

        A key is hot if it would fill at least half an average partition, so there are at most twice as
        many hot keys as partitions.
        """
        if on not in self._found:
            sample_df = self._source.select(F.xxhash64(*on).alias("key")).sample(
                _SAMPLE_FRACTION, seed=0
            )
            counts_df = sample_df.groupBy("key").count()
            partitions_filled = (
                F.col("count")
                * get_shuffle_partitions(sample_df)
                / counts_df.agg(F.sum("count")).scalar()
            )
            salt_tiers = defaultdict(list)
            for key_hash, fill_ratio in (
                counts_df.select("key", partitions_filled.alias("filled"))
                .filter("filled >= 0.5")
                .collect()
            ):
                salt_tiers[
                    1 << int(fill_ratio * _PARTS_PER_PARTITION).bit_length()
                ].append(key_hash)
            self._found[on] = salt_tiers
        return self._found[on]
