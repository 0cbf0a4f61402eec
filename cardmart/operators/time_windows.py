"""Rolling sums and sessionization per key, partitioned by time period to spread hot keys over many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import clock_micros, period_start

# Period lengths in rolling window spans or session gaps, large enough that few rows fall near a period boundary.
_SPANS_PER_PERIOD = 24
_GAPS_PER_PERIOD = 336


def compute_rolling_sums(
    df: DataFrame,
    key_col: str,
    time_col: str,
    span_micros: int,
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace `value_cols` with their rolling sums per key over the last `span_micros`, inclusive of both bounds.

    `df` must have one row per key and timestamp. Rows near the end of a period are copied into the next,
    so each period can be processed independently. Each rolling sum is the difference of two cumulative
    sums, so unlike a sliding frame, its cost does not grow with the number of rows in the window.
    """
    period_micros = span_micros * _SPANS_PER_PERIOD
    row_period = period_start(F.col("_at"), period_micros)
    lookahead_period = period_start(F.col("_at") + span_micros, period_micros)
    period_window = Window.partitionBy("_period", key_col).orderBy("_at")

    def build_rolling_sum(name: str) -> Column:
        cumulative_sum = F.sum(name).over(
            period_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_sum = F.sum(name).over(
            period_window.rangeBetween(Window.unboundedPreceding, -span_micros - 1)
        )
        return cumulative_sum - F.coalesce(expired_sum, F.lit(0))

    periods = F.when(row_period == lookahead_period, F.array(row_period)).otherwise(
        F.array(row_period, lookahead_period)
    )
    return (
        df.withColumn("_at", clock_micros(time_col))
        .withColumn("_period", F.explode(periods))
        .withColumns({name: build_rolling_sum(name) for name in value_cols})
        .filter(F.col("_period") == row_period)
        .drop("_at", "_period")
    )


def session_period(time_col: str, gap_micros: int) -> Column:
    """Return the period that `find_candidate_sessions` assigns an event to. A 30-minute gap gives one-week periods."""
    return period_start(clock_micros(time_col), gap_micros * _GAPS_PER_PERIOD)


def find_candidate_sessions(
    events_df: DataFrame, key_col: str, time_col: str, gap_micros: int, min_events: int
) -> DataFrame:
    """Sessionize events per key and `period`, grouping consecutive events that are less than `gap_micros` apart.

    Returns `first_at`, `last_at` and `event_count`, only for sessions that have at least `min_events` events or
    may cross a period boundary. Events in the same `gap_micros`-wide time slot always share a session, so they
    are pre-aggregated before the shuffle.
    """
    slots_df = (
        events_df.groupBy(
            period_start(clock_micros(time_col), gap_micros).alias("_slot"), key_col
        )
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("event_count"),
        )
        .withColumn("period", session_period("first_at", gap_micros))
    )
    near_start = clock_micros("first_at") < F.col("period") + gap_micros
    near_end = clock_micros("last_at") >= F.col("period") + gap_micros * (
        _GAPS_PER_PERIOD - 1
    )
    return _merge_adjacent_runs(slots_df, ["period", key_col], gap_micros).filter(
        (F.col("event_count") >= min_events) | near_start | near_end
    )


def merge_candidate_sessions(
    candidates_df: DataFrame, key_col: str, gap_micros: int, min_events: int
) -> DataFrame:
    """Merge `find_candidate_sessions` results across periods and keep sessions with at least `min_events` events."""
    return _merge_adjacent_runs(candidates_df, [key_col], gap_micros).filter(
        F.col("event_count") >= min_events
    )


def _merge_adjacent_runs(
    sessions_df: DataFrame, group_cols: Sequence[str], gap_micros: int
) -> DataFrame:
    """Merge each group's non-overlapping partial sessions that are less than `gap_micros` apart."""
    group_window = Window.partitionBy(*group_cols).orderBy("first_at")
    idle_micros = clock_micros("first_at") - F.lag(clock_micros("last_at")).over(
        group_window
    )
    return (
        sessions_df.withColumn("_is_break", idle_micros >= gap_micros)
        .withColumn("_run", F.count_if("_is_break").over(group_window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_run")
    )
