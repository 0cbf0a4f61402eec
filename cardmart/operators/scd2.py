"""SCD Type 2: one row per version of a dimension member, valid from `start_date` to `end_date` (exclusive)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardmart.functions.logic import any_of, contradicts, differs
from cardmart.functions.reuse import built_once
from cardmart.operators.joins import lookup, union_all, without_keys
from cardmart.operators.keys import hash_bucket, bucketed_row_id, with_bucketed_keys
from cardmart.operators.skew import SkewStrategy


@dataclass(frozen=True)
class Scd2Policy:
    """Change detection and update rules for merging an extract into an SCD Type 2 dimension.

    Attributes:
        key: the surrogate key column, unique per version.
        natural_id: the natural key column from the source, unique per member.
        tracked: Type 2 columns; a change closes the current version and opens a new one.
        null_safe: whether a tracked value changing to or from null counts as a change.
        overwritten: Type 1 columns, which are updated in place instead of going stale.
        close_absent: whether members missing from an extract are closed as deleted.
        repeated_ids: whether a natural key may have a large number of current rows, as in a corrupted history.
    """

    key: str
    natural_id: str
    tracked: tuple[str, ...]
    null_safe: bool = False
    overwritten: tuple[str, ...] = ()
    close_absent: bool = False
    repeated_ids: bool = False

    def is_change(self, existing: Column, incoming: Column) -> Column:
        """Return whether two structs differ in any tracked column."""
        compare = differs if self.null_safe else contradicts
        return any_of(compare(existing[name], incoming[name]) for name in self.tracked)


def merge_extract(
    current_df: DataFrame,
    extract_df: DataFrame,
    policy: Scd2Policy,
    extract_date: date,
    max_key: int,
) -> DataFrame:
    """Merge one extract into the current versions and return the retained, closed and new versions.

    `extract_df` must have one row per natural key and the same column types as `current_df`. Closed history
    is not needed. `last_seen` and `end_reason` are maintained if `current_df` has them.

    Both inputs are read once and share a single shuffle, on the hash buckets used to generate new keys.
    Sorting each bucket puts a version next to its matching extract row. The repartition is explicit because
    the window's own shuffle would include the bucket column and extra copies of the compared values.
    """
    if policy.repeated_ids:
        return _merge_with_duplicate_ids(
            current_df, extract_df, policy, extract_date, max_key
        )
    merge_keys = [policy.natural_id]
    return (
        union_all(
            [
                current_df.withColumn("_is_offered", F.lit(False)),
                extract_df.withColumn("_is_offered", F.lit(True)),
            ]
        )
        .repartition(hash_bucket(merge_keys))
        .withColumns(
            {"_stripe": hash_bucket(merge_keys), "_today": F.lit(extract_date)}
        )
        .withColumn("_other", _matching_row_values(policy))
        .filter(F.expr("NOT _is_offered OR _other IS NULL") | _is_changed(policy))
        .withColumn(
            policy.key,
            F.coalesce(
                policy.key, bucketed_row_id(merge_keys, "_is_offered") + max_key
            ),
        )
        .select(*_new_or_merged_columns(policy, tuple(current_df.columns)))
    )


def _merge_with_duplicate_ids(
    current_df: DataFrame,
    extract_df: DataFrame,
    policy: Scd2Policy,
    extract_date: date,
    max_key: int,
) -> DataFrame:
    """Merge each current row independently, using a skew-aware join to handle heavily duplicated natural keys."""
    merge_keys = [policy.natural_id]
    effective_date = F.lit(extract_date)
    incoming_df = extract_df.select(*merge_keys, _comparison_struct(policy))
    joined_df = lookup(
        current_df.withColumn("_today", effective_date),
        incoming_df,
        merge_keys,
        skew=SkewStrategy(current_df, policy.key),
    )
    merged_df = joined_df.select(*_merged_columns(policy, tuple(current_df.columns)))

    # Spark cannot split a skewed right side of an anti join, so deduplicate it by natural key first.
    unmatched_df = without_keys(
        extract_df,
        merged_df.filter("is_current").select(*merge_keys).distinct(),
        merge_keys,
    )
    new_versions_df = with_bucketed_keys(
        unmatched_df, policy.key, merge_keys, max_key
    ).withColumns(_new_version_values(effective_date))
    return union_all([merged_df, new_versions_df]).selectExpr(*current_df.columns)


def _new_version_values(effective_date: Column) -> dict[str, Column]:
    return {
        "start_date": effective_date,
        "last_seen": effective_date,
        "is_current": F.lit(True),
    }


@built_once
def _matching_row_values(policy: Scd2Policy) -> Column:
    """Return the comparison struct of the matching row on the other side of the merge, or null if there is none."""
    bucket_window = Window.partitionBy("_stripe").orderBy(
        policy.natural_id, "_is_offered"
    )
    row = F.struct(policy.natural_id, _comparison_struct(policy))
    adjacent_row = F.when(
        F.col("_is_offered"), F.lag(row).over(bucket_window)
    ).otherwise(F.lead(row).over(bucket_window))
    return F.when(
        adjacent_row[policy.natural_id] == F.col(policy.natural_id),
        adjacent_row["_other"],
    )


@built_once
def _new_or_merged_columns(
    policy: Scd2Policy, columns: tuple[str, ...]
) -> list[Column]:
    insert_values = _new_version_values(F.col("_today"))
    return [
        F.when(F.col("_is_offered"), insert_values.get(name, F.col(name)))
        .otherwise(merged_value)
        .alias(name)
        for name, merged_value in zip(columns, _merged_columns(policy, columns))
    ]


@built_once
def _comparison_struct(policy: Scd2Policy) -> Column:
    """Pack the tracked and overwritten columns into the struct `_other`, for use by the other side of the merge."""
    return F.struct(*policy.tracked, *policy.overwritten).alias("_other")


@built_once
def _is_changed(policy: Scd2Policy) -> Column:
    return policy.is_change(F.struct(*policy.tracked), F.col("_other"))


@built_once
def _merged_columns(policy: Scd2Policy, columns: tuple[str, ...]) -> list[Column]:
    """Build the post-merge column expressions for a current version, whether or not it matched an extract row."""
    incoming = F.col("_other")
    effective_date = F.col("_today")
    is_changed = incoming.isNotNull() & _is_changed(policy)
    is_unchanged = incoming.isNotNull() & ~is_changed
    is_deleted = incoming.isNull() & F.lit(policy.close_absent)
    updates = {
        "end_date": F.when(is_changed | is_deleted, effective_date).otherwise(
            F.col("end_date")
        ),
        "is_current": ~(is_changed | is_deleted),
        "end_reason": F.when(is_changed, "CHANGED").when(is_deleted, "DELETED"),
        "last_seen": F.when(is_unchanged, effective_date).otherwise(F.col("last_seen")),
        **{
            name: F.when(is_unchanged, incoming[name]).otherwise(F.col(name))
            for name in policy.overwritten
        },
    }
    return [
        updates[name].alias(name) if name in updates else F.col(name)
        for name in columns
    ]


def derive_history(extracts_df: DataFrame, policy: Scd2Policy) -> DataFrame:
    """Build the history that merging all extracts in date order would produce, without surrogate keys.

    Uses one shuffle regardless of the number of extracts. Consecutive duplicates are dropped first.
    Unless the policy is null-safe, whether a remaining row is a change depends on the version current
    at that point, so each natural key's rows (at most one per extract) are scanned once in order.
    """
    if policy.overwritten or policy.close_absent:
        raise ValueError(
            "overwrites and deletions need merge_extract, one extract at a time"
        )
    versions_df = (
        extracts_df.withColumnRenamed("extract_date", "start_date")
        # Repartition explicitly: the window's own shuffle would include a second copy of the tracked values.
        .repartition(policy.natural_id)
        .withColumn("_differs", _differs_from_previous(policy))
        .filter("_differs")
        .drop("_differs")
    )
    if not policy.null_safe:
        versions_df = _filter_changed_rows(versions_df, policy)
    return with_end_dates(versions_df, policy.natural_id)


@built_once
def _differs_from_previous(policy: Scd2Policy) -> Column:
    tracked_values = F.struct(*policy.tracked)
    return differs(
        F.lag(tracked_values).over(timeline(policy.natural_id)), tracked_values
    )


def _filter_changed_rows(df: DataFrame, policy: Scd2Policy) -> DataFrame:
    """Keep the first row for each natural key and every later row that is a change from the last row kept."""
    value_cols = [
        name for name in df.columns if name not in (policy.natural_id, "start_date")
    ]
    return (
        df.groupBy(policy.natural_id)
        .agg(
            F.sort_array(F.collect_list(F.struct("start_date", *value_cols))).alias(
                "_offers"
            )
        )
        .select(policy.natural_id, F.inline(_version_opening_rows(policy)))
        .select(*df.columns)
    )


@built_once
def _version_opening_rows(policy: Scd2Policy) -> Column:
    candidates = F.col("_offers")

    def append_if_changed(acc: Column, index: Column) -> Column:
        is_change = policy.is_change(
            candidates[F.element_at(acc, -1)], candidates[index]
        )
        return F.when(is_change, F.array_append(acc, index)).otherwise(acc)

    change_indices = F.aggregate(
        F.sequence(F.lit(0), F.size(candidates) - 1),
        F.array(F.lit(0)),
        append_if_changed,
    )
    return F.transform(change_indices, lambda index: candidates[index])


@built_once
def timeline(natural_id: str) -> WindowSpec:
    """Return a window over each member's versions in date order. At most one version per day keeps it small."""
    return Window.partitionBy(natural_id).orderBy("start_date")


def with_end_dates(versions_df: DataFrame, natural_id: str) -> DataFrame:
    """Set each version's `end_date` to the next version's `start_date`, and mark the latest version as current."""
    end_dated_df = versions_df.withColumn(
        "end_date", F.lead("start_date").over(timeline(natural_id))
    )
    return end_dated_df.withColumn("is_current", F.isnull("end_date"))


def pair_with_previous_version(
    versions_df: DataFrame, natural_id: str, columns: Sequence[str]
) -> DataFrame:
    """Add the previous version's `columns` as the struct `previous`, dropping each member's first version."""
    previous = F.lag(F.struct(*columns)).over(timeline(natural_id))
    return versions_df.withColumn("previous", previous).filter("previous IS NOT NULL")


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    natural_id: str,
    as_of_date: Column,
    columns: Mapping[str, str],
    backdate_first: bool = False,
    how: str = "left",
    skew: SkewStrategy | None = None,
) -> DataFrame:
    """Join each row to the version valid on `as_of_date`. `columns` maps output names to `versions_df` columns.

    With `backdate_first`, a member's first version also covers all earlier dates.
    """
    valid_from = F.col("start_date")
    if backdate_first:
        valid_from = F.when(F.row_number().over(timeline(natural_id)) > 1, valid_from)
    intervals_df = versions_df.select(
        natural_id,
        valid_from.alias("_from"),
        F.col("end_date").alias("_until"),
        *(
            F.col(source_col).alias(output_col)
            for output_col, source_col in columns.items()
        ),
    )
    has_started = F.col("_from").isNull() | (F.col("_from") <= as_of_date)
    has_not_ended = F.col("_until").isNull() | (as_of_date < F.col("_until"))
    return lookup(
        df, intervals_df, [natural_id], how, has_started & has_not_ended, skew=skew
    ).drop("_from", "_until")


def join_overlapping_versions(
    df: DataFrame,
    versions_df: DataFrame,
    natural_id: str,
    columns: Sequence[str],
    skew: SkewStrategy | None = None,
) -> DataFrame:
    """Split each row's `start_date` to `end_date` interval at the version boundaries of the member it references.

    Each segment gets the overlapping version's `columns`, or nulls if there is none. `versions_df` must have no gaps.
    """
    intervals_df = versions_df.withColumn(
        "_is_first", F.row_number().over(timeline(natural_id)) == 1
    ).selectExpr(
        natural_id,
        f"""stack(2,
            true,      start_date, end_date,   struct({", ".join(columns)}),
            _is_first, NULL,       start_date, NULL
        ) AS (_exists, _from, _until, _values)""",
    )
    start = F.greatest("start_date", "_from")
    end = F.least("end_date", "_until")
    segments_df = lookup(
        df,
        intervals_df.filter("_exists"),
        [natural_id],
        where=end.isNull() | (start < end),
        skew=skew,
    )
    return segments_df.withColumns({"start_date": start, "end_date": end}).select(
        *df.columns, "_values.*"
    )


def repair_history(versions_df: DataFrame, key_col: str, natural_id: str) -> DataFrame:
    """Rebuild a corrupted history from its start dates, adding `kept_key` and `action` to every row.

    Among a member's versions with the same start date, the one with the highest key is kept and the rest are
    marked DROPPED. Kept versions are end-dated without gaps or overlaps and marked FIXED or UNCHANGED.
    """
    deduplicated_df = versions_df.groupBy(natural_id, "start_date").agg(
        F.max(key_col).alias("kept_key")
    )
    existing_df = versions_df.withColumn(
        "_stored", F.struct("end_date", "is_current")
    ).drop("end_date", "is_current")
    is_kept = F.col(key_col) == F.col("kept_key")
    needs_fix = differs(F.col("_stored"), F.struct("end_date", "is_current"))
    return (
        lookup(
            existing_df,
            with_end_dates(deduplicated_df, natural_id),
            [natural_id, "start_date"],
            skew=SkewStrategy(versions_df, key_col),
        )
        .withColumn(
            "action",
            F.when(~is_kept, "DROPPED").when(needs_fix, "FIXED").otherwise("UNCHANGED"),
        )
        .withColumns(
            {name: F.when(is_kept, F.col(name)) for name in ("end_date", "is_current")}
        )
        .drop("_stored")
    )
