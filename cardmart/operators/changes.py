"""Change detection between two rows and between consecutive full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.logic import differs
from cardmart.operators.small_tables import create_local_df
from cardmart.schemas import DATE, build_schema


def explode_attribute_changes(
    df: DataFrame, old: Column, new: Column, attributes: Sequence[str]
) -> DataFrame:
    """Emit one row per `attribute` that differs between two structs, with `old_value` and `new_value` as strings."""
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )
        for name in attributes
    )
    return df.select("*", F.inline(F.array(*comparisons))).filter(
        differs(F.col("old_value"), F.col("new_value"))
    )


def diff_snapshots(
    snapshots: DataFrame,
    snapshot_dates: Sequence[date],
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the INSERT, UPDATE and DELETE changes between consecutive snapshots.

    `snapshots` has one row per `key` and `extract_date`, and `snapshot_dates` lists all dates in
    order, including those of empty snapshots. Each change has the structs `old` and `new`, and an update
    lists its `changed_columns`. All consecutive snapshots are compared in a single shuffle.
    """
    calendar = create_local_df(
        snapshots.sparkSession,
        (
            {"extract_date": day, "next_snapshot": next_date}
            for day, next_date in zip(snapshot_dates, [*snapshot_dates[1:], None])
        ),
        build_schema(extract_date=DATE, next_snapshot=DATE),
    )
    window = Window.partitionBy(key).orderBy("extract_date")
    extract_date = F.col("extract_date")
    next_date = F.col("next_snapshot")
    values = F.struct(*columns)
    # The calendar has one row per day at most, so it is always small enough to broadcast.
    compared = snapshots.join(F.broadcast(calendar), "extract_date").withColumns(
        {
            "before": F.when(
                F.lag(next_date).over(window) == extract_date,
                F.lag(values).over(window),
            ),
            "gone_on": F.when(
                differs(F.lead(extract_date).over(window), next_date), next_date
            ),
        }
    )
    candidate_changes = F.stack(
        F.lit(2), extract_date, "before", values, "gone_on", values, F.lit(None)
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(differs(old[name], new[name]), name) for name in columns)
    )
    return (
        compared.select(key, candidate_changes.alias("extract_date", "old", "new"))
        .filter(extract_date.isNotNull() & differs(old, new))
        .withColumns(
            {
                "change_type": change_type,
                "changed_columns": F.when(change_type == "UPDATE", changed_columns),
            }
        )
    )
