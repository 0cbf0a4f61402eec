"""Tests for the shuffle volume of audit checks, using synthetic data."""

from cardmart.operators.checks import Check, compute_check_metrics, repeated_key
from tests.comparison import collect_sorted_rows
from tests.test_data_movement import ROW_COUNT, measured


def test_keyed_check_filters_rows_before_shuffle(spark):
    history_df = spark.range(ROW_COUNT).selectExpr(
        "id DIV 2 AS member", "id < 7 AS is_current"
    )
    checks = [
        Check("history", "members", "row_count"),
        Check(
            "history",
            "members",
            "one_active",
            "is_current",
            key="member",
            penalty=repeated_key,
        ),
    ]
    with measured(spark) as metrics:
        results = collect_sorted_rows(
            compute_check_metrics(spark, checks, lambda _: history_df),
            "check_name",
            "measured",
        )
    assert dict(results) == {"row_count": ROW_COUNT, "one_active": 3}
    assert metrics["shuffled"] < ROW_COUNT / 10
