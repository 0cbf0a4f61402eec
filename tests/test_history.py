"""Tests for SCD Type 2 history, mostly using one or two dimension members per scenario."""

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from cardmart.errors import LoadOrderError
from cardmart.operators.scd2 import (
    Scd2Policy,
    join_as_of,
    derive_history,
    join_overlapping_versions,
    repair_history,
)
from cardmart.plans.cleansing import cleanse
from cardmart.plans.dimensions import (
    CARD,
    CUSTOMER,
    build_dimension,
    catch_up_dimension,
    load_dimension,
)
from cardmart.plans.history import LISTED_MERCHANT, NULL_SAFE_CUSTOMER, REFRESHED_CARD
from cardmart.storage.warehouse import Warehouse
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.samples import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    card,
    customer,
    make_df,
    merchant,
    make_raw_df,
)


def load(warehouse, dimension, extract_date, *rows):
    extract_df = cleanse(
        make_raw_df(warehouse.spark, dimension.entity.raw_table, rows), dimension.entity
    )
    report = load_dimension(warehouse, dimension, extract_df, extract_date)
    return report.rows_written, report.rows_expired, report.rows_after


def read_version_history(warehouse, dimension, *columns):
    return collect_sorted_rows(
        warehouse.table(dimension.table).read(),
        "start_date",
        "end_date",
        "is_current",
        *columns,
    )


def test_tracked_change_expires_current_version_and_inserts_new_one(warehouse):
    assert load(warehouse, CUSTOMER, JANUARY, customer()) == (1, 0, 1)
    (first_key,) = collect_sorted_rows(
        warehouse.table(CUSTOMER.table).read(), "customer_key"
    )[0]
    updated_customer = customer(extract_date=FEBRUARY, city="Southby")
    assert load(warehouse, CUSTOMER, FEBRUARY, updated_customer) == (1, 1, 2)

    versions = read_version_history(warehouse, CUSTOMER, "city", "customer_key")
    assert versions[0] == (JANUARY, FEBRUARY, False, "Northport", first_key)
    assert (
        versions[1][:4] == (FEBRUARY, None, True, "Southby")
        and versions[1][4] > first_key
    )

    assert load(warehouse, CUSTOMER, FEBRUARY, updated_customer) == (0, 0, 2)
    assert read_version_history(warehouse, CUSTOMER, "city", "customer_key") == versions
    with pytest.raises(LoadOrderError):
        load(warehouse, CUSTOMER, JANUARY, customer())


def test_missing_rows_nulls_and_untracked_changes_leave_version_unchanged(warehouse):
    load(warehouse, CUSTOMER, JANUARY, customer())
    load(warehouse, CUSTOMER, FEBRUARY)
    load(
        warehouse,
        CUSTOMER,
        MARCH,
        customer(extract_date=MARCH, city=None, email="new@example.test"),
    )
    assert read_version_history(warehouse, CUSTOMER, "city", "email") == [
        (JANUARY, None, True, "Northport", "ada@example.test")
    ]


def test_null_safe_history_tracks_change_to_null(warehouse):
    load(warehouse, NULL_SAFE_CUSTOMER, JANUARY, customer())
    for day in (FEBRUARY, MARCH):
        load(warehouse, NULL_SAFE_CUSTOMER, day, customer(extract_date=day, city=None))
    assert read_version_history(warehouse, NULL_SAFE_CUSTOMER, "city") == [
        (JANUARY, FEBRUARY, False, "Northport"),
        (FEBRUARY, None, True, None),
    ]


def test_overwritten_columns_change_in_current_version_only(warehouse):
    load(warehouse, REFRESHED_CARD, JANUARY, card())
    load(
        warehouse,
        REFRESHED_CARD,
        FEBRUARY,
        card(extract_date=FEBRUARY, customer_id="C2"),
    )
    load(
        warehouse,
        REFRESHED_CARD,
        MARCH,
        card(extract_date=MARCH, customer_id="C3", card_status="Blocked"),
    )
    assert read_version_history(
        warehouse, REFRESHED_CARD, "customer_id", "last_seen"
    ) == [
        (JANUARY, MARCH, False, "C2", FEBRUARY),
        (MARCH, None, True, "C3", MARCH),
    ]


def test_deleted_member_is_expired_and_gets_new_version_on_reappearance(warehouse):
    load(warehouse, LISTED_MERCHANT, JANUARY, merchant())
    load(warehouse, LISTED_MERCHANT, FEBRUARY)
    load(warehouse, LISTED_MERCHANT, MARCH, merchant(extract_date=MARCH))
    assert read_version_history(warehouse, LISTED_MERCHANT, "end_reason") == [
        (JANUARY, FEBRUARY, False, "DELETED"),
        (MARCH, None, True, None),
    ]


def test_full_build_matches_incremental_merge_for_all_value_sequences(
    spark, warehouse, source_of
):
    days = (JANUARY, FEBRUARY, MARCH, APRIL)
    states = product((None, "A", "B"), repeat=2)
    rows = [
        card(f"K{index}", day, card_type=card_type, card_status=card_status)
        for index, sequence in enumerate(product(states, repeat=len(days)))
        for day, (card_type, card_status) in zip(days, sequence)
    ]
    source_dir = source_of(raw_cards=rows)
    build_dimension(warehouse, CARD, source_dir)
    merged_df = catch_up_dimension(Warehouse.temporary(spark), CARD, source_dir)
    assert_same_table(warehouse.table(CARD.table).read(), merged_df)
    assert_same_table(catch_up_dimension(warehouse, CARD, source_dir), merged_df)


def test_derive_history_compares_against_current_version_over_long_history(spark):
    days = [JANUARY + timedelta(days=offset) for offset in range(12_000)]
    cities = ["A", None, "A", "B"] * 3000
    extracts_df = make_df(
        spark, "extract_date date, city string", zip(days, cities)
    ).withColumn("id", F.lit("a"))
    versions_df = derive_history(
        extracts_df, Scd2Policy("key", "id", tracked=("city",))
    )
    assert collect_sorted_rows(versions_df, "start_date") == sorted(
        zip(days[::4] + days[3::4])
    )


@pytest.mark.parametrize(("backdate_first", "earliest"), [(False, None), (True, "old")])
def test_as_of_join_includes_start_date_and_excludes_end_date(
    spark, backdate_first, earliest
):
    history = [("a", JANUARY, MARCH, "old"), ("a", MARCH, None, "new")]
    versions_df = make_df(
        spark, "id string, start_date date, end_date date, value string", history
    )
    days = [date(2020, 1, 1), JANUARY, FEBRUARY, MARCH]
    df = make_df(
        spark, "id string, day date", [*(("a", day) for day in days), ("b", MARCH)]
    )
    joined_df = join_as_of(
        df, versions_df, "id", F.col("day"), {"then": "value"}, backdate_first
    )
    assert [value for _, _, value in collect_sorted_rows(joined_df)] == [
        earliest,
        "old",
        "old",
        "new",
        None,
    ]


def test_overlap_join_splits_periods_by_version_and_keeps_leading_gap(spark):
    history = [("a", FEBRUARY, MARCH, "old"), ("a", MARCH, None, "new")]
    versions_df = make_df(
        spark, "id string, start_date date, end_date date, value string", history
    )
    periods = [
        (1, "a", JANUARY, None),
        (2, "a", FEBRUARY, MARCH),
        (3, "b", JANUARY, APRIL),
    ]
    periods_df = make_df(
        spark, "row int, id string, start_date date, end_date date", periods
    )
    assert collect_sorted_rows(
        join_overlapping_versions(periods_df, versions_df, "id", ["value"])
    ) == [
        (1, "a", JANUARY, FEBRUARY, None),
        (1, "a", FEBRUARY, MARCH, "old"),
        (1, "a", MARCH, None, "new"),
        (2, "a", FEBRUARY, MARCH, "old"),
        (3, "b", JANUARY, APRIL, None),
    ]


def test_repair_history_makes_versions_contiguous_and_is_idempotent(spark):
    corrupt_rows = [
        (1, "a", JANUARY, None, True),
        (7, "a", JANUARY, APRIL, False),
        (3, "a", MARCH, APRIL, False),
        (4, "b", JANUARY, None, True),
    ]
    df = make_df(
        spark,
        "key bigint, id string, start_date date, end_date date, is_current boolean",
        corrupt_rows,
    )
    repaired_df = repair_history(df, "key", "id")
    assert collect_sorted_rows(
        repaired_df, "key", "kept_key", "end_date", "is_current", "action"
    ) == [
        (1, 7, None, None, "DROPPED"),
        (3, 3, None, True, "FIXED"),
        (4, 4, None, True, "UNCHANGED"),
        (7, 7, MARCH, False, "FIXED"),
    ]
    retained_df = repaired_df.filter("action <> 'DROPPED'").select(*df.columns)
    assert set(
        collect_sorted_rows(repair_history(retained_df, "key", "id"), "action")
    ) == {("UNCHANGED",)}
