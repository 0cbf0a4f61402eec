"""Tests that each audit check detects its seeded defects. The invalid rows are synthetic; no load would write them."""

from decimal import Decimal
from pathlib import Path

from cardmart import schemas
from cardmart.operators.small_tables import create_local_df
from cardmart.plans.full_load import run_pending_loads
from cardmart.quality.audit import (
    audit_duplicate_keys,
    audit_current_state,
    audit_warehouse,
    quality_report,
)
from cardmart.quality.checklist import NULL_KEY_CHECKS
from cardmart.quality.configured_rules import run_rules
from cardmart.session import map_concurrently
from cardmart.sources.extracts import ParquetSource
from tests.comparison import collect_sorted_rows
from tests.samples import FEBRUARY, JANUARY, card, make_raw_df, transaction

SEEDED_ROWS = {
    **{spec: [{}, {spec.schema.names[0]: " "}] for spec in schemas.BRONZE_TABLES},
    schemas.SILVER_CUSTOMERS: [
        {"customer_id": "A", "age": 17, "is_valid_email": False},
        {"customer_id": "A", "age": 101},
        {"age": 18, "is_valid_email": True},
        {"age": 100, "is_valid_email": True},
    ],
    schemas.SILVER_CARDS: [{"card_id": "A", "credit_limit": Decimal(0)}, {}],
    schemas.SILVER_MERCHANTS: [
        {"merchant_id": merchant_id} for merchant_id in ("A", "A", "a", "A ")
    ],
    schemas.SILVER_TRANSACTIONS: [
        {
            "transaction_id": "A",
            "amount": Decimal(1),
            "fraud_score": Decimal("1.01"),
            "transaction_date": JANUARY,
        },
        {"amount": Decimal(-1), "transaction_date": FEBRUARY},
    ],
    schemas.DIM_CUSTOMER: [
        {"customer_id": "A", "is_current": True},
        *[{"customer_id": "A", "is_current": True, "end_date": JANUARY}] * 2,
        {"customer_id": "B", "is_current": False},
    ],
    schemas.DIM_CARD: [{"card_id": card_id, "is_current": True} for card_id in "AABBC"],
    schemas.DIM_MERCHANT: [{"merchant_id": "A", "is_current": True}] * 2,
    schemas.FACT_TRANSACTIONS: [
        {"transaction_id": "A", "customer_key": 1, "date_key": 1},
        {"transaction_id": "A"},
    ],
}
EXPECTED_FINDINGS = {
    ("bronze_customers", "customer_id", "1 nulls found"),
    ("bronze_cards", "card_id", "1 nulls found"),
    ("bronze_merchants", "merchant_id", "1 nulls found"),
    ("bronze_transactions", "transaction_id", "1 nulls found"),
    ("silver_customers", "customer_id", "2 nulls found"),
    ("silver_cards", "card_id", "1 nulls found"),
    ("silver_transactions", "transaction_id", "1 nulls found"),
    ("silver_customers", "customer_id", "3 duplicates found"),
    ("silver_cards", "card_id", "1 duplicates found"),
    ("silver_merchants", "merchant_id", "1 duplicates found"),
    ("silver_transactions", "transaction_id", "1 duplicates found"),
    ("gold_fact_transactions", "transaction_id", "1 duplicates found"),
    ("silver_customers", "age_range", "2 invalid records"),
    ("silver_customers", "valid_email", "2 invalid records"),
    ("silver_cards", "credit_limit_positive", "2 invalid records"),
    ("silver_transactions", "amount_positive", "1 invalid records"),
    ("silver_transactions", "fraud_score_range", "1 invalid records"),
    ("silver_transactions", "future_dates", "1 invalid records"),
    ("gold_fact_transactions", "customer_key", "1 unmatched keys"),
    ("gold_fact_transactions", "card_key", "2 unmatched keys"),
    ("gold_fact_transactions", "merchant_key", "2 unmatched keys"),
    ("gold_fact_transactions", "date_key", "1 unmatched keys"),
    ("gold_dim_customer", "one_active", "1 violations"),
    ("gold_dim_card", "one_active", "2 violations"),
    ("gold_dim_merchant", "one_active", "1 violations"),
    ("gold_dim_customer", "expired_has_end", "1 violations"),
    ("gold_dim_customer", "active_has_no_end", "2 violations"),
}


def test_empty_tables_pass_every_check(warehouse):
    results = collect_sorted_rows(
        audit_warehouse(warehouse, JANUARY), "measured", "status", "detail"
    )
    assert results == [(0, "PASS", None)] * 27 + [(0, None, None)] * 14


def test_every_check_counts_seeded_violations(spark, warehouse):
    def seed_table(spec):
        table = warehouse.table(spec)
        table.replace(
            create_local_df(
                spark, SEEDED_ROWS[spec], table.read(with_lineage=True).schema
            )
        )

    map_concurrently(spark, seed_table, SEEDED_ROWS)
    results = audit_warehouse(warehouse, JANUARY).collect()
    assert {
        (row.table_name, row.check_name, row.detail)
        for row in results
        if row.status == "FAIL"
    } == EXPECTED_FINDINGS
    row_counts = {
        row.table_name: row.measured for row in results if row.check_name == "row_count"
    }
    assert row_counts == {
        spec.full_name: len(SEEDED_ROWS.get(spec, [])) for spec in schemas.LAYER_TABLES
    }


def test_reports_detect_duplicate_and_dangling_keys_in_gold(
    spark, warehouse, source_of
):
    source_dir = source_of(
        raw_transactions=[transaction(), transaction("T2", FEBRUARY)],
        raw_cards=[card()],
    )
    run_pending_loads(ParquetSource(spark, source_dir), warehouse, with_marts=False)
    fact_table = warehouse.table(schemas.FACT_TRANSACTIONS)
    card_table = warehouse.table(schemas.DIM_CARD)
    fact_table.append(
        fact_table.read(with_lineage=True).filter("transaction_id = 'T2'")
    )
    card_table.replace(card_table.read().limit(0))

    for report in (quality_report, audit_duplicate_keys):
        results_df = report(spark, warehouse.root).filter(
            "table_name LIKE 'gold%' AND check_name = 'transaction_id'"
        )
        assert collect_sorted_rows(results_df, "extract_date", "status") == [
            (JANUARY, "PASS"),
            (FEBRUARY, "FAIL"),
        ]
    dangling_counts = dict(
        collect_sorted_rows(
            audit_current_state(spark, warehouse.root, FEBRUARY, "dangling_keys"),
            "check_name",
            "measured",
        )
    )
    assert dangling_counts == {
        "customer_key": 0,
        "card_key": 3,
        "merchant_key": 0,
        "date_key": 0,
    }


def test_run_rules_counts_violations_and_reports_invalid_rules(spark):
    rows = [
        transaction(
            "a", amount="1,000.004", transaction_date="2024-01-31", channel="a.b"
        ),
        transaction("a", amount="-1", transaction_date="2024-02-01", channel="A.B"),
        transaction(
            "a", FEBRUARY, amount="many", transaction_date="31/01/2024", channel="aXb"
        ),
        transaction("", amount="", transaction_date=None, channel=""),
    ]
    cases = [
        ("transaction_id", "not_null", {}, 1, "FAIL"),
        ("card_id", "not_null", {}, 0, "PASS"),
        ("transaction_id", "unique", {}, 2, "FAIL"),
        ("channel", "contains", {"required_text": "a.b"}, 2, "FAIL"),
        (
            "amount",
            "range",
            {"min_value": Decimal(0), "max_value": Decimal(1000)},
            2,
            "FAIL",
        ),
        ("amount", "range", {}, 1, "FAIL"),
        ("transaction_date", "past_date", {}, 2, "FAIL"),
        ("channel", "contains", {"required_text": ""}, None, "INVALID"),
        ("authorized_at", "not_null", {}, None, "INVALID"),
        ("Amount", "not_null", {}, None, "INVALID"),
        ("amount", "positive", {}, None, "INVALID"),
        ("amount", "not_null", {"table_name": "raw_loans"}, None, "INVALID"),
    ]
    rules = [
        {
            "rule_id": rule_id,
            "table_name": "raw_transactions",
            "column_name": column,
            "rule_kind": kind,
            **params,
        }
        for rule_id, (column, kind, params, _, _) in enumerate(cases)
    ]
    tables = {"raw_transactions": make_raw_df(spark, "raw_transactions", rows)}
    results_df = run_rules(
        make_raw_df(spark, "quality_rules", rules), tables, rules_at_once=5
    )
    assert [row[2:] for row in collect_sorted_rows(results_df)] == [
        case[3:] for case in cases
    ]


def test_audit_reads_requested_table_version(spark, warehouse):
    card_table = warehouse.table(schemas.SILVER_CARDS)
    for card_id in (None, "A"):
        card_table.replace(
            create_local_df(spark, [{"card_id": card_id}], card_table.spec.schema)
        )
    previous_df, current_df = (
        audit_warehouse(warehouse, JANUARY, NULL_KEY_CHECKS, versions)
        for versions in ({card_table.spec: 1}, None)
    )
    assert collect_sorted_rows(
        previous_df.filter("status = 'FAIL'"), "table_name", "detail"
    ) == [("silver_cards", "1 nulls found")]
    assert current_df.filter("status = 'FAIL'").isEmpty()


def test_temporary_warehouse_is_deleted_after_audit(spark, source_of):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    results_df = quality_report(spark, source_of(raw_transactions=[transaction()]))
    assert set(checkpoint_dir.iterdir()) == paths_before and results_df.count() == 41
