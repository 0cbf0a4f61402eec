"""Test query plan properties that matter only on large or skewed data."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardmart.jobs import JOBS
from cardmart.operators.joins import lookup
from cardmart.operators.scd2 import derive_history, merge_extract
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import TRANSACTIONS, keep_first_deliveries
from cardmart.plans.dimensions import CARD, build_dimension
from cardmart.plans.facts import gold_fact_transactions, get_keys_as_of, load_facts
from cardmart.plans.silver import read_cleansed
from cardmart.reports.fraud import fraud_summary
from cardmart.schemas import FACT_TRANSACTIONS
from cardmart.storage.scratch import materialize
from tests.comparison import assert_same_table
from tests.samples import JANUARY, merchant, transaction

NO_BROADCAST_AND_TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
SALTED_JOIN_JOBS = (
    "gold_fact_transactions",
    "fact_late_key_repair",
    "fraud_rings",
    "fraud_risk_spread",
    "customer_identity_groups",
    "scd2_merge_existing",
    "scd2_repair_history",
    "fact_point_in_time",
    "merchant_performance",
    "high_risk_transactions",
    "card_holder_timeline",
    "audit_unmatched_keys",
    "bronze_csv_files",
    "stream_card_sessions",
    "misrated_merchants",
    "amount_outliers",
    "revenue_in_home_currency",
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleansing_partially_deduplicates_before_its_only_shuffle(
    spark, small_source, plan_of
):
    _post_shuffle, pre_shuffle = plan_of(
        read_cleansed(spark, small_source, TRANSACTIONS)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle


def test_report_prunes_unused_columns_and_avoids_python_udfs(
    spark, small_source, plan_of
):
    plan = plan_of(fraud_summary(spark, small_source), "formatted")
    assert "IsNotNull(transaction_id)" in plan
    assert not any(
        token in plan for token in ("source_file_name", "authorized_at", "Python")
    )


def test_key_lookups_push_down_date_predicate(warehouse, small_source, plan_of):
    build_dimension(warehouse, CARD, small_source)
    plan = plan_of(get_keys_as_of(warehouse, CARD, JANUARY), "formatted")
    assert f"GreaterThan(end_date,{JANUARY})" in plan and "credit_limit" not in plan


def test_single_month_query_can_skip_most_fact_files(
    spark, warehouse, small_source, configure, plan_of
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    load_facts(
        warehouse,
        keep_first_deliveries(read_cleansed(spark, small_source, TRANSACTIONS)),
        JANUARY,
    )
    facts_df = warehouse.table(FACT_TRANSACTIONS).read()
    date_keys_per_file = [
        pq.read_table(file)["date_key"].to_pylist() for file in facts_df.inputFiles()
    ]
    assert len(date_keys_per_file) == 8 and all(
        date_keys == sorted(date_keys) for date_keys in date_keys_per_file
    )
    assert (
        sum(
            date_keys[0] <= 20230331 and date_keys[-1] >= 20230301
            for date_keys in date_keys_per_file
        )
        <= 2
    )
    assert "GreaterThanOrEqual(date_key,20230301)" in plan_of(
        facts_df.filter("date_key >= 20230301"), "formatted"
    )


def test_scd2_merge_scans_each_side_once_and_shuffles_once(
    spark, warehouse, small_source, plan_of
):
    build_dimension(warehouse, CARD, small_source)
    extract_df = materialize(
        CARD.attributes(read_cleansed(spark, small_source, CARD.entity))
    )
    plan = plan_of(
        merge_extract(
            warehouse.table(CARD.table).read_open(), extract_df, CARD.policy, JANUARY, 0
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)


def test_full_history_is_derived_with_one_shuffle(spark, small_source, plan_of):
    extracts_df = materialize(
        CARD.attributes(read_cleansed(spark, small_source, CARD.entity))
    )
    assert plan_of(derive_history(extracts_df, CARD.policy)).count("Exchange") == 1


def test_shared_risk_level_does_not_skew_merchant_partitions(
    spark, configure, source_of
):
    merchant_ids = [f"M{number}" for number in range(6000)]
    unflagged = [
        transaction(merchant_id, merchant_id=merchant_id)
        for merchant_id in merchant_ids[200:]
    ]
    flagged = [
        transaction(f"{merchant_id}-{n}", merchant_id=merchant_id, amount="20000")
        for merchant_id in merchant_ids[:200]
        for n in range(5)
    ]
    source_dir = source_of(
        raw_transactions=unflagged + flagged, raw_merchants=map(merchant, merchant_ids)
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows_per_partition = Counter(
        JOBS["misrated_merchants"](spark, source_dir)
        .select(F.spark_partition_id())
        .collect()
    )
    assert (
        rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 200 / 4
    )


def test_hot_merchant_or_timestamp_does_not_skew_partitions(
    spark, configure, source_of
):
    def make_transaction(number):
        is_hot_key = number % 3 == 0
        return transaction(
            f"T{number}",
            amount="20000",
            **({} if is_hot_key else dict.fromkeys(id_columns, f"X{number // 6}")),
        )

    id_columns = ("card_id", "merchant_id")
    source_dir = source_of(
        raw_transactions=map(make_transaction, range(9000)), raw_merchants=[merchant()]
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    velocity_partitions_df = JOBS["card_velocity_alerts"](spark, source_dir).select(
        F.spark_partition_id()
    )
    alert_files_df = JOBS["stream_fraud_alerts"](spark, source_dir).select(
        F.input_file_name()
    )
    for rows_per_partition in (
        Counter(velocity_partitions_df.collect()),
        Counter(alert_files_df.collect()),
    ):
        assert (
            rows_per_partition.total() == 9000
            and max(rows_per_partition.values()) < 9000 / 4
        )


def test_aqe_skew_optimization_applies_to_lookup_but_not_plain_join(
    spark, configure, plan_of
):
    configure(NO_BROADCAST_AND_TINY_PARTITIONS)
    range_df = spark.range(120_000, numPartitions=12)
    skewed_df = range_df.selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_final_plan(joined_df):
        result_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        result_df.collect()
        return plan_of(result_df)

    assert "skew=true" in get_final_plan(lookup(skewed_df, counts_df, ["key"]))
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key", "left"))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize("hot_key", ["2", "3", "NULL"])
def test_salting_distributes_hot_key_without_aqe_and_preserves_results(
    spark, configure, how, hot_key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key", "id"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr("id % 1000 AS key", "id AS value")
    joined_df = lookup(
        skewed_df, lookup_df, ["key"], how, skew=SkewStrategy(skewed_df, "id")
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_table(
        actual.drop_columns("task"), skewed_df.join(lookup_df, "key", how)
    )
    assert max(Counter(actual["task"].to_pylist()).values()) < actual.num_rows / 4


def test_broadcast_join_skips_hot_key_detection(spark, plan_of):
    df = spark.range(10)
    failing_df = df.filter("assert_true(id < 0) IS NULL")
    plan = plan_of(
        lookup(df, spark.range(5), ["id"], skew=SkewStrategy(failing_df, "id"))
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
