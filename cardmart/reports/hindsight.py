"""Transaction measures by as-was (load-time) and as-is (current) customer, card and merchant attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import measures
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.dimensions import CARD, CUSTOMER, MERCHANT, Dimension
from cardmart.plans.facts import gold_fact_transactions
from cardmart.plans.star import is_warehouse
from cardmart.schemas import DIM_DATE, FACT_TRANSACTIONS
from cardmart.storage.warehouse import Warehouse

COMPARED_ATTRIBUTES = {
    CUSTOMER: ("city", "age_group"),
    CARD: ("card_tier", "card_status"),
    MERCHANT: ("merchant_category", "risk_level"),
}
_SIDES = ("then", "now")
_MEASURE_AGGREGATORS = {
    "transactions": measures.total,
    "revenue": measures.money_total,
    "fraud_count": measures.total,
}


def compare_as_was_to_as_is(warehouse: Warehouse) -> DataFrame:
    """Aggregate measures by `attribute`, `year` and `attribute_value`, joining the stored star schema on keys only."""
    stored_facts = warehouse.table(FACT_TRANSACTIONS).read()
    year_lookup = warehouse.table(DIM_DATE).read().select("date_key", "year")
    facts = lookup(
        stored_facts,
        year_lookup,
        ["date_key"],
        skew=SkewStrategy(stored_facts, "transaction_key"),
    )
    agg_exprs = (
        agg_func(name, F.col("side") == side).alias(f"{name}_{side}")
        for side in _SIDES
        for name, agg_func in _MEASURE_AGGREGATORS.items()
    )
    attribute_totals = union_all(
        _aggregate_by_attribute(warehouse, facts, dimension)
        for dimension in COMPARED_ATTRIBUTES
    )
    return attribute_totals.groupBy("attribute", "year", "attribute_value").agg(
        *agg_exprs
    )


def _aggregate_by_attribute(
    warehouse: Warehouse, facts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return measures per dimension version and year, unpivoted by as-was and as-is attribute.

    Facts are aggregated before the join, so a hot key contributes only one row per year.
    """
    versions = warehouse.table(dimension.table).read()
    natural_key = [dimension.natural_id]
    attributes = F.struct(*COMPARED_ATTRIBUTES[dimension])
    current_versions = versions.filter("is_current").select(
        *natural_key, attributes.alias("now")
    )
    version_pairs = lookup(
        versions.select(dimension.key, *natural_key, attributes.alias("then")),
        current_versions,
        natural_key,
    )
    stack_rows = [
        f"'{side}', '{name}', `{side}`.{name}"
        for side in _SIDES
        for name in COMPARED_ATTRIBUTES[dimension]
    ]
    version_totals = facts.groupBy(dimension.key, "year").agg(
        *measures.transaction_measures()
    )
    return lookup(version_totals, version_pairs, [dimension.key]).selectExpr(
        "year",
        *_MEASURE_AGGREGATORS,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (side, attribute, attribute_value)",
    )


def star_then_and_now(spark: SparkSession, location: str) -> DataFrame:
    """Report revenue and fraud by load-time and current customer, card and merchant attributes.

    If `location` is a directory of extracts, it is first loaded into a temporary warehouse.
    """
    if not is_warehouse(spark, location):
        temp_warehouse = Warehouse.temporary(spark)
        gold_fact_transactions(spark, location, temp_warehouse)
        location = temp_warehouse.root
    return compare_as_was_to_as_is(Warehouse(spark, location, schema_prefix=None))
