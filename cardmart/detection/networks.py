"""Graph analyses of cards, merchants and customers: fraud rings, identity resolution and risk propagation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import measures
from cardmart.functions.text import empty_as_null
from cardmart.operators.graph import connected_components
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.dimensions import CUSTOMER
from cardmart.plans.star import open_star_schema
from cardmart.sources.reviews import read_reviews, derive_fraud_labels
from cardmart.storage.scratch import RollingCheckpoint, materialize

# Minimum number of flagged transactions for an edge between a card and a merchant.
EDGE_MIN_FRAUDS = 2

# An email shared by more customers than this is treated as a placeholder and excluded from matching.
EMAIL_MAX_HOLDERS = 10

# Number of card -> merchant -> card iterations, and the weights of a card's seed risk and its neighbours' risk.
RISK_ITERATIONS = 10
RISK_SEED_WEIGHT = 0.15
RISK_NEIGHBOUR_WEIGHT = 0.85
_RISK_CHECKPOINT_INTERVAL = 3


def _graph_node(node_type: str) -> Column:
    """Build a node id, prefixed with its type so that card and merchant ids cannot collide."""
    return F.concat(F.lit(f"{node_type}:"), f"{node_type}_id")


def find_fraud_rings(facts: DataFrame) -> DataFrame:
    """Assign each card and merchant in the fraud graph to a ring (a connected component).

    A ring's id is its minimum card id, and its amount is the total fraud amount on its edges.
    """
    edges = materialize(
        facts.filter("is_fraud")
        .groupBy("card_id", "merchant_id")
        .agg(measures.fraud_count(), measures.fraud_amount())
        .filter(F.col("fraud_count") >= EDGE_MIN_FRAUDS)
        .withColumns({"node": _graph_node("card"), "other": _graph_node("merchant")})
    )
    nodes = (
        edges.selectExpr("""stack(2,
                node,  'card',     card_id,     fraud_amount,
                other, 'merchant', merchant_id, NULL
            ) AS (node, member_type, member_id, amount)""")
        .groupBy("node", "member_type", "member_id")
        .agg(F.sum("amount").alias("amount"))
    )
    members = materialize(lookup(nodes, connected_components(edges), ["node"]))
    is_card = F.col("member_type") == "card"
    rings = members.groupBy("component").agg(
        F.min(F.when(is_card, F.col("member_id"))).alias("ring_id"),
        F.count_if(is_card).alias("ring_cards"),
        F.count_if(~is_card).alias("ring_merchants"),
        measures.money_total("amount").alias("ring_fraud_amount"),
    )
    return lookup(
        members, rings, ["component"], skew=SkewStrategy(members, "node")
    ).drop("node", "amount", "component")


def fraud_rings(spark: SparkSession, location: str) -> DataFrame:
    """Group cards and merchants linked by repeated fraud into rings."""
    return find_fraud_rings(open_star_schema(spark, location).facts())


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customers transitively by shared match keys, returning each one's group id and group size.

    The group id is the group's minimum customer id. Customers sharing a match key are linked to the minimum
    id among them instead of pairwise, which yields the same components with one edge per customer and key.
    """
    # Dates have a fixed length, so concatenating date and name is unambiguous without a separator.
    attributes = materialize(
        customers.select(
            "customer_id",
            F.when(F.col("is_valid_email"), F.col("email")).alias("email"),
            F.concat(
                F.col("date_of_birth").cast("string"), empty_as_null("full_name")
            ).alias("birthday_and_name"),
        )
    )
    match_keys = attributes.unpivot("customer_id", None, "kind", "trait").filter(
        "trait IS NOT NULL"
    )
    shared_keys = (
        match_keys.groupBy("trait", "kind")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("other"))
        .filter("holders > 1")
        .filter((F.col("kind") != "email") | (F.col("holders") <= EMAIL_MAX_HOLDERS))
    )
    matches = lookup(
        match_keys,
        shared_keys,
        ["trait", "kind"],
        "inner",
        skew=SkewStrategy(match_keys, "customer_id"),
    )
    components = materialize(
        connected_components(matches.withColumnRenamed("customer_id", "node"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    members = lookup(
        components, groups, ["component"], skew=SkewStrategy(components, "node")
    )
    return lookup(
        attributes, members.withColumnRenamed("node", "customer_id"), ["customer_id"]
    ).select(
        "customer_id",
        F.coalesce("least", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find customer ids that belong to the same person, matching on email or on name and date of birth."""
    return resolve_identities(open_star_schema(spark, location).current(CUSTOMER))


def propagate_risk(
    facts: DataFrame, reviews: DataFrame, iterations: int = RISK_ITERATIONS
) -> DataFrame:
    """Score every card and merchant by propagating risk from cards with confirmed fraud.

    Each iteration sets a merchant's risk to the mean risk of its cards, then a card's risk to a weighted
    average of its seed and the mean risk of its merchants. Iterations between checkpoints reuse the
    shuffles of the card-merchant edges, so only the much smaller risk scores are shuffled every time.
    """
    if iterations < 1:
        raise ValueError("risk needs at least one step to reach the merchants")
    edges = materialize(
        lookup(facts, derive_fraud_labels(reviews).filter("label"), ["transaction_id"])
        .groupBy("card_id", "merchant_id")
        .agg(F.max(F.when(F.col("label"), 1.0).otherwise(0.0)).alias("seed"))
    )
    degree = F.count("*").alias("neighbours")
    weighted_risk = RISK_SEED_WEIGHT * F.max("seed") + RISK_NEIGHBOUR_WEIGHT * F.avg(
        "risk"
    )
    card_skew = SkewStrategy(edges, "merchant_id")
    merchant_skew = SkewStrategy(edges, "card_id")

    def compute_merchant_risk(cards: DataFrame) -> DataFrame:
        scored_edges = lookup(
            edges, cards.select("card_id", "risk"), ["card_id"], skew=card_skew
        )
        return scored_edges.groupBy("merchant_id").agg(
            degree, F.avg("risk").alias("risk")
        )

    def compute_card_risk(merchants: DataFrame) -> DataFrame:
        scored_edges = lookup(
            edges,
            merchants.select("merchant_id", "risk"),
            ["merchant_id"],
            skew=merchant_skew,
        )
        return scored_edges.groupBy("card_id").agg(degree, weighted_risk.alias("risk"))

    cards = edges.groupBy("card_id").agg(F.max("seed").alias("risk"))
    checkpoint = RollingCheckpoint()
    for remaining in reversed(range(iterations)):
        merchants = compute_merchant_risk(cards)
        if remaining % _RISK_CHECKPOINT_INTERVAL == 0:
            merchants = checkpoint.advance(merchants)
        cards = compute_card_risk(merchants)
    return union_all(
        df.select(
            F.lit(entity).alias("member_type"),
            F.col(f"{entity}_id").alias("member_id"),
            "neighbours",
            "risk",
        )
        for entity, df in {"card": cards, "merchant": merchants}.items()
    )


def fraud_risk_spread(
    spark: SparkSession, location: str, reviews_dir: str | None = None
) -> DataFrame:
    """Propagate risk from cards with confirmed fraud to their merchants, and from there to other cards."""
    return propagate_risk(
        open_star_schema(spark, location).facts(),
        read_reviews(spark, reviews_dir or location),
    )
