"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.dates import is_weekend
from cardmart.functions.measures import ratio
from cardmart.functions.rules import REMOTE_CHANNELS
from cardmart.operators.skew import get_shuffle_partitions
from cardmart.operators.small_tables import create_local_df
from cardmart.plans.star import open_star_schema
from cardmart.schemas import DOUBLE, INT, STRING, TableSpec, build_schema
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse

CLUSTER_FEATURES = ("log_count", "log_amount", "remote_share", "weekend_share")

# One row per cluster and feature: the feature's scaling parameters and the scaled centroid coordinate.
CLUSTER_MODEL = TableSpec(
    "models",
    "customer_clusters",
    build_schema(
        cluster=INT, habit=STRING, mean=DOUBLE, deviation=DOUBLE, centre=DOUBLE
    ),
)

_SEED = 7


def build_customer_features(facts: DataFrame) -> DataFrame:
    """Compute each customer's log transaction count, log mean amount, and remote and weekend transaction shares."""
    count = F.count("*")
    return facts.groupBy("customer_id").agg(
        F.log(count).alias("log_count"),
        F.log(ratio(F.sum("amount"), count)).alias("log_amount"),
        ratio(F.count_if(F.col("channel").isin(*REMOTE_CHANNELS)), count).alias(
            "remote_share"
        ),
        ratio(F.count_if(is_weekend("transaction_date")), count).alias("weekend_share"),
    )


def _round_for_determinism(value: float) -> float:
    """Round off the least significant digits, which depend on the order in which tasks finish."""
    return float(f"{value:.9g}")


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    return (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)


def fit_clusters(
    features: DataFrame, clusters: int, tasks: int | None = None
) -> DataFrame:
    """Fit k-means on the standardised features and return `CLUSTER_MODEL` rows for up to `clusters` clusters.

    K-means samples its initial centroids per partition, so customers are first repartitioned by id into `tasks`
    partitions (default: the shuffle partition count). The model then depends on that count, not on the input layout.
    """
    spark = features.sparkSession
    moments = (
        F.struct(
            F.avg(name),
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0),
        )
        for name in CLUSTER_FEATURES
    )
    customer_count, *feature_stats = features.agg(F.count("*"), *moments).first()
    if not customer_count:
        return create_local_df(spark, [], CLUSTER_MODEL.schema)
    scaling = [
        (name, _round_for_determinism(mean), _round_for_determinism(stddev))
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
    ]
    vectors = (
        features.repartition(tasks or get_shuffle_partitions(features), "customer_id")
        .sortWithinPartitions("customer_id")
        .select(
            array_to_vector(
                F.array(*(_standardise(*params) for params in scaling))
            ).alias("features")
        )
    )
    # The default solver fails if there are fewer distinct points than clusters.
    centroids = (
        KMeans(k=clusters, seed=_SEED, maxIter=30, tol=5e-3, solver="row")
        .fit(vectors)
        .clusterCenters()
    )
    rows = (
        {
            "cluster": cluster,
            "habit": name,
            "mean": mean,
            "deviation": stddev,
            "centre": coordinate,
        }
        for cluster, centroid in enumerate(
            sorted(
                [round(float(value), 9) for value in centroid] for centroid in centroids
            )
        )
        for (name, mean, stddev), coordinate in zip(scaling, centroid)
    )
    return create_local_df(spark, rows, CLUSTER_MODEL.schema)


def nearest_cluster(model: DataFrame) -> Column:
    """Return the cluster of a stored model whose centroid is nearest to the customer's features."""
    distances: dict[int, Column] = {}
    # Safe to collect: the model has only one row per cluster and feature.
    for row in sorted(model.collect()):
        delta = _standardise(row.habit, row.mean, row.deviation) - row.centre
        distances[row.cluster] = distances.get(row.cluster, 0) + delta * delta
    if not distances:
        return F.lit(None).cast(INT)
    candidates = (
        F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))
        for cluster, distance in distances.items()
    )
    return F.array_min(F.array(*candidates))["cluster"]


def customer_clusters(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    clusters: int = 5,
    tasks: int | None = None,
) -> DataFrame:
    """Assign customers to behavioural segments (five by default), numbered from least to most active."""
    table = (warehouse or Warehouse.temporary(spark)).table(CLUSTER_MODEL)
    features = materialize(
        build_customer_features(open_star_schema(spark, location).facts())
    )
    table.replace(fit_clusters(features, clusters, tasks).coalesce(1))
    return features.withColumn("cluster", nearest_cluster(table.read()))
