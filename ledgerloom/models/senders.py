"""Sender segmentation and per-sender transaction anomaly scoring."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from ledgerloom.functions.amounts import is_positive_finite, total
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import freeze

_WEI_PER_COIN = 1e18

# Per-sender statistics are shrunk towards a global prior, weighted as this many transactions.
_PRIOR_WEIGHT = 2
# Lower bound on a sender's standard deviation, on a log scale.
_MIN_STD = 0.05
# Invalid values that no row-level rule catches, and the deviation assigned to them.
_INVALID_CONDITIONS = {
    "value": "value >= double('inf')",
    "gas": "gas <= 0",
    "price": "gas_price < 0",
}
_INVALID_DEVIATION = 1000.0


def sender_segments(
    spark: SparkSession, root: str, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster senders by transaction count, distinct recipients and total value sent.

    Features are log-transformed and standardised so that a few exchanges don't dominate the k-means clusters.
    """
    senders_df = freeze(
        Ledger(spark, root)
        .transactions("from_address", "to_address", "value")
        .filter("from_address IS NOT NULL")
        .groupBy("from_address")
        .agg(
            count("*").alias("transactions"),
            count_distinct("to_address").alias("recipients"),
            total(when(is_positive_finite(), F.col("value"))).alias("value_sent"),
        )
    )
    coins_sent = least("value_sent", lit(sys.float_info.max)) / _WEI_PER_COIN
    log_features = [log1p("transactions"), log1p("recipients"), log1p(coins_sent)]
    moments = senders_df.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / std
        for col, (mean, std) in zip(log_features, moments, strict=True)
        if std
    ]
    if not scaled_features:
        return senders_df.withColumn("segment", lit(0))
    features_df = senders_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each transaction's value, gas and gas price against its sender's other transactions.

    The `*_deviation` columns are z-scores on a log scale. Gas prices are normalised by the daily
    average, so a network-wide spike is not flagged. `anomaly_score` is the Euclidean norm of the
    three deviations, and `main_reason` names the one with the largest magnitude.

    Non-positive values are left to the row-level rules and get a null deviation. Including them
    would inflate the sender's variance enough to mask real outliers.
    """
    columns = ("from_address", "value", "gas", "gas_price")
    transactions_df = freeze(Ledger(spark, root).transactions(*columns, "date"))
    daily_price_df = freeze(
        transactions_df.groupBy("date").agg(avg(log("gas_price")).alias("price_level"))
    )
    log_features = {
        "value_size": when(is_positive_finite(), log("value")),
        "gas_size": log("gas"),
        "price_size": log("gas_price") - F.col("price_level"),
    }
    features_df = lookup(transactions_df, daily_price_df, "date", "left").withColumns(
        log_features
    )
    global_stats = features_df.agg(
        *(struct(avg(name), var_pop(name)).alias(name) for name in log_features)
    ).first()
    sender_stats_df = features_df.groupBy("from_address").agg(
        *map(_sufficient_stats, log_features)
    )

    deviations = {
        f"{metric}_deviation": when(
            expr(invalid_condition), _INVALID_DEVIATION
        ).otherwise(
            _leave_one_out_deviation(f"{metric}_size", *global_stats[f"{metric}_size"])
        )
        for metric, invalid_condition in _INVALID_CONDITIONS.items()
    }
    score = sqrt(sum(expr(f"coalesce({name} * {name}, 0)") for name in deviations))
    deviation_structs = (
        f"struct(abs({metric}_deviation) AS size, '{metric}' AS name)"
        for metric in _INVALID_CONDITIONS
    )
    max_deviation = greatest(*map(expr, deviation_structs))
    reason = when(max_deviation["size"].isNotNull(), max_deviation["name"])
    return (
        lookup(features_df, sender_stats_df, "from_address", "left")
        .withColumns(deviations)
        .select(
            "hash",
            *columns,
            *deviations,
            score.alias("anomaly_score"),
            reason.alias("main_reason"),
        )
    )


def _sufficient_stats(size: str) -> Column:
    """Aggregate the count, sum and sum of squares needed for a leave-one-out mean and variance."""
    aggregates = (
        f"count({size}) AS n, sum({size}) AS sum, sum({size} * {size}) AS squares"
    )
    return expr(f"struct({aggregates}) AS {size}_habit")


def _leave_one_out_deviation(
    size: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Compute a per-sender z-score, excluding the current row so an outlier can't bias its own baseline."""
    value, stats = F.col(size), F.col(f"{size}_habit")
    prior_mean = global_mean or 0.0
    prior_second_moment = (global_variance or 0.0) + prior_mean**2
    effective_count = coalesce(stats["n"] - 1, lit(0)) + _PRIOR_WEIGHT
    mean = (
        coalesce(stats["sum"] - value, lit(0)) + _PRIOR_WEIGHT * prior_mean
    ) / effective_count
    sum_squares = (
        coalesce(stats["squares"] - value * value, lit(0))
        + _PRIOR_WEIGHT * prior_second_moment
    )
    variance = greatest(sum_squares / effective_count - mean * mean, lit(_MIN_STD**2))
    return (value - mean) / sqrt(variance)
