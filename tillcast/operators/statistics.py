"""Exact statistics of the feature table: correlation with the labels, and drift over time."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.frames import small_frame, union_all
from tillcast.operators.joins import lookup_join
from tillcast.operators.ranking import compute_distribution, with_running_totals
from tillcast.operators.rfm import FEATURES, Labels
from tillcast.session import materialize

# Values that are equal when rounded to this many decimal places are treated as ties.
TIE_DECIMALS = 6


def _pearson(x_col: str, y_col: str) -> Column:
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(both_vary, try_divide(covar_pop(x_col, y_col), stddev_product))


def _with_mean_ranks(features: DataFrame, columns: list[str]) -> DataFrame:
    """Return each column and its ``<name>_rank`` per customer, assigning ties their mean rank."""
    unpivoted_df = (
        materialize(features)
        .unpivot("customer_id", columns, "name", "value")
        .withColumn("level", F.round("value", TIE_DECIMALS))
    )
    join_key = concat_ws("=", "name", "level").alias("tie")
    mean_rank = col("rows_so_far") - (col("rows") - 1) / 2
    rank_lookup = compute_distribution(unpivoted_df, "name", "level").select(
        join_key, mean_rank.alias("rank")
    )
    # Most customers tie on the labels, which makes those values hot keys.
    ranked_df = lookup_join(
        unpivoted_df.select("customer_id", "name", "value", join_key),
        rank_lookup,
        "tie",
        "inner",
    )

    def pivot_value(name: str, value_col: str) -> Column:
        return F.max(when(col("name") == name, col(value_col)))

    return ranked_df.groupBy("customer_id").agg(
        *[pivot_value(name, "value").alias(name) for name in columns],
        *[pivot_value(name, "rank").alias(f"{name}_rank") for name in columns],
    )


def compute_feature_correlations(features: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each feature-label pair.

    A correlation is null if either column is constant.
    """
    labels = Labels.of(features)
    pairs = [
        struct(
            lit(feature).alias("feature"),
            lit(label).alias("target"),
            count("*").alias("customers"),
            _pearson(feature, label).alias("pearson"),
            _pearson(f"{feature}_rank", f"{label}_rank").alias("spearman"),
        )
        for feature, label in product(FEATURES, labels)
    ]
    ranked_df = _with_mean_ranks(features, [*FEATURES, *labels])
    return ranked_df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def compute_feature_drift(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two feature tables by each feature's count, mean and distribution.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two empirical CDFs.
    """
    datasets = {"train": train_df, "current": current_df}
    unpivoted_df = union_all(
        features.select(lit(dataset).alias("side"), *FEATURES)
        for dataset, features in datasets.items()
    ).unpivot("side", list(FEATURES), "feature", "value")

    def value_for(dataset: str) -> Column:
        return when(col("side") == dataset, col("value"))

    def empirical_cdf(dataset: str) -> Column:
        return try_divide(f"{dataset}_so_far", f"{dataset}_total")

    value_counts = unpivoted_df.groupBy(
        "feature", F.round("value", TIE_DECIMALS).alias("level")
    ).agg(
        *[count(value_for(dataset)).alias(dataset) for dataset in datasets],
        *[F.sum(value_for(dataset)).alias(f"{dataset}_sum") for dataset in datasets],
    )
    # Placeholder rows keep every feature in the output even if both tables are empty.
    placeholders = small_frame(
        train_df.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return (
        union_all(
            [
                with_running_totals(value_counts, "feature", "level", list(datasets)),
                placeholders,
            ]
        )
        .groupBy("feature")
        .agg(
            *[
                zeroifnull(F.sum(dataset)).alias(f"{dataset}_customers")
                for dataset in datasets
            ],
            *[
                try_divide(F.sum(f"{d}_sum"), F.sum(d)).alias(f"{d}_mean")
                for d in datasets
            ],
            F.max(F.abs(empirical_cdf("train") - empirical_cdf("current"))).alias(
                "distance"
            ),
        )
    )
