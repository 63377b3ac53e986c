"""Customer segmentation and ranking by value."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, try_divide

from tillcast.functions.money import money_sum, round_to_cents
from tillcast.operators.cleaning import filter_known_customers
from tillcast.operators.enrichment import with_home_country
from tillcast.operators.ranking import (
    compute_exact_quantiles,
    top_n_per_group,
    with_decile,
)
from tillcast.operators.rfm import Labels
from tillcast.session import materialize

SCORED_FEATURES = {"r_score": "recency", "f_score": "frequency", "m_score": "price_sum"}
SCORE_LEVELS = 5


def _with_rounded_spend(features: DataFrame) -> DataFrame:
    return features.withColumn("price_sum", round_to_cents(col("price_sum")))


def _quantile_score(feature: str, boundaries: Sequence[float | None]) -> Column:
    return sum(
        ((col(feature) > lit(boundary)).cast("int") for boundary in boundaries), lit(1)
    )


def with_rfm_scores(features: DataFrame) -> DataFrame:
    """Add a quintile score (1 to 5) per RFM feature and concatenate the three as ``segment``.

    A score is 1 plus the number of quintile boundaries strictly below the value, so ties get the
    same score. This needs only four exact boundaries per feature, not a rank for every customer.
    """
    features = materialize(_with_rounded_spend(features))
    probabilities = [Fraction(level, SCORE_LEVELS) for level in range(1, SCORE_LEVELS)]
    boundaries = compute_exact_quantiles(
        features, list(SCORED_FEATURES.values()), probabilities
    )
    scores = {
        score: _quantile_score(name, boundaries[name])
        for score, name in SCORED_FEATURES.items()
    }
    return features.withColumns(scores).withColumn("segment", concat(*SCORED_FEATURES))


def find_lapsed_high_spenders(
    features: DataFrame, quantile: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return customers with no holdout purchases and past spend at or above ``quantile``."""
    features = materialize(_with_rounded_spend(features))
    (threshold,) = compute_exact_quantiles(features, ["price_sum"], [quantile])[
        "price_sum"
    ]
    has_lapsed = col(Labels.of(features).flag) == 0
    return features.filter(has_lapsed & (col("price_sum") >= lit(threshold)))


def lifetime_spend(lines: DataFrame) -> DataFrame:
    """Compute ``total_spend`` (rounded to cents) and ``line_count`` per known customer.

    Undated lines are included.
    """
    return (
        filter_known_customers(lines)
        .groupBy("customer_id")
        .agg(
            round_to_cents(money_sum("price")).alias("total_spend"),
            count("*").alias("line_count"),
        )
    )


def get_top_spenders_per_country(
    lines: DataFrame, countries: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` spenders per home country, treating null countries as one group."""
    customers = with_home_country(lifetime_spend(lines), countries)
    top_spenders = top_n_per_group(
        customers, ["country"], [desc("total_spend"), "customer_id"], n
    )
    return top_spenders.select(
        "country", "position", "customer_id", "total_spend", "line_count"
    )


def with_cumulative_share(deciles: DataFrame, amount_col: str) -> DataFrame:
    """Add ``total_spend`` and its ``cumulative_share`` by ``decile``. Expects at most ten rows."""
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.round(F.sum(amount_col).over(full_window), 8)
    share = try_divide(F.round(F.sum(amount_col).over(running_window), 8), total)
    return deciles.withColumns({"total_spend": total, "cumulative_share": share})


def compute_spend_deciles(lines: DataFrame) -> DataFrame:
    """Compute revenue concentration by customer spend decile, highest spenders first."""
    deciles = (
        with_decile(
            lifetime_spend(lines).drop("line_count"), desc("total_spend"), "customer_id"
        )
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            money_sum("total_spend").alias("revenue"),
            F.min("total_spend").alias("min_spend"),
            F.max("total_spend").alias("max_spend"),
        )
    )
    return with_cumulative_share(deciles, "revenue").drop("total_spend")
