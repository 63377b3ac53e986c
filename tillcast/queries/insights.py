"""Customer value, retention and revenue reports that do not use the gradient-boosted models."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import attrition, seasonal
from tillcast.models.clustering import cluster_customers
from tillcast.operators import (
    first_purchase,
    lifetime,
    retention,
    revenue,
    segments,
    sketches,
)
from tillcast.operators.enrichment import with_home_country
from tillcast.queries.features import current_rfm, customer_features
from tillcast.sources.dataset import Dataset
from tillcast.sources.workspace import Workspace


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    scored = segments.with_rfm_scores(current_rfm(spark, data_dir))
    return scored.select("customer_id", *segments.SCORED_FEATURES, "segment")


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five behavioural clusters and measure how well they fit."""
    return cluster_customers(current_rfm(spark, data_dir).drop("price_mean"))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend in each home country."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.table("purchase_lines")
    countries = dataset.table("customer_countries")
    return segments.get_top_spenders_per_country(lines, countries)


def value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer spend decile, highest spenders first."""
    return segments.compute_spend_deciles(
        Dataset(spark, data_dir).table("purchase_lines")
    )


def lapsed_valuable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find win-back targets: top-quintile past spenders with no purchase in the last 60 days."""
    lapsed = segments.find_lapsed_high_spenders(customer_features(spark, data_dir))
    enriched = with_home_country(
        lapsed, Dataset(spark, data_dir).table("customer_countries")
    )
    return enriched.select(
        "customer_id", "country", "recency", "frequency", "price_sum"
    )


def value_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime spend and repeat customers by first-purchase category."""
    return first_purchase.compute_value_by_first_category(
        Dataset(spark, data_dir).purchases()
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and value per customer for each first-purchase-month cohort."""
    return retention.compute_cohort_value(Dataset(spark, data_dir).purchases())


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat customer's typical days between purchases and flag those overdue."""
    return retention.compute_purchase_gaps(Dataset(spark, data_dir).purchases())


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-second-purchase curve, accounting for right censoring."""
    return retention.compute_second_purchase_curve(Dataset(spark, data_dir).purchases())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 60-day revenue changes by new, reactivated, retained and lapsed customers."""
    return retention.compute_revenue_bridge(Dataset(spark, data_dir).purchases())


def repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed repurchase rate and mean spend by recency and frequency band."""
    return retention.compute_repurchase_rates(customer_features(spark, data_dir))


def discounted_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate discounted future spend per customer by number of inactive 60-day periods."""
    return lifetime.compute_discounted_lifetime_value(
        Dataset(spark, data_dir).purchases()
    )


def probabilistic_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of being active and expected value over the next year."""
    histories = attrition.build_purchase_histories(Dataset(spark, data_dir).purchases())
    return attrition.with_attrition_predictions(
        histories, attrition.fit_attrition(histories)
    )


def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 60 days of daily revenue per category from trend, weekday and month effects."""
    return seasonal.forecast_revenue(
        Dataset(spark, data_dir).purchases(), "product_category"
    )


def revenue_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the dashboard's revenue cube by month, country and category."""
    cube = revenue.build_revenue_cube(Dataset(spark, data_dir).purchases())
    return Workspace(spark, "dashboard").stored("revenue", cube)


def trailing_60_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 60-day line count, revenue, buyers and new buyers for each trading day."""
    return revenue.compute_trailing_activity(Dataset(spark, data_dir).purchases())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month, quarter, year and overall from stored monthly sketches."""
    monthly = sketches.monthly_buyer_sketches(Dataset(spark, data_dir).purchases())
    return sketches.buyers_per_period(
        Workspace(spark, "buyers").stored("sketches", monthly)
    )
