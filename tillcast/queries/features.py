"""Queries that build and profile recency, frequency and monetary (RFM) features and labels."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import rfm, sketches, statistics
from tillcast.operators.feed import feed_to_purchases
from tillcast.operators.orders import OrderColumns, build_order_features
from tillcast.operators.rfm import FEATURES, Labels
from tillcast.operators.timeline import (
    HORIZON_DAYS,
    find_splits,
    latest_split,
    find_rolling_splits,
)
from tillcast.plans.feature_tables import rebuild_features, store_holdout_split
from tillcast.plans.incremental import CustomerSummary
from tillcast.sources.dataset import Dataset
from tillcast.sources.workspace import Workspace
from tillcast.streaming.replay import split_by_arrival_time

HORIZONS = (30, 60, 90)
BACKFILLED_CUTOFFS = 6
WAREHOUSE_COLUMNS = OrderColumns(
    order_key="o_orderkey",
    customer="o_custkey",
    date="o_orderdate",
    line_order_key="l_orderkey",
    line_price="l_extendedprice",
)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features as of 60 days before the latest date, labelled with later spend."""
    return rfm.build_labelled_features(Dataset(spark, data_dir).purchases())


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features from a warehouse with separate order and line item tables."""
    dataset = Dataset(spark, data_dir)
    return build_order_features(
        dataset.table("orders"), dataset.table("lineitem"), WAREHOUSE_COLUMNS
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history, holdout and undated lines to separate tables and return their totals."""
    lines = Dataset(spark, data_dir).table("purchase_lines")
    return store_holdout_split(lines, Workspace(spark, "holdout").namespace("split"))


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers from the last 60 days, flagging new customers that the models never see."""
    purchases = Dataset(spark, data_dir).purchases()
    return rfm.find_holdout_buyers(purchases, latest_split(purchases))


def current_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features as of the latest date, for use in scoring."""
    return rfm.build_current_features(Dataset(spark, data_dir).purchases())


def multi_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features for holdout windows of the last 30, 60 and 90 days."""
    purchases = Dataset(spark, data_dir).purchases()
    labels = Labels("spend", "spend_flag")
    splits = find_splits(purchases, [(days, days) for days in HORIZONS])
    features = rfm.build_features_per_split(purchases, splits, labels)
    return features.select("horizon_days", "customer_id", "cutoff", *FEATURES, *labels)


def rolling_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled point-in-time features at six historical cutoffs, 60 days apart."""
    purchases = Dataset(spark, data_dir).purchases()
    labels = Labels.for_horizon(HORIZON_DAYS)
    splits = find_rolling_splits(purchases, BACKFILLED_CUTOFFS)
    features = rfm.build_features_per_split(purchases, splits, labels)
    return features.select("cutoff", "customer_id", *FEATURES, *labels)


def daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily feature rebuild for the feed's last two days, and return the final table."""
    feed = Dataset(spark, data_dir).table("purchase_feed")
    table = Workspace(spark, "daily").table("features")
    latest_date = (
        feed.select(F.max("arrived_at").cast("date")).first()[0]
        or datetime.date.today()
    )
    for run_date in (latest_date - datetime.timedelta(days=1), latest_date):
        rebuild_features(feed, run_date, table)
    return table.read(spark)


def incremental_rfm_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the feed into a stored customer summary and return current features."""
    dataset = Dataset(spark, data_dir)
    summary = CustomerSummary(spark, Workspace(spark, "summary").path("customers"))
    summary.open_with(dataset.purchases())
    for batch_id, batch_df in enumerate(
        split_by_arrival_time(dataset.table("purchase_feed"))
    ):
        summary.merge(feed_to_purchases(batch_df), batch_id)
    return summary.features().select("customer_id", "last_date", *FEATURES)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the spend and repurchase labels."""
    return statistics.compute_feature_correlations(customer_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and scoring sets."""
    train_df, scoring_df = rfm.build_training_and_scoring_features(
        Dataset(spark, data_dir).purchases()
    )
    return statistics.compute_feature_drift(train_df, scoring_df)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the current features for segment boundaries and outlier thresholds."""
    return sketches.feature_quantiles(current_rfm(spark, data_dir))
