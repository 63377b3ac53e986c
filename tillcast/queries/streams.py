"""Queries that replay stored tables through the streaming jobs, restarting after each batch."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.sources.dataset import Dataset
from tillcast.sources.workspace import Workspace
from tillcast.streaming.ingest import ExtractJoin, RawIngest, RedeliveryFilter
from tillcast.streaming.live_tables import LiveRevenue, LiveRfm, LiveScoring
from tillcast.streaming.replay import (
    split_by_arrival_time,
    replay_batches,
    split_by_row_hash,
)
from tillcast.streaming.runtime import Inbox

FeedJob = TypeVar("FeedJob", RawIngest, RedeliveryFilter, LiveRfm, LiveRevenue)


def _run_feed_job(
    job_type: type[FeedJob], spark: SparkSession, data_dir: str
) -> FeedJob:
    workspace = Workspace(spark, "feed")
    source = Inbox(spark, workspace.path("inbox"), schemas.PURCHASE_FEED)
    job = job_type(source, workspace.path("job"))
    replay_batches(
        job,
        (
            source,
            split_by_arrival_time(Dataset(spark, data_dir).table("purchase_feed")),
        ),
    )
    return job


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, zero-fill and append the whole feed to the raw table, and return that table."""
    return _run_feed_job(RawIngest, spark, data_dir).accepted()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered feed lines, keeping both corrections and their originals."""
    return _run_feed_job(RedeliveryFilter, spark, data_dir).lines()


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features from the feed, with recency in fractional days."""
    return _run_feed_job(LiveRfm, spark, data_dir).features()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed revenue by day and country, reporting data over a week late separately."""
    return _run_feed_job(LiveRevenue, spark, data_dir).report()


def stream_customer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical purchases and refresh predictions as the feed updates the features."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "live_scoring")
    source = Inbox(spark, workspace.path("inbox"), schemas.PURCHASE_FEED)
    job = LiveScoring(source, workspace.path("job"))
    job.open_with(dataset.purchases())
    replay_batches(job, (source, split_by_arrival_time(dataset.table("purchase_feed"))))
    return job.predictions()


def stream_extract_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract by joining the refined sales and products streams."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "live_extract")
    sales = dataset.table("refined_sales")
    products = dataset.table("refined_products")
    sales_source = Inbox(spark, workspace.path("sales"), schemas.SALES)
    products_source = Inbox(spark, workspace.path("products"), schemas.PRODUCTS)
    job = ExtractJoin(sales_source, products_source, workspace.path("job"))
    replay_batches(
        job,
        (sales_source, split_by_row_hash(sales)),
        (products_source, split_by_row_hash(products)),
    )
    return job.extract()
