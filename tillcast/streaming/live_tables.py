"""Streaming jobs that update a table after each batch: features, revenue and predictions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillcast.models.boosting import DEFAULT_TREES, TreeSettings, ValueModels
from tillcast.operators.cleaning import normalize_purchases
from tillcast.operators.feed import feed_to_purchases
from tillcast.operators.revenue import compute_daily_revenue
from tillcast.operators.rfm import FEATURES, summarize_customers, with_rfm
from tillcast.plans.forecast import train_models
from tillcast.plans.incremental import CustomerSummary
from tillcast.sources.batch_table import BatchTable, upsert_by_key
from tillcast.streaming.runtime import Inbox, StreamingJob


class LiveRfm(StreamingJob):
    """Maintains per-customer totals. Each feed row with a purchase timestamp counts as one line."""

    def __init__(self, feed: Inbox, folder: str):
        super().__init__(feed.spark, folder)
        self._feed = feed
        self._totals = BatchTable(
            self.spark, self.path("totals"), upsert_by_key(["customer_id"])
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        totals = summarize_customers(
            normalize_purchases(self._feed.stream(), date="purchased_at")
        )
        return {"totals": self._upsert_into(self._totals, totals)}

    def features(self) -> DataFrame:
        """Return the current RFM features.

        Recency is computed at read time because any customer's purchase can change it for everyone.
        """
        return with_rfm(self._totals.read()).select(
            "customer_id",
            col("first_date").alias("first_at"),
            col("last_date").alias("last_at"),
            *FEATURES,
        )


class LiveRevenue(StreamingJob):
    """Maintains revenue by day and country. Late-arriving rows update their purchase day."""

    def __init__(self, feed: Inbox, folder: str):
        super().__init__(feed.spark, folder)
        self._feed = feed
        merge_strategy = upsert_by_key(["purchase_day", "country"])
        self._report = BatchTable(self.spark, self.path("report"), merge_strategy)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "report": self._upsert_into(
                self._report, compute_daily_revenue(self._feed.stream())
            )
        }

    def report(self) -> DataFrame:
        """Read the report as of the last completed batch."""
        return self._report.read()


class LiveScoring(StreamingJob):
    """Refreshes predictions from saved models as purchases arrive.

    All customers are scored after each batch, since recency also changes for inactive customers.
    """

    def __init__(self, feed: Inbox, folder: str):
        super().__init__(feed.spark, folder)
        self._feed = feed
        self._summary = CustomerSummary(self.spark, self.path("summary"))
        self._predictions = BatchTable(self.spark, self.path("predictions"))

    def open_with(
        self, purchases: DataFrame, settings: TreeSettings = DEFAULT_TREES
    ) -> None:
        """Train the models and initialize the summary from past purchases, if not already done."""
        if not ValueModels.are_saved(self.spark, self.path("models")):
            train_models(purchases, self.path("models"), settings=settings)
        self._summary.open_with(purchases)

    @cached_property
    def models(self) -> ValueModels:
        """The saved models."""
        return ValueModels.load(self.spark, self.path("models"))

    def writers(self) -> dict[str, DataStreamWriter]:
        models = self.models

        def rescore(batch_df: DataFrame, batch_id: int) -> None:
            self._summary.merge(feed_to_purchases(batch_df), batch_id)
            features = self._summary.features().select("customer_id", *FEATURES)
            self._predictions.replace(batch_id, models.score(features))

        return {"predictions": self._feed.stream().writeStream.foreachBatch(rescore)}

    def predictions(self) -> DataFrame:
        """Read every customer's features and predictions as of the last completed batch."""
        return self._predictions.read()
