"""Append-only streaming jobs: raw ingestion, deduplication and the sales-product extract join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillcast.frames import union_all
from tillcast.operators.cleaning import replace_nan_with_null, zero_fill
from tillcast.operators.extract import PRODUCT_COLUMNS, SALE_COLUMNS, build_extract
from tillcast.operators.feed import LINE_COLUMNS
from tillcast.operators.joins import ROWS_PER_TASK
from tillcast.operators.screening import (
    RejectRule,
    build_text_length_rules,
    validate_rows,
)
from tillcast.streaming.runtime import Inbox, StreamingJob

DEDUP_SALT_BUCKETS = 256


class RawIngest(StreamingJob):
    """Loads the zero-filled feed into the raw table, keeping corrections and redeliveries.

    Rows with a missing purchase timestamp or an oversized string are quarantined.
    """

    def __init__(self, feed: Inbox, folder: str):
        super().__init__(feed.spark, folder)
        self._feed = feed

    def writers(self) -> dict[str, DataStreamWriter]:
        missing_timestamp_rule = RejectRule(
            "no_purchase_time", "purchased_at", isnull("purchased_at")
        )
        result = validate_rows(
            self._feed.stream(),
            [missing_timestamp_rule, *build_text_length_rules(self._feed.schema)],
        )
        return {
            "raw": self._append_to("raw", zero_fill(result.accepted)),
            "quarantine": self._append_to("quarantine", result.rejected),
        }

    def accepted(self) -> DataFrame:
        """Read the raw table."""
        return self.spark.read.parquet(self.path("raw"))

    def rejected(self) -> DataFrame:
        """Read the quarantined rows with their original values and rejection reason."""
        return self.spark.read.parquet(self.path("quarantine"))


class RedeliveryFilter(StreamingJob):
    """Appends each distinct purchase line once, however late it or its duplicates arrive.

    To limit skew, rows are deduplicated first within salt buckets and then globally. The final
    task for a line receives at most one copy per bucket, however often the line was redelivered.
    """

    def __init__(self, feed: Inbox, folder: str):
        super().__init__(feed.spark, folder)
        self._feed = feed

    def writers(self) -> dict[str, DataStreamWriter]:
        salt = pmod(xxhash64("feed_id"), lit(DEDUP_SALT_BUCKETS)).alias("share")
        salted_df = replace_nan_with_null(self._feed.stream()).select(
            *LINE_COLUMNS, salt
        )
        # The state store compares bytes, so -0.0 and 0.0 differ. Adding zero normalizes the sign.
        salted_df = salted_df.withColumn("price", col("price") + 0.0)
        deduplicated_df = salted_df.dropDuplicates().drop("share").dropDuplicates()
        return {"lines": self._append_to("lines", deduplicated_df)}

    def lines(self) -> DataFrame:
        """Read the deduplicated purchase lines written so far."""
        return self.spark.read.parquet(self.path("lines"))


class ExtractJoin(StreamingJob):
    """Joins sales to products, appending each match once regardless of arrival times.

    Spark's stream-stream join permanently assigns each key to one partition. This job instead
    stores all input rows in a history table and batch-joins each micro-batch against it, so skewed
    keys are detected per batch and their matches are distributed across tasks.
    """

    def __init__(
        self,
        sales: Inbox,
        products: Inbox,
        folder: str,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        super().__init__(sales.spark, folder)
        self._sales = sales
        self._products = products
        self._rows_per_task = rows_per_task

    def writers(self) -> dict[str, DataStreamWriter]:
        sales = self._sales.stream().select(*SALE_COLUMNS, lit(True).alias("is_sale"))
        products = self._products.stream().select(
            *PRODUCT_COLUMNS, lit(False).alias("is_sale")
        )
        # Drop rows with a null join key, since they can never match.
        input_df = replace_nan_with_null(union_all([sales, products])).filter(
            isnotnull("product_id")
        )
        return {"extract": input_df.writeStream.foreachBatch(self._pair_batch)}

    def extract(self) -> DataFrame:
        """Read the joined rows written so far."""
        return self.spark.read.parquet(self.path("extract")).drop("batch")

    def _pair_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Retries are idempotent: each batch overwrites its own partition in both tables.
        batch_partition = f"batch={batch_id}"
        batch_df.write.parquet(self.path("arrived", batch_partition), mode="overwrite")
        history_df = self.spark.read.parquet(self.path("arrived"))
        is_new = col("batch") == batch_id
        new_df = history_df.filter(is_new)

        # Keys mostly increase over time, so the batch's key range prunes most older files.
        join_key = col("product_id")
        is_sale = col("is_sale")
        min_key, max_key = (
            new_df.filter(join_key != 0).agg(F.min(join_key), F.max(join_key)).first()
        )
        candidates_df = history_df.filter(
            (join_key == 0) | join_key.between(min_key, max_key)
        )
        join_inputs = [(new_df, candidates_df), (candidates_df.filter(~is_new), new_df)]
        joined_dfs = [
            build_extract(
                sales.filter(is_sale), products.filter(~is_sale), self._rows_per_task
            )
            for sales, products in join_inputs
        ]
        union_all(joined_dfs).write.parquet(
            self.path("extract", batch_partition), mode="overwrite"
        )
