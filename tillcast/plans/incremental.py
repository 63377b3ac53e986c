"""Tables that are updated incrementally from feed batches.

Batch IDs increase from 0, as in Structured Streaming. Merges are idempotent: replaying a batch ID
that is already committed is a no-op.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.feed import apply_line_changes, to_line_upserts, to_stored_lines
from tillcast.operators.rfm import merge_summaries, summarize_customers, with_rfm
from tillcast.sources import files
from tillcast.sources.batch_table import MAX_PENDING_CHANGES, BatchTable, upsert_by_key

INITIAL_BATCH_ID = -1


class PurchaseStore:
    """Purchase lines stored under ``root`` and updated by upserting deliveries on ``product_id``.

    A merge writes only its batch, occasionally combined with other recent batches. It never
    rewrites the base table, regardless of size. Run ``compact`` off-peak to do that.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_pending: int = MAX_PENDING_CHANGES
    ):
        make_table = partial(
            BatchTable, spark, max_pending=max_pending, self_compacting=False
        )
        self._lines = make_table(files.join(root, "lines"), apply_line_changes)
        self._keyless = make_table(
            files.join(root, "keyless"), upsert_by_key(["feed_id"])
        )

    def open_with(self, lines: DataFrame) -> None:
        """Initialize the table with ``lines``, unless it is already initialized."""
        self._lines.replace(INITIAL_BATCH_ID, to_stored_lines(lines))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch's new and corrected lines, and quarantine rows with a null key."""
        has_key = col("product_id").isNotNull()
        self._keyless.upsert(batch_id, batch.filter(~has_key))
        self._lines.upsert(batch_id, to_line_upserts(batch.filter(has_key)))

    def compact(self) -> None:
        """Compact pending changes into the base tables to speed up reads."""
        self._keyless.compact()
        self._lines.compact()

    def lines(self) -> DataFrame:
        """Return the current lines. ``feed_id`` identifies each line's source delivery, if any."""
        return self._lines.read().drop("arrived_at")

    def keyless_deliveries(self) -> DataFrame:
        """Return the feed rows quarantined for having a null ``product_id``."""
        return self._keyless.read()


class CustomerSummary:
    """Per-customer aggregates under ``root``, used to derive features without rescanning lines."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = BatchTable(spark, root)

    def open_with(self, purchases: DataFrame) -> None:
        """Initialize the summary from the purchase history, unless it is already initialized."""
        self._table.replace(INITIAL_BATCH_ID, summarize_customers(purchases))

    def merge(self, purchases: DataFrame, batch_id: int) -> None:
        """Merge a batch of purchases, reading only the batch and the existing summary."""
        merged = merge_summaries(self._table.read(), summarize_customers(purchases))
        self._table.replace(batch_id, merged)

    def features(self) -> DataFrame:
        """Return the totals and current RFM features for every known customer."""
        return with_rfm(self._table.read())
