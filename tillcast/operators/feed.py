"""Deduplicate, upsert and audit the purchase feed, which includes redeliveries and corrections.

A redelivery duplicates all of ``LINE_COLUMNS``. A correction reuses a ``product_id`` with new values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lit, when

from tillcast import schemas
from tillcast.frames import require_columns, union_all
from tillcast.operators.cleaning import normalize_purchases, replace_nan_with_null
from tillcast.operators.joins import lookup_join
from tillcast.operators.ranking import top_n_per_group

# Ordering columns for deduplication. The latest delivery takes precedence.
DELIVERY_ORDER = ("arrived_at", "feed_id")
LINE_COLUMNS = tuple(
    name for name in schemas.PURCHASE_FEED.names if name not in DELIVERY_ORDER
)


def feed_to_purchases(feed: DataFrame) -> DataFrame:
    """Convert feed rows to purchases, casting ``purchased_at`` to a date to match stored lines."""
    return normalize_purchases(
        feed.withColumn("date", col("purchased_at").cast("date"))
    )


def _latest_per_key(deliveries: DataFrame) -> DataFrame:
    newest_first = [desc(name) for name in DELIVERY_ORDER]
    return top_n_per_group(deliveries, ["product_id"], newest_first, 1).drop("position")


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Keep the latest delivery for each ``product_id``, plus all rows with a null key."""
    has_key = col("product_id").isNotNull()
    return _latest_per_key(feed.filter(has_key)).unionByName(feed.filter(~has_key))


def to_stored_lines(lines: DataFrame) -> DataFrame:
    """Convert bulk-loaded purchase lines to the schema of the feed's target table."""
    require_columns(lines, schemas.PURCHASE_LINES.names, "the purchase lines")
    null_delivery_cols = [
        lit(None).cast(schemas.PURCHASE_FEED[name].dataType).alias(name)
        for name in DELIVERY_ORDER
    ]
    return replace_nan_with_null(lines).select(
        *schemas.PURCHASE_LINES.names, *null_delivery_cols
    )


def to_line_upserts(keyed_feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each key, in the schema of ``to_stored_lines``."""
    purchase_date = col("purchased_at").cast("date").cast("string")
    changes = replace_nan_with_null(_latest_per_key(keyed_feed)).withColumn(
        "date", purchase_date
    )
    return changes.select(*schemas.PURCHASE_LINES.names, *DELIVERY_ORDER)


def apply_line_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest delivery for each key, replacing all stored lines with that key.

    Deliveries are ordered by their own arrival time rather than by batch, so the upsert is
    idempotent and does not depend on batch boundaries or batch order.
    """
    changes = changes.select(stored.columns)
    is_from_feed = col("feed_id").isNotNull()
    changed_keys = changes.select("product_id").distinct()
    unchanged = lookup_join(
        stored.filter(~is_from_feed), changed_keys, "product_id", "left_anti"
    )
    latest_deliveries = _latest_per_key(
        stored.filter(is_from_feed).unionByName(changes)
    )
    return union_all([latest_deliveries, unchanged])


def audit_deliveries(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count new lines, corrections, null-key lines and redeliveries per arrival day.

    A delivery is a redelivery if it matches an earlier one on all ``LINE_COLUMNS``. Otherwise it
    is a correction if its key arrived earlier or exists in ``stored``. The counts need only the
    first arrival of each line and key, which avoids a per-key sort.
    """
    day = col("arrival_day")
    has_key = col("product_id").isNotNull()
    deliveries = replace_nan_with_null(feed).withColumn(
        "arrival_day", col("arrived_at").cast("date")
    )
    distinct_lines = deliveries.groupBy(*LINE_COLUMNS).agg(
        F.min(day).alias("arrival_day")
    )
    new_keys = (
        union_all([deliveries.select("product_id", day), stored.select("product_id")])
        .filter(has_key)
        .groupBy("product_id")
        .agg(F.min(day).alias("arrival_day"), bool_or(day.isNull()).alias("is_stored"))
        .filter(~col("is_stored"))
    )
    events = union_all(
        [
            deliveries.select(day, lit("delivery").alias("event")),
            distinct_lines.select(
                day, when(has_key, "keyed").otherwise("keyless").alias("event")
            ),
            new_keys.select(day, lit("new").alias("event")),
        ]
    )

    def count_events(event_type: str) -> Column:
        return count_if(col("event") == event_type)

    return events.groupBy(day).agg(
        count_events("delivery").alias("deliveries"),
        count_events("new").alias("new_lines"),
        (count_events("keyed") - count_events("new")).alias("corrections"),
        count_events("keyless").alias("keyless_lines"),
        (
            count_events("delivery") - count_events("keyed") - count_events("keyless")
        ).alias("redeliveries"),
    )
