"""Jobs that write feature tables and their source purchase lines."""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnull, lit, when

from tillcast.frames import union_all
from tillcast.operators.cleaning import normalize_purchases
from tillcast.operators.feed import deduplicate_deliveries
from tillcast.operators.rfm import build_labelled_features
from tillcast.operators.timeline import HORIZON_DAYS, summarize_split, latest_split
from tillcast.sources.catalog import Namespace, Table
from tillcast.sources.workspace import staged

log = logging.getLogger(__name__)


def store_holdout_split(
    lines: DataFrame, namespace: Namespace, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Overwrite the ``history``, ``holdout`` and ``undated`` tables and return a split summary.

    Undated lines keep their raw date string for debugging.
    """
    spark = lines.sparkSession
    purchases = normalize_purchases(lines.withColumn("date_text", col("date")))
    split = latest_split(purchases, horizon_days)
    split_name = when(split.in_history, "history").when(split.in_holdout, "holdout")
    output_df = purchases.withColumn(
        "date_text", when(isnull("date"), col("date_text"))
    )
    columns = {
        "history": lines.columns,
        "holdout": lines.columns,
        "undated": output_df.columns,
    }
    namespace.create(spark)
    namespace.replace_tables(output_df, split_name.otherwise("undated"), columns)
    # The shared write uses one type for dates, so restore the few raw date strings afterwards.
    undated = namespace.table("undated")
    undated.replace(
        undated.read(spark).withColumn("date", col("date_text")).drop("date_text")
    )

    split_dfs = {
        name: normalize_purchases(namespace.table(name).read(spark)) for name in columns
    }
    tagged_dfs = (df.withColumn("side", lit(name)) for name, df in split_dfs.items())
    return summarize_split(union_all(tagged_dfs), split)


def rebuild_features(
    feed: DataFrame,
    run_date: datetime.date,
    table: Table,
    horizon_days: int = HORIZON_DAYS,
) -> int:
    """Overwrite ``table`` with labelled features from records received by the end of ``run_date``.

    Only the latest delivery of each line is used. The result depends only on the feed and the run
    date, so runs are idempotent and missed days need no backfill. Returns the number of customers.
    """
    day_end = date_add(lit(run_date.isoformat()).cast("date"), 1).cast("timestamp_ntz")
    deduped = deduplicate_deliveries(feed.filter(col("arrived_at") < day_end))
    lines = normalize_purchases(deduped, date="purchased_at").select(
        "customer_id", "date", "price"
    )
    with staged(lines) as purchases:
        features = build_labelled_features(
            purchases, latest_split(purchases, horizon_days)
        )
        customer_count = table.replace(features)
    log.info("Rebuilt %s as of %s with %d customer(s)", table, run_date, customer_count)
    return customer_count
