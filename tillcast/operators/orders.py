"""Build features from a warehouse with separate order and order line tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillcast.frames import column, require_columns
from tillcast.functions.money import money_sum, nan_to_null
from tillcast.operators.cleaning import parse_purchase_time
from tillcast.operators.rfm import LineCounts, build_labelled_features
from tillcast.operators.timeline import HORIZON_DAYS, latest_split
from tillcast.session import materialize


class OrderColumns(NamedTuple):
    """Source column names in the warehouse's order and order line tables."""

    order_key: str
    customer: str
    date: str
    line_order_key: str
    line_price: str


def build_order_features(
    orders: DataFrame,
    lines: DataFrame,
    columns: OrderColumns,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build labelled features, using the order date for each line. Order keys must be unique.

    Lines are aggregated per order before the join. This reduces the shuffle size and prevents
    large orders from skewing the join.
    """
    require_columns(
        orders, (columns.order_key, columns.customer, columns.date), "the orders"
    )
    require_columns(
        lines, (columns.line_order_key, columns.line_price), "the order lines"
    )
    price = nan_to_null(column(columns.line_price).cast("double"))
    order_totals = lines.groupBy(column(columns.line_order_key).alias("order_key")).agg(
        count("*").alias("lines"),
        count(price).alias("priced_lines"),
        money_sum(price).alias("price"),
    )
    order_headers = orders.select(
        column(columns.order_key).alias("order_key"),
        column(columns.customer).alias("customer_id"),
        parse_purchase_time(orders, columns.date).cast("date").alias("date"),
    )
    baskets = materialize(
        order_headers.join(order_totals, "order_key").drop("order_key")
    )
    line_counts = LineCounts(col("lines"), col("priced_lines"))
    return build_labelled_features(
        baskets, latest_split(baskets, horizon_days), tally=line_counts
    )
