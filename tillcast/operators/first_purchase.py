"""Find each customer's first purchase and compute customer value by first-purchase category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from tillcast.functions.money import money_mean, money_sum
from tillcast.operators.cleaning import filter_known_customers
from tillcast.operators.ranking import median, with_running_totals

# A customer's lines are ordered by these columns, each ascending with nulls last.
LINE_ORDER = ("date", "product_id", "quantity", "price", "product_category", "country")


def first_known(name: str) -> Column:
    """Return an aggregate for the first non-null value of a column, ordered by ``LINE_ORDER``.

    Takes the minimum of a struct of the sort keys up to and including this column. This allows
    partial aggregation, so a customer's lines need not be shuffled to a single task.
    """
    preceding_keys = LINE_ORDER[: LINE_ORDER.index(name)]
    nulls_last_keys = [
        expr for key in preceding_keys for expr in (isnull(key), col(key))
    ]
    sort_key = when(isnotnull(name), struct(*nulls_last_keys, name))
    return F.min(sort_key)[name].alias(name)


def get_first_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's first non-null value per column, possibly from different lines."""
    columns = ("date", "quantity", "product_id", "price", "product_category", "country")
    return (
        filter_known_customers(purchases)
        .groupBy("customer_id")
        .agg(*map(first_known, columns))
    )


def compute_value_by_first_category(purchases: DataFrame) -> DataFrame:
    """Compute total and repeat customers and mean and median spend per first-purchase category."""
    spend_counts = (
        filter_known_customers(purchases)
        .groupBy("customer_id")
        .agg(
            first_known("product_category"),
            money_sum("price").alias("spend"),
            (F.max("date") > F.min("date")).alias("came_back"),
        )
        .groupBy("product_category", "spend")
        .agg(count("*").alias("rows"), count_if("came_back").alias("came_back"))
    )
    revenue = money_sum(col("spend") * col("rows"))
    return (
        with_running_totals(spend_counts, "product_category", "spend", ["rows"])
        .groupBy("product_category")
        .agg(
            F.sum("rows").alias("customers"),
            F.sum("came_back").alias("repeat_customers"),
            money_mean(revenue, F.sum("rows")).alias("mean_spend"),
            median("spend").alias("median_spend"),
        )
    )
