"""Add surrogate keys, and countries and categories from dimensions or by weighted sampling."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillcast.frames import collect_settings, column, require_columns
from tillcast.functions.money import nan_to_null
from tillcast.operators.cleaning import parse_purchase_time, replace_nan_with_null
from tillcast.operators.joins import lookup_join, skew_safe_join
from tillcast.operators.ranking import number_rows

LABEL_SEED = 42
FIRST_LINE_KEY = 10_000


def with_home_country(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country`` to a table with one row per customer. Unmatched customers get null."""
    require_columns(countries, ("customer_id", "country"), "the customer dimension")
    return customers.join(
        countries.select("customer_id", "country"), "customer_id", "left"
    )


def enrich_sales(
    sales: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich each sale with its parsed date, product details and the customer's home country.

    Unmatched sales are kept. A sale whose join key is duplicated in ``products`` produces one row
    per match.
    """
    dated_sales = sales.select(
        "customer_id", parse_purchase_time(sales).alias("date"), "product_id"
    )
    product_details = products.select(
        "product_id",
        "quantity",
        nan_to_null(col("price")).alias("price"),
        col("category").alias("product_category"),
    )
    sales_with_country = lookup_join(
        dated_sales, countries.select("customer_id", "country"), "customer_id"
    )
    return skew_safe_join(
        sales_with_country, product_details, "product_id", "left"
    ).select(
        "customer_id",
        "date",
        "quantity",
        "product_id",
        "price",
        "product_category",
        "country",
    )


def get_latest_sale_countries(sales: DataFrame) -> DataFrame:
    """Return the country of each customer's latest dated sale, breaking ties lexicographically."""
    negated_date = -unix_date(parse_purchase_time(sales).cast("date"))
    sort_key = when(negated_date.isNotNull(), struct(negated_date, "country"))
    return sales.groupBy("customer_id").agg(F.min(sort_key)["country"].alias("country"))


def get_label_probabilities(weights: DataFrame, kind: str) -> dict[str, float]:
    """Return the positive, finite label weights for ``kind``, normalized to sum to 1."""
    is_eligible = (
        (col("kind") == kind) & (col("weight") > 0) & (col("weight") < float("inf"))
    )
    eligible_weights = weights.filter(is_eligible).select("label_name", "weight")
    weight_by_label = dict(
        sorted(collect_settings(eligible_weights, f"The list of {kind} labels"))
    )
    total = sum(weight_by_label.values())
    return {label: weight / total for label, weight in weight_by_label.items()}


def sample_weighted_label(
    key: str, probabilities: Mapping[str, float], seed: int = LABEL_SEED
) -> Column:
    """Sample a label for each value of ``key``, or return null if there are no labels.

    Sampling hashes the key, so it needs no shuffle and is deterministic across reruns and retries.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), lit(key), column(key)), 11) / 2.0**53
    )
    labels = sorted(probabilities)
    lower_bounds = list(
        accumulate((probabilities[label] for label in labels), initial=0.0)
    )

    def binary_search(low: int, high: int) -> Column:
        if high - low == 1:
            return lit(labels[low])
        mid = (low + high) // 2
        return when(uniform < lower_bounds[mid], binary_search(low, mid)).otherwise(
            binary_search(mid, high)
        )

    return binary_search(0, len(labels)) if labels else lit(None).cast("string")


def get_distinct_customers(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs."""
    return lines.select("customer_id").dropna().distinct()


def assign_country(frame: DataFrame, weights: DataFrame) -> DataFrame:
    """Assign one ``country`` per customer by weighted sampling."""
    country = sample_weighted_label(
        "customer_id", get_label_probabilities(weights, "country")
    )
    return frame.withColumn("country", country)


def assign_category(frame: DataFrame, weights: DataFrame) -> DataFrame:
    """Assign one ``product_category`` per ``product_id`` by weighted sampling."""
    category = sample_weighted_label(
        "product_id", get_label_probabilities(weights, "category")
    )
    return frame.withColumn("product_category", category)


def with_surrogate_keys(lines: DataFrame) -> DataFrame:
    """Assign each line a unique ``product_id``, starting at ``FIRST_LINE_KEY``.

    The key is the row number after sorting by all columns. Unlike a hash it cannot collide at any
    scale, and unlike a row ID it does not depend on how the input is partitioned.
    """
    # Duplicate lines are interchangeable, so the partition ID is a safe tiebreaker. It lets a
    # large group of duplicates spread over several tasks.
    tagged = replace_nan_with_null(lines).withColumn("_origin", spark_partition_id())
    value_cols = [column(name) for name in lines.columns]
    numbered = number_rows(tagged, *value_cols, "_origin").rows
    return numbered.select(
        (col("position") + FIRST_LINE_KEY - 1).alias("product_id"), *value_cols
    )


def extract_product_dimension(keyed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines without ``price`` and a product dimension containing the prices."""
    return keyed_lines.drop("price"), keyed_lines.select("product_id", "price")
