"""Split purchase lines into sales and products, join them back, and audit that join.

``products`` has one row per purchase line, not per distinct product. The join therefore reproduces
the original lines only where ``product_id`` is unique: a key with m sales and n products fans out
to m * n rows, and null keys are dropped. The two audits report these cases without materializing
the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillcast import schemas
from tillcast.frames import require_columns
from tillcast.functions.money import money_sum
from tillcast.operators.cleaning import parse_purchase_time
from tillcast.operators.joins import ROWS_PER_TASK, lookup_join, skew_safe_join

SALE_COLUMNS = ("product_id", "customer_id", "date")
PRODUCT_COLUMNS = ("product_id", "quantity", "price")


def split_sales_and_products(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchase lines into sales and products, each with one row per line."""
    require_columns(lines, schemas.PURCHASE_LINES.names, "the purchase lines")
    products = lines.withColumnRenamed("product_category", "category")
    return lines.select(schemas.SALES.names), products.select(schemas.PRODUCTS.names)


def build_extract(
    sales: DataFrame, products: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Join sales to products to build the model input: customer, date, quantity and price."""
    require_columns(sales, SALE_COLUMNS, "the sales")
    require_columns(products, PRODUCT_COLUMNS, "the products")
    sales = sales.select(*SALE_COLUMNS)
    products = products.select(*PRODUCT_COLUMNS)
    joined = skew_safe_join(sales, products, "product_id", rows_per_task=rows_per_task)
    return joined.select(schemas.EXTRACT.names)


def sort_extract(extract: DataFrame) -> DataFrame:
    """Sort by customer and then by parsed date, with nulls and unparsable dates first."""
    # Rows with equal sort keys must share a partition, so add a salt to split high-volume days.
    salt = xxhash64("quantity", "price", spark_partition_id())
    salted = extract.withColumns(
        {"_day": parse_purchase_time(extract), "_spread": salt}
    )
    return salted.orderBy("customer_id", "_day", "_spread").drop("_day", "_spread")


def audit_product_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Report join keys that do not match one-to-one and how many extract rows each produces."""
    key, sales_rows, product_rows = map(
        col, ("product_id", "sales_rows", "product_rows")
    )
    finding = (
        when(key.isNull(), "null_key")
        .when(product_rows == 0, "no_product")
        .when(sales_rows == 0, "no_sale")
        .when(sales_rows + product_rows > 2, "multiplied")
    )
    return (
        sales.select(key, lit(True).alias("is_sale"))
        .unionByName(products.select(key, lit(False).alias("is_sale")))
        .groupBy(key)
        .agg(
            count_if("is_sale").alias("sales_rows"),
            count_if(~col("is_sale")).alias("product_rows"),
        )
        .withColumn(
            "extract_rows", when(key.isNull(), 0).otherwise(sales_rows * product_rows)
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def reconcile_extract(lines: DataFrame) -> DataFrame:
    """Compare source and extract line counts and spend for customers with null or duplicate keys."""
    has_key = col("product_id").isNotNull()
    duplicate_keys = (
        lines.filter(has_key)
        .groupBy("product_id")
        .agg(count("*").alias("key_lines"), money_sum("price").alias("key_spend"))
        .filter(col("key_lines") > 1)
    )
    return (
        lookup_join(
            lines.select("customer_id", "product_id", "price"),
            duplicate_keys,
            "product_id",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("source_lines"),
            money_sum("price").alias("source_spend"),
            F.sum(coalesce("key_lines", has_key.cast("long"))).alias("extract_lines"),
            money_sum(coalesce("key_spend", "price"), where=has_key).alias(
                "extract_spend"
            ),
            bool_or(~has_key | col("key_lines").isNotNull()).alias("is_affected"),
        )
        .filter("is_affected")
        .drop("is_affected")
    )
