"""Queries that enrich lines and customers with countries, categories and surrogate keys."""

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.operators import enrichment
from tillcast.operators.cleaning import replace_nan_with_null
from tillcast.operators.first_purchase import get_first_purchases
from tillcast.operators.ranking import rank_by_count
from tillcast.sources.dataset import Dataset
from tillcast.sources.workspace import Workspace


def assign_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a country by deterministic weighted sampling."""
    dataset = Dataset(spark, data_dir)
    customers = enrichment.get_distinct_customers(dataset.table("purchase_lines"))
    return enrichment.assign_country(customers, dataset.table("label_weights"))


def assign_line_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a category by deterministic weighted sampling on its key."""
    dataset = Dataset(spark, data_dir)
    products = replace_nan_with_null(
        dataset.table("purchase_lines").select("product_id", "price")
    )
    return enrichment.assign_category(products, dataset.table("label_weights"))


def surrogate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add surrogate keys, write separate line and product tables, and join them on the key."""
    extract = (
        Dataset(spark, data_dir).table("purchase_lines").select(schemas.EXTRACT.names)
    )
    workspace = Workspace(spark, "line_keys")
    lines, products = enrichment.extract_product_dimension(
        enrichment.with_surrogate_keys(extract)
    )
    lines = workspace.stored("lines", lines)
    products = workspace.stored("products", products)
    return lines.join(products, "product_id", "left")


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refined sale with its quantity, price, category and the buyer's home country."""
    table_names = ("refined_sales", "refined_products", "customer_countries")
    return enrichment.enrich_sales(*map(Dataset(spark, data_dir).table, table_names))


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase, using the first non-null value of each column."""
    return get_first_purchases(Dataset(spark, data_dir).purchases())


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank home countries by customer count."""
    countries = Dataset(spark, data_dir).table("customer_countries")
    return rank_by_count(countries, "country", "customers")


def lines_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by their row count in the refined products table."""
    products = Dataset(spark, data_dir).table("refined_products")
    ranked = rank_by_count(products, "category", "line_count")
    return ranked.withColumnRenamed("category", "product_category")
