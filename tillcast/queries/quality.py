"""Data quality checks to run on files and tables before loading or joining them."""

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.operators import csv_checks
from tillcast.operators.cleaning import describe_dates
from tillcast.operators.extract import audit_product_keys, reconcile_extract
from tillcast.operators.feed import audit_deliveries
from tillcast.operators.profiling import profile_columns, find_spelling_variants
from tillcast.operators.sketches import heavy_customers
from tillcast.sources.dataset import PRODUCTS_FILE, PURCHASE_FILE, SALES_FILE, Dataset
from tillcast.sources.workspace import Workspace

CHECKED_FILES = {
    PURCHASE_FILE: schemas.PURCHASE_LINES,
    SALES_FILE: schemas.SALES,
    PRODUCTS_FILE: schemas.PRODUCTS,
}


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer SQL types and count missing values per column of each CSV file, using all records."""
    archive = Dataset(spark, data_dir).csv_archive()
    return csv_checks.infer_column_types(archive.listing, archive.records)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the purchase records a load would reject, with rejection reasons."""
    archive = Dataset(spark, data_dir).csv_archive()
    rejected_df = csv_checks.find_rejected_records(
        archive.records, archive.headers, CHECKED_FILES
    )
    return Workspace(spark, "rejects").stored("quarantine", rejected_df)


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its parsed date, format and line count."""
    return describe_dates(Dataset(spark, data_dir).table("purchase_lines"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, zero, distinct and oversized values in each purchase line column."""
    lines = Dataset(spark, data_dir).table("purchase_lines")
    return profile_columns(lines.select(schemas.PURCHASE_LINES.names))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and category spelling variants that would split groups in reports."""
    lines = Dataset(spark, data_dir).table("purchase_lines")
    return find_spelling_variants(lines, ["country", "product_category"])


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's new lines, corrections, lines with missing keys and redeliveries per day."""
    dataset = Dataset(spark, data_dir)
    return audit_deliveries(
        dataset.table("purchase_feed"), dataset.table("purchase_lines")
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product join keys that would cause fan-out or dropped lines in the extract."""
    dataset = Dataset(spark, data_dir)
    return audit_product_keys(
        dataset.table("refined_sales"), dataset.table("refined_products")
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-customer line count and spend mismatches after splitting and rejoining lines."""
    return reconcile_extract(Dataset(spark, data_dir).table("purchase_lines"))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.1% of lines), such as walk-in accounts, that skew models."""
    return heavy_customers(Dataset(spark, data_dir).table("purchase_lines"))
