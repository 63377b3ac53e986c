"""A retailer's tables, stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.cleaning import normalize_purchases
from tillcast.sources import files
from tillcast.sources.catalog import Namespace
from tillcast.sources.csv_archive import CsvArchive

# Paths of the retailer's standard files within the CSV archive.
PURCHASE_FILE = "data/original_data.csv"
SALES_FILE = "data/sales.csv"
PRODUCTS_FILE = "data/products.csv"
EXTRACT_FILE = "lake/clv_data.csv"


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder``. See the README for their names and columns."""

    spark: SparkSession
    folder: str

    def uri(self, name: str) -> str:
        """Return the table's URI, or raise ``MissingInputError`` if it does not exist."""
        uri = files.join(str(self.folder), f"{name}.parquet")
        files.require_existing(self.spark, uri, f"The table {name}")
        return files.qualify_uri(self.spark, uri)

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(self.uri(name))

    def purchases(self) -> DataFrame:
        """Return the purchase lines with dates parsed and unknown prices set to null."""
        return normalize_purchases(self.table("purchase_lines"))

    def csv_archive(self) -> CsvArchive:
        """Return the archive of CSV files that the retailer received."""
        return CsvArchive(self.table("csv_files"), self.table("csv_records"))

    def csv_file(self, path: str, root: str) -> str:
        """Restore one archived file under ``root`` and return its URI."""
        self.csv_archive().restore([path], root)
        return files.join(root, path)

    def register_refined_layer(self, namespace: Namespace) -> None:
        """Register refined ``sales`` and ``products`` in ``namespace`` without copying data."""
        namespace.create(self.spark)
        for name in ("sales", "products"):
            namespace.table(name).register(self.spark, self.uri(f"refined_{name}"))
