"""Small DataFrame helpers shared by all layers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.errors import ConfigurationError, MissingColumnError

MAX_SETTINGS_ROWS = 10_000


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name. Use for names from files or user input."""
    return col(quote_identifier(name))


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnError``, citing ``description``, if ``df`` lacks a required column."""
    present = df.columns
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(
            f"Column {', '.join(missing)} is missing from {description}; found {', '.join(present)}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_settings(df: DataFrame, description: str) -> list[Row]:
    """Collect a config table to the driver, raising if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ConfigurationError(
            f"{description} has more than {MAX_SETTINGS_ROWS} rows"
        )
    return rows


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Return ``df`` with partitioning that stays the same across actions.

    Otherwise Spark recomputes file splits for each query, based on the cores available at the time.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return a DataFrame to write and a callable that then gets its row count without a rescan."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    return observed_df, lambda: observation.get["rows"]
