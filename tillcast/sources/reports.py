"""Reports: named tables of string values, stored as spreadsheet-compatible CSV files.

A namespace corresponds to a workbook, and each of its tables to a sheet.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.frames import column
from tillcast.functions.cells import format_cell, money_cell
from tillcast.operators.cleaning import replace_nan_with_null
from tillcast.sources.catalog import Table
from tillcast.sources.csv import get_write_options


class PublishedReport(NamedTuple):
    """The table and row count of a successfully published report."""

    report: Table
    rows: int


def format_report_cells(frame: DataFrame, money: Collection[str] = ()) -> DataFrame:
    """Format all values as non-null strings, with exactly two decimals in ``money`` columns."""
    formatted_columns = {
        field.name: (
            money_cell(column(field.name))
            if field.name in money
            else format_cell(column(field.name), field.dataType)
        )
        for field in frame.schema
    }
    return replace_nan_with_null(frame).withColumns(formatted_columns)


def publish_report(
    frame: DataFrame, report: Table, money: Collection[str] = ()
) -> PublishedReport:
    """Create or replace a report, with the column names as its header.

    On success, replaces all previous rows and columns and returns a ``PublishedReport``. On
    failure, raises and leaves the previous report unchanged.
    """
    report.namespace.create(frame.sparkSession)
    row_count = report.replace(
        format_report_cells(frame, money), "csv", **get_write_options(frame)
    )
    return PublishedReport(report, row_count)


def read_report(spark: SparkSession, report: Table) -> DataFrame:
    """Read a published report, returning empty cells as empty strings."""
    return report.read(spark).fillna("")
