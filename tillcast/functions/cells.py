"""Format values as spreadsheet text cells, without nulls, scientific notation or negative zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType


def money_cell(amount: Column) -> Column:
    """Format an amount rounded to two decimal places, e.g. '1234.50'."""
    return coalesce(
        amount.try_cast("decimal(38,2)").cast("string"), format_text_cell(amount)
    )


def number_cell(number: Column) -> Column:
    """Format a number without trailing decimal zeros, e.g. '-12' or '0.00025'."""
    is_finite = F.abs(number) < float("inf")
    formatted = call_function(
        "format_number", F.round(number, 20), lit("0." + "#" * 20)
    )
    return when(is_finite, formatted).otherwise(format_text_cell(number))


def format_text_cell(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a non-monetary value according to its data type."""
    is_floating = isinstance(data_type, (DoubleType, FloatType))
    return number_cell(value) if is_floating else format_text_cell(value)
