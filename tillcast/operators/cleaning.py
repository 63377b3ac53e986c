"""Fill missing values and normalize purchase lines to the schema that analyses expect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.errors import InvalidDateError
from tillcast.frames import column, require_columns
from tillcast.functions.dates import date_form, parse_day
from tillcast.functions.money import nan_to_null


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: nan_to_null(column(field.name))
            for field in df.schema
            if isinstance(field.dataType, (DoubleType, FloatType))
        }
    )


def zero_fill(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with 0, '0' or false in the given columns (all columns by default).

    Filling a key merges unknown customers into customer 0, and a filled date string cannot be
    parsed, so pass ``columns`` explicitly where that matters. Types without a zero value, such as
    timestamps, are left unchanged.
    """
    target_cols = df.columns if columns is None else columns
    require_columns(df, target_cols, "the table to fill")
    fill_exprs = {}
    for name in target_cols:
        data_type = df.schema[name].dataType
        value = column(name)
        if isinstance(data_type, (DoubleType, FloatType)):
            value = nan_to_null(value)
        if isinstance(data_type, (NumericType, StringType, BooleanType)):
            fill_exprs[name] = coalesce(value, lit(0).cast(data_type))
    return df.withColumns(fill_exprs)


def parse_purchase_time(lines: DataFrame, col_name: str = "date") -> Column:
    """Return the purchase date or timestamp of each line.

    Dates are unchanged, timestamps are cast to ``timestamp_ntz``, and other types are parsed as
    date strings.
    """
    data_type = lines.schema[col_name].dataType
    if isinstance(data_type, DateType):
        return column(col_name)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return column(col_name).cast("timestamp_ntz")
    return parse_day(column(col_name).cast("string"))


def normalize_purchases(
    lines: DataFrame,
    customer: str = "customer_id",
    date: str = "date",
    price: str = "price",
) -> DataFrame:
    """Add or replace the three standard purchase columns, keeping all others.

    These are ``customer_id``, ``date`` (null if unparseable) and ``price`` (null if unknown).
    Operators refer to a DataFrame with this schema as *purchases*.
    """
    require_columns(lines, (customer, date, price), "the purchase lines")
    return lines.withColumns(
        {
            "customer_id": column(customer),
            "date": parse_purchase_time(lines, date),
            "price": nan_to_null(column(price).cast("double")),
        }
    )


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Return rows with a non-null ``customer_id``."""
    return lines.filter(col("customer_id").isNotNull())


def filter_undated_lines(lines: DataFrame, date: str = "date") -> DataFrame:
    """Return the original lines with a null or unparseable date, which time-based analyses skip."""
    return lines.filter(parse_purchase_time(lines, date).isNull())


def describe_dates(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per distinct date string with its parsed date, format status and line count.

    With ``strict``, raise ``InvalidDateError`` if a date is present but cannot be parsed.
    """
    require_columns(lines, ["date"], "the purchase lines")
    raw_date = col("date")
    date_summary = (
        lines.groupBy(raw_date.cast("string").alias("date"))
        .agg(count("*").alias("line_count"))
        .select(
            "date",
            parse_day(raw_date).alias("purchase_day"),
            date_form(raw_date).alias("status"),
            "line_count",
        )
    )
    if strict:
        most_common_invalid = (
            date_summary.filter(col("status") == "unreadable")
            .orderBy(desc("line_count"), "date")
            .first()
        )
        if most_common_invalid is not None:
            raise InvalidDateError(
                f"The date {most_common_invalid.date!r} on {most_common_invalid.line_count} line(s) is not a real day "
                "written as yyyy-MM-dd or yyyyMMdd"
            )
    return date_summary
