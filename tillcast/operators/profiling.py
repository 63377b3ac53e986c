"""Profile raw columns before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from tillcast.frames import column, small_frame, union_all
from tillcast.functions.money import nan_to_null
from tillcast.schemas import MAX_TEXT_LENGTH


def _to_typed_entry(field: StructField) -> Column:
    """Wrap a column in a struct with long, double and string slots, setting only the matching one."""
    slot_types = {"whole": "long", "real": "double", "text": "string"}
    value, target_slot = column(field.name), "text"
    if isinstance(field.dataType, IntegralType):
        target_slot = "whole"
    elif isinstance(field.dataType, FractionalType):
        value, target_slot = nan_to_null(value.cast("double")), "real"
    slot_cols = [
        (value if s == target_slot else lit(None)).cast(t).alias(s)
        for s, t in slot_types.items()
    ]
    return struct(lit(field.name).alias("column_name"), *slot_cols)


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows and missing, zero, distinct and oversize values for each column.

    ``zero_values`` would be indistinguishable from zero-filled nulls. ``oversize_values`` are
    integers outside the 32-bit range and strings over the length limit. All counts are exact and
    computed in a single pass.
    """
    long_value = col("whole")
    double_value = col("real")
    string_value = col("text")
    is_missing = long_value.isNull() & double_value.isNull() & string_value.isNull()
    is_zero = (long_value == 0) | (double_value == 0) | (string_value == "0")
    is_oversize = ~long_value.between(-(2**31), 2**31 - 1) | (
        length(string_value) > MAX_TEXT_LENGTH
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value_counts = (
        df.select(inline(array(*map(_to_typed_entry, df.schema))))
        .groupBy("column_name", "whole", "real", "text")
        .count()
    )
    # Zero-count placeholder rows ensure every column is reported even if the table is empty.
    placeholders = small_frame(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, count long",
    )
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_missing).alias("missing_values"),
            count_rows_where(is_zero).alias("zero_values"),
            count_if(~is_missing).alias("distinct_values"),
            count_rows_where(is_oversize).alias("oversize_values"),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that differ from a more common one only in case, outer whitespace or Unicode form.

    Reports compare strings exactly, so each variant splits a group. ``usual_spelling`` is the most
    frequent spelling, with ties broken by code point order.
    """
    normalized_label = collate(btrim("spelling", lit(" \t\r\n")), "UNICODE_CI")
    frequency_window = Window.partitionBy("column_name", normalized_label).orderBy(
        desc("line_count"), "spelling"
    )
    return (
        df.unpivot([], [column(name) for name in columns], "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("line_count"))
        .withColumn("usual_spelling", first("spelling").over(frequency_window))
        .filter(col("spelling") != col("usual_spelling"))
    )
