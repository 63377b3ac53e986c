"""Column expressions for CSV field parsing, missing-value handling and type validation.

Fields are comma-delimited. A double-quoted field can contain commas, line breaks and doubled
quotes. Backslashes, and quotes inside an unquoted field, are literal. Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# The default NA values of pandas, so files written for pandas are parsed the same way here.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Headers that identify a row index column saved with the file.
SAVED_INDEX_HEADERS = ("", "Unnamed: 0")

BOOLEAN_STRINGS = ("True", "TRUE", "true", "False", "FALSE", "false")

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_WHOLE_NUMBER = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_well_quoted(record: Column) -> Column:
    """Check that quotes close at field boundaries and line breaks occur only inside quotes."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return is_plain | record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` is a valid record prefix that ends in an unclosed quoted field."""
    return text.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into an array of unquoted strings."""

    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    unquoted = transform(_extract_raw_fields(record), unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def is_malformed(record: Column, num_columns: Column | int) -> Column:
    """Check for invalid quoting or more fields than the header has. Fewer fields are allowed."""
    return ~is_well_quoted(record) | (size(_extract_raw_fields(record)) > num_columns)


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(*MISSING_MARKERS), field)


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field that conforms to ``data_type``. Integers may end in '.0'."""
    if isinstance(data_type, IntegralType):
        field = substring_index(field, ".", 1)
    return field.try_cast(data_type)


def conforms_to_type(field: Column, data_type: DataType) -> Column:
    """Check whether a field is null or a valid literal of ``data_type``.

    Stricter than a cast, which accepts ' 7 ' as a number, '30d' as a double and 'y' as true.
    """
    if isinstance(data_type, StringType):
        return lit(True)
    value = cast_field(field, data_type)
    if isinstance(data_type, IntegralType):
        is_valid = field.rlike(_WHOLE_NUMBER) & value.isNotNull()
    elif isinstance(data_type, FractionalType):
        is_finite = (F.abs(value) < float("inf")).eqNullSafe(True)
        is_valid = field.rlike(_DECIMAL_NUMBER) & is_finite
    elif isinstance(data_type, BooleanType):
        is_valid = field.isin(*BOOLEAN_STRINGS)
    else:
        is_valid = value.isNotNull()
    return field.isNull() | is_valid
