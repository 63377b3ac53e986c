"""Judging CSV text: which SQL type each column has, and which records a load would refuse.

*Fields* are a frame with one text column per CSV column, null where the field is missing, and
``malformed_record``, which holds the text of a record that could not be split and is else null.
*Records* are a frame of ``file_path`` and ``record_text``, one whole record per row.
"""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillcast.errors import ConfigurationError, MissingInputError
from tillcast.frames import column, require_columns, union_all
from tillcast.functions import csv_fields
from tillcast.operators.screening import Fault, long_text_faults, screen
from tillcast.schemas import MAX_TEXT_LENGTH

MALFORMED_RECORD = "malformed_record"

TEXT_TYPE = f"VARCHAR({MAX_TEXT_LENGTH})"
# The SQL types that inference reports, and how each is stored. Numbers keep all 64 bits.
STORED_TYPES = {
    "INT": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    TEXT_TYPE: StringType(),
}

_INT, _FLOAT, _BOOLEAN = 1, 2, 4


def header_names(header_text: str) -> list[str]:
    """The column names in a header line, the saved index included."""
    names = next(csv.reader([header_text]), None) or [""]
    repeated = sorted({name for name in names if names.count(name) > 1})
    if repeated:
        raise ConfigurationError(
            f"The CSV header repeats the column name(s) {repeated}"
        )
    return names


def as_fields(values: Mapping[str, Column], malformed_record: Column) -> list[Column]:
    """The columns of a frame of fields, from each header's raw text. Drops the saved index."""
    fields = [
        csv_fields.null_if_missing(value).alias(name)
        for name, value in values.items()
        if name not in csv_fields.SAVED_INDEX_HEADERS
    ]
    return [*fields, malformed_record.alias(MALFORMED_RECORD)]


def _with_values(records: DataFrame) -> DataFrame:
    """Skip blank lines and add ``_values``: a record's fields, or null if its quoting is broken."""
    text = col("record_text")
    values = when(csv_fields.is_well_quoted(text), csv_fields.split_fields(text))
    return records.filter(text != "").withColumn("_values", values)


def split_records(
    records: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Turn the records of one file, whose header has ``names``, into fields."""
    values = {name: get("_values", index) for index, name in enumerate(names)}
    is_malformed = isnull("_values") | (size("_values") > len(names))
    fields = as_fields(values, when(is_malformed, col("record_text")))
    # No filter is pushed through a generator, where it would work a field out anew for each use.
    return _with_values(records).select(*keep, inline(array(struct(*fields))))


def record_faults(
    fields: DataFrame, schema: StructType, max_text: int | None
) -> list[Fault]:
    """Why a record cannot be stored under ``schema``, gravest first and then left to right."""
    require_columns(fields.drop(MALFORMED_RECORD), schema.names, "the CSV header")
    in_file_order = StructType(
        [schema[name] for name in fields.columns if name in schema.names]
    )
    ill_typed = [
        Fault(
            "bad_number" if isinstance(field.dataType, NumericType) else "wrong_type",
            field.name,
            ~csv_fields.fits(column(field.name), field.dataType),
        )
        for field in in_file_order
        if not isinstance(field.dataType, StringType)
    ]
    too_long = [] if max_text is None else long_text_faults(in_file_order, max_text)
    return [
        Fault("malformed", None, isnotnull(MALFORMED_RECORD)),
        *ill_typed,
        *too_long,
    ]


def typed_columns(schema: StructType) -> list[Column]:
    """The columns of ``schema`` from fields. They mean nothing for a record that has a fault."""
    return [
        csv_fields.to_type(column(f.name), f.dataType).alias(f.name) for f in schema
    ]


def _possible_types(field: Column) -> Column:
    """A bit for each SQL type that the field could belong to. A gap makes integers FLOAT."""
    is_integer = ~field.contains(".") & csv_fields.fits(field, LongType())
    return (
        when(field.isNull(), _FLOAT)
        .when(is_integer, _INT + _FLOAT)
        .when(csv_fields.fits(field, DoubleType()), _FLOAT)
        .when(csv_fields.fits(field, BooleanType()), _BOOLEAN)
        .otherwise(0)
    )


def _sql_type(possible: Column) -> Column:
    """The narrowest of the ``possible`` types; text if there is none, or nothing to judge by."""
    return (
        when(possible == _INT + _FLOAT, "INT")
        .when(possible == _FLOAT, "FLOAT")
        .when(possible == _BOOLEAN, "BOOLEAN")
        .otherwise(TEXT_TYPE)
    )


def infer_schema(fields: DataFrame) -> StructType:
    """The schema that all well-formed records fit. One record is enough to widen a type."""
    names = [name for name in fields.columns if name != MALFORMED_RECORD]
    verdicts = [_sql_type(bit_and(_possible_types(column(n)))).alias(n) for n in names]
    types = fields.filter(isnull(MALFORMED_RECORD)).agg(*verdicts).first()
    return StructType([StructField(name, STORED_TYPES[types[name]]) for name in names])


def sql_columns(schema: StructType) -> str:
    """A schema as the column list of a CREATE TABLE statement: 'id INT, price FLOAT'."""
    sql_names = {stored: name for name, stored in STORED_TYPES.items()}
    return ", ".join(
        f"{f.name} {sql_names.get(f.dataType, f.dataType.simpleString().upper())}"
        for f in schema
    )


def infer_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """The SQL type and missing fields of each column of many files, in one pass over the records.

    ``files`` has ``file_path`` and ``header_text``. Records are reduced by file, width and place
    before they meet their header, so a file with most of the records makes no hot join key.
    """
    names = csv_fields.split_fields(col("header_text"))
    headers = files.select(
        "file_path",
        size(names).alias("header_width"),
        posexplode(names).alias("pos", "column_name"),
    )
    field = csv_fields.null_if_missing(col("col"))
    seen = (
        _with_values(records)
        .select(
            "file_path", size("_values").alias("width"), posexplode_outer("_values")
        )
        .groupBy("file_path", "pos", "width")
        .agg(
            count("*").alias("reached"),
            count(field).alias("known"),
            bit_and(_possible_types(field)).alias("possible"),
        )
    )

    def if_well_formed(name: str) -> Column:
        return when(col("width") <= col("header_width"), col(name))

    # Every record reaches its file's first column; the columns that it ends before are missing.
    file_columns = Window.partitionBy("file_path").orderBy("pos")
    missing = first("reached").over(file_columns) - col("known")
    with_gaps = coalesce("possible", lit(_FLOAT)).bitwiseAND(_FLOAT)
    possible = when(col("missing_fields") > 0, with_gaps).otherwise(col("possible"))
    return (
        headers.join(seen, ["file_path", "pos"], "left")
        .groupBy("file_path", "pos", "column_name")
        .agg(
            zeroifnull(F.sum(if_well_formed("reached"))).alias("reached"),
            zeroifnull(F.sum(if_well_formed("known"))).alias("known"),
            bit_and(if_well_formed("possible")).alias("possible"),
        )
        .withColumn("missing_fields", missing)
        .filter(~col("column_name").isin(*csv_fields.SAVED_INDEX_HEADERS))
        .select(
            "file_path",
            row_number().over(file_columns).alias("position"),
            "column_name",
            _sql_type(possible).alias("sql_type"),
            "missing_fields",
        )
    )


def refused_records(
    records: DataFrame, headers: Mapping[str, str], schemas: Mapping[str, StructType]
) -> DataFrame:
    """The records that a load would refuse, with ``reason`` and ``column_name``.

    ``headers`` and ``schemas`` are keyed by file path; the files in ``schemas`` are checked.
    """
    identity = ("record_id", "file_path", "record_text")
    refused = []
    for path, schema in schemas.items():
        if path not in headers:
            raise MissingInputError(f"There is no CSV file {path}")
        own_records = records.filter(col("file_path") == path)
        fields = split_records(own_records, header_names(headers[path]), keep=identity)
        rejected = screen(
            fields, record_faults(fields, schema, MAX_TEXT_LENGTH)
        ).rejected
        refused.append(rejected.select(*identity, "reject_reason", "reject_column"))
    return union_all(refused).select(
        "record_id",
        "file_path",
        col("reject_reason").alias("reason"),
        col("reject_column").alias("column_name"),
        "record_text",
    )
