"""Lossless CSV reading and writing.

A CSV *file* is a single file or a directory of part files, each with its own header, at any URI
Spark supports, such as ``s3a://bucket/key``. ``functions.csv_fields`` defines the dialect.

Files are read as text lines because Spark's CSV reader accepts malformed quoting and cannot split
a part file across tasks in multiline mode.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.errors import DestinationError, MissingColumnError, MissingNameError
from tillcast.frames import observe_row_count, with_fixed_partitions
from tillcast.operators import csv_checks
from tillcast.operators.cleaning import replace_nan_with_null
from tillcast.operators.csv_lines import assemble_records
from tillcast.operators.screening import ValidationResult, first_violation
from tillcast.sources import files
from tillcast.sources.workspace import staged

# By default, Spark trims strings and escapes quotes with a backslash.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Keeps each part file small enough for a single downstream task to read.
RECORDS_PER_PART = 1_000_000
# Sidecar path within a CSV directory. Stores records whose boundaries would be ambiguous in
# line-delimited text, as Parquet with a ``record_text`` column.
LOOSE_RECORDS = "_loose/records"
REJECT_REASON_COL = "_refusal"


def _read_header(spark: SparkSession, uri: str) -> tuple[str, str]:
    """Return the file's header line and line separator."""
    files.require_existing(spark, uri, "The CSV file")
    lines = spark.read.text(uri, lineSep="\n")
    first_row = lines.filter(col("_metadata.file_block_start") == 0).first()
    if first_row is None:
        raise MissingColumnError(f"The CSV file has no header: {uri}")
    return first_row.value.removesuffix("\r"), (
        "\r\n" if first_row.value.endswith("\r") else "\n"
    )


def read_fields(spark: SparkSession, uri: str) -> DataFrame:
    """Read records as raw string *fields*, as defined and validated by ``operators.csv_checks``."""
    header, line_sep = _read_header(spark, uri)
    column_names = csv_checks.parse_header(header)
    lines = spark.read.text(uri, lineSep=line_sep).select(
        col("value").alias("text"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    is_record = (
        when(~col("is_header"), True)
        .when(col("record_text") == header, False)
        .otherwise(
            raise_error(lit(f"The CSV header differs between the parts of {uri}"))
        )
    )
    records = (
        assemble_records(with_fixed_partitions(lines), line_sep)
        .filter(is_record)
        .drop("is_header")
    )
    if files.list_folder(spark, uri, LOOSE_RECORDS):
        sidecar_records = spark.read.schema(records.schema).parquet(
            files.join(uri, LOOSE_RECORDS)
        )
        records = records.union(sidecar_records)
    return csv_checks.parse_records(records, column_names)


def parse_and_validate_fields(
    fields: DataFrame, schema: StructType | None = None, max_text: int | None = None
) -> DataFrame:
    """Cast fields to typed columns and add ``REJECT_REASON_COL``, which is null for valid records.

    Columns are matched by header name, and missing fields are null. If ``schema`` is omitted, it is
    inferred from all records. A record is rejected if it is malformed, if a field cannot be cast
    to its type, or if a string is longer than ``max_text``.
    """
    schema = schema or csv_checks.infer_schema(fields)
    violation = first_violation(csv_checks.build_record_rules(fields, schema, max_text))
    # Raw values are only needed for rejected records.
    raw_values = struct("*").alias("texts")
    rejection = when(
        violation.isNotNull(), struct(raw_values, violation.alias("fault"))
    )
    return fields.select(
        *csv_checks.cast_fields(schema), rejection.alias(REJECT_REASON_COL)
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw values and rejection reason."""
    return validated_df.filter(isnotnull(REJECT_REASON_COL)).select(
        f"{REJECT_REASON_COL}.texts.*", f"{REJECT_REASON_COL}.fault.*"
    )


@contextmanager
def screen_csv(
    fields: DataFrame, schema: StructType | None = None, max_text: int | None = None
) -> Iterator[ValidationResult]:
    """Yield the accepted and rejected records from ``parse_and_validate_fields``.

    The result is staged, so multiple actions inside the block parse the file only once.
    """
    with staged(parse_and_validate_fields(fields, schema, max_text)) as records:
        yield ValidationResult(
            records.filter(isnull(REJECT_REASON_COL)).drop(REJECT_REASON_COL),
            get_rejected_records(records),
        )


def read_csv(
    spark: SparkSession, uri: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file without cleaning it. Any invalid record fails the job."""
    fields = read_fields(spark, uri)
    schema = schema or csv_checks.infer_schema(fields)
    violation = first_violation(
        csv_checks.build_record_rules(fields, schema, max_text=None)
    )
    error_message = concat(lit(f"Bad record in {uri}: "), to_json(struct("*")))
    valid_df = fields.filter(assert_true(violation.isNull(), error_message).isNull())
    return valid_df.select(csv_checks.cast_fields(schema))


def validate_destination(spark: SparkSession, uri: str | None) -> None:
    """Reject a URI with no object name, or a directory containing anything but a previous export.

    Writes overwrite the destination, so this keeps a wrong URI from wiping a bucket or dataset.
    """
    if not uri or urlparse(uri).path.rsplit("/", 1)[-1] in ("", ".", ".."):
        raise MissingNameError(f"The destination {uri!r} has no object name")
    if files.count_entries(spark, uri) > files.count_entries(
        spark, uri, "{part-,_,.}*"
    ):
        names = files.list_folder(spark, uri)
        unexpected_entry = next(
            name for name in names if not name.startswith(("part-", "_", "."))
        )
        raise DestinationError(
            f"Refusing to replace {uri}, which holds {unexpected_entry}"
        )


def get_write_options(frame: DataFrame) -> dict[str, object]:
    """Return CSV writer options that preserve every row and value of ``frame``."""
    # Quote single-column output: an unquoted empty field is a blank line, which readers skip.
    return CSV_OPTIONS | {
        "maxRecordsPerFile": RECORDS_PER_PART,
        "quoteAll": len(frame.columns) == 1,
    }


def write_csv(frame: DataFrame, uri: str | None) -> int:
    """Overwrite the CSV file at ``uri`` and return the number of records written.

    Null and NaN are written as empty fields. For sorted input, part file names follow sort order.
    """
    validate_destination(frame.sparkSession, uri)
    observed_df, get_row_count = observe_row_count(replace_nan_with_null(frame))
    observed_df.write.options(**get_write_options(frame)).csv(uri, mode="overwrite")
    return get_row_count()
