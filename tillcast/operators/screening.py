"""Row-level validation against the constraints of a target table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    IntegerType,
    IntegralType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    VarcharType,
)

from tillcast.frames import column
from tillcast.schemas import MAX_TEXT_LENGTH

_VIOLATION_COL = "_fault"
_INTEGER_LIMITS = {ByteType(): 2**7, ShortType(): 2**15, IntegerType(): 2**31}


class RejectRule(NamedTuple):
    """A reject reason, the offending column (if any), and the condition that triggers it."""

    reason: str
    column_name: str | None
    applies: Column


class ValidationResult(NamedTuple):
    """All input rows, split into accepted and rejected.

    ``rejected`` has additional ``reject_reason`` and ``reject_column`` columns.
    """

    accepted: DataFrame
    rejected: DataFrame


def first_violation(rules: Sequence[RejectRule]) -> Column:
    """Return a (``reject_reason``, ``reject_column``) struct for the first violation, or null."""
    violations = [
        when(
            rule.applies,
            struct(
                lit(rule.reason).alias("reject_reason"),
                lit(rule.column_name).cast("string").alias("reject_column"),
            ),
        )
        for rule in rules
    ]
    no_violation = lit(None).cast("struct<reject_reason:string, reject_column:string>")
    return coalesce(*violations, no_violation)


def validate_rows(df: DataFrame, rules: Sequence[RejectRule]) -> ValidationResult:
    """Validate a batch or stream against ``rules``, reporting each row's first violation."""
    checked_df = df.withColumn(_VIOLATION_COL, first_violation(rules))
    is_valid = isnull(_VIOLATION_COL)
    rejected_df = checked_df.filter(~is_valid).select("*", f"{_VIOLATION_COL}.*")
    return ValidationResult(
        checked_df.filter(is_valid).drop(_VIOLATION_COL),
        rejected_df.drop(_VIOLATION_COL),
    )


def _exceeds_length(text: Column, max_length: int) -> Column:
    # Check the byte length first: counting code points scans the string and is rarely needed.
    return (octet_length(text) > max_length) & (length(text) > max_length)


def build_text_length_rules(
    schema: StructType, max_length: int = MAX_TEXT_LENGTH
) -> list[RejectRule]:
    """Build a 'too_long' rule per string column for values over ``max_length`` code points."""
    return [
        RejectRule(
            "too_long", field.name, _exceeds_length(column(field.name), max_length)
        )
        for field in schema
        if isinstance(field.dataType, StringType)
    ]


def _is_lossy_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, IntegralType) and target_type in _INTEGER_LIMITS:
        # Use a range check: each failed cast throws internally, which is slow if many rows fail.
        return ~value.between(
            -_INTEGER_LIMITS[target_type], _INTEGER_LIMITS[target_type] - 1
        )
    cast_value = value.try_cast(target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegralType):
        return ~cast_value.eqNullSafe(value)
    return value.isNotNull() & cast_value.isNull()


def build_narrowing_rules(
    source_schema: StructType, target_schema: StructType
) -> list[RejectRule]:
    """Build rules for values that would be truncated, overflow or fail to cast in the target."""
    cast_rules, length_rules = [], []
    for field in target_schema:
        value = column(field.name)
        source_type = source_schema[field.name].dataType
        if isinstance(field.dataType, (CharType, VarcharType)):
            length_rules.append(
                RejectRule(
                    "too_long",
                    field.name,
                    _exceeds_length(value, field.dataType.length),
                )
            )
        elif source_type != field.dataType:
            reason = (
                "out_of_range" if isinstance(source_type, NumericType) else "wrong_type"
            )
            cast_rules.append(
                RejectRule(
                    reason,
                    field.name,
                    _is_lossy_cast(value, source_type, field.dataType),
                )
            )
    return cast_rules + length_rules
