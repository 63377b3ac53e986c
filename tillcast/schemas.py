"""Schemas for the purchase files and tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maximum string length, in code points, in the raw and refined layers.
MAX_TEXT_LENGTH = 255

_COLUMN_TYPES = {
    "feed_id": LongType(),
    "arrived_at": TimestampNTZType(),
    "purchased_at": TimestampNTZType(),
    "customer_id": LongType(),
    "country": StringType(),
    "date": StringType(),
    "product_id": LongType(),
    "quantity": LongType(),
    "price": DoubleType(),
    "product_category": StringType(),
    "category": StringType(),
}


def _build_schema(column_names: str) -> StructType:
    return StructType(
        [StructField(name, _COLUMN_TYPES[name]) for name in column_names.split()]
    )


# ``price`` is the line total, and ``product_id`` is intended to be the line's unique key.
PURCHASE_LINES = _build_schema(
    "customer_id country date product_id quantity price product_category"
)
SALES = _build_schema("customer_id country date product_id")
PRODUCTS = _build_schema("product_id quantity price category")
EXTRACT = _build_schema("customer_id date quantity price")
PURCHASE_FEED = _build_schema(
    "feed_id arrived_at customer_id country purchased_at product_id quantity price product_category"
)

# Files with one of these stems are loaded with an explicit schema instead of an inferred one.
FILE_SCHEMAS = {"original_data": PURCHASE_LINES, "sales": SALES, "products": PRODUCTS}
