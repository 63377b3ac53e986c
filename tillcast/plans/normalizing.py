"""Split the raw purchase file into a sales file and a products file."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillcast import schemas
from tillcast.operators.cleaning import zero_fill
from tillcast.operators.extract import split_sales_and_products
from tillcast.session import run_concurrently
from tillcast.sources.catalog import LoadCounts
from tillcast.sources.csv import screen_csv, write_csv

log = logging.getLogger(__name__)


def split_purchase_file(
    raw_df: DataFrame,
    sales_uri: str,
    products_uri: str,
    rejects_uri: str,
    loaded: DataFrame | None = None,
) -> LoadCounts:
    """Write one sales row and one product row per input record, filling missing fields with zero.

    Records that are malformed or have type mismatches are written to ``rejects_uri``. The source is
    parsed once. If it is already loaded, pass the stored rows as ``loaded`` and only the rejected
    records as ``raw_df``.
    """
    spark = raw_df.sparkSession
    with screen_csv(raw_df, schemas.PURCHASE_LINES) as records:
        lines = (
            records.accepted if loaded is None else loaded.unionByName(records.accepted)
        )
        sales, products = split_sales_and_products(zero_fill(lines))
        outputs = [
            (sales, sales_uri),
            (products, products_uri),
            (records.rejected, rejects_uri),
        ]
        stored_count, _, rejected_count = run_concurrently(
            spark, [partial(write_csv, *o) for o in outputs]
        )
    log.info(
        "Split the purchase file: %d line(s) written, %d set aside",
        stored_count,
        rejected_count,
    )
    return LoadCounts(stored_count, rejected_count)
