"""Spark runtime helpers for Python tasks, durable intermediate tables and safe broadcasts."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillcast.session import materialize
from tillcast.sources import files
from tillcast.sources.workspace import Workspace

Batches = Iterator[pa.RecordBatch]

# With a few numeric columns per row, this limits the broadcast hash table to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Small row groups keep reader and writer memory to a few tens of megabytes when values are large.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        uri = Workspace(spark, "code").path(f"{_PACKAGE}-workers.zip")
        files.write_bytes(spark, uri, buffer.getvalue())
        spark.sparkContext.addPyFile(uri)
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(directory, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace as Parquet and read it back.

    The table survives executor loss and lets downstream steps benefit from column pruning.
    """
    spark = df.sparkSession
    uri = Workspace(spark, name).path("rows")
    df.write.options(**WIDE_ROW_OPTIONS).parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if small; otherwise let it shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prepare_skew_join_lookup(totals: DataFrame) -> DataFrame:
    """Prepare narrow per-key aggregates for a join against a table that may have a hot key.

    Spark splits a skewed join partition only if the other side comes directly from a shuffle, not
    from an aggregation on the join key. Materializing the totals ensures this, unless they are
    small enough to broadcast instead.
    """
    return broadcast_if_small(materialize(totals))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        elif pending and pending[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
