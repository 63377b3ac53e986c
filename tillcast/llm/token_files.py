"""Store a corpus as grammar-compressed token ids, in document order and with random access.

The output folder contains two Parquet tables, so it works on any storage backend and failed tasks
leave no partial output:

``shards``  One row per run of consecutive documents: their ids and token counts, and the Re-Pair
            grammar of their tokens as little-endian arrays. ``alphabet`` and ``lengths`` use four
            bytes per value; ``rules`` and ``sequence`` use ``symbol_bytes``. ``offset`` is the
            shard's token offset within its partition (``part``), which is one file.
``parts``   The global token offset of each partition. Written last to mark the folder as complete.
"""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.arrays import (
    batch_chunks,
    binary_array,
    lengths_to_offsets,
    chunk_slices,
)
from tillcast.llm.columns import ids_and_texts
from tillcast.llm.grammar import Grammar, compress
from tillcast.llm.runtime import (
    WIDE_ROW_OPTIONS,
    Batches,
    broadcast_if_small,
    map_batches,
)
from tillcast.llm.tokenizing import (
    CHUNK_BYTES,
    ID_TYPE,
    broadcast_tokenizer,
    compute_partition_offsets,
    worker_encoder,
)
from tillcast.sources import files

SHARD_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        "alphabet": pa.binary(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = 1 << 18,
) -> None:
    """Encode all texts with the ``tokenizer`` file and write them to a new ``folder``.

    Each document ends with ``end_id``; a null or empty text encodes to just that id. A shard holds
    whole documents totalling at most ``shard_tokens``, or a single longer document. No rows are
    dropped: null ids sort first, and duplicate ids are ordered by a hash of the text. Other columns
    are ignored, and empty input produces a folder with no shards.
    """
    spark = documents.sparkSession
    sorted_docs = (
        ids_and_texts(documents)
        .orderBy("doc_id", xxhash64("text"))
        .withColumn("part", spark_partition_id())
    )
    compress_fn = partial(
        _compress_partition, broadcast_tokenizer(spark, tokenizer), end_id, shard_tokens
    )
    shards = map_batches(
        sorted_docs, compress_fn, from_arrow_schema(SHARD_ARROW_SCHEMA).toDDL()
    )
    shards.write.options(**WIDE_ROW_OPTIONS).parquet(files.join(folder, "shards"))
    compute_partition_offsets(read_shards(spark, folder), "n_tokens").write.parquet(
        files.join(folder, "parts")
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards table in ``folder`` without expanding its grammars."""
    return spark.read.schema(from_arrow_schema(SHARD_ARROW_SCHEMA)).parquet(
        files.join(folder, "shards")
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` is given, only the shards
    containing those documents are deserialized, and only their token ranges are decompressed.
    """
    files.require_existing(
        spark, files.join(folder, "parts"), "A complete folder of token files"
    )
    shards = read_shards(spark, folder)
    if doc_ids is not None:
        doc_ids = sorted(doc_ids)
        shards = shards.where(
            (col("max_doc_id") >= min(doc_ids, default=0))
            & (col("min_doc_id") <= max(doc_ids, default=0))
            & arrays_overlap("doc_ids", lit(doc_ids).cast("array<long>"))
        )
    parts = broadcast_if_small(spark.read.parquet(files.join(folder, "parts")))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        shards.join(parts, "part"), partial(_decompress_shards, doc_ids), schema
    )


def _compress_partition(
    tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    offset = 0
    for chunk in batch_chunks(batches, CHUNK_BYTES):
        token_ids, doc_offsets = worker_encoder(tokenizer.value).encode(
            chunk["text"], end_id
        )
        for rows in chunk_slices(doc_offsets, shard_tokens):
            shard_token_ids = token_ids[
                doc_offsets[rows.start] : doc_offsets[rows.stop]
            ]
            doc_ids = chunk["doc_id"][rows]
            metadata = {
                "part": chunk["part"][0].as_py(),
                "offset": offset,
                "n_tokens": len(shard_token_ids),
                "min_doc_id": pc.min(doc_ids).as_py(),
                "max_doc_id": pc.max(doc_ids).as_py(),
                "doc_ids": doc_ids.to_pylist(),
                "doc_tokens": np.diff(doc_offsets)[rows],
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | _serialize(compress(shard_token_ids))], SHARD_ARROW_SCHEMA
            )
            offset += len(shard_token_ids)


def _serialize(grammar: Grammar) -> dict:
    width = 2 if len(grammar.alphabet) + len(grammar.rules) <= 1 << 16 else 4
    return {
        "symbol_bytes": width,
        "alphabet": grammar.alphabet.astype(ID_TYPE).tobytes(),
        "rules": grammar.rules.astype(f"<u{width}").tobytes(),
        "lengths": grammar.lengths.astype(ID_TYPE).tobytes(),
        "sequence": grammar.sequence.astype(f"<u{width}").tobytes(),
    }


def _deserialize(shard: dict) -> Grammar:
    symbol_type = f"<u{shard['symbol_bytes']}"
    return Grammar(
        np.frombuffer(shard["alphabet"], ID_TYPE),
        np.frombuffer(shard["rules"], symbol_type).reshape(-1, 2),
        np.frombuffer(shard["lengths"], ID_TYPE),
        np.frombuffer(shard["sequence"], symbol_type),
    )


def _decompress_shards(doc_ids: Collection[int] | None, batches: Batches) -> Batches:
    requested_ids = None if doc_ids is None else set(doc_ids)
    shards = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for shard in shards:
        grammar = _deserialize(shard)
        doc_offsets = lengths_to_offsets(shard["doc_tokens"])
        if requested_ids is None:
            row_ranges = [(0, len(shard["doc_ids"]))]
        else:
            rows = (
                row
                for row, doc_id in enumerate(shard["doc_ids"])
                if doc_id in requested_ids
            )
            row_ranges = [(row, row + 1) for row in rows]
        for start, end in row_ranges:
            offsets = doc_offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"][start:end], pa.int64()),
                    "start": shard["part_start"] + shard["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )
