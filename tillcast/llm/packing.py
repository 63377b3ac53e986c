"""Pack documents into training sequences, ordered by a space-filling curve.

Each document's hashed word counts are projected to a few dimensions, and the Hilbert index of that
point is its sort key. Documents with similar vocabulary sort together, so a sequence tends to
contain related texts. The sorted documents form a single token stream that is split at every
multiple of the sequence length, so only the final sequence needs padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from tillcast.errors import ConfigurationError
from tillcast.llm.arrays import Words, batch_chunks, binary_array, text_chunks
from tillcast.llm.columns import ids_and_texts
from tillcast.llm.runtime import (
    Batches,
    prepare_skew_join_lookup,
    map_batches,
    ship_package,
    stored,
)
from tillcast.llm.tokenizing import (
    CHUNK_BYTES,
    ID_TYPE,
    broadcast_tokenizer,
    compute_partition_offsets,
    worker_encoder,
)

# Each 16-bit slice of a word's hash is its weight in one dimension. The sort key has 60 bits.
DIMENSIONS = 4
BITS = 15


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and pack them into sequences without gaps, returning one row per segment.

    A segment covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. ``ids`` stores its tokens as little-endian
    unsigned 32-bit integers. ``doc_position`` is the document's offset in the global token stream.

    Each document ends with ``end_id``; a null or empty text encodes to just that id. Long texts can
    span multiple sequences. Rows with null or duplicate ids are also packed and can be
    distinguished by ``doc_position``. Ties on the curve key are broken by id. Other columns are
    ignored, and empty input gives an empty result.
    """
    if sequence_length < 1:
        raise ConfigurationError("A sequence must hold at least one token")
    spark = documents.sparkSession
    ship_package(spark)
    sorted_docs = (
        ids_and_texts(documents)
        .withColumn("curve_key", arrow_udf(curve_keys, "long")("text"))
        .orderBy("curve_key", "doc_id", xxhash64("text"))
        .withColumn("part", spark_partition_id())
    )
    encode = partial(_encode_partition, broadcast_tokenizer(spark, tokenizer), end_id)
    schema = "doc_id long, curve_key long, part int, in_part long, doc_tokens long, ids binary"
    encoded = stored(map_batches(sorted_docs, encode, schema), "packed-tokens")
    partition_offsets = prepare_skew_join_lookup(
        compute_partition_offsets(encoded, "doc_tokens")
    )
    position = col("part_start") + col("in_part")
    positioned_docs = encoded.join(partition_offsets, "part").withColumn(
        "doc_position", position
    )
    return _split_at_sequence_boundaries(positioned_docs, sequence_length)


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return padded ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        rpad(ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def curve_keys(texts: pa.Array) -> pa.Array:
    """Return the Hilbert curve sort key for each text."""
    points = np.concatenate(
        [np.empty((0, DIMENSIONS)), *map(_project_word_counts, text_chunks(texts))]
    )
    # Coordinates are roughly Gaussian; the logistic function spreads them evenly over the grid.
    cells = (((1 << BITS) - 1) * (1 + np.tanh(0.85 * points)) / 2).astype(np.int64)
    return pa.array(hilbert_keys(cells, BITS))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If this bit is set, invert the low bits of axis 0; otherwise swap them with this axis.
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded bit by bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_word_counts(texts: pa.Array) -> np.ndarray:
    """Return a random projection of each text's L2-normalized word count vector."""
    words = Words.of(pc.ascii_lower(texts))
    text_indices, word_ids, counts = words.frequencies()
    # Integer weights sum exactly, so a text's projection does not depend on its chunk.
    weights = words.hashes().view(np.int16).reshape(-1, DIMENSIONS).T
    sums = [
        np.bincount(text_indices, counts * axis[word_ids], len(texts))
        for axis in weights
    ]
    norms = np.sqrt(np.maximum(np.bincount(text_indices, counts**2, len(texts)), 1))
    weight_stddev = (1 << 16) / np.sqrt(12)
    return np.transpose(sums / norms) / weight_stddev


def _encode_partition(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    chunk_start = 0
    for chunk in batch_chunks(batches, CHUNK_BYTES):
        ids, offsets = worker_encoder(tokenizer.value).encode(chunk["text"], end_id)
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", "curve_key", "part")}
            | {"in_part": chunk_start + offsets[:-1], "doc_tokens": np.diff(offsets)}
            | {"ids": binary_array(ids, offsets)}
        )
        chunk_start += len(ids)


def _split_at_sequence_boundaries(
    positioned_docs: DataFrame, sequence_length: int
) -> DataFrame:
    first_seq = expr(f"doc_position div {sequence_length:d}")
    last_seq = expr(f"(doc_position + doc_tokens - 1) div {sequence_length:d}")
    doc_start = col("doc_position")
    seq_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, seq_start)
    length = (
        least(doc_start + col("doc_tokens"), seq_start + sequence_length)
        - segment_start
    )
    bytes_per_id = ID_TYPE.itemsize
    return positioned_docs.withColumn(
        "sequence_id", explode(sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        length.alias("length"),
        substring(
            "ids", (segment_start - doc_start) * bytes_per_id + 1, length * bytes_per_id
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
        "doc_position",
        "curve_key",
    )
