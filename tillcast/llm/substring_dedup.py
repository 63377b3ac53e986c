"""Exact substring deduplication of long passages across a corpus (Lee et al., 2022).

The corpus is added to a ``SuffixIndex`` in batches, and the index's matches identify all candidate
duplicate windows. Candidates that share an anchor are then compared in full to discard false
positives. Every occurrence of the remaining windows is removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillcast.frames import require_columns
from tillcast.llm.arrays import (
    binary_array,
    byte_view,
    chunk_slices,
    dense_ids,
    run_start_mask,
)
from tillcast.llm.runtime import (
    Batches,
    prepare_skew_join_lookup,
    map_batches,
    rebatch_by_key,
)
from tillcast.llm.suffix_index import SuffixIndex
from tillcast.session import get_shuffle_partitions
from tillcast.sources.workspace import Workspace

SHARD_BYTES = 32 << 20
# An anchor is hot if its match count exceeds the average per partition, clamped to these bounds.
# Its windows are then distributed across tasks individually, at several times the shuffle volume.
HOT_ANCHOR_THRESHOLDS = (1024, 50_000)

_DOCUMENT_KEYS = ["doc_key", "checksum"]
_WINDOWS_SCHEMA = "doc_key long, checksum int, first long, windows long"
# Slice excerpts from segments of this size to avoid copying a long text for every excerpt.
_SEGMENT_BYTES = 1 << 14
_REWRITE_CHUNK_BYTES = 4 << 20


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 200,
    batches: int = 4,
    hot_anchor_threshold: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed
    ranges, as byte offsets ``start`` and ``end``) and ``kept`` (the remaining bytes, which may
    contain partial UTF-8 characters). Occurrences may overlap or fall within the same document,
    but never cross document boundaries.

    Null text is treated as empty. Every row counts as a document, even with a null or duplicate
    id, so identical rows are duplicates of each other. Texts are never truncated, other columns
    are ignored, and empty input returns an empty result. Neither ``batches`` nor
    ``hot_anchor_threshold`` (the maximum matches per anchor compared in one task) affects the
    result.
    """
    spark = documents.sparkSession
    texts = prepare_for_indexing(documents)
    corpus_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    num_shards = max(get_shuffle_partitions(spark), corpus_bytes // SHARD_BYTES)
    index = SuffixIndex(
        spark, Workspace(spark, "suffix-index").path(), min_bytes, num_shards
    )
    # Every row falls into exactly one batch.
    for batch_id in range(batches):
        index.add(texts.filter(pmod(xxhash64("doc_key"), lit(batches)) == batch_id))
    index.discard_levels()
    return remove_matches(texts, index, hot_anchor_threshold)


def prepare_for_indexing(documents: DataFrame) -> DataFrame:
    """Convert documents to the ``SuffixIndex`` input schema.

    The checksum distinguishes rows that share an id, and is odd when the id is null.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    doc_id = col("doc_id").cast("long")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return documents.select(
        coalesce(doc_id, lit(0)).alias("doc_key"),
        (shiftleft(F.hash(content), 1) + doc_id.isNull().cast("int")).alias("checksum"),
        content.alias("bytes"),
    )


def remove_matches(
    texts: DataFrame, index: SuffixIndex, hot_anchor_threshold: int | None = None
) -> DataFrame:
    """Remove duplicates as in ``remove_repeated_passages``, using an existing ``index``.

    ``texts`` is the ``prepare_for_indexing`` output for all batches in the index.
    """
    segments = _group_by_segment(index.matches(), hot_anchor_threshold)
    excerpts = _attach_excerpts(texts, segments, index.min_bytes)
    by_anchor = (
        excerpts.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unique_windows = map_batches(
        by_anchor,
        partial(_find_unique_windows_by_anchor, index.min_bytes),
        _WINDOWS_SCHEMA,
    )
    unique_windows = unique_windows.union(
        _find_unique_windows_by_hash(excerpts.filter("crowded"), index.min_bytes)
    )

    # Boundary events of adjacent runs cancel out, leaving only those of the duplicate windows.
    boundary_events = (
        _runs_to_boundary_events(segments.select(*_DOCUMENT_KEYS, inline("matches")), 1)
        .union(_runs_to_boundary_events(unique_windows, -1))
        .groupBy(*_DOCUMENT_KEYS, "place")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct("place", "change"))).alias("edges"))
    )
    doc_id = when(col("checksum") % 2 == 0, col("doc_key"))
    texts_with_events = texts.join(
        boundary_events.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    ).withColumn("doc_id", doc_id)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts_with_events, partial(_remove_duplicate_spans, index.min_bytes), schema
    )


def _group_by_segment(
    matches: DataFrame, hot_anchor_threshold: int | None
) -> DataFrame:
    """Group ``matches`` by document segment, flagging those with a hot anchor as ``crowded``."""
    matches_per_partition = matches.count() // get_shuffle_partitions(
        matches.sparkSession
    )
    hot_anchor_threshold = hot_anchor_threshold or int(
        np.clip(matches_per_partition, *HOT_ANCHOR_THRESHOLDS)
    )
    hot_anchors = (
        matches.groupBy("anchor").count().filter(col("count") > hot_anchor_threshold)
    )
    match = struct(
        "anchor", "first", "windows", "lead", isnotnull("count").alias("crowded")
    )
    return (
        matches.join(prepare_skew_join_lookup(hot_anchors), "anchor", "left")
        .repartition(*_DOCUMENT_KEYS)
        .withColumn("origin", col("first") - col("first") % _SEGMENT_BYTES)
        .groupBy(*_DOCUMENT_KEYS, "origin")
        .agg(collect_set(match).alias("matches"))
    )


def _attach_excerpts(
    texts: DataFrame, segments: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per match, with the bytes covered by its windows in ``excerpt``."""
    segment = substring("bytes", col("origin") + 1, _SEGMENT_BYTES + 2 * min_bytes)
    offset = col("first") % _SEGMENT_BYTES
    length = col("windows") + min_bytes - 1
    return (
        texts.join(segments.hint("shuffle_hash"), _DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, segment.alias("stretch"), "matches")
        .select(*_DOCUMENT_KEYS, "stretch", inline("matches"))
        .withColumn("excerpt", substring("stretch", offset + 1, length))
        .drop("stretch")
    )


def _find_unique_windows_by_anchor(min_bytes: int, batches: Batches) -> Batches:
    """Yield runs of windows that occur only once. Identical windows have the same anchor offset."""
    for batch in rebatch_by_key(batches, "anchor"):
        excerpt_ids = dense_ids(batch["excerpt"])
        excerpt_counts = np.bincount(excerpt_ids)
        batch = batch.take(np.unique(excerpt_ids, return_index=True)[1])
        data, offsets = byte_view(batch["excerpt"])
        lead, window_counts = (
            batch[name].to_numpy().astype(np.int64) for name in ("lead", "windows")
        )
        is_unique = np.zeros(len(data), bool)
        for anchor_offset in range(lead.max() + 1):
            row_indices = np.flatnonzero(
                (anchor_offset <= lead) & (lead - anchor_offset < window_counts)
            )
            starts = offsets[row_indices] + lead[row_indices] - anchor_offset
            window_bytes = sliding_window_view(data, min_bytes)[starts].ravel()
            window_ids = dense_ids(
                binary_array(window_bytes, np.arange(len(row_indices) + 1) * min_bytes)
            )
            is_unique[starts] = (
                np.bincount(window_ids, excerpt_counts[row_indices])[window_ids] == 1
            )

        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        doc_offsets = (
            batch["first"].to_numpy()[row_indices] + starts - offsets[row_indices]
        )
        key_columns = {name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS}
        yield pa.record_batch(
            key_columns | {"first": doc_offsets, "windows": ends - starts}
        )


def _find_unique_windows_by_hash(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Find the unique windows of hot anchors by counting 128-bit window hashes.

    Only unique windows need a location, so both counts use partial aggregation before the shuffle.
    """
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "first")]
    offsets = explode(sequence(lit(0), F.length("excerpt") - min_bytes))
    window = substring("excerpt", col("offset") + 1, min_bytes)
    return (
        excerpts.groupBy("excerpt")
        .agg(count("*").alias("copies"), *location_aggs)
        .withColumn("offset", offsets)
        .withColumn("first", col("first") + col("offset"))
        .groupBy(xxhash64(window), xxhash64(lit(1), window))
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
        .select(*_DOCUMENT_KEYS, "first", lit(1).alias("windows"))
    )


def _runs_to_boundary_events(runs: DataFrame, sign: int) -> DataFrame:
    start = col("first").cast("long")
    events = [
        struct(offset.alias("place"), lit(delta).alias("change"))
        for offset, delta in ((start, sign), (start + col("windows"), -sign))
    ]
    return runs.select(*_DOCUMENT_KEYS, inline(array(*events)))


def _covered_spans(events: pa.ListScalar, min_bytes: int) -> list[tuple[int, int]]:
    if not events.is_valid:
        return []
    offsets, deltas = (field.to_numpy() for field in events.values.flatten())
    starts, ends = offsets[run_start_mask(np.cumsum(deltas) > 0)].reshape(-1, 2).T
    ends = ends + min_bytes - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_duplicate_spans(min_bytes: int, batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for row_slice in chunk_slices(
            byte_view(batch["bytes"])[1], _REWRITE_CHUNK_BYTES
        ):
            texts = batch["bytes"][row_slice].to_pylist()
            spans = [
                _covered_spans(events, min_bytes)
                for events in batch["edges"][row_slice]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": [len(text) for text in texts],
                    "spans": pa.array(spans, spans_type),
                    "kept": pa.array(map(_delete_spans, texts, spans), pa.binary()),
                }
            )


def _delete_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
