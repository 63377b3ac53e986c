"""An incremental suffix index over a corpus, stored as log-structured levels of suffix arrays.

Each new batch gets its own suffix array, which is merge-scanned against the existing levels for
matches. Levels of equal size are then merged, like carries in a binary counter (Bentley and Saxe,
1980). After n batches there are at most log2(n) + 1 levels, and no suffix has been rewritten more
often than that.

The arrays are sparse. Every window of ``min_bytes`` selects one content-defined *anchor* (a
minimizer), and only the suffixes at anchors are indexed, sorted by their first ``PREFIX_BYTES``.
Identical windows select the same relative position, so every long match appears as a match between
two anchors, even though there is only about one anchor per half window.

Each level is hash-partitioned into shards by that prefix, and one task merges one shard. Duplicate
prefixes are reported once and then collapsed into a single entry, so a frequently repeated passage
does not skew its shard.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.errors import ConfigurationError
from tillcast.frames import union_all
from tillcast.llm.arrays import ODD_MULTIPLIER, byte_view, run_start_mask, splitmix64
from tillcast.llm.runtime import WIDE_ROW_OPTIONS, Batches, map_batches
from tillcast.session import default_settings
from tillcast.sources import files

PREFIX_BYTES = 32
# ``windows`` counts the windows that select an anchor. The earliest starts at ``first``, and the
# anchor is ``lead`` bytes after that.
SUFFIX_DTYPE = np.dtype(
    [
        ("prefix", f"S{PREFIX_BYTES}"),
        ("doc_key", "<i8"),
        ("checksum", "<i4"),
        ("first", "<i4"),
        ("windows", "<i2"),
        ("lead", "<i2"),
        ("reported", "?"),
    ]
)
MATCH_SCHEMA = (
    "anchor long, doc_key long, checksum int, first int, windows short, lead short"
)

_ARRAY_SCHEMA = "shard long, level long, suffixes binary"
# Sentinel level numbers for a sorted run of the new batch and for matched suffixes.
_RUN, _MATCHES = -1, -2
_RUN_SUFFIXES = 300_000
_WINDOW_BATCH_SIZE = 1 << 16
# A batch's shuffle files are read only once, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SuffixIndex:
    """A suffix index stored in ``folder``, which may be new or contain batches from earlier runs.

    Size ``shards`` for the expected final corpus: one shard per 32 MB of text.
    """

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int, shards: int):
        if not PREFIX_BYTES <= min_bytes < 1 << 15 or shards < 1:
            raise ConfigurationError(
                f"Matches need {PREFIX_BYTES} to 32767 bytes, and one shard"
            )
        self.min_bytes = min_bytes
        self._spark, self._shards = spark, shards
        self._level_root, self._match_root = (
            files.join(folder, n) for n in ("levels", "matches")
        )
        self._own_levels = files.ManagedFolders(spark, self._level_root)

        uri = files.join(folder, "settings.json")
        settings = json.dumps([min_bytes, shards])
        if not files.exists(spark, uri):
            files.write_bytes(spark, uri, settings.encode())
        elif (
            existing := files.read_text(spark, uri, "The index's settings")
        ) != settings:
            raise ConfigurationError(
                f"The index in {folder} has the length and shards {existing}"
            )

    def levels(self) -> dict[int, str]:
        """Return the folder name of each level, keyed by number. Level k holds 2^k batches."""
        batches = self._batches()
        active_levels = (
            k for k in range(len(batches).bit_length()) if len(batches) >> k & 1
        )
        return {k: batches[(len(batches) >> k << k) - 1] for k in active_levels}

    def add(self, batch: DataFrame) -> None:
        """Index the texts in ``bytes``, keyed by ``doc_key`` and ``checksum`` (all non-null).

        The batch is committed only once its matches are written, so a failed call is safe to retry.
        """
        levels = self.levels()
        batch_number = len(self._batches()) + 1
        new_level = (batch_number & -batch_number).bit_length() - 1
        sort_fn = partial(_sort_runs, self.min_bytes, self._shards)
        runs = map_batches(
            batch.select("doc_key", "checksum", "bytes"), sort_fn, _ARRAY_SCHEMA
        )
        arrays = union_all(
            [runs, *(self._arrays(name, k) for k, name in levels.items())]
        )

        def merge(shard: pa.Table) -> pa.Table:
            return _merge_shard(shard, new_level)

        folder = self._own_levels.make(f"batch-{batch_number:09d}")
        name = folder.rpartition("/")[2]
        merged = arrays.groupBy("shard").applyInArrow(merge, _ARRAY_SCHEMA)
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            merged.write.options(**WIDE_ROW_OPTIONS).parquet(
                folder, "append", compression="none"
            )
        matches = map_batches(
            self._arrays(name, _MATCHES), _unpack_matches, MATCH_SCHEMA
        )
        matches.write.options(**WIDE_ROW_OPTIONS).parquet(
            files.join(self._match_root, name)
        )
        self._own_levels.release(levels[k] for k in range(new_level))

    def matches(self) -> DataFrame:
        """Return all indexed suffixes with a duplicate prefix; ``anchor`` is the prefix hash."""
        folders = [files.join(self._match_root, name) for name in self._batches()]
        return self._spark.read.schema(MATCH_SCHEMA).parquet(*folders)

    def discard_levels(self) -> None:
        """Delete the levels this instance wrote, keeping the matches. Call after the last batch."""
        self._own_levels.release_all()

    def _batches(self) -> list[str]:
        return files.list_completed_folders(self._spark, self._match_root)

    def _arrays(self, name: str, level: int) -> DataFrame:
        arrays = self._spark.read.schema(_ARRAY_SCHEMA).parquet(
            files.join(self._level_root, name)
        )
        return arrays.filter(col("level") == level)


def anchor_runs(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n anchor positions in ``data`` and the n + 1 offsets of their runs of windows.

    A window's anchor is the leftmost position whose next eight bytes have the minimum hash, among
    the positions where a full prefix fits inside the window.
    """
    num_positions = len(data) - PREFIX_BYTES + 1
    num_candidates = min_bytes - PREFIX_BYTES + 1
    ngrams = np.ndarray(num_positions, "<u8", data, strides=1)
    minima = ngrams * ODD_MULTIPLIER & 0xFFFFFFFF00000000 | np.arange(
        num_positions, dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = np.flatnonzero(run_start_mask(minima))
    return (minima[starts] & 0xFFFFFFFF).astype(np.int64), np.append(
        starts, len(minima)
    )


def _anchored_suffixes(batch: pa.RecordBatch, min_bytes: int) -> Iterator[np.ndarray]:
    data, offsets = byte_view(batch["bytes"])
    # An anchor whose windows span two chunks is emitted twice, so it matches itself.
    for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + min_bytes - 1]
        anchors, runs = (
            positions + chunk_start for positions in anchor_runs(chunk, min_bytes)
        )
        rows = np.searchsorted(offsets, anchors, "right") - 1
        start = np.maximum(runs[:-1], offsets[rows])
        end = np.minimum(runs[1:], offsets[rows + 1] - min_bytes + 1)

        suffixes = np.zeros(len(anchors), SUFFIX_DTYPE)
        prefixes = sliding_window_view(data, PREFIX_BYTES)[anchors]
        suffixes["prefix"] = prefixes.view(SUFFIX_DTYPE["prefix"])[:, 0]
        for name in ("doc_key", "checksum"):
            suffixes[name] = batch[name].to_numpy()[rows]
        suffixes["first"] = start - offsets[rows]
        suffixes["windows"], suffixes["lead"] = end - start, anchors - start
        yield suffixes[start < end]


def _prefix_hashes(suffixes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(suffixes), np.uint64)
    for block in (
        np.ascontiguousarray(suffixes["prefix"]).view(("<u8", PREFIX_BYTES // 8)).T
    ):
        hashes = splitmix64(hashes ^ block)
    return (hashes >> 1).astype(np.int64)


def _pack(suffixes: np.ndarray) -> bytes:
    # Transpose the bytes: sorted entries compress much better column-major than row-major.
    return zstandard.compress(
        suffixes.view((np.uint8, SUFFIX_DTYPE.itemsize)).T.tobytes(), level=1
    )


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return columns.reshape(SUFFIX_DTYPE.itemsize, -1).T.flatten().view(SUFFIX_DTYPE)


def _merge_suffix_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    # The stable sort detects the presorted runs and only has to merge them.
    suffixes = np.concatenate([np.empty(0, SUFFIX_DTYPE), *arrays])
    return suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))


def _deduplicate_prefixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a sorted array by prefix, returning the unique entries and the new matches."""
    is_first = run_start_mask(suffixes["prefix"])
    has_duplicate = ~(is_first & np.roll(is_first, -1))
    matches = suffixes[has_duplicate & ~suffixes["reported"]]
    suffixes["reported"] |= has_duplicate
    return suffixes[is_first], matches


def _sort_runs(min_bytes: int, shards: int, batches: Batches) -> Batches:
    pending, size = [], 0
    for batch in batches:
        for suffixes in _anchored_suffixes(batch, min_bytes):
            pending.append(suffixes)
            if (size := size + len(suffixes)) >= _RUN_SUFFIXES:
                yield from _shard_run(pending, shards)
                pending, size = [], 0
    yield from _shard_run(pending, shards)


def _shard_run(arrays: list[np.ndarray], shards: int) -> Batches:
    run, matches = _deduplicate_prefixes(_merge_suffix_arrays(arrays))
    # Matches pass through the merge unchanged, so partition them by location instead of prefix.
    locations = matches["checksum"].astype(np.int64) + matches["first"]
    for level, suffixes, keys in (
        (_RUN, run, _prefix_hashes(run)),
        (_MATCHES, matches, locations),
    ):
        order = np.argsort(keys % shards, kind="stable")
        shard_ids, starts = np.unique(keys[order] % shards, return_index=True)
        if len(shard_ids):
            packed = [
                _pack(group) for group in np.split(suffixes.take(order), starts[1:])
            ]
            levels = np.full(len(shard_ids), level)
            yield pa.record_batch(
                {"shard": shard_ids, "level": levels, "suffixes": packed}
            )


def _merge_shard(shard: pa.Table, new_level: int) -> pa.Table:
    """Match the new batch against every level, then merge it with those below ``new_level``."""
    arrays: dict[int, list[np.ndarray]] = {_RUN: [], _MATCHES: []}
    for level, packed in zip(shard["level"].to_pylist(), shard["suffixes"]):
        arrays.setdefault(level, []).append(_unpack(packed))
    new, batch_matches = _deduplicate_prefixes(_merge_suffix_arrays(arrays.pop(_RUN)))
    matches = [batch_matches, *arrays.pop(_MATCHES)]

    # If a prefix is also in a newer level, its older entries were reported when it was added there.
    in_newer_level = np.zeros(len(new), bool)
    for _, (old,) in sorted(arrays.items()):
        new_idx, old_idx = _merge_scan(new["prefix"], old["prefix"])
        duplicates = np.concatenate(
            [new[new_idx], old[old_idx[~in_newer_level[new_idx]]]]
        )
        matches.append(duplicates[~duplicates["reported"]])
        new["reported"][new_idx] = in_newer_level[new_idx] = True
    merged, _ = _deduplicate_prefixes(
        _merge_suffix_arrays(
            [new, *(old for k, (old,) in arrays.items() if k < new_level)]
        )
    )
    return pa.table(
        {
            "shard": [shard["shard"][0].as_py()] * 2,
            "level": [new_level, _MATCHES],
            "suffixes": [_pack(merged), _pack(np.concatenate(matches))],
        }
    )


def _merge_scan(new: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared prefixes in each of two sorted, deduplicated arrays."""
    combined = np.concatenate([new, old])
    order = np.argsort(combined, kind="stable")
    duplicate_idx = np.flatnonzero(~run_start_mask(combined[order]))
    return order[duplicate_idx - 1], order[duplicate_idx] - len(new)


def _unpack_matches(batches: Batches) -> Batches:
    for batch in batches:
        for suffixes in map(_unpack, batch["suffixes"]):
            suffixes = suffixes.take(
                np.lexsort((suffixes["first"], suffixes["doc_key"]))
            )
            location_columns = {
                name: suffixes[name].copy() for name in SUFFIX_DTYPE.names[1:-1]
            }
            yield pa.record_batch(
                {"anchor": _prefix_hashes(suffixes)} | location_columns
            )
