"""Vectorised building blocks for the work inside a task: byte views, words and runs."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are handled in chunks of about this size, which bounds the temporaries of a task.
CHUNK_BYTES = 1 << 20
# 2^64 divided by the golden ratio, the usual factor for multiplicative hashing.
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the n + 1 borders between them."""
    _, offsets, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    borders = np.frombuffer(
        offsets, "<i8" if is_large else "<i4", values.offset + len(values) + 1
    )
    borders = borders[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def binary_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Cut a contiguous array at ``borders`` into binary values, without copying it."""
    offsets = pa.array(borders * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(borders) - 1, [None, offsets, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each start in turn."""
    borders = lengths_to_offsets(lengths)
    return np.repeat(starts - borders[:-1], lengths) + np.arange(borders[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = np.flatnonzero(run_start_mask(ordered))
    return ordered[starts], np.diff(starts, append=len(ordered))


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def chunk_slices(borders: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive pieces into chunks of at most ``size``; a longer piece stands alone."""
    start = 0
    while start < len(borders) - 1:
        end = max(
            start + 1, int(np.searchsorted(borders, borders[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut non-null texts into chunks of whole texts."""
    return (texts[rows] for rows in chunk_slices(byte_view(texts)[1], size))


def batch_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into chunks by the size of their non-null column ``text``."""
    for batch in filter(len, batches):
        yield from (
            batch[rows] for rows in chunk_slices(byte_view(batch["text"])[1], size)
        )


@dataclass(frozen=True)
class Words:
    """The words of some texts: runs of anything but ASCII white space.

    Word ``i`` is ``vocabulary[ids[i]]`` and stands in text ``owners[i]``. Work on the characters
    of words is done once per entry of the vocabulary.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts."""
        pieces = pc.ascii_split_whitespace(texts)
        owners = np.repeat(np.arange(len(texts)), pieces.value_lengths().to_numpy())
        is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
        encoded = pieces.flatten().filter(is_word).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        owners = owners[is_word]
        return cls(
            encoded.dictionary, ids, owners, np.bincount(owners, minlength=len(texts))
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each entry of the vocabulary, the same in every process."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def total(self, per_entry: np.ndarray | pa.Array) -> np.ndarray:
        """Per text, the sum over its words of a value given per entry of the vocabulary."""
        return np.bincount(
            self.owners, np.asarray(per_entry)[self.ids], len(self.counts)
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct word of each text: the text, the word's id and its count there."""
        keys, counts = distinct_counts(self.owners << 32 | self.ids)
        return keys >> 32, keys & 0xFFFFFFFF, counts
