"""Encode texts as token ids and compute each partition's offset in the global token stream."""

import json
import os
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from tokenizers import Encoding, Tokenizer

from tillcast.errors import ConfigurationError
from tillcast.llm.arrays import binary_array, lengths_to_offsets, byte_view, text_chunks
from tillcast.sources import files

ID_TYPE = np.dtype("<u4")
# Larger than in other text operations, since each distinct word is looked up once per chunk.
CHUNK_BYTES = 3 << 20
# Size limit of each worker's cache of words and their token ids; enough for over a million words.
CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 1 << 13

# The normalizers and pre-tokenizers of a tokenizer that encodes each word independently.
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PER_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
# The UTF-8 lead byte of U+0300, which is the lowest of any combining mark.
_FIRST_ACCENT_BYTE = 0xCC
_IS_PUNCTUATION = bytes(
    33 <= byte < 127 and not chr(byte).isalnum() for byte in range(256)
)


def get_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the TOKENIZER_DIR environment variable."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            "Set TOKENIZER_DIR to the folder of the tokenizer files"
        )
    return files.join(
        folder if "://" in folder else f"file://{os.path.abspath(folder)}", name
    )


def broadcast_tokenizer(spark: SparkSession, uri: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON definition to the executors."""
    return spark.sparkContext.broadcast(files.read_text(spark, uri, "The tokenizer"))


def compute_partition_offsets(rows: DataFrame, count_col: str) -> DataFrame:
    """Return ``part_start`` for each ``part``: the sum of ``count_col`` over all preceding parts.

    A part is one output partition of a sort, so the unpartitioned window has only one row per task.
    """
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("part").agg(F.sum(count_col).alias("tokens"))
    return sizes.select(
        "part", zeroifnull(F.sum("tokens").over(preceding)).alias("part_start")
    )


class BatchEncoder:
    """Batch encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer encodes words independently, each distinct word is encoded once and texts are
    assembled from the cached ids. This produces the same ids in a fraction of the time.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self._is_wordwise = (
            normalizers == _PER_WORD_NORMALIZERS
            and pretokenizers == _PER_WORD_PRETOKENIZERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._added_tokens = [
            token["content"].encode().translate(_ASCII_NORMALIZATION_TABLE)
            for token in config["added_tokens"]
        ]
        self._known = pa.record_batch([pa.array([], pa.binary())] * 2, ["word", "ids"])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the n + 1 offsets."""
        data, offsets = byte_view(texts)
        normalized = bytearray(data).translate(_ASCII_NORMALIZATION_TABLE)
        # Added tokens are matched before lowercasing and word splitting.
        if self._is_wordwise and not any(
            token in normalized for token in self._added_tokens
        ):
            normalized = np.frombuffer(normalized, np.uint8)
            # NFC runs before lowercasing and treats some accents on uppercase letters differently.
            before_accent = np.flatnonzero(data[1:] >= _FIRST_ACCENT_BYTE)
            normalized[before_accent] = data[before_accent]
            word_offsets = _find_word_boundaries(normalized, offsets)
            words = binary_array(normalized, word_offsets).dictionary_encode()
            ids, id_offsets = byte_view(
                self._word_ids(words.dictionary).take(words.indices)
            )
            id_offsets = id_offsets[np.searchsorted(word_offsets, offsets)]
        else:
            encoded_texts = [self._ask(text)[0].tobytes() for text in texts.to_pylist()]
            ids, id_offsets = byte_view(pa.array(encoded_texts, pa.binary()))
        id_offsets //= ID_TYPE.itemsize
        terminated_ids = np.insert(ids.view(ID_TYPE), id_offsets[1:], end_id)
        return terminated_ids, lengths_to_offsets(np.diff(id_offsets) + 1)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the chunk's words and probe it with the cache to keep it small.
        word_idx = (
            pc.index_in(self._known["word"], words).fill_null(len(words)).to_numpy()
        )
        cache_rows = np.full(len(words) + 1, -1)
        cache_rows[word_idx] = np.arange(len(word_idx))
        cache_misses = np.flatnonzero(cache_rows[:-1] < 0)
        cache_rows[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_entries = map(
            self._learn, text_chunks(words.take(cache_misses), _ENCODE_BATCH_SIZE)
        )
        self._known = pa.concat_batches([self._known, *new_entries])
        ids = self._known["ids"].take(cache_rows[:-1])
        if self._known.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
        return ids

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        """Encode the words as one string, then split the ids by word using the token offsets."""
        texts = words.cast(pa.string())
        ids, encoding = self._ask(" ".join(texts.to_numpy(zero_copy_only=False)))
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(ids)
        )
        offsets = np.searchsorted(
            token_starts, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        )
        return pa.record_batch({"word": words, "ids": binary_array(ids, offsets)})

    def _ask(self, text: str) -> tuple[np.ndarray, Encoding]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE), encoding


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BatchEncoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return BatchEncoder(definition)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets no token spans: before a space, and between a Latin letter and punctuation."""
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[offsets] = True
    punct_idx = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    punct_idx = punct_idx[punct_idx >= 2]
    prev_byte = data[punct_idx - 1]
    lead_byte = data[punct_idx - 2]
    # Lead byte C3 covers À to ÿ, which are all letters except × (97) and ÷ (B7).
    is_accented = (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    is_boundary[
        punct_idx[(prev_byte >= ord("a")) & (prev_byte <= ord("z")) | is_accented]
    ] = True
    return np.flatnonzero(is_boundary)
