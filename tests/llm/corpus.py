"""Test corpus builders and reference implementations. All texts are synthetic."""

import os
import random
import re
import string
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillcast.frames import small_frame

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept size row part component component_id label signature start offset ids plan copy "
    "result kinds host path rule anchor bytes checksum node cell length n_words taken"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two\twords\n",
    "no\u00a0break and\u2003em space\x1cand a \x00 nul",
    "İstanbul İ. STRAßE ǅ e\u0301. J\u030c! ×. ÷, 日本語。 🙂🙂 l'eau's it'S",
    "a\n\na\n \na\r\na",
]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random lowercase words."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts (ids start at 0) or (id, text) pairs.

    Conflicting columns are added to expose column name collisions.
    """
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return add_conflicting_columns(
        small_frame(spark, pairs, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: lit("mine") for name in missing_columns})


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def crc_of(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    component_ids = {node: node for node in nodes}
    while unconverged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unconverged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
