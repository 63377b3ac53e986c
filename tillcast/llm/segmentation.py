"""Word segmentation of concatenated names such as "cheapwatches" using a unigram model."""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    collect_list,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tillcast.llm.runtime import ship_package, stored

MAX_WORD_LETTERS = 24
# Each letter of an out-of-vocabulary word divides its probability by this factor.
UNKNOWN_LETTER_ODDS = 10


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return ``word`` and ``count`` for the lowercased letter sequences in the ``text`` column."""
    words = explode(regexp_extract_all(text, lit(r"\p{L}+"), 0))
    # Aggregate first so that each distinct spelling is lowercased only once.
    cased_counts = df.select(words.alias("word")).groupBy("word").count()
    return cased_counts.groupBy(lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``name``, given word ``counts`` out of ``total``."""

    def word_cost(word: str) -> float:
        if word in counts:
            return math.log((total + 1) / counts[word])
        return math.log(total + 2) + len(word) * math.log(UNKNOWN_LETTER_ODDS)

    # For each prefix: (minimum cost, start index of the last word in that segmentation).
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_LETTERS), end)
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start) for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct non-empty ``name`` into ``words`` using the ``word_counts`` model.

    The vocabulary can be any size: each name is joined only to the counts of its own substrings.
    """
    ship_package(names.sparkSession)
    word_counts = stored(
        word_counts.select("word", "count").filter("count > 0"), "word-counts"
    )
    total = word_counts.agg(F.sum("count")).first()[0] or 0

    def segment(names: pa.Array, substring_counts: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), substring_counts.to_pylist())
        words = [viterbi(name, dict(counts), total) for name, counts in rows]
        return pa.array(words, pa.list_(pa.string()))

    def get_substrings_at(start: Column) -> Column:
        max_length = least(F.length("name") - start + 1, lit(MAX_WORD_LETTERS))
        lengths = sequence(lit(1), max_length)
        return transform(lengths, lambda length: substring("name", start, length))

    substrings = flatten(
        transform(sequence(lit(1), F.length("name")), get_substrings_at)
    )
    entries = collect_list(when(isnotnull("count"), struct("word", "count")))
    return (
        names.select("name")
        .distinct()
        .withColumn("word", explode(array_distinct(substrings)))
        .join(word_counts, "word", "left")
        .groupBy("name")
        .agg(map_from_entries(entries).alias("known"))
        .select(
            "name", arrow_udf(segment, "array<string>")("name", "known").alias("words")
        )
    )
