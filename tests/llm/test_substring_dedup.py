"""Tests for substring deduplication (against brute force) and incremental suffix index updates."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows_equal
from tillcast.errors import ConfigurationError
from tillcast.llm import queries
from tillcast.llm.substring_dedup import (
    prepare_for_indexing,
    remove_matches,
    remove_repeated_passages,
)
from tillcast.llm.suffix_index import SuffixIndex
from tillcast.sources import files


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append((doc_id, len(text), spans, retained_bytes))
    return result


def collect_results(df) -> list[tuple]:
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@pytest.mark.parametrize(
    "length, batches, crowd", [(200, 3, 2048), (200, 1, 3), (40, 2, 5)]
)
def test_edge_case_dedup_matches_brute_force(spark, length, batches, crowd):
    passage = random_text(0, 100)
    other_passage = random_text(1, 100)
    long_text = random_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, 30)} {passage} {random_text(-seed, 30)}"
            for seed in range(10, 18)
        ),
        # Boundary case: a duplicate of exactly `length` bytes is removed; one byte shorter is kept.
        *(
            f"{delimiter}{other_passage[:length]}{delimiter}{random_text(3, 100)[: length - 1]}"
            for delimiter in "<>"
        ),
        # A duplicate split across adjacent documents must not count as a match.
        *(
            random_text(4, 80)[:length],
            random_text(4, 80)[: length // 2],
            random_text(4, 80)[length // 2 : length],
        ),
        f"{random_text(5, 60)} and again {random_text(5, 60)}",
        *("a" * length, "b" * (length + 1), "ab" * 3000, "é" * 500 + "è", "\0" * 300),
        "".join(random.Random(0).choices(["x" * 45, "y"], k=400)),
        *(long_text, replace_random_words(long_text, 0, 300)),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(6, 90)),
        (0, random_text(7, 90)),
        *[(500, random_text(8, 90))] * 2,
    ]
    result_df = remove_repeated_passages(documents(spark, rows), length, batches, crowd)
    assert_rows_equal(collect_results(result_df), brute_force_dedup(rows, length))


def test_index_compacts_levels_and_resumes_after_reopening(spark, workspace):
    index_dir = workspace.path("index")
    rows = [
        (
            i,
            f"{random_text(i, 50)} {random_text(100 + i % 3, 50)} {random_text(200, 50)}",
        )
        for i in range(5)
    ]
    index = SuffixIndex(spark, index_dir, 200, shards=3)
    level_history = []
    for row in rows[:4]:
        index.add(prepare_for_indexing(documents(spark, [row])))
        level_history.append(sorted(index.levels()))
    assert level_history == [[0], [1], [0, 1], [2]]
    assert len(files.list_folder(spark, files.join(index_dir, "levels"))) == 1

    reopened = SuffixIndex(spark, index_dir, 200, shards=3)
    reopened.add(prepare_for_indexing(documents(spark, rows[4:])))
    assert sorted(reopened.levels()) == [0, 2]
    assert reopened.matches().count() == reopened.matches().distinct().count()
    result_df = remove_matches(prepare_for_indexing(documents(spark, rows)), reopened)
    assert_rows_equal(collect_results(result_df), brute_force_dedup(rows, 200))
    with pytest.raises(ConfigurationError):
        SuffixIndex(spark, index_dir, 100, shards=3)


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(documents(spark, []), batches=2).isEmpty()


def test_sample_corpus_dedup_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            list(sample_texts.items()), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
