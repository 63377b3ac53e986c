"""Tests for MinHash LSH forest deduplication against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    reference_connected_components,
    split_into_words,
)
from tests.support import assert_rows_equal
from tillcast.errors import ConfigurationError
from tillcast.llm import minhash_dedup, queries
from tillcast.llm.minhash_dedup import (
    LshForestSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text: str | None) -> set:
    words = split_into_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_dedup(texts: dict, threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), intersection in intersection_sizes.items()
        if 100 * intersection
        >= threshold_percent
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - intersection)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in shingle_sets
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_dedup(sample_texts, 85)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_borderline_pairs_chains_and_edge_cases_match_brute_force(spark):
    base = random_text(0, 200)
    boilerplate = random_text(1, 100)
    long_text = random_text(2, 60_000)
    # These variants can match only the base text (listed last); some fall just below the threshold.
    star = [replace_random_words(base, seed, 3 + seed % 2) for seed in range(60)] + [
        base
    ]
    chain = [random_text(3, 300)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 4))
    non_duplicates = [
        f"{boilerplate} {random_text(100 + seed, 14)}" for seed in range(30)
    ]
    # Sharing 85 of 100 shingles meets the threshold; sharing 84 does not.
    at_threshold = [
        random_text(4, 104),
        random_text(4, 89),
        random_text(5, 104),
        random_text(5, 88),
    ]
    texts = [
        *star,
        *chain,
        *non_duplicates,
        *at_threshold,
        long_text,
        replace_random_words(long_text, 0, 50),
        *EDGE_CASE_TEXTS * 2,
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, texts), LshForestSettings(threshold=0.85, block_rows=8)
    )
    assert_rows_equal(result_df, brute_force_dedup(dict(enumerate(texts)), 85))


def test_finds_duplicates_when_oversized_buckets_are_split(spark):
    boilerplate = random_text(0, 150)
    originals = [f"{boilerplate} {random_text(seed, 50)}" for seed in range(1, 120)]
    texts = [*originals, *(replace_random_words(text, 7, 2) for text in originals[:30])]
    result_df = find_near_duplicate_groups(
        documents(spark, texts), LshForestSettings(crowd=4, neighbours=0)
    )
    assert_rows_equal(result_df, brute_force_dedup(dict(enumerate(texts)), 80))


def test_large_group_with_one_outlier_has_bounded_tile_count_and_size(frame):
    members = [(0, doc_id, min(doc_id, 1), 1) for doc_id in range(2001)]
    members = frame(members, "group long, doc_id long, component long, rows long")
    tiles_df = minhash_dedup._assign_tiles(members, LshForestSettings(block_rows=100))
    tile_sizes = [
        row_count for _, row_count in tiles_df.groupBy("tile").count().collect()
    ]
    assert len(tile_sizes) == 20 and max(tile_sizes) < 150


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    text = random_text(0, 100)
    other_text = random_text(1, 100)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, replace_random_words(text, 0, 1)),
        (5, other_text),
        (6, None),
    ]
    df = documents(spark, rows)
    assert_rows_equal(
        find_near_duplicate_groups(df).drop("n_shingles"),
        [
            (None, None, True),
            (3, 3, True),
            (3, 3, True),
            (4, 3, False),
            (5, 5, True),
            (6, 6, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(df.select(*reversed(df.columns)))
    assert deduplicated_df.columns == df.columns[::-1]
    assert_rows_equal(
        deduplicated_df["doc_id", "copy"],
        [(doc_id, "mine") for doc_id in (None, 3, 5, 6)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_threshold_above_one():
    with pytest.raises(ConfigurationError):
        LshForestSettings(threshold=85)
