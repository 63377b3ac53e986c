"""Tests for inverted multi-index deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, add_conflicting_columns
from tests.support import assert_rows_equal
from tillcast.llm import queries
from tillcast.llm.embedding_dedup import SearchSettings, find_near_duplicate_vectors
from tillcast.llm.multi_index import MultiIndex, fit_multi_index

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_unit_vectors(count: int, seed: int, dimensions: int = 32) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    orthogonal = random_unit_vectors(len(vectors), seed)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(
    ids: list, vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (i, int(row.sum()), component_ids[i], component_ids[i] == i)
        for i, row in zip(ids, adjacency)
    ]


def test_traversal_returns_cells_within_margin_in_distance_order():
    index = MultiIndex(
        random_unit_vectors(6, 0, 16) / 2, random_unit_vectors(6, 1, 16) / 2, 0.3
    )
    query_vectors = random_unit_vectors(40, 2)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    rows, cells = index.traverse(query_vectors)
    for row, query in enumerate(query_vectors):
        distances = ((centroids - query) ** 2).sum(axis=1)
        num_within_margin = (distances <= distances.min() + index.margin).sum()
        assert (
            cells[rows == row].tolist()
            == np.argsort(distances)[:num_within_margin].tolist()
        )


@pytest.mark.parametrize("target", [0.9, 0.99])
def test_meets_target_recall_on_held_out_pairs_while_probing_few_cells(target):
    index = fit_multi_index(random_unit_vectors(4000, 0), 24, 0.93, target)
    held_out = random_unit_vectors(2000, 1)
    rows, cells = index.traverse(held_out)
    first, second = (
        distances.argmin(axis=1)
        for distances in index.distances(rotate_vectors(held_out, 0.93, 2))
    )
    recall = (cells == (first * 24 + second)[rows]).sum() / len(held_out)
    assert recall == pytest.approx(target, abs=0.025)
    assert len(cells) / len(held_out) < 0.1 * 24**2


def test_dense_cluster_is_counted_exactly_across_tiles(frame):
    originals = random_unit_vectors(300, 0)
    cluster = rotate_vectors(
        np.repeat(random_unit_vectors(1, 1), 200, axis=0), 0.985, 2
    )
    above_threshold = 7 * rotate_vectors(originals[:80], 0.97, 3)
    below_threshold = rotate_vectors(originals[80:], 0.92, 4)
    vectors = np.vstack(
        [originals, cluster, cluster[:20], above_threshold, below_threshold]
    )
    ids = list(range(len(vectors)))[::-1]
    labels = np.arange(len(vectors)) % 7 // 6
    df = frame(zip(ids, vectors.tolist(), labels.tolist()), SCHEMA)
    result_df = find_near_duplicate_vectors(
        df, SearchSettings(cell_rows=16, block_rows=64)
    )
    assert_rows_equal(result_df, brute_force_dedup(ids, vectors, labels))


def test_high_recall_for_pairs_just_above_threshold(frame):
    vectors = np.vstack(
        [
            random_unit_vectors(1500, 0),
            rotate_vectors(random_unit_vectors(1500, 0), 0.9301, 1),
        ]
    )
    df = frame([(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA)
    match_counts = [
        row.n_links
        for row in find_near_duplicate_vectors(
            df, SearchSettings(cell_rows=16)
        ).collect()
    ]
    assert max(match_counts) == 1 and np.mean(match_counts) >= 0.99


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    unmatched += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([5.0], 1)]
    unmatched_rows = [(100 + index, *row) for index, row in enumerate(unmatched)]
    matched_rows = [(7, [1.0, 2.0], 1), (7, [1.0, 2.0], 1), (8, [1e200, 2e200], 1)]
    df = add_conflicting_columns(
        frame([*unmatched_rows, *matched_rows, (None, [1.0, 2.0], 1)], SCHEMA)
    )
    expected = [
        (7, 2, 7, True),
        (7, 2, 7, True),
        (8, 2, 7, False),
        (None, 0, None, True),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(df),
        expected + [(i, 0, i, True) for i, *_ in unmatched_rows],
    )


def test_empty_input_returns_no_groups(frame):
    assert find_near_duplicate_vectors(frame([], SCHEMA)).isEmpty()


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")[
        "vec_id", "embedding", "label"
    ]
    ids, vectors, labels = zip(*df.collect())
    expected = brute_force_dedup(ids, np.array(vectors), np.array(labels))
    assert_rows_equal(queries.near_duplicate_embeddings(spark, sample_dir), expected)
