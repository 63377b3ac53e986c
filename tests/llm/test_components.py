"""Tests for connected components and rebatching by key."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import reference_connected_components
from tillcast.llm.components import connected_components
from tillcast.llm.runtime import rebatch_by_key


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_components_match_reference_with_and_without_contraction(frame, links_per_task):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(900, 1100)]
    random_edges = [
        (rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    actual = connected_components(
        frame(edges, "left long, right long"), links_per_task
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_empty_graph_has_no_components(frame):
    assert connected_components(frame([], "left long, right long")).isEmpty()


def test_rebatch_keeps_each_key_in_one_batch():
    batch_keys = [[1, 1], [1], [], [1, 2, 3], [4], [4, 4], [5, 6]]
    input_batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(input_batches, "key")
    ]
    assert sum(rebatched, []) == sum(batch_keys, [])
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(rebatched, rebatched[1:])
    )
