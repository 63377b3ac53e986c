"""Fixtures that load the sample corpus for comparison with brute-force implementations."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet")).sort_by(
        "doc_id"
    )
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(sample_dir, "labels.parquet")).to_pylist()
