"""Tests for Hilbert curve ordering and sequence packing round trips."""

from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    crc_of,
    documents,
    replace_random_words,
    unpack_token_ids,
    reference_token_ids,
    random_text,
)
from tillcast.llm import queries
from tillcast.llm.packing import (
    assemble_sequences,
    curve_keys,
    hilbert_keys,
    pack_documents,
)
from tillcast.llm.tokenizing import get_tokenizer_path


def assert_contiguous(segments: list, sequence_length: int) -> None:
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        assert segment.doc_position + segment.start == position
        position += segment.length


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_similar_texts_are_adjacent_in_hilbert_order():
    topics = np.arange(200) % 10
    texts = [
        replace_random_words(random_text(int(topic), 300), seed, 3)
        for seed, topic in enumerate(topics)
    ]
    ordered_topics = topics[np.argsort(curve_keys(pa.array(texts)).to_numpy())]
    assert np.mean(ordered_topics[1:] == ordered_topics[:-1]) > 0.8


def test_edge_case_documents_pack_contiguously_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 20_000), *[random_text(1, 40)] * 10]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "same id")]
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(queries.TOKENIZER), 1, 64
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()
    assert_contiguous(segments, 64)
    by_document = groupby(
        segments, lambda segment: (segment.doc_position, segment.doc_id)
    )
    reconstructed = [
        (key[1], *unpack_token_ids(b"".join(segment.ids for segment in group)))
        for key, group in by_document
    ]
    assert Counter(reconstructed) == Counter(
        (doc_id, *reference_token_ids(text, 1)) for doc_id, text in rows
    )

    sequences = assemble_sequences(packed_df, 77, 64).orderBy("sequence_id").collect()
    token_ids = unpack_token_ids(b"".join(segment.ids for segment in segments))
    assert unpack_token_ids(b"".join(row.ids for row in sequences)) == token_ids + [
        77
    ] * (-len(token_ids) % 64)


def test_empty_input_returns_no_segments(spark):
    assert queries.pack_with_checksums(documents(spark, [])).isEmpty()


def test_sample_packing_is_lossless_and_independent_of_partitioning(
    spark, cluster_like, sample_dir, sample_texts
):
    segments = queries.packed_sequences(cluster_like, sample_dir).collect()
    assert_contiguous(segments, 2048)
    token_ids = {
        doc_id: reference_token_ids(text, 1) for doc_id, text in sample_texts.items()
    }
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for segment in segments:
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == crc_of(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
    assert sorted(queries.packed_sequences(spark, sample_dir).collect()) == sorted(
        segments
    )
