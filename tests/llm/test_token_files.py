"""Test token IDs against the reference tokenizer, and round trips of grammar-compressed files."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    crc_of,
    documents,
    unpack_token_ids,
    reference_token_ids,
    random_text,
)
from tests.support import assert_rows_equal
from tillcast.errors import MissingInputError
from tillcast.llm import queries, tokenizing
from tillcast.llm.grammar import compress
from tillcast.llm.token_files import read_shards, read_token_files, write_token_files
from tillcast.llm.tokenizing import BatchEncoder, get_tokenizer_path

FRAGMENTS = [
    *"aZé×İßJ1.,'!<| \n\t\x1c\u00a0\u0301\u030c\u0338=日🙂",
    "'s",
    "'LL",
    "the",
    "e.",
]
FRAGMENTS += ["J\u030c", "<|endoftext|>", "<|ENDOFTEXT|>"]


def load_encoder(name: str) -> BatchEncoder:
    return BatchEncoder(
        Path(get_tokenizer_path(name).removeprefix("file://")).read_text()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = load_encoder(name)
    texts = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(texts, min_size=1, max_size=3))
    def check_batch(batch):
        ids, offsets = encoder.encode(pa.array(batch), 2)
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [reference_token_ids(text, 2, name) for text in batch]

    check_batch()


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 700)
    encoder = load_encoder(queries.TOKENIZER)
    for text in (
        random_text(0, 20),
        random_text(0, 50),
        random_text(1, 20),
        random_text(0, 20),
    ):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == reference_token_ids(
            text, 2
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30))),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = [70_000 * value for phrase, repeats in phrases for value in phrase * repeats]
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, end).tolist() == ids[start:end]


def test_repeated_sequence_compresses_to_one_rule():
    grammar = compress(np.tile(np.arange(500, dtype=np.uint32), 6))
    assert len(grammar.sequence) <= 8 and grammar.lengths.max() == 500


def test_edge_case_documents_round_trip_in_order_and_by_id(spark, workspace):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 5000) * 20,
        *(random_text(seed, 80) for seed in range(30)),
    ]
    rows = [(None, "no id"), *((3 * i - 9, text) for i, text in enumerate(texts))]
    rows += [(2**40, "twice")] * 2
    token_dir = workspace.path("tokens")
    tokenizer_path = get_tokenizer_path(queries.TOKENIZER)
    write_token_files(
        documents(spark, rows[::-1]), token_dir, tokenizer_path, 2, shard_tokens=1000
    )

    ids = [reference_token_ids(text, 2) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), tokens)
        for row, offset, tokens in zip(rows, offsets, ids)
    ]

    def read_rows(doc_ids=None):
        stored_rows = (
            read_token_files(spark, token_dir, doc_ids).orderBy("start").collect()
        )
        return [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows]

    assert read_shards(spark, token_dir).count() > 5
    assert read_rows() == expected
    assert read_rows({-9, 1, 30, 33}) == [
        row for row in expected if row[0] in (-9, 30, 33)
    ]
    assert read_rows([]) == []


def test_missing_directory_raises_and_empty_input_round_trips(spark, workspace):
    token_dir = workspace.path("tokens")
    with pytest.raises(MissingInputError):
        read_token_files(spark, token_dir)
    write_token_files(
        documents(spark, []), token_dir, get_tokenizer_path(queries.TOKENIZER), 2
    )
    assert read_token_files(spark, token_dir).isEmpty()


def test_sample_corpus_round_trips(cluster_like, sample_dir, sample_texts):
    ids = [reference_token_ids(text, 2) for text in sample_texts.values()]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(sample_texts, offsets, map(len, ids), map(crc_of, ids))
    assert_rows_equal(queries.token_file_round_trip(cluster_like, sample_dir), expected)
