"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    reference_token_ids,
    random_text,
    add_conflicting_columns,
    split_into_words,
)
from tillcast.llm.runtime import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir) -> dict[str, list]:
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def test_each_stage_transforms_previous_stage_output(
    spark, frame, sample_dir, sample_texts
):
    clean_text = sample_texts[3]
    # The toxic text and the email address are synthetic test data.
    texts = [
        clean_text,
        replace_random_words(clean_text, 0, 1),
        "you stupid worthless idiot",
        "write to jo@example.com",
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(0, 30_000)]
    rows = [(i, text, None, None, len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[0], (None, "without an id", "en", "web", None)]
    results = run_stages(
        spark, add_conflicting_columns(frame(rows, SCHEMA)), sample_dir
    )
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == {2: 1}
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == {
        0: 1,
        1: 1,
        texts.index("two\twords\n"): 1,
    }
    assert id_counts["pii"] == id_counts["near_duplicates"]
    assert [
        row.doc_id for row in set(results["pii"]) - set(results["near_duplicates"])
    ] == [3]
    words_before, words_after = (
        sum(len(split_into_words(row.text)) for row in results[name])
        for name in ("pii", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=1)
        and max(id_counts["mixing"].values()) == 2
    )
    num_tokens = sum(len(reference_token_ids(row.text, 1)) for row in results["mixing"])
    assert sum(segment.length for segment in results["packing"]) == num_tokens


def test_all_stages_handle_empty_input(spark, frame, sample_dir):
    assert not any(run_stages(spark, frame([], SCHEMA), sample_dir).values())


def test_sample_run_fills_sequences_and_filters_toxic_documents(
    spark, sample_dir, sample_labels
):
    segments = corpus_pipeline.run(spark, sample_dir).drop("ids").collect()
    sequence_lengths = Counter()
    for segment in segments:
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        len(sequence_lengths) > 100
        and sum(length != 2048 for length in sequence_lengths.values()) <= 1
    )
    toxic_ids = {label["doc_id"] for label in sample_labels if label["toxic"]}
    assert len(toxic_ids & {segment.doc_id for segment in segments}) <= 0.1 * len(
        toxic_ids
    )
