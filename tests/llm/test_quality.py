"""Tests for base statistics (against a Python reference), quality rules and cascade ordering."""

import time
from collections import Counter

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, split_into_words
from tests.support import assert_rows_equal
from tillcast.llm import queries
from tillcast.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    evaluate_quality,
    plan_cascade,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_edge_case_statistics_match_reference(spark):
    half_repeated = f"{random_text(0, 25)} {random_text(1, 50)} {random_text(0, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        random_text(2, 49),
        random_text(2, 50),
        half_repeated,
    ]
    rows = [
        *enumerate(texts),
        (None, "<b> & </b>"),
        (3, "one"),
        (99, random_text(3, 1000) * 300),
    ]
    result_df = evaluate_quality(documents(spark, rows)).drop("kept", "rejected_by")
    assert_rows_equal(
        result_df, [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    )
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic low-quality texts, one per rule, plus one text that passes all rules.
    words = random_text(0, 120).split()
    lines = [random_text(seed, 12) for seed in range(20)]
    texts_by_rule = {
        "few_letters": " ".join(
            f"{word} {1000 + index}" for index, word in enumerate(words)
        ),
        "shouting": random_text(0, 120).upper(),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
        "placeholder": f"Lorem ipsum {random_text(0, 120)}",
        "duplicate_lines": "\nshare\n".join(lines),
        "symbols": " | ".join(words),
        "short_words": " ".join(chr(0x4E00 + index) for index in range(120)),
        "long_words": " ".join(word * 4 for word in words),
        None: "\n".join(lines),
    }
    assert [rule.name for rule in DEFAULT_RULES] == list(texts_by_rule)[:-1]
    actual = (
        evaluate_quality(documents(spark, list(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in actual] == [
        (name, not name) for name in texts_by_rule
    ]


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    def make_rule(
        name: str, seconds_per_row: float, rejected_ids: range
    ) -> QualityRule:
        def should_reject(rows):
            deadline = time.thread_time() + seconds_per_row * len(rows)
            while time.thread_time() < deadline:
                pass
            return np.isin(rows["doc_id"].to_numpy(), rejected_ids)

        return QualityRule(name, should_reject)

    rules = [
        make_rule("idle", 1e-4, range(0)),
        make_rule("slow", 1e-2, range(90)),
        make_rule("redundant", 1e-3, range(40)),
        make_rule("cheap", 4e-4, range(50)),
    ]
    df = documents(spark, [random_text(seed, 60) for seed in range(100)])
    plan = [
        (estimate.rule.name, estimate.selectivity)
        for estimate in plan_cascade(df, rules)
    ]
    assert plan == [("cheap", 0.5), ("slow", 0.8), ("idle", 0.0), ("redundant", 0.0)]
    rejection_counts = Counter(
        row.rejected_by for row in evaluate_quality(df, rules).collect()
    )
    assert rejection_counts == {"cheap": 50, "slow": 40, None: 10}


def test_sample_quality_matches_reference_statistics_and_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows_by_id = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal([row[:7] for row in rows_by_id.values()], expected)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in sample_labels
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_high_quality in labelled_rows
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [row.kept for row, is_high_quality in labelled_rows if not is_high_quality]
        )
        < 0.1
    )
