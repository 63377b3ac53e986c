"""Tests for source mixing: targets match iterative redistribution and schedules are uniform."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpus import random_text, add_conflicting_columns, split_into_words
from tests.support import get_physical_plan
from tillcast.errors import ConfigurationError
from tillcast.llm import queries
from tillcast.llm.mixing import MixSettings, golden_step, mix_documents, plan_mix

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "hot", "b", "Z", "é", None]
ROWS = [(i, random_text(i, 5 + i % 40), SOURCES[i % 7]) for i in range(90)]
ROWS += [
    (100, None, "wordless"),
    (101, " ", "b"),
    (102, random_text(0, 3000), "hot"),
    (103, "a b", ""),
]
ROWS += [(None, "no id at all", "b"), ROWS[3], (3, "the same id", "b")]


def reference_targets(sizes: dict, budget: float = 1.5) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = dict(zip(sources, cycle([3, 1, 2]))), {}
    while True:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name in weights if scale * weights[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= {name: 2 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_targets_are_met(rows: list, sizes: dict) -> None:
    targets = reference_targets(sizes)
    sampled_words = Counter()
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def count_words_by_source(rows) -> dict:
    word_counts = defaultdict(int)
    for _, text, source in rows:
        word_counts[source] += len(split_into_words(text))
    return word_counts


@pytest.mark.parametrize("slots", [1, 2, 6, 610, 1000, 30_030, 65_536])
def test_golden_step_has_low_discrepancy_for_every_prefix(slots):
    assert math.gcd(golden_step(slots), slots) == 1
    points = np.arange(slots) * golden_step(slots) % slots
    for boundary in (slots // 7, slots // 3, slots // 2):
        expected = np.arange(1, slots + 1) * boundary / slots
        assert np.abs(np.cumsum(points < boundary) - expected).max() < 5


def test_edge_case_rows_meet_targets_with_evenly_interleaved_sources(frame):
    settings = MixSettings((3, 1, 2), budget=1.5, max_epochs=2, block_words=16)
    mix = plan_mix(add_conflicting_columns(frame(ROWS, SCHEMA)), settings)
    rows = mix.documents.collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    assert_targets_are_met(rows, count_words_by_source(ROWS))

    slot_sizes, slot_sources = Counter(), {}
    for segment in mix.schedule.orderBy("slot", "slot_offset").collect():
        assert segment.slot_offset == slot_sizes[segment.slot]
        assert slot_sources.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.words
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(num_words != 16 for num_words in slot_sizes.values()) <= len(
        count_words_by_source(ROWS)
    )
    for source in set(slot_sources.values()):
        source_mask = np.array([name == source for name in slot_sources.values()])
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_mixing_drops_truncates_or_repeats_documents(frame):
    rows = [(i, f" {random_text(i, 10)}\n", "abc"[i // 10]) for i in range(30)]
    rows += [(None, "x y", None)] * 2
    df = add_conflicting_columns(
        frame(rows, SCHEMA).selectExpr("*", "length(text) AS n_chars")
    )
    mixed_df = mix_documents(
        df, MixSettings({"a": 165, "b": 37, None: 50}, 210 / 304, max_epochs=2)
    )
    assert mixed_df.columns == df.columns
    actual = mixed_df.collect()
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert count_words_by_source(row[:3] for row in actual) == {
        "a": 165,
        "b": 37,
        None: 8,
    }
    assert all(texts[row.doc_id].startswith(row.text) for row in actual)
    assert sum(row.text != texts[row.doc_id] for row in actual) == 2
    assert all(row.n_chars == len(row.text) and row.plan == "mine" for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_schedule(frame, rows):
    mix = plan_mix(frame(rows, SCHEMA), queries.MIX_SETTINGS)
    assert mix.schedule.isEmpty()
    assert [row[:5] for row in mix.documents.collect()] == [(1, 0, 0, 0.0, 0)] * len(
        rows
    )


def test_rejects_negative_weight():
    with pytest.raises(ConfigurationError):
        MixSettings({"a": -1})


def test_sample_mix_meets_targets_deterministically_without_python_udfs(
    spark, cluster_like, sample_dir
):
    result_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")[
        "doc_id", "text", "source"
    ]
    rows = result_df.collect()
    assert_targets_are_met(rows, count_words_by_source(df.collect()))
    assert sorted(queries.source_mix(cluster_like, sample_dir).collect()) == sorted(
        rows
    )
