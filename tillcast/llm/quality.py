"""Document quality rules, applied as a short-circuit cascade.

Base statistics and base checks run on every document. Documents that pass go through the rules,
and each rule evaluates only those that passed all earlier rules. Each rule's cost and rejection
rate are estimated from a sample, and rules run in descending order of rejections per second. The
order affects runtime and which rule a rejection is attributed to, never whether a document is kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillcast.llm.arrays import Words, batch_chunks, dense_ids, distinct_counts
from tillcast.llm.columns import ids_and_texts
from tillcast.llm.runtime import Batches, map_batches

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BULLET = r"(?:^|\n) *[-*•‣◦] [^\n]*"
_ELLIPSIS = r"(?:\.\.\.|…) *(?:\n|$)"


@dataclass(frozen=True)
class QualityRule:
    """A named rule. ``rejects`` maps a batch of ``text`` and base statistics to a rejection mask."""

    name: str
    rejects: Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU seconds per document and its rejection rate on the sampled rows that reach it."""

    rule: QualityRule
    cost: float
    selectivity: float


def _per_word(statistic: str, batch: pa.RecordBatch) -> np.ndarray:
    return batch[statistic].to_numpy() / batch["n_words"].to_numpy()


def _count_matches(pattern: str, batch: pa.RecordBatch) -> np.ndarray:
    return pc.count_substring_regex(batch["text"], pattern).to_numpy()


def _exceeds_line_fraction(
    count: np.ndarray, max_fraction: float, batch: pa.RecordBatch
) -> np.ndarray:
    # Allow one extra line, since a single line is a large fraction of a short text.
    return (
        np.asarray(count)
        > max_fraction * _count_matches(r"[^\x20\x09-\x0D][^\n]*", batch) + 1
    )


def _matching_word_fraction(pattern: str, batch: pa.RecordBatch) -> np.ndarray:
    words = Words.of(batch["text"])
    return (
        words.total(pc.match_substring_regex(words.vocabulary, pattern)) / words.counts
    )


# Thresholds adapted from Rae et al. (2021), excluding the language-specific rules.
DEFAULT_RULES = (
    QualityRule(
        "few_letters", lambda batch: _matching_word_fraction(r"\pL", batch) < 0.7
    ),
    QualityRule(
        "shouting",
        lambda batch: _matching_word_fraction(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$", batch)
        > 0.5,
    ),
    QualityRule(
        "bullet_list",
        lambda batch: _exceeds_line_fraction(
            _count_matches(_BULLET, batch), 0.8, batch
        ),
    ),
    QualityRule(
        "teasers",
        lambda batch: _exceeds_line_fraction(
            _count_matches(_ELLIPSIS, batch), 0.3, batch
        ),
    ),
    QualityRule(
        "placeholder", lambda batch: _count_matches("(?i)lorem ipsum", batch) > 0
    ),
    QualityRule(
        "duplicate_lines",
        lambda batch: _exceeds_line_fraction(batch["n_dup_lines"], 0.3, batch),
    ),
    QualityRule("symbols", lambda batch: _per_word("n_symbols", batch) > 0.1),
    QualityRule("short_words", lambda batch: _per_word("word_chars", batch) < 2),
    QualityRule("long_words", lambda batch: _per_word("word_chars", batch) > 12),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_size: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, base statistics, ``base_failed``, ``kept`` and ``rejected_by`` per row.

    ``word_chars`` counts code points in words and ``n_symbols`` counts ``SYMBOLS`` matches.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated word trigrams. A text fails the base checks if it has fewer than 50
    words or more than half of them are repeated. For a document that passes the base checks,
    ``rejected_by`` names the rule that rejected it, if any.

    Null text is treated as empty and fails the base checks. Rows are evaluated independently and
    in full, regardless of length or id. Other columns are ignored, and empty input returns an
    empty result.
    """
    cascade = [
        estimate.rule for estimate in plan_cascade(documents, rules, sample_size)
    ]
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    schema = f"doc_id long, {stats_schema}, base_failed boolean, kept boolean, rejected_by string"
    return map_batches(
        ids_and_texts(documents), partial(_apply_cascade, cascade), schema
    )


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_size: int = 2000,
) -> list[RuleEstimate]:
    """Profile rules on about ``sample_size`` documents and order them by rejection rate per cost.

    Rejection rates count only documents that pass the preceding rules, so redundant rules rank
    lower. Rules that reject nothing come last, cheapest first.
    """
    if not rules:
        return []
    texts = ids_and_texts(documents)
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    profiles = map_batches(
        sample,
        partial(_profile_rules, rules),
        "rejected array<boolean>, seconds array<double>",
    )
    seconds_per_rule = array(
        *[F.sum(col("seconds")[index]) for index in range(len(rules))]
    )
    # Collect one row per combination of rule results, so the size is bounded by the sample.
    outcomes = (
        profiles.groupBy("rejected").agg(F.count("*"), seconds_per_rule).collect()
    )
    if not outcomes:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]

    rejection_matrix, remaining_counts, cpu_seconds = map(np.array, zip(*outcomes))
    costs = np.maximum(cpu_seconds.sum(axis=0) / remaining_counts.sum(), 1e-12)
    plan, candidates = [], list(range(len(rules)))
    while candidates:
        rejection_rates = (
            remaining_counts @ rejection_matrix / max(remaining_counts.sum(), 1)
        )
        best = max(
            candidates,
            key=lambda index: (rejection_rates[index] / costs[index], -costs[index]),
        )
        plan.append(
            RuleEstimate(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        candidates.remove(best)
        remaining_counts = remaining_counts * ~rejection_matrix[:, best]
    return plan


def _profile_rules(rules: Sequence[QualityRule], batches: Batches) -> Batches:
    for chunk in batch_chunks(batches):
        batch = _with_statistics(chunk)
        if not len(batch := batch.filter(~_fails_base_checks(batch))):
            continue
        rejection_masks, seconds_per_doc = [], []
        for rule in rules:
            start_time = time.thread_time()
            rejection_masks.append(np.asarray(rule.rejects(batch), bool))
            seconds_per_doc.append((time.thread_time() - start_time) / len(batch))
        yield pa.record_batch(
            {
                "rejected": np.transpose(rejection_masks).tolist(),
                "seconds": [seconds_per_doc] * len(batch),
            }
        )


def _apply_cascade(cascade: Sequence[QualityRule], batches: Batches) -> Batches:
    for chunk in batch_chunks(batches):
        batch = _with_statistics(chunk)
        base_failed = _fails_base_checks(batch)
        keep_mask = ~base_failed
        rejected_by = np.full(len(batch), None)
        for rule in cascade:
            if not keep_mask.any():
                break
            rejected_indices = np.flatnonzero(keep_mask)[
                np.asarray(rule.rejects(batch.filter(keep_mask)), bool)
            ]
            keep_mask[rejected_indices], rejected_by[rejected_indices] = (
                False,
                rule.name,
            )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *STATISTICS)}
            | {"base_failed": base_failed, "kept": keep_mask}
            | {"rejected_by": pa.array(rejected_by, pa.string())}
        )


def _fails_base_checks(batch: pa.RecordBatch) -> np.ndarray:
    n_words = batch["n_words"].to_numpy()
    n_repeat_words = batch["n_repeat_words"].to_numpy()
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _with_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    statistics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": _count_matches(SYMBOLS, batch),
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": _count_repeated_words(words),
    }
    for name, values in statistics.items():
        batch = batch.append_column(name, pa.array(values.astype(np.int64)))
    return batch


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    doc_indices = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy())
    line_keys, counts = distinct_counts(
        (doc_indices << 32 | dense_ids(lines.flatten()))[has_word]
    )
    return np.bincount(line_keys >> 32, counts - 1, len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    # Build n-gram ids one word at a time, starting from the document index, so ids never collide.
    ngram_ids = words.owners[starts]
    for shift in range(REPEAT_WINDOW):
        ngram_ids = dense_ids(ngram_ids << 32 | words.ids[starts + shift])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
