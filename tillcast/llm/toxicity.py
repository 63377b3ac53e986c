"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that mean to a probability. The embeddings and softmax are trained jointly. A misspelled
or inflected word shares most n-grams with the form seen in training, so it gets a similar vector.

An insult may be one word in a hundred, so with mean pooling its signal is lost in the noisy weights
of the other words. Only the n-grams most strongly associated with toxic texts therefore get an
embedding. All others contribute a zero vector to the mean.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from tillcast.frames import require_columns
from tillcast.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    batch_chunks,
    lengths_to_offsets,
    distinct_counts,
    concat_ranges,
    text_chunks,
)
from tillcast.llm.columns import ids_and_texts, readable_text
from tillcast.llm.runtime import Batches, map_batches, ship_package
from tillcast.llm.shingles import shingle_sets
from tillcast.session import materialize, get_shuffle_partitions
from tillcast.sources.workspace import staged

NGRAM_SIZES = range(4, 7)
BUCKET_BITS = 22
# Pad each bag with zero vectors so that one word resembling a toxic term can't flag a short text.
PADDING_NGRAMS = 1000
# Cap on each n-gram's count per text during vocabulary selection.
MAX_VOTES = 8

_STRIP_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Materializing all n-grams takes about 100 bytes of memory per byte of text.
_TRAINING_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Training:
    """Training configuration for the classifier.

    Training uses the full text of at most ``sample_size`` labelled documents, sampled by a hash of
    their ids, and learns at most ``vocabulary_size`` embeddings. The optimizer receives at most
    ``max_entries`` n-gram counts, taken as whole documents in hash order.
    """

    sample_size: int = 20_000
    vocabulary_size: int = 2048
    max_entries: int = 2_000_000
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.05
    decay: float = 0.03
    seed: int = 0


class NgramBags(NamedTuple):
    """A sparse COO matrix: n-gram ``slots[i]`` has frequency ``shares[i]`` in text ``rows[i]``."""

    rows: np.ndarray
    slots: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected hash ``buckets``, their ``embeddings`` and a binary softmax."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each non-null text is toxic."""
        # The logits are linear in the embeddings, so n-grams can be projected before averaging.
        contrast = np.array([-1.0, 1.0])
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ self.weights @ contrast
        means = [np.empty(0)]
        for words in map(Words.of, text_chunks(texts)):
            word_idx, buckets = hash_char_ngrams(words.vocabulary)
            vocab_size = len(words.vocabulary)
            num_ngrams = (
                words.total(np.bincount(word_idx, minlength=vocab_size))
                + PADDING_NGRAMS
            )
            means.append(
                words.total(np.bincount(word_idx, margins[buckets], vocab_size))
                / num_ngrams
            )
        return pa.array(
            (1 + np.tanh((np.concatenate(means) + self.bias @ contrast) / 2)) / 2
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``toxic`` value in ``labels`` is 1 or 0.

    Null labels and labels with no matching document are ignored; conflicting labels resolve to
    toxic. Most duplicates and near-duplicates are removed. With only one class, the model predicts
    the smoothed class prior for every text; with no labels, it predicts a score near 0.
    """
    require_columns(labels, ["doc_id", "toxic"], "the labels")
    with staged(
        _sample_training_examples(ids_and_texts(documents), labels, config)
    ) as examples:
        class_counts = dict(examples.groupBy("toxic").count().collect())
        num_clean = class_counts.get(0, 0)
        num_toxic = class_counts.get(1, 0)
        if not (num_clean and num_toxic):
            bias = np.log([num_clean + 1, num_toxic + 0.01])
            return ToxicityModel(
                np.empty(0, np.int64), np.empty((0, 1)), np.zeros((1, 2)), bias
            )
        buckets, relevance = _select_vocabulary(examples, config)
        bags, targets = _collect_bags(examples, buckets, config)
    return ToxicityModel(
        buckets, *fit_embeddings_and_classifier(bags, targets, relevance, config)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with a toxicity score from 0 to 1, based only on text.

    A text that is null or has no words gets the bias-only score. Rows are scored independently and
    in full, so long texts, duplicate rows, null ids and empty tables need no special handling.
    """
    return documents.withColumn("score", _toxicity_score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.filter(_toxicity_score(documents, model) < threshold)


def hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram, in order.

    Words are lowercased, stripped of surrounding punctuation, and padded with a space on each side.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(words), _STRIP_PUNCTUATION)
    lengths = pc.utf8_length(normalized).to_numpy() + 2
    padded = (
        " "
        + "  ".join(normalized.to_numpy(zero_copy_only=False))
        + " " * NGRAM_SIZES.stop
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_idx = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = np.cumsum(lengths)[word_idx] - np.arange(len(word_idx))

    hashes = np.zeros(len(word_idx), np.uint64)
    buckets = np.empty((len(word_idx), len(NGRAM_SIZES)), np.int32)
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes + code_points[size - 1 :][: len(hashes)]) * ODD_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets[:, size - NGRAM_SIZES.start] = hashes >> 64 - BUCKET_BITS
    is_valid = remaining_chars[:, None] >= np.array(NGRAM_SIZES)
    valid_counts = np.clip(remaining_chars - NGRAM_SIZES.start + 1, 0, len(NGRAM_SIZES))
    return np.repeat(word_idx, valid_counts), buckets[is_valid]


def fit_embeddings_and_classifier(
    bags: NgramBags, targets: np.ndarray, relevance: np.ndarray, config: Training
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, softmax weights and bias with Adam on L2-regularized cross-entropy.

    Each embedding is scaled by its n-gram's ``relevance``, so weakly supported ones stay small.
    """
    rng = np.random.default_rng(config.seed)
    scales = relevance * PADDING_NGRAMS
    inputs = bags.shares * scales[bags.slots]
    embeddings = rng.normal(0, 0.01, (len(scales), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.zeros(2)
    parameters = embeddings, weights, bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    contrast = np.array([-1.0, 1.0])

    for step in range(1, config.steps + 1):
        margins = (embeddings @ weights @ contrast)[bags.slots] * inputs
        logits = np.bincount(bags.rows, margins, len(targets)) + bias @ contrast
        errors = (1 + np.tanh(logits / 2)) / 2 - targets
        ngram_gradients = np.bincount(
            bags.slots, errors[bags.rows] * inputs, len(scales)
        )
        gradients = (
            np.outer(ngram_gradients, weights @ contrast) + config.decay * embeddings,
            np.outer(ngram_gradients @ embeddings, contrast) + config.decay * weights,
            errors.sum() * contrast,
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
            param -= config.learning_rate * first_moment / (1 - 0.9**step) / rms
    return embeddings * scales[:, None], weights, bias


def _toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    require_columns(documents, ["text"], "the documents")
    ship_package(documents.sparkSession)

    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    return arrow_udf(predict_toxicity, "double")(readable_text())


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width=5)
    return pa.array(
        [int(hashes[0]) >> 1 if len(hashes) else 0 for hashes in sets], pa.int64()
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, config: Training
) -> DataFrame:
    """Sample texts with ``toxic`` and ``draw``, deduplicated by minimum shingle hash per class."""
    ship_package(texts.sparkSession)
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
        .orderBy("draw")
        .limit(config.sample_size)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", arrow_udf(_min_shingle_hashes, "long")("text"))
        .groupBy("family", "toxic")
        .agg(F.min(struct("draw", "text")).alias("first"))
        .select("toxic", "first.*")
        .repartition(get_shuffle_partitions(texts.sparkSession))
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and n-gram count for each distinct (text, bucket) pair."""
    words = Words.of(texts)
    word_idx, buckets = hash_char_ngrams(words.vocabulary)
    sizes = np.bincount(word_idx, minlength=len(words.vocabulary))
    text_buckets = buckets[
        concat_ranges(lengths_to_offsets(sizes)[words.ids], sizes[words.ids])
    ]
    keys, counts = distinct_counts(
        np.repeat(words.owners, sizes[words.ids]) << 32 | text_buckets
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _count_votes(batches: Batches) -> Batches:
    votes = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for chunk in batch_chunks(batches, _TRAINING_CHUNK_BYTES):
        rows, buckets, counts = _count_ngrams(chunk["text"])
        flat_idx = chunk["toxic"].to_numpy()[rows] << BUCKET_BITS | buckets
        np.add.at(
            votes.ravel(), flat_idx, np.minimum(counts, MAX_VOTES).astype(np.int32)
        )
    seen = np.flatnonzero(votes[0] | votes[1])
    yield pa.record_batch(
        {"bucket": seen, "clean": votes[0, seen], "toxic": votes[1, seen]}
    )


def _select_vocabulary(
    examples: DataFrame, config: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxicity, in ascending order, and their relevance.

    Buckets are ranked by the Wilson lower bound on the fraction of their occurrences that are in
    toxic texts. The bound is high only if that fraction is large and has enough observations.
    """
    votes = materialize(
        map_batches(examples, _count_votes, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(col("clean") + col("toxic")).alias("all"),
        )
    )
    toxic, total = col("toxic"), col("all")
    base_rate = votes.agg(zeroifnull(F.sum(toxic) / F.sum(total))).first()[0]
    # Wilson score interval with z = 2.
    lower_bound = (toxic + 2 - 2 * sqrt(toxic * (1 - toxic / total) + 1)) / (total + 4)
    top_buckets = (
        votes.select("bucket", (lower_bound - base_rate).alias("excess"))
        .filter("excess > 0")
        .orderBy(desc("excess"), "bucket")
        .take(config.vocabulary_size)
    )
    buckets, excess = np.array(sorted(top_buckets)).reshape(-1, 2).T
    return buckets.astype(np.int64), (excess / excess.max(initial=0)) ** 4


def _to_bags(vocabulary: np.ndarray, batches: Batches) -> Batches:
    for chunk in batch_chunks(batches, _TRAINING_CHUNK_BYTES):
        rows, buckets, counts = _count_ngrams(chunk["text"])
        frequencies = counts / (np.bincount(rows, counts) + PADDING_NGRAMS)[rows]
        in_vocab = np.isin(buckets, vocabulary, kind="table")
        offsets = lengths_to_offsets(
            np.bincount(rows[in_vocab], minlength=len(chunk))
        ).astype(np.int32)
        vocab_idx = np.searchsorted(vocabulary, buckets[in_vocab]).astype(np.int32)
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "toxic": chunk["toxic"],
                "slots": pa.ListArray.from_arrays(offsets, vocab_idx),
                "shares": pa.ListArray.from_arrays(
                    offsets, frequencies[in_vocab].astype(np.float32)
                ),
            }
        )


def _collect_bags(
    examples: DataFrame, vocabulary: np.ndarray, config: Training
) -> tuple[NgramBags, np.ndarray]:
    schema = "draw long, toxic int, slots array<int>, shares array<float>"
    with staged(map_batches(examples, partial(_to_bags, vocabulary), schema)) as bags:
        sample_keys, sizes = np.array(
            sorted(bags.select("draw", F.size("slots")).collect())
        ).T
        num_docs = max(
            1, np.searchsorted(np.cumsum(sizes), config.max_entries, "right")
        )
        table = (
            bags.filter(col("draw") <= int(sample_keys[num_docs - 1]))
            .toArrow()
            .sort_by("draw")
        )
    vocab_idx, frequencies = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "shares")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["slots"]).to_numpy()
    )
    return NgramBags(rows, vocab_idx, frequencies), table["toxic"].to_numpy()
