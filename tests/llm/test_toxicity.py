"""Test the subword toxicity classifier's accuracy on unseen documents."""

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillcast.frames import small_frame
from tillcast.llm import queries
from tillcast.llm.toxicity import (
    NGRAM_SIZES,
    Training,
    drop_toxic,
    score_toxicity,
    hash_char_ngrams,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used only for testing.
INSULTS = ["snarglefitz", "blorpwhistle", "grumbuzzard"]


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{random_text(seed, 30)} {insult}, {random_text(-seed, 30)} {insult}!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(i, INSULTS[i % 3]) if i % 4 == 0 else random_text(i, 60)
        for i in range(200)
    ]
    labels = [
        (i, int(i % 4 == 0))
        for i in range(200 + len(EDGE_CASE_TEXTS))
        if i < 200 or i % 4
    ]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (9999, 1)]
    return train_toxicity_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        small_frame(spark, labels, LABEL_SCHEMA),
    )


def test_hash_bucket_overlap_matches_char_ngram_overlap():
    def ngrams(word: str) -> set[str]:
        padded = f" {word} "
        return {
            padded[i : i + n] for n in NGRAM_SIZES for i in range(len(padded) - n + 1)
        }

    word_indices, buckets = hash_char_ngrams(pa.array(["«Größer!»", "größe", "an"]))
    first, second, third = (set(buckets[word_indices == index]) for index in range(3))
    assert [*map(len, (first, second, third))] == [
        len(ngrams("größer")),
        len(ngrams("größe")),
        1,
    ]
    assert len(first & second) == len(ngrams("größer") & ngrams("größe"))


def test_separates_unseen_misspelled_insults_from_clean_text(model):
    misspellings = ["snarglefitzes", "BLORPWHISTEL", "grumbuzard", "sn4rglefitz"]
    toxic_scores = model.scores(
        pa.array(
            [make_toxic_text(1000 + i, word) for i, word in enumerate(misspellings)]
        )
    )
    clean_scores = model.scores(
        pa.array([random_text(2000 + seed, 60) for seed in range(100)])
    )
    assert min(toxic_scores.to_pylist()) > 0.3 > max(clean_scores.to_pylist())


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    toxic_text = make_toxic_text(5, INSULTS[0])
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            random_text(7, 300_000),
            (None, "fine"),
            *[(50, toxic_text)] * 2,
        ],
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert (
        filtered_df["doc_id", "score"].collect()
        == docs_df["doc_id", "score"].collect()[:-2]
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_score_is_low_without_toxic_training_examples(spark, frame, labels):
    model = train_toxicity_model(
        documents(spark, ["some text"] * len(labels)), frame(labels, LABEL_SCHEMA)
    )
    assert model.scores(pa.array(["some text"]))[0].as_py() < 0.05


def test_predicts_base_rate_without_informative_ngrams(spark, frame):
    labels_df = frame([(i, int(i < 1)) for i in range(5)], LABEL_SCHEMA)
    model = train_toxicity_model(
        documents(spark, list("abcde")), labels_df, Training(sample_size=5)
    )
    assert model.scores(pa.array(["z"]))[0].as_py() == pytest.approx(0.2, abs=0.02)


def test_recall_and_precision_on_held_out_sample(spark, sample_dir, sample_labels):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    labeled_scores = [(scores[row["doc_id"]], row["toxic"]) for row in sample_labels]
    outcomes = [(row.predicted, label) for row, label in labeled_scores if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.7
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
