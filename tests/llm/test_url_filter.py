"""Test URL rules, hostname segmentation and naive Bayes classification. All URLs are synthetic."""

import math

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal
from tillcast.llm import queries
from tillcast.llm.segmentation import segment_names, viterbi
from tillcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

SCHEMA = "page_id long, url string, html string"
WORD_COUNTS = {
    "cheap": 20,
    "watches": 9,
    "watch": 12,
    "es": 1,
    "the": 90,
    "heap": 3,
    "c": 2,
    "a": 60,
}


def enumerate_segmentations(name: str):
    for end in range(1, len(name)):
        yield from ([name[:end], *rest] for rest in enumerate_segmentations(name[end:]))
    yield [name]


@pytest.mark.parametrize(
    "name", ["cheapwatches", "theheap", "xqcheapz", "a", "acacheap"]
)
def test_viterbi_finds_maximum_likelihood_segmentation(name):
    def likelihood(words: list[str]) -> float:
        return math.prod(
            WORD_COUNTS[w] / 201 if w in WORD_COUNTS else 10.0 ** -len(w) / 202
            for w in words
        )

    words = viterbi(name, WORD_COUNTS, 200)
    assert "".join(words) == name
    assert likelihood(words) / max(
        map(likelihood, enumerate_segmentations(name))
    ) == pytest.approx(1)


def test_segments_names_using_word_count_table(frame):
    names_df = frame([("cheapwatches",), ("cheapwatches",), ("zzz",)], "name string")
    segmented_df = segment_names(
        names_df, frame(WORD_COUNTS.items(), "word string, count long")
    )
    assert sorted(segmented_df.collect()) == [
        ("cheapwatches", ["cheap", "watches"]),
        ("zzz", ["zzz"]),
    ]


def test_parses_urls_and_applies_longest_matching_rule(frame):
    long_host = "a" * 5000 + ".com"
    cases = [
        (
            "https://WWW.Example.com/en/A?x=/1#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("x://net/es/1\n2#/fr/", "net", "/es/1\n2", "net/es/"),
        ("http://planet/fr/", "planet", "/fr/", None),
        ("http://É.org?u=http://a.com/", "É.org", "", None),
        (f"http://{long_host}/", long_host, "/", "com/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = [(index or None, url, None) for index, (url, *_) in enumerate(cases)] * 2
    actual = classify_urls(
        add_conflicting_columns(frame(rows, SCHEMA)), queries.URL_RULES
    ).collect()
    expected = [(index or None, *parts) for index, (_, *parts) in enumerate(cases)] * 2
    assert_rows_equal([row[:4] for row in actual], expected)
    verdicts_by_rule = {rule.name: [rule.verdict] for rule in queries.URL_RULES}
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, [ALLOW, BLOCK]) for row in actual
    )


def test_blocks_unseen_hosts_sharing_tokens_with_blocked_hosts(frame):
    html = "<p class='casinobonus'>Casino bonus, garden diary</p><script>bonuscasino</script>"
    names = ["casinobonus", "gardendiary", "gardendiary", "bonuscasino", "diarygarden"]
    pages_df = frame(
        [(i, f"http://{name}.test/7", html) for i, name in enumerate(names)], SCHEMA
    )
    rules = [UrlRule(BLOCK, "casinobonus.test"), UrlRule(ALLOW, "gardendiary.test")]
    actual = classify_urls(pages_df, rules).orderBy("page_id").collect()
    assert [row.verdict for row in actual] == [BLOCK, ALLOW, ALLOW, BLOCK, ALLOW]
    # The vocabulary size is 6. Blocked URLs have 4 tokens in total and allowed URLs have 8.
    odds = 1 / 2 * (2 / 10 / (1 / 14)) ** 2 * (2 / 10 / (3 / 14)) ** 2
    assert actual[3].block_probability == pytest.approx(odds / (1 + odds))


def test_only_rules_block_when_training_data_has_one_class(frame):
    pages_df = frame([(1, "http://a.test/", "a"), (2, "http://b.test/", "b")], SCHEMA)
    classified_df = classify_urls(pages_df, [UrlRule(BLOCK, "a.test")])
    assert_rows_equal(classified_df["page_id", "verdict"], [(1, BLOCK), (2, ALLOW)])


def test_empty_input_returns_no_verdicts(frame):
    assert classify_urls(frame([], SCHEMA), queries.URL_RULES).isEmpty()


def test_classifies_every_sample_page(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    assert len(actual) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert {row.verdict for row in actual if row.rule is None} == {ALLOW, BLOCK}
