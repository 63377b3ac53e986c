"""Allow or block pages by URL, using explicit rules with a classifier as the fallback.

Host names are segmented into words by a unigram model built from the pages' text. A multinomial
naive Bayes model is trained on the host words and path tokens of the URLs labelled by the rules,
and classifies the URLs that match no rule. A block on "cheapwatches.example" thus generalizes to
"watchescheap.example". All counts are computed over the full table and stay distributed.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    tanh,
    translate,
    when,
    zeroifnull,
)

from tillcast.errors import ConfigurationError
from tillcast.frames import require_columns
from tillcast.llm.runtime import stored
from tillcast.llm.segmentation import count_words, segment_names

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# DNS labels are limited to 63 characters; longer runs of letters are split into several matches.
_WORD_PATTERN = r"\p{L}{1,63}"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&\w++;"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ConfigurationError(
                f"A rule can {ALLOW} or {BLOCK}, but not {self.verdict}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path. The matching rule with the longest name applies."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for
    each input row.

    The host follows the first ``://``, with ASCII letters lowercased, and the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Ties between rules of equal length
    go to the first listed. ``word_counts`` (word, count) defaults to the counts from ``html``.

    The model needs examples of both verdicts; otherwise every probability is 0.5, which the default
    threshold allows. Each row is classified only by its URL, regardless of length or id, and a null
    page contributes no words. Other columns are ignored, and empty input produces empty output.
    """
    require_columns(pages, ["page_id", "url"], "the pages")
    if word_counts is None:
        require_columns(pages, ["html"], "the pages")
        word_counts = count_words(pages, regexp_replace("html", _MARKUP_PATTERN, " "))
    url = coalesce(col("url").cast("string"), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    urls = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("ruling", _match_longest_rule(rules))

    scores, prior = _compute_naive_bayes_log_odds(
        urls, stored(_tokenize_urls(urls, word_counts), "url-tokens")
    )
    for field in ("host", "path"):
        field_scores = scores.filter(col("field") == field).select("value", "score")
        urls = urls.join(field_scores.toDF(field, f"{field}_score"), field, "left")
    log_odds = prior + zeroifnull("host_score") + zeroifnull("path_score")
    probability = F.round((1 + tanh(log_odds / 2)) / 2, 9)
    prediction = when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return urls.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", prediction).alias("verdict"),
        probability.alias("block_probability"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=lambda rule: -len(rule.name))), no_match
    )


def _verdict_counts() -> list[Column]:
    return [
        count_if(col("ruling.verdict") == name).alias(name) for name in (ALLOW, BLOCK)
    ]


def _tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return one row per ``token`` of each distinct host and path, with URL counts by verdict."""
    hosts, paths = (
        urls.groupBy(field).agg(*_verdict_counts()) for field in ("host", "path")
    )
    names = hosts.withColumn(
        "name", explode(regexp_extract_all("host", lit(_WORD_PATTERN), 0))
    )
    # Spark can only split a skewed join key like "com" across tasks against a materialized table.
    host_words = names.join(
        stored(segment_names(names, word_counts), "host-words"), "name"
    )
    # Normalize all numbers to a single token, since they are mostly ids.
    normalized_path = regexp_replace(lower("path"), "[0-9]+", "0")
    path_tokens = regexp_extract_all(normalized_path, lit(r"\p{L}+|0"), 0)
    path_words = paths.withColumn("words", path_tokens)

    def explode_tokens(df: DataFrame, field: str) -> DataFrame:
        value = col(field).alias("value")
        token = explode("words").alias("token")
        return df.select(lit(field).alias("field"), value, token, ALLOW, BLOCK)

    return explode_tokens(host_words, "host").union(explode_tokens(path_words, "path"))


def _compute_naive_bayes_log_odds(
    urls: DataFrame, tokens: DataFrame
) -> tuple[DataFrame, float]:
    """Return each host's and path's contribution to the block log odds, and the prior log odds.

    Counts use Laplace (add-one) smoothing. Tokens that appear in no rule-labelled URL are ignored.
    """
    sums = [F.sum(name).alias(name) for name in (ALLOW, BLOCK)]
    counts = (
        tokens.groupBy("field", "token").agg(*sums).filter(col(ALLOW) + col(BLOCK) > 0)
    )
    counts = stored(counts, "url-token-counts")
    num_allowed, num_blocked = urls.agg(*_verdict_counts()).first()
    log_likelihood_ratio, prior = lit(0.0), 0.0
    if num_allowed and num_blocked:
        totals = counts.agg(*sums, count("*").alias("vocabulary")).fillna(0).first()
        log_p_allow, log_p_block = (
            log((col(name) + 1) / (totals[name] + totals.vocabulary))
            for name in (ALLOW, BLOCK)
        )
        log_likelihood_ratio = log_p_block - log_p_allow
        prior = math.log(num_blocked / num_allowed)
    weights = counts.select("field", "token", log_likelihood_ratio.alias("evidence"))
    weighted_tokens = tokens.join(weights, ["field", "token"])
    return (
        weighted_tokens.groupBy("field", "value").agg(F.sum("evidence").alias("score")),
        prior,
    )
