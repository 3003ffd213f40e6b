"""Allow or block web pages by URL, using rules with a word-based classifier as the fallback.

The host and path are split into letter runs ("names"), which are segmented into words. Multinomial
naive Bayes classifies URLs that match no rule. The rules, lexicon and model are all tables, and
each distinct address and name is processed once, so any amount of host skew is tolerated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    exp,
    explode,
    isnotnull,
    left,
    length,
    lit,
    log,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
)

from aislerank.execution import (
    MeasuredFrame,
    checkpoint,
    checkpoint_columnar,
    materialize,
)
from aislerank.llm.frames import skew_aware_join, unwrap_struct, wrap_in_struct
from aislerank.llm.segmentation import Lexicon, extract_letter_runs, segment_names

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Log odds are summed as decimals so that a verdict cannot depend on the summation order.
_DECIMAL_TYPE = "decimal(18, 9)"


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes model with `prior` log odds of blocking and an additive `weight` per `word`."""

    lexicon: Lexicon
    prior: float
    weights: MeasuredFrame


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first "://" to "/", "?" or "#"; empty if absent."""
    host = coalesce(regexp_extract(url, _URL_PATTERN, 1), lit(""))
    return translate(host, _UPPERCASE, _UPPERCASE.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to "?" or "#"; empty if the URL has no host part."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def _address_column() -> Column:
    return concat(extract_host("url"), extract_path("url")).alias("address")


def label_by_keywords(
    pages_df: DataFrame, lexicon: Lexicon, keywords: Sequence[str]
) -> DataFrame:
    """Return each row's `url` with a weak label, `verdict`, for training without labelled data.

    The label is "block" if any word in the address is one of the lowercase keywords. A classifier
    trained on these labels also learns co-occurring words (McCallum and Nigam, 1999).
    """
    urls_df = pages_df.select("url", _address_column())
    occurrences_df, segmented_df = _tokenize_addresses(
        urls_df.select("address").distinct(), lexicon
    )
    matched_df = segmented_df.where(
        exists("words", lambda word: word.isin(list(keywords)))
    )
    flagged_names = materialize(matched_df.select("name", lit(BLOCK).alias("verdict")))
    blocked_df = (
        skew_aware_join(occurrences_df, flagged_names, "name")
        .where(isnotnull("verdict"))
        .drop("name")
        .distinct()
    )
    labelled_df = skew_aware_join(urls_df, materialize(blocked_df), "address")
    return labelled_df.select("url", coalesce("verdict", lit(ALLOW)).alias("verdict"))


def fit_url_classifier(
    labelled_df: DataFrame, lexicon: Lexicon, smoothing: float = 1.0
) -> UrlClassifier:
    """Fit naive Bayes on `url` word counts per `verdict`, with additive `smoothing`.

    Rows whose verdict is neither "allow" nor "block" are ignored, null URLs contribute only to the
    prior, and duplicate rows are each counted. Empty input gives even odds for every URL.
    """
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive: {smoothing}")
    classes = ALLOW, BLOCK
    total_exprs = {label: f"coalesce(sum({label}), 0)" for label in classes}
    address_counts = materialize(
        labelled_df.where(col("verdict").isin(*classes))
        .groupBy(_address_column())
        .agg(*(count_if(col("verdict") == label).alias(label) for label in classes)),
        **total_exprs,
    )
    sum_exprs = [F.sum(label).alias(label) for label in classes]
    occurrences_df, segmented_df = _tokenize_addresses(address_counts.frame, lexicon)
    words_df = occurrences_df.groupBy("name").agg(*sum_exprs).join(segmented_df, "name")
    word_counts = materialize(
        words_df.withColumn("word", explode("words")).groupBy("word").agg(*sum_exprs),
        **total_exprs,
    )

    def log_likelihood(label: str) -> Column:
        return log(
            (col(label) + smoothing)
            / (word_counts.metrics[label] + smoothing * word_counts.rows)
        )

    weight = (
        (log_likelihood(BLOCK) - log_likelihood(ALLOW))
        .cast(_DECIMAL_TYPE)
        .alias("weight")
    )
    prior = math.log(
        (address_counts.metrics[BLOCK] + 1) / (address_counts.metrics[ALLOW] + 1)
    )
    return UrlClassifier(
        lexicon, prior, word_counts.narrowed(word_counts.frame.select("word", weight))
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, classifier: UrlClassifier
) -> DataFrame:
    """Add the `host` and `path` of `url`, the matching `rule`, `block_chance` and the `verdict`.

    `rules_df` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule wins, with ties going to the longer host,
    then to "block". If no rule matches, a page is blocked when the classifier's `block_chance`
    exceeds 0.5. Out-of-vocabulary words are ignored.

    A URL that is null or lacks "://" has an empty host and path, so only the prior applies. URLs
    are never truncated, and duplicate rows get the same result. Rules without a host or a valid
    verdict are ignored, and a null rule path is treated as empty. Empty input gives an empty
    result. Added columns overwrite input columns of the same name, and all others pass through.
    """
    parsed_df = wrap_in_struct(
        pages_df, host=extract_host("url"), path=extract_path("url")
    )
    parsed_df = parsed_df.withColumn("address", concat("host", "path"))
    addresses_df = checkpoint_columnar(parsed_df.select("host", "path").distinct())
    addresses_df = addresses_df.withColumn("address", concat("host", "path"))
    signals_df = (
        _match_rules(addresses_df, rules_df)
        .unionByName(
            _compute_name_weights(addresses_df, classifier), allowMissingColumns=True
        )
        .groupBy("address")
        .agg(F.max("fit").alias("fit"), F.sum("weight").cast("double").alias("weight"))
    )
    best_match_df = signals_df.select(
        "address", "fit.rule", col("fit.verdict").alias("ruled"), "weight"
    )
    log_odds = coalesce("weight", lit(0.0)) + classifier.prior
    classified_df = skew_aware_join(
        parsed_df, materialize(best_match_df), "address"
    ).withColumns(
        {
            "block_chance": 1 / (1 + exp(-log_odds)),
            "verdict": coalesce("ruled", when(log_odds > 0, BLOCK).otherwise(ALLOW)),
        }
    )
    return unwrap_struct(
        classified_df, "host", "path", "rule", "verdict", "block_chance"
    )


def _tokenize_addresses(
    addresses_df: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, DataFrame]:
    """Return the rows exploded by each `name` in `address`, and distinct names with their `words`."""
    occurrences_df = checkpoint_columnar(
        addresses_df.withColumn("name", explode(extract_letter_runs("address")))
    )
    return occurrences_df, segment_names(
        checkpoint(occurrences_df.select("name").distinct()), lexicon
    )


def _compute_name_weights(
    addresses_df: DataFrame, classifier: UrlClassifier
) -> DataFrame:
    """Return one row per name in each `address`, with the total `weight` of that name's words."""
    occurrences_df, segmented_df = _tokenize_addresses(
        addresses_df.select("address"), classifier.lexicon
    )
    words_df = checkpoint(segmented_df.select("name", explode("words").alias("word")))
    weighted_df = skew_aware_join(words_df, classifier.weights, "word")
    name_weights = materialize(
        weighted_df.groupBy("name").agg(F.sum("weight").alias("weight"))
    )
    return skew_aware_join(occurrences_df, name_weights, "name").select(
        "address", "weight"
    )


def _match_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per `address` and matching rule. The highest `fit` takes precedence.

    Candidate prefixes are generated only at the path lengths used by a domain's rules, so a host
    with a million rules adds no more rows than a host with one rule of each length.
    """
    valid_rules_df = rules_df.where(
        isnotnull("host") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        translate("host", _UPPERCASE, _UPPERCASE.lower()).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    domains = materialize(
        valid_rules_df.groupBy("domain").agg(
            collect_set(length("prefix")).alias("lengths")
        ),
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    by_rule = valid_rules_df.groupBy(concat("domain", "prefix").alias("rule"))
    verdicts = materialize(by_rule.agg(F.max("verdict").alias("verdict")))

    depths = range(1, domains.metrics["labels"] + 1)
    suffixes = array_distinct(array([substring_index("host", ".", -n) for n in depths]))
    candidates_df = (
        skew_aware_join(
            addresses_df.withColumn("domain", explode(suffixes)), domains, "domain"
        )
        .withColumn("length", explode("lengths"))
        .where(col("length") <= length("path"))
        .withColumn("rule", concat("domain", left("path", col("length"))))
    )
    priority = struct(length("rule"), length("domain"), "rule", "verdict").alias("fit")
    return (
        skew_aware_join(candidates_df, verdicts, "rule")
        .where(isnotnull("verdict"))
        .select("address", priority)
    )
