"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical features.

Parsing, features, suffix statistics, training and scoring are all Spark expressions and
aggregations. No Python runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.sql_boosting import BoostedTrees, BoostingConfig
from staycast.operators.joins import lookup_join
from staycast.sources.scratch import cached, materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000

# Pseudocount for smoothing each suffix's block rate towards the global rate.
_SMOOTHING = 20


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and `/`, `?` or `#`, lowercasing A-Z.

    Returns an empty string if the URL has no `://`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text between the host and `?` or `#`. Empty if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits. Returns 0 for an empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = F.try_divide(
            F.length(text) - F.length(F.replace(text, char)), F.length(text)
        )
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build a URL's numeric lexical features. They are non-null unless the URL is null."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": count_matches(query, "[^&]+"),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "host_hyphens": count_matches(host, "-"),
    }


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees plus the relative frequency and block rate of each host and file suffix."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        settings: BoostingConfig = BoostingConfig(),
    ) -> "UrlModel":
        """Train on `url` and the boolean `blocked` label, ignoring rows where either is null.

        Suffix statistics use all rows. The trees are fitted on at most `max_examples` distinct
        rows, sampled by lowest URL hash. A model trained on empty input allows every URL.
        """
        labeled_df = labeled_df.select(
            "url", F.col("blocked").cast("int").alias("label")
        ).dropna()
        n_rows, block_rate = labeled_df.agg(F.count("*"), F.avg("label")).first()
        block_rate = block_rate or 0.0
        smoothed_rate = (F.sum("label") + _SMOOTHING * block_rate) / (
            F.count("*") + _SMOOTHING
        )
        suffix_stats_df = materialize(
            _with_url_parts(labeled_df)
            .unpivot("label", ["host_suffix", "file_suffix"], "kind", "suffix")
            .groupBy("kind", "suffix")
            .agg((F.count("*") / n_rows).alias("share"), smoothed_rate.alias("rate"))
            .hint("rebalance"),
            "suffixes",
        )
        sample_df = (
            labeled_df.distinct()
            .orderBy(F.xxhash64("url"), "label")
            .limit(max_examples)
        )
        features_df, feature_cols = _with_url_features(
            materialize(sample_df, "sample"), suffix_stats_df, block_rate
        )
        with cached(features_df.select("label", *feature_cols).coalesce(1)) as train_df:
            return cls(
                BoostedTrees.fit(train_df, feature_cols, settings),
                suffix_stats_df,
                block_rate,
            )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    max_score: float = 0.5,
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `verdict` and the model's `score` for each `url`.

    The longest matching rule sets the verdict, with ties going to the earlier rule. If none match,
    `rule` is null and the URL is blocked when its score exceeds `max_score`. Null URLs are scored
    as empty strings. All rows, including duplicates, and all other columns are preserved. Empty
    input produces an empty result.
    """
    output_cols = ("host", "path", "rule", "verdict", "score")
    nested_df = pages.drop(*output_cols).select("url", F.struct("*").alias("page"))
    features_df, _ = _with_url_features(nested_df, model.suffixes, model.block_rate)
    rule = F.col("rule")
    model_verdict = F.when(F.col("score") > max_score, BLOCK).otherwise(ALLOW)
    return features_df.withColumns(
        {"rule": _longest_matching_rule(rules), "score": model.trees.probability()}
    ).select(
        "page.*",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], model_verdict).alias("verdict"),
        "score",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for host, path, verdict in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name string, verdict string>")
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return df.withColumns(
        {"url": url, "host": extract_host(url), "path": extract_path(url)}
    ).withColumns(
        {
            "host_suffix": F.substring_index(
                F.substring_index("host", ".", -1), ":", 1
            ),
            "file_suffix": F.lower(
                F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
            ),
        }
    )


def _with_url_features(
    df: DataFrame, suffix_stats_df: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with the model's features added, and the feature column names."""
    df = _with_url_parts(df)
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    for kind in ("host_suffix", "file_suffix"):
        lookup_df = suffix_stats_df.filter(F.col("kind") == kind).drop("kind")
        df = lookup_join(
            df, lookup_df.toDF(kind, f"{kind}_share", f"{kind}_rate"), [kind]
        )
        features[f"{kind}_share"] = F.coalesce(f"{kind}_share", F.lit(0.0))
        features[f"{kind}_rate"] = F.coalesce(f"{kind}_rate", F.lit(block_rate))
    return df.withColumns(features), list(features)
