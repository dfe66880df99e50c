import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm.sql_boosting import BoostedTrees, BoostingConfig
from staycast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

RULES = [
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("a.test", "", BLOCK),
]


def _generate_labelled_urls(spark, seed: int, n_rows: int):
    """Generate labelled URLs where spam has a long random query string or a spam-only TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(n_rows):
        kind = rng.choice(["plain", "plain", "noisy", "suffix"])
        site = rng.choice(["news", "blog"])
        suffix = rng.choice(["zzz", "qqq"] if kind == "suffix" else ["aaa", "bbb"])
        query = rng.choice(["", "?p=2"])
        if kind == "noisy":
            query = f"?id={rng.getrandbits(90):x}&r=1&s=2"
        url = f"https://{site}.example.{suffix}/{rng.randrange(9999)}{query}"
        rows.append((url, kind != "plain"))
    return table(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = table(
        spark,
        [(None, True), ("", False), ("http://a.test", None)],
        "u string, b boolean",
    )
    train_df = _generate_labelled_urls(spark, 0, 1500).union(edge_cases_df)
    return UrlModel.fit(train_df, max_examples=600, settings=BoostingConfig(trees=4))


def _create_pages_df(spark, urls):
    conflicting_columns = dict.fromkeys(
        ["host", "score", "page", "url_length", "host_suffix"], F.lit("extra")
    )
    return table(spark, zip(urls), "url string").withColumns(conflicting_columns)


def test_boosted_trees_match_numpy_reference(spark):
    rng = np.random.default_rng(0)
    samples = rng.integers(0, 5, (500, 2))
    label = (
        rng.logistic(size=500) < 2 * ((samples[:, 0] > 1) ^ (samples[:, 1] > 3)) - 1
    ).astype(int)

    def fit_predict_tree(node, depth, g, h):
        def node_score(mask):
            return g[mask].sum() ** 2 / (h[mask].sum() + 1)

        splits = [
            (node & (x <= threshold), node & (x > threshold))
            for x in samples.T
            for threshold in range(4)
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(h[mask].sum() for mask in split) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if (
            best_split is None
            or sum(map(node_score, best_split)) - node_score(node) <= 1e-3
        ):
            return node * -g[node].sum() / (h[node].sum() + 1)
        return sum(fit_predict_tree(mask, depth - 1, g, h) for mask in best_split)

    margin = np.full(500, math.log((label.sum() + 1) / (501 - label.sum())))
    for _ in range(3):
        p = 1 / (1 + np.exp(-margin))
        margin += 0.5 * fit_predict_tree(np.ones(500, bool), 2, p - label, p * (1 - p))
    train_df = table(
        spark, np.column_stack([samples, label]).tolist(), "a int, b int, label int"
    )
    booster = BoostedTrees.fit(train_df, ["a", "b"], BoostingConfig(trees=3, depth=2))
    probabilities = [row[0] for row in train_df.select(booster.probability()).collect()]
    assert probabilities == pytest.approx(1 / (1 + np.exp(-margin)))


def test_lexical_features(spark):
    url, url_col = "http://A-1.example.com/x/y%20z/?a=1&b=22#c=3&d", F.col("url")
    features = lexical_features(url_col, extract_host(url_col), extract_path(url_col))
    row = table(spark, [(url,)], "url string").withColumns(features).first()
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert row.url_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert (row.url_length, row.host_depth, row.path_depth) == (len(url), 3, 2)
    assert (row.n_parameters, row.n_escapes, row.host_hyphens) == (2, 1, 1)
    assert row.digit_ratio == 7 / len(url)


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("x://a.test?u=http://b.org/", "a.test", "", "a.test", BLOCK),
        ("://É.org/a\nb#/c", "É.org", "/a\nb", "org/", ALLOW),
    ]
    result_df = classify_urls(
        _create_pages_df(spark, [row[0] for row in expected]), model, RULES
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_edge_case_urls_fall_back_to_model_and_preserve_columns(spark, model):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "http://" + "9-" * 50_000,
    ]
    rows = classify_urls(_create_pages_df(spark, urls), model, RULES).collect()
    assert Counter(row.url for row in rows) == Counter(urls)
    for row in rows:
        assert (row.path, row.rule, row.page, row.url_length) == (
            "",
            None,
            "extra",
            "extra",
        )
        assert row.verdict == (BLOCK if row.score > 0.5 else ALLOW)


def test_physical_plan_has_no_python_udfs(spark, model):
    plan = (
        classify_urls(_create_pages_df(spark, ["a"]), model, RULES)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        word in plan.toString() for word in ("Python", "Pandas", "InArrow", "UDF")
    )


def test_model_fitted_on_empty_input_allows_all_urls(spark):
    urls_df = _generate_labelled_urls(spark, 2, 20)
    untrained_model = UrlModel.fit(urls_df.limit(0))
    assert {
        row.verdict for row in classify_urls(urls_df, untrained_model).collect()
    } == {ALLOW}
    assert classify_urls(urls_df.limit(0), untrained_model).isEmpty()
