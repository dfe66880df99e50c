"""DuckDB reference queries for `evaluation`."""

from staycast.plans.common_sql import (
    CATEGORICAL,
    CONFUSION_COUNTS,
    LABEL,
    RATE_METRICS,
    scoring,
    union_all,
)

_TEST_ROWS = f"(SELECT *, {LABEL} AS label FROM test_set WHERE label IS NOT NULL)"
_PUBLISHED_SCORES = scoring(_TEST_ROWS, "basic/3")

EVALUATION_RECORD = f"""{scoring(_TEST_ROWS)}
    SELECT model_key, eta, n_estimators, max_depth, git_sha, branch, v.load_id,
           count(label) AS test_rows, {RATE_METRICS}
    FROM model_versions v LEFT JOIN scored USING (model_key) GROUP BY ALL"""

CONFUSION_MATRIX = f"""{_PUBLISHED_SCORES}
    SELECT actual, predicted, count(label) AS n_rows,
           coalesce(count(label) / nullif(sum(count(label)) OVER (), 0), 0) AS share
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
         LEFT JOIN scored ON label = actual AND prediction = predicted
    GROUP BY actual, predicted"""

_SEGMENTS = union_all(
    f"SELECT '{dimension}' AS dimension, {value}::VARCHAR AS segment, label, prediction FROM scored"
    for dimension, value in [
        ("all", "'all'"),
        *[(c, c) for c in (*CATEGORICAL, "arrival_month")],
    ]
)

SEGMENT_METRICS = f"""{_PUBLISHED_SCORES}
    SELECT dimension, segment, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_canceled,
           count(*) FILTER (prediction = 1) AS n_predicted, {RATE_METRICS}
    FROM {_SEGMENTS} GROUP BY dimension, segment"""

THRESHOLD_METRICS = f"""{_PUBLISHED_SCORES}
    SELECT cutoff::INTEGER AS cutoff_percent, {CONFUSION_COUNTS}, {RATE_METRICS}
    FROM (SELECT cutoff, label, (probability > cutoff / 100)::INTEGER AS prediction
          FROM range(1, 100) cutoffs(cutoff) LEFT JOIN scored ON true)
    GROUP BY cutoff"""

STAGED_MODEL_METRICS = f"""{scoring(_TEST_ROWS, "basic/9")},
    stages AS (
        SELECT tree_no, label,
               base_margin + sum(leaf) OVER (PARTITION BY example ORDER BY tree_no) AS margin,
               (margin > 0)::INTEGER AS prediction
        FROM yields JOIN examples USING (example) JOIN models USING (model_key))
    SELECT tree_no, count(*) AS test_rows, {RATE_METRICS},
           avg(ln(1 + exp(if(label = 1, -margin, margin)))) AS log_loss
    FROM stages GROUP BY tree_no"""
