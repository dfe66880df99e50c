"""Classification metrics derived from confusion matrix counts, computed in a single aggregation.

Scored rows have a `label` and a `prediction`, each 0 or 1. Rows with a null label are ignored.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.schema import BIGINT, DOUBLE, STRING, struct_of
from staycast.sources.scratch import create_small_dataframe

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_INTERVAL_SCHEMA = struct_of(
    metric=STRING,
    n_rows=BIGINT,
    estimate=DOUBLE,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
)


def metric_aggregates(
    prediction_col: str = "prediction", weight: str = "1"
) -> list[Column]:
    """Build aggregates for the confusion counts, their sum `test_rows`, `accuracy` and `precision`.

    Rows are weighted by the `weight` column. Accuracy is null for empty input. Precision is for
    class 1, and is 0 if that class is never predicted.
    """
    conditions = [
        f"label = {actual} AND {prediction_col} = {predicted}"
        for actual, predicted in CONFUSION_CELLS.values()
    ]
    return _build_metric_columns(
        *[f"coalesce(sum(if({condition}, {weight}, 0)), 0)" for condition in conditions]
    )


def pooled_metric_aggregates() -> list[Column]:
    """Build the same metrics as `metric_aggregates` from pre-aggregated confusion counts."""
    return _build_metric_columns(
        *[f"coalesce(sum({cell}), 0)" for cell in CONFUSION_CELLS]
    )


def _build_metric_columns(tp: str, fp: str, fn: str, tn: str) -> list[Column]:
    total = f"{tp} + {fp} + {fn} + {tn}"
    metrics = {
        **dict(zip(CONFUSION_CELLS, (tp, fp, fn, tn))),
        "test_rows": total,
        "accuracy": f"try_divide({tp} + {tn}, {total})",
        "precision": f"coalesce(try_divide({tp}, {tp} + {fp}), 0)",
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]


def evaluate(scored_df: DataFrame, *group_cols: str, weight: str = "1") -> DataFrame:
    """Compute `metric_aggregates` overall, or per group if `group_cols` are given."""
    return scored_df.groupBy(*group_cols).agg(*metric_aggregates(weight=weight))


def evaluate_served_predictions(
    predictions_df: DataFrame, labels_df: DataFrame, key: str, group_col: str
) -> DataFrame:
    """Compute `n_scored`, `n_matched` and the accuracy and precision of matched rows per group.

    `labels_df` has one `label` per key. Predictions are pre-aggregated before the join, so even
    a hot key contributes at most two rows per group.
    """
    return (
        predictions_df.groupBy(key, group_col, "prediction")
        .count()
        .join(labels_df, key, "left")
        .groupBy(group_col)
        .agg(F.sum("count").alias("n_scored"), *metric_aggregates(weight="count"))
        .select(
            group_col,
            "n_scored",
            F.col("test_rows").alias("n_matched"),
            "accuracy",
            "precision",
        )
    )


def build_metrics_struct(prediction_col: str) -> Column:
    """Wrap `metric_aggregates` in a struct, so several models can be evaluated in one scan."""
    return F.struct(*metric_aggregates(prediction_col))


def unpivot_confusion_matrix(metrics_df: DataFrame) -> DataFrame:
    """Unpivot each `evaluate` row into four, with `actual`, `predicted`, `n_rows` and `share` of total."""
    cells = [
        F.struct(
            F.lit(label).alias("actual"),
            F.lit(prediction).alias("predicted"),
            F.col(name).alias("n_rows"),
            F.coalesce(F.try_divide(name, "test_rows"), F.lit(0.0)).alias("share"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return metrics_df.select(F.inline(F.array(*cells)), "*").drop(*CONFUSION_CELLS)


def evaluate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Evaluate each `cutoff_percent` from 1 to 99, predicting 1 when `probability` exceeds it.

    Rows are pre-aggregated by the highest threshold they exceed, so the 99 evaluations read
    about 200 counts instead of the full dataset.
    """
    nearest_percent = F.rint(F.col("probability") * 100).cast("int")
    max_threshold = F.when(
        F.col("probability") > nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    counts_df = scored_df.groupBy("label", max_threshold.alias("passed")).count()
    # A zero-count placeholder keeps every threshold in the result when the input is empty.
    placeholder_df = create_small_dataframe(
        scored_df.sparkSession, [{"passed": 0, "count": 0}], counts_df.schema
    )
    predictions_df = (
        counts_df.unionByName(placeholder_df)
        .withColumn("cutoff_percent", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .withColumn(
            "prediction", (F.col("passed") >= F.col("cutoff_percent")).cast("int")
        )
    )
    return evaluate(predictions_df, "cutoff_percent", weight="count")


def bootstrap_intervals(
    scored_df: DataFrame,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for accuracy and precision.

    The metrics depend only on the confusion counts, which are multinomial under sampling with
    replacement. The rows are therefore aggregated once and the counts are sampled directly.
    """
    observed_counts = np.array(evaluate(scored_df).select(*CONFUSION_CELLS).first())
    total = observed_counts.sum()
    sampled_counts = np.random.default_rng(seed).multinomial(
        total, observed_counts / max(total, 1), n_resamples
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(metric: str, ratio_terms: Callable[..., tuple]) -> dict:
        n_correct, n_rows = ratio_terms(*observed_counts)
        if n_rows == 0:
            return dict(zip(_INTERVAL_SCHEMA.names, (metric, 0, 0.0, 0.0, 0.0)))
        sampled_correct, sampled_totals = ratio_terms(*sampled_counts.T)
        is_defined = sampled_totals > 0
        bounds = np.quantile(
            sampled_correct[is_defined] / sampled_totals[is_defined], quantiles
        )
        return dict(
            zip(_INTERVAL_SCHEMA.names, (metric, n_rows, n_correct / n_rows, *bounds))
        )

    intervals = [
        compute_interval(
            "accuracy", lambda tp, fp, fn, tn: (tp + tn, tp + fp + fn + tn)
        ),
        compute_interval("precision", lambda tp, fp, fn, tn: (tp, tp + fp)),
    ]
    return create_small_dataframe(scored_df.sparkSession, intervals, _INTERVAL_SCHEMA)
