"""Gradient-boosted trees trained with aggregations and scored as a single SQL expression.

Each tree level runs one `GROUP BY` that sums the log-loss gradients and Hessians per leaf, feature
and bin. Only these histograms are collected to the driver. Splits and leaf values use second-order
updates with L2 regularization (Chen and Guestrin, KDD 2016), and each tree is fitted to the
residuals of the preceding trees.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Sum gradients and Hessians in fixed point so that results do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-30
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 16
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    l2: float = 1.0
    min_child_weight: float = 1.0


@dataclass
class _Node:
    value: float = 0.0
    test: str | None = None
    children: tuple["_Node", ...] = ()

    def sql(self, leaf_sql: dict[int, str] | None = None) -> str:
        """Build SQL that returns a row's leaf value, or `leaf_sql[id(leaf)]` if a mapping is given."""
        if self.children:
            return f"if({self.test}, {', '.join(child.sql(leaf_sql) for child in self.children)})"
        return (
            f"{self.value!r}D" if leaf_sql is None else leaf_sql.get(id(self), "NULL")
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model, stored as SQL expressions for the base margin and each tree."""

    terms: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        settings: BoostingConfig = BoostingConfig(),
    ) -> "BoostedTrees":
        """Fit a classifier to the 0/1 `label` column. Features must be numeric and non-null.

        The training data is scanned once per tree level, so it should be cached. Empty input gives
        a probability of 0.5. Ties between splits go to the first feature and lowest threshold.
        """
        n_rows, n_positive = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        terms = [f"{math.log((n_positive + 1) / (n_rows - n_positive + 1))!r}D"]
        if not 0 < n_positive < n_rows:
            return cls(tuple(terms))
        bin_edges = _compute_bin_edges(train_df, feature_cols, settings.bins)
        bin_indices = [
            F.size(F.filter(F.lit(edges), lambda edge: edge < F.col(name)))
            for name, edges in zip(feature_cols, bin_edges)
        ]
        binned_df = train_df.select(
            "label", *feature_cols, F.array(*bin_indices).alias("bins")
        ).persist()
        try:
            for _ in range(settings.trees):
                tree = _grow_tree(
                    binned_df,
                    cls(tuple(terms)).probability(),
                    feature_cols,
                    bin_edges,
                    settings,
                )
                terms.append(tree.sql())
        finally:
            binned_df.unpersist()
        return cls(tuple(terms))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-F.expr(" + ".join(self.terms))))


def _compute_bin_edges(
    df: DataFrame, feature_cols: Sequence[str], n_bins: int
) -> list[list[float]]:
    """Return each feature's distinct quantiles. A value's bin is the number of edges below it."""
    probabilities = [i / n_bins for i in range(n_bins)]
    quantiles = df.agg(
        *[F.percentile(name, probabilities) for name in feature_cols]
    ).first()
    return [sorted(set(values)) for values in quantiles]


def _grow_tree(
    binned_df: DataFrame,
    probability: Column,
    feature_cols: Sequence[str],
    bin_edges: Sequence[Sequence[float]],
    settings: BoostingConfig,
) -> _Node:
    derivatives_df = binned_df.withColumn("p", probability).selectExpr(
        "*",
        f"bigint((p - label) / {_FIXED_POINT_UNIT!r}D) AS g",
        f"bigint(p * (1 - p) / {_FIXED_POINT_UNIT!r}D) AS h",
    )
    root = _Node()
    leaves = [root]
    for _ in range(settings.depth):
        leaf_index_sql = root.sql(
            {id(leaf): str(index) for index, leaf in enumerate(leaves)}
        )
        histograms_df = (
            derivatives_df.selectExpr(f"{leaf_index_sql} AS leaf", "g", "h", "bins")
            .filter("leaf IS NOT NULL")
            .selectExpr("leaf", "g", "h", "posexplode(bins) AS (feature, bin)")
            .groupBy("leaf", "feature", "bin")
            .agg(
                (F.sum("g") * _FIXED_POINT_UNIT).alias("g"),
                (F.sum("h") * _FIXED_POINT_UNIT).alias("h"),
            )
        )
        for index, histogram in groupby(
            sorted(histograms_df.collect()), lambda row: row.leaf
        ):
            _split(leaves[index], histogram, feature_cols, bin_edges, settings)
        leaves = [child for leaf in leaves for child in leaf.children]
        if not leaves:
            break
    return root


def _split(
    leaf: _Node,
    histogram: Iterable[Row],
    feature_cols: Sequence[str],
    bin_edges: Sequence[Sequence[float]],
    settings: BoostingConfig,
) -> None:
    """Set the leaf's value and split it in place if the best gain exceeds `_MIN_GAIN`."""

    def structure_score(g: float, h: float) -> float:
        return g * g / (h + settings.l2)

    def leaf_value(g: float, h: float) -> float:
        return -settings.learning_rate * g / (h + settings.l2)

    best_gain = _MIN_GAIN
    for feature_index, rows in groupby(histogram, lambda row: row.feature):
        rows = list(rows)
        parent = sum(row.g for row in rows), sum(row.h for row in rows)
        leaf.value, left = leaf_value(*parent), (0.0, 0.0)
        for row in rows[:-1]:
            left = left[0] + row.g, left[1] + row.h
            right = parent[0] - left[0], parent[1] - left[1]
            gain = (
                structure_score(*left)
                + structure_score(*right)
                - structure_score(*parent)
            )
            if gain > best_gain and min(left[1], right[1]) >= settings.min_child_weight:
                best_gain = gain
                leaf.test = f"{feature_cols[feature_index]} <= {bin_edges[feature_index][row.bin]!r}D"
                leaf.children = _Node(leaf_value(*left)), _Node(leaf_value(*right))
