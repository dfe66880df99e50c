import math

import pytest
from pyspark.sql import functions as F

from staycast.ml.forest import Forest, Node
from staycast.ml.importance import permutation_importance
from staycast.ml.model import Model
from staycast.ml.preprocessing import SCALED, Preprocessor, Slot
from staycast.plans.evaluation import feature_importance
from staycast.plans.evaluation_sql import EVALUATION_RECORD
from staycast.settings import Settings
from tests.comparison import assert_same_rows, run_reference_sql

# Predicts 1 if `x` is missing or at least 3,000, and ignores `y`.
STUMP = Model(
    Preprocessor((Slot("x", SCALED), Slot("y", SCALED))),
    Forest(0.0, {0: [Node(0, 3000.0, 1, 2, 2), Node(leaf=-1.0), Node(leaf=1.0)]}),
)


def test_permutation_importance_is_near_expected_value_and_ignores_row_order(spark):
    df = spark.range(10_000).selectExpr("id", "if(id < 9000, id, NULL) x", "id y")
    df = df.withColumn("label", F.expr("int(id >= 3000)"))
    x_result, y_result = sorted(
        permutation_importance(STUMP, df, ["x", "y"], "id", 42).collect()
    )
    expected = 2 * 0.3 * 0.7
    assert x_result.changed_share == pytest.approx(
        expected, abs=3 * math.sqrt(expected / 10_000)
    )
    assert x_result.importance == pytest.approx(x_result.changed_share)
    assert y_result == ("y", 10_000, 1.0, 1.0, 0.0, 0.0)
    repartitioned_result_df = permutation_importance(
        STUMP, df.repartition(3), ["x", "y"], "id", 42
    )
    assert_same_rows(repartitioned_result_df, [x_result, y_result])
    assert permutation_importance(STUMP, df.limit(0), ["x"], "id", 42).isEmpty()


def test_every_feature_uses_test_accuracy_as_baseline(spark, odd_dir):
    query = f"SELECT test_rows, accuracy FROM ({EVALUATION_RECORD}) WHERE model_key = 'basic/9'"
    (record,) = run_reference_sql(odd_dir, query).to_pylist()
    expected = [(feature, *record.values()) for feature in Settings.load().features]
    assert_same_rows(
        [row[:3] for row in feature_importance(spark, odd_dir).collect()], expected
    )
