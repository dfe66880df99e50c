from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from staycast.ml import boosting, forest, slot_table
from staycast.ml.estimator import BoostedTreesClassifier
from staycast.ml.forest import LEAF
from staycast.ml.growing import BitLayout
from staycast.ml.model import Model
from staycast.ml.registry import Registry
from staycast.ml.signature import Signature
from staycast.ml.slot_table import SlotTable
from staycast.operators.columns import filter_labelled
from staycast.settings import Hyperparameters, Settings
from tests.comparison import assert_same_rows
from tests.conditions import record_tasks_per_level

SETTINGS = Settings(
    "c", "s", "status", ["colour"], ["a", "b", "c"], Hyperparameters(0.3, 60, 3)
)


def _generate_examples(n_rows: int, seed: int, base: float = -1.5) -> pd.DataFrame:
    """Generate rows with noisy labels driven by an interaction, a category and nulls in `c`."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.integers(0, 12, (n_rows, 3)).astype(float), columns=["a", "b", "c"]
    )
    pdf["colour"] = rng.choice(np.array(["red", "green", "blue", None]), n_rows)
    pdf.loc[rng.random(n_rows) < 0.2, "c"] = np.nan
    interaction = (pdf.a > 5) ^ (pdf.b > 3)
    margin = base + 3 * interaction + 2 * pdf.c.isna() - 2 * (pdf.colour == "red")
    pdf["status"] = np.where(
        rng.logistic(size=n_rows) < margin, "Canceled", "Not_Canceled"
    )
    return pdf.assign(true_margin=margin)


def _reference_probabilities(
    pdf: pd.DataFrame, parameters: Hyperparameters
) -> np.ndarray:
    """Return reference probabilities from second-order boosting with exact greedy splits."""
    label = (pdf.status == "Canceled").to_numpy()
    splits = [pdf.colour.to_numpy() == colour for colour in pdf.colour.unique()]
    for values in pdf[["a", "b", "c"]].to_numpy().T:
        splits += [mask for cut in range(13) for mask in (values < cut, values >= cut)]

    def fit_predict_tree(node_mask, depth, gradient, hessian):
        def score(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        candidates = [
            (node_mask & split, node_mask & ~split) for split in splits if depth
        ]
        valid = [
            pair
            for pair in candidates
            if min(hessian[child].sum() for child in pair) >= 1
        ]
        best = max(valid, key=lambda pair: sum(map(score, pair)), default=None)
        if best is None or sum(map(score, best)) - score(node_mask) <= 1e-6:
            return (
                node_mask * -gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)
            )
        return sum(
            fit_predict_tree(child, depth - 1, gradient, hessian) for child in best
        )

    margin = np.full(len(pdf), np.log(label.mean() / (1 - label.mean())))
    for _ in range(parameters.n_estimators):
        p = 1 / (1 + np.exp(-margin))
        update = fit_predict_tree(
            np.ones_like(label), parameters.max_depth, p - label, p * (1 - p)
        )
        margin += parameters.eta * update
    return 1 / (1 + np.exp(-margin))


def _tree_depth(nodes, number=0) -> int:
    node = nodes[number]
    return (
        0
        if node.slot == LEAF
        else 1 + max(_tree_depth(nodes, child) for child in node[2:5])
    )


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(_generate_examples(12_000, seed=1))


@pytest.fixture(scope="module")
def model(train):
    return Model.fit(train, SETTINGS)


@pytest.mark.parametrize(
    "block_rows", [boosting.BLOCK_ROWS, 400], ids=["one block", "four"]
)
def test_probabilities_match_reference_boosting(spark, monkeypatch, block_rows):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
    parameters = Hyperparameters(0.3, n_estimators=5, max_depth=3)
    pdf = _generate_examples(1500, seed=2)
    df = spark.createDataFrame(pdf)
    scored_pdf = Model.fit(df, SETTINGS, parameters).score(df).toPandas()
    expected = _reference_probabilities(pdf, parameters)
    assert scored_pdf.probability.to_numpy() == pytest.approx(expected)


def _excess_log_loss(spark, model: Model, test_pdf: pd.DataFrame) -> float:
    """Return the model's log loss minus the log loss of the true data-generating margins."""
    sign = np.where(test_pdf.status == "Canceled", -1, 1)
    stages_df = model.evaluate_stages(
        filter_labelled(spark.createDataFrame(test_pdf), "status")
    )
    return (
        max(stages_df.collect()).log_loss
        - np.logaddexp(0, sign * test_pdf.true_margin).mean()
    )


def test_sixty_trees_match_reference_boosting(train, model):
    expected = _reference_probabilities(
        _generate_examples(12_000, seed=1), SETTINGS.parameters
    )
    assert model.score(train).toPandas().probability.to_numpy() == pytest.approx(
        expected
    )
    assert [_tree_depth(nodes) for nodes in model.forest.trees.values()] == [3] * 60


@pytest.mark.parametrize("base", [-1.5, -7], ids=["balanced", "rare"])
def test_many_estimators_approach_optimal_log_loss(spark, base):
    df = spark.createDataFrame(_generate_examples(12_000, seed=1, base=base))
    fitted = Model.fit(df, SETTINGS, replace(SETTINGS.parameters, n_estimators=200))
    assert (
        _excess_log_loss(spark, fitted, _generate_examples(8000, seed=3, base=base))
        < 0.015
    )


@pytest.fixture(scope="module")
def fine_grained(spark):
    """Return 4,000 distinct rows plus duplicates, where `a` has far more values than bins."""
    pdf = _generate_examples(4000, seed=6)
    pdf["a"] += np.random.default_rng(6).random(4000)
    return spark.createDataFrame(pd.concat([pdf, *[pdf[:200]] * 5]))


@pytest.fixture(scope="module")
def from_one_block(fine_grained):
    return Model.fit(fine_grained, SETTINGS, Hyperparameters(0.3, 5, 4))


@pytest.mark.parametrize("n_blocks", [2, 4])
def test_block_count_does_not_change_model(
    monkeypatch, fine_grained, from_one_block, n_blocks
):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 4000 // n_blocks)
    assert (
        Model.fit(fine_grained, SETTINGS, Hyperparameters(0.3, 5, 4)) == from_one_block
    )


def test_tree_level_runs_one_stage_with_one_task_per_core(
    spark, fine_grained, from_one_block
):
    with record_tasks_per_level(spark, block_rows=250) as tasks_per_level:
        assert (
            Model.fit(fine_grained, SETTINGS, Hyperparameters(0.3, 5, 4))
            == from_one_block
        )
    assert tasks_per_level == [[3]] * 20


def test_task_size_is_capped_and_high_fan_in_adds_reduce_stage(
    spark, monkeypatch, fine_grained
):
    parameters = Hyperparameters(
        0.3, n_estimators=2, max_depth=9, min_child_weight=0.01
    )
    expected = Model.fit(fine_grained, SETTINGS, parameters)
    monkeypatch.setattr(boosting, "_MAX_TASK_ROWS", 700)
    monkeypatch.setattr(boosting, "_REDUCER_FAN_IN", 3)
    with record_tasks_per_level(spark, block_rows=250) as tasks_per_level:
        assert Model.fit(fine_grained, SETTINGS, parameters) == expected
    assert tasks_per_level == [[6, 2]] * 18 and len(expected.forest.trees[0]) > 2 * 64


@pytest.mark.parametrize("n_rows", [0, np.inf], ids=["by input", "by word"])
@pytest.mark.parametrize(
    "sizes", [[2], [256, 2], [3, 257, 16, 2, 33, 17], [70_000, 5, 4096]]
)
def test_packed_and_unpacked_histograms_match(sizes, n_rows):
    rng = np.random.default_rng(7)
    starts = np.cumsum([0, *sizes])
    bins = rng.integers(starts[:-1, None], starts[1:, None], (len(sizes), 2000))
    node_indices = rng.integers(0, 3, 2000)
    derivatives = rng.integers(-9, 9, 2000) + 1j
    expected = np.zeros((3, starts[-1]), complex)
    for column in bins:
        np.add.at(expected, (node_indices, column), derivatives)
    layout = BitLayout(starts.tolist())
    batches = [
        (layout.pack(bins[:, i::2]), derivatives[i::2], node_indices[i::2])
        for i in range(2)
    ]
    assert np.array_equal(layout.histograms(batches, 3, n_rows), expected)


def test_cache_loss_does_not_change_model(
    spark, monkeypatch, fine_grained, from_one_block
):
    jsc = spark.sparkContext._jsc
    sum_histograms = boosting._sum_histograms

    def evict_cache_and_sum(*args):
        for rdd_id in list(jsc.getPersistentRDDs()):
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return sum_histograms(*args)

    monkeypatch.setattr(boosting, "_sum_histograms", evict_cache_and_sum)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    assert (
        Model.fit(fine_grained, SETTINGS, Hyperparameters(0.3, 5, 4)) == from_one_block
    )


def test_row_order_does_not_change_predictions(train, model):
    refitted = Model.fit(train.repartition(3).sortWithinPartitions("status"), SETTINGS)
    scored_df = refitted.score(model.score(train, "first_"), "second_")
    assert scored_df.where(
        "abs(first_probability - second_probability) >= 1e-6"
    ).isEmpty()


@pytest.mark.parametrize(
    "mask_bytes", [0, forest.MAX_MASK_BYTES], ids=["nodes", "masks"]
)
def test_deep_tree_scores_match_tree_traversal(spark, monkeypatch, train, mask_bytes):
    monkeypatch.setattr(forest, "MAX_MASK_BYTES", mask_bytes)
    slots = SlotTable.fit(train, SETTINGS.cat_features, SETTINGS.num_features)
    parameters = Hyperparameters(
        0.3, n_estimators=3, max_depth=9, min_child_weight=0.01
    )
    deep_model = Model.fit(train, SETTINGS, parameters)
    assert len(deep_model.forest.trees[0]) > 2 * 64
    edge_cases_pdf = _generate_examples(300, seed=4).replace(
        {"blue": "unseen", 11.0: np.inf, 0.0: -50.0}
    )
    for row in deep_model.score(
        slots.transform(spark.createDataFrame(edge_cases_pdf))
    ).collect():
        margin = deep_model.forest.base_margin
        for nodes in deep_model.forest.trees.values():
            node = nodes[0]
            while node.slot != LEAF:
                value = row.features.get(node.slot, 0.0)
                branch = 2 if value is None else int(value >= node.threshold)
                node = nodes[(node.if_less, node.if_not, node.if_missing)[branch]]
            margin += node.leaf
        assert row.probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_splits_use_frequent_categories_despite_long_tail(spark):
    pdf = _generate_examples(9000, seed=5)
    pdf.loc[:2999, "colour"] = [f"shade {i}" for i in range(3000)]
    fitted = Model.fit(
        spark.createDataFrame(pdf), SETTINGS, Hyperparameters(0.3, 10, 3)
    )
    slots = fitted.preprocessor.slots
    split_categories = {
        slots[node.slot].category
        for nodes in fitted.forest.trees.values()
        for node in nodes
    }
    assert (
        len(slots) == 3007
        and "red" in split_categories
        and split_categories <= {"red", "green", "blue", None}
    )


def test_vocabulary_is_capped_for_high_cardinality_features(spark, train):
    status_expr = "if(id % 5 = 0, 'Canceled', 'Not_Canceled') status"
    tail_df = spark.range(210_000).selectExpr(
        "'shade ' || id colour", "0 a", "0 b", "0 c", status_expr
    )
    df = train.drop("true_margin").unionByName(tail_df)
    fitted = Model.fit(df, SETTINGS, Hyperparameters(0.3, 10, 4))
    slots = fitted.preprocessor.slots
    assert len(slots) <= slot_table.MAX_COLLECTED_CATEGORIES + 10
    assert "red" in {slots[slot].category for slot in fitted.forest.tested_slots}
    assert fitted.score(df).where("probability BETWEEN 0 AND 1").count() == 222_000


def test_classifier_supports_ml_pipeline_and_persistence(train, tmp_path):
    classifier = BoostedTreesClassifier(SETTINGS)
    transformer = SQLTransformer(
        statement="SELECT *, prediction = 1 AS at_risk FROM __THIS__"
    )
    fitted = Pipeline(stages=[classifier, transformer]).fit(
        train, {classifier.n_estimators: 20}
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    assert len(fitted.stages[0].model.forest.trees) == 20
    assert evaluator.evaluate(fitted.transform(filter_labelled(train, "status"))) > 0.75
    fitted.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    assert loaded.stages[0].model == fitted.stages[0].model
    assert loaded.stages[0].model.signature.schema.names == SETTINGS.features
    assert_same_rows(
        *(
            pipeline.transform(train).drop("probability")
            for pipeline in (loaded, fitted)
        )
    )


def test_saved_model_preserves_and_enforces_signature(folder, train, model):
    model_with_signature = replace(
        model, signature=Signature.infer(train.drop("status"))
    )
    model_with_signature.save(folder / "model")
    loaded = Model.load(folder / "model")
    assert loaded == model_with_signature and loaded.signature.output[:2] == (
        "prediction",
        "int",
    )
    with pytest.raises(ValueError, match="true_margin"):
        loaded.score_checked(train.drop("true_margin"))


def test_fit_handles_single_class_and_constant_features(spark):
    df = spark.sql(
        "SELECT 'x' colour, 1 a, double(NULL) b, 2 c, 'Canceled' status FROM range(9)"
    )
    fitted = Model.fit(df, SETTINGS, Hyperparameters(0.3, 2, 2))
    assert {row.prediction for row in fitted.score(df).collect()} == {1}
    with pytest.raises(ValueError, match="no labelled rows"):
        Model.fit(df.withColumn("status", F.lit("unknown")), SETTINGS)


def test_registered_model_round_trips(folder, train, model):
    registry = Registry(folder)
    model_with_signature = replace(
        model, signature=Signature.infer(train.select(*SETTINGS.features))
    )

    def register(run_id):
        metadata = {
            "parameters": SETTINGS.parameters,
            "tags": {"git_sha": "abc"},
            "load_id": 3,
        }
        return registry.register(
            "colours", model_with_signature, run_id=run_id, **metadata
        )

    assert [register(run) for run in ("a", "b", "a")] == [
        "colours/1",
        "colours/2",
        "colours/1",
    ]
    assert registry.load("colours/1") == model_with_signature
    assert registry.describe("colours/2")[1:7] == (0.3, 60, 3, "abc", None, 3)
    with pytest.raises(LookupError, match="colours/3"):
        registry.load("colours/3")


def test_speculative_splits_reduce_job_count_without_changing_model(
    spark, fine_grained
):
    parameters = Hyperparameters(0.3, n_estimators=30, max_depth=3)
    expected = Model.fit(fine_grained, SETTINGS, parameters)
    with record_tasks_per_level(spark, block_rows=250) as jobs:
        assert Model.fit(fine_grained, SETTINGS, parameters) == expected
    assert len(jobs) < sum(map(_tree_depth, expected.forest.trees.values()))


def test_task_count_scales_with_cores_for_few_blocks():
    assert [boosting._n_tasks(750_000, cores) for cores in (2, 6, 100)] == [2, 6, 12]


def test_highest_entropy_inputs_are_packed_into_same_word():
    layout = BitLayout([0, 16, 272, 288, 304], entropy=[0.1, 12.0, 0.2, 3.9])
    assert layout.word.tolist() == [1, 0, 1, 0]


def test_examples_are_packed_before_shuffle(monkeypatch, fine_grained, from_one_block):
    repartition = type(fine_grained).repartition
    shuffled_columns = set()

    def repartition_spy(df, *args):
        shuffled_columns.update(df.columns)
        return repartition(df, *args)

    monkeypatch.setattr(type(fine_grained), "repartition", repartition_spy)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 2000)
    assert (
        Model.fit(fine_grained, SETTINGS, Hyperparameters(0.3, 5, 4)) == from_one_block
    )
    assert "words" in shuffled_columns and "inputs" not in shuffled_columns


@pytest.mark.parametrize("n_pending", [0, 2])
def test_margin_persist_interval_does_not_change_model(
    monkeypatch, fine_grained, from_one_block, n_pending
):
    monkeypatch.setattr(
        boosting, "_MAX_PENDING_LOOKUPS", n_pending * boosting._STREAMED_ROWS
    )
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 2000)
    assert (
        Model.fit(fine_grained, SETTINGS, Hyperparameters(0.3, 5, 4)) == from_one_block
    )
