"""Model that bundles preprocessing with a classifier."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.ml.boosting import fit_forest
from staycast.ml.forest import Forest, Node
from staycast.ml.kernels import Scorer
from staycast.ml.preprocessing import Preprocessor, Slot
from staycast.ml.signature import Signature
from staycast.ml.slot_table import SlotTable
from staycast.operators.columns import filter_labelled, require_columns
from staycast.operators.features import FeatureSpec, TableResolver
from staycast.operators.metrics import pooled_metric_aggregates
from staycast.operators.sizing import repartition_if_small
from staycast.settings import Hyperparameters, Settings
from staycast.sources.location import Location
from staycast.sources.scratch import scratch_scope

_STAGE_METRICS_SCHEMA = (
    "tree_no int, tp bigint, fp bigint, fn bigint, tn bigint, loss double"
)


@dataclass(frozen=True)
class Model:
    """A fitted binary classifier.

    `features` specifies how to look up and derive the features that callers do not supply.
    Like `signature` and `train_rows`, it is unknown for externally registered models.
    """

    preprocessor: Preprocessor
    forest: Forest
    train_rows: int | None = None
    signature: Signature | None = None
    features: FeatureSpec | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: Settings,
        hyperparameters: Hyperparameters | None = None,
    ) -> "Model":
        """Fit the encoding, scaling and trees on the rows that have a valid label.

        The input is scanned several times, so cache it if it is expensive to compute.
        """
        settings.check_columns(df.schema)
        labelled_df = filter_labelled(df, settings.target)
        n_rows, positive_rate = labelled_df.selectExpr("count(*)", "avg(label)").first()
        if n_rows == 0:
            raise ValueError("there are no labelled rows to learn from")
        with scratch_scope():
            slot_table = SlotTable.fit(
                labelled_df, settings.cat_features, settings.num_features
            )
            forest = fit_forest(
                labelled_df,
                positive_rate,
                slot_table,
                hyperparameters or settings.parameters,
            )
            slots = slot_table.listed(forest.tested_slots)
        return cls(
            Preprocessor(tuple(slots.values())), forest.with_slots(slots), n_rows
        )

    @classmethod
    def from_json(cls, data: dict) -> "Model":
        trees = {
            tree_no: list(map(Node._make, nodes)) for tree_no, nodes in data["trees"]
        }
        preprocessor = Preprocessor(tuple(map(Slot._make, data["slots"])))
        return cls(preprocessor, Forest(data["base_margin"], trees)).with_details(data)

    def to_json(self) -> dict:
        return {
            **self.details(),
            "slots": self.preprocessor.slots,
            "base_margin": self.forest.base_margin,
            "trees": list(self.forest.trees.items()),
        }

    def details(self) -> dict:
        """Return JSON-serializable model metadata, excluding the preprocessor and trees."""
        return {
            "train_rows": self.train_rows,
            "signature": self.signature and self.signature.to_json(),
            "features": self.features and asdict(self.features),
        }

    def with_details(self, metadata: dict) -> "Model":
        signature = metadata["signature"] and Signature.from_json(metadata["signature"])
        features = metadata["features"] and FeatureSpec.from_dict(metadata["features"])
        return Model(
            self.preprocessor, self.forest, metadata["train_rows"], signature, features
        )

    @classmethod
    def load(cls, folder: Location) -> "Model":
        return cls.from_json((folder / "model.json").read_json())

    def save(self, folder: Location) -> None:
        """Write the model to a new, self-contained folder that `load` can read."""
        with folder.publishing() as staging_dir:
            (staging_dir / "model.json").write_json(self.to_json())

    @property
    def columns(self) -> list[str]:
        """Input columns required by `score`."""
        return self.preprocessor.columns

    @property
    def supplied_columns(self) -> list[str]:
        """Input columns required by `score_with_features`."""
        features = self.features or FeatureSpec()
        required_cols = dict.fromkeys([*self.columns, *features.inputs])
        return [name for name in required_cols if name not in features.outputs]

    def score(self, df: DataFrame, prefix: str = "", only: str = "true") -> DataFrame:
        """Add the class 1 `probability` and `prediction` columns, prefixed with `prefix`.

        Rows that do not match the SQL predicate `only` skip tree evaluation and get nulls.
        This is a projection, so it does not shuffle and supports streaming DataFrames.
        """
        scorer = self._scorer
        base_margin = self.forest.base_margin

        @F.arrow_udf("double")
        def predict_margin(inputs: pa.Array) -> pa.Array:
            is_skipped = inputs.is_null().to_numpy(zero_copy_only=False)
            totals = np.zeros(len(inputs))
            scored_indices = np.flatnonzero(~is_skipped)
            if len(scored_indices):
                for chunk, leaf_values in scorer.yields(inputs.drop_null()):
                    totals[scored_indices[chunk]] = leaf_values.sum(axis=1)
            return pa.array(base_margin + totals, mask=is_skipped)

        return (
            self.preprocessor.with_inputs(df, self.forest.tested_slots)
            .withColumn("_margin", predict_margin(F.expr(f"if({only}, inputs, NULL)")))
            .selectExpr(
                "* EXCEPT (inputs, _margin)",
                f"1 / (1 + exp(-_margin)) AS {prefix}probability",
                f"int(_margin > 0) AS {prefix}prediction",
            )
        )

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add only the derived features, for input that already contains the stored features."""
        for feature in self.features.derived if self.features else ():
            df = feature.add_to(df)
        return df

    def score_with_features(
        self, df: DataFrame, table_resolver: TableResolver | None, only: str = "true"
    ) -> DataFrame:
        """Look up and derive `features`, overwriting any existing values, then call `score`."""
        if self.features is not None:
            if table_resolver is None:
                raise ValueError(
                    "this model looks features up, so it needs their tables"
                )
            df = self.features.add_to(df.drop(*self.features.outputs), table_resolver)
        return self.score(df, only=only)

    def score_checked(
        self, df: DataFrame, table_resolver: TableResolver | None = None
    ) -> DataFrame:
        """Validate that all signature columns are present, then call `score_with_features`."""
        if self.signature is not None:
            require_columns(df, self.signature.schema.names)
        return self.score_with_features(df, table_resolver)

    def evaluate_stages(self, df: DataFrame) -> DataFrame:
        """Compute counts, accuracy, precision and `log_loss` at each boosting stage (`tree_no`).

        Every row must have a `label`. The input is scanned once; each task emits one row per tree.
        """
        scorer = self._scorer
        base_margin = self.forest.base_margin
        tree_numbers = np.array(list(self.forest.trees), np.int32)

        def aggregate_stage_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tp, fp = np.zeros((2, len(tree_numbers)), np.int64)
            loss = np.zeros(len(tree_numbers))
            positives = 0
            negatives = 0
            for batch in batches:
                is_positive = batch["label"].to_numpy() == 1
                positives += is_positive.sum()
                negatives += (~is_positive).sum()
                for chunk, leaf_values in scorer.yields(batch["inputs"]):
                    margins = base_margin + leaf_values.cumsum(axis=1)
                    tp += (margins[is_positive[chunk]] > 0).sum(axis=0)
                    fp += (margins[~is_positive[chunk]] > 0).sum(axis=0)
                    error_logits = margins * np.where(is_positive[chunk, None], -1, 1)
                    loss += (
                        error_logits.clip(0) + np.log1p(np.exp(-abs(error_logits)))
                    ).sum(axis=0)
            counts = {"tp": tp, "fp": fp, "fn": positives - tp, "tn": negatives - fp}
            yield pa.record_batch({"tree_no": tree_numbers, **counts, "loss": loss})

        return (
            self.preprocessor.with_inputs(
                repartition_if_small(df), self.forest.tested_slots
            )
            .select("inputs", "label")
            .mapInArrow(aggregate_stage_metrics, _STAGE_METRICS_SCHEMA)
            .groupBy("tree_no")
            .agg(*pooled_metric_aggregates(), F.sum("loss").alias("log_loss"))
            .filter(F.col("test_rows") > 0)
            .withColumn("log_loss", F.col("log_loss") / F.col("test_rows"))
        )

    @cached_property
    def _scorer(self) -> Scorer:
        return self.forest.scorer(self.preprocessor)
