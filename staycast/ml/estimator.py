"""The classifier as a `pyspark.ml` stage, for use in a `Pipeline` or with Spark's tuning tools."""

import json
from dataclasses import replace

from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.ml.model import Model
from staycast.ml.signature import Signature
from staycast.settings import Settings


class BoostedTreesModel(ml.Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds MLlib-compatible `probability` and `prediction` columns. Supports ML persistence."""

    definition = Param(
        Params._dummy(), "definition", "the model as JSON", TypeConverters.toString
    )

    def __init__(self, model: Model | None = None) -> None:
        super().__init__()
        if model is not None:
            self._set(definition=json.dumps(model.to_json()))

    @property
    def model(self) -> Model:
        return Model.from_json(json.loads(self.getOrDefault(self.definition)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.score_checked(dataset)
        class_probs = array_to_vector(
            F.array(1 - scored_df["probability"], scored_df["probability"])
        )
        prediction = scored_df["prediction"].cast("double")
        return scored_df.withColumns(
            {"probability": class_probs, "prediction": prediction}
        )


class BoostedTreesClassifier(ml.Estimator):
    """Fits the preprocessor and trees using `settings`, with overrides from the param map."""

    eta = Param(Params._dummy(), "eta", "learning rate", TypeConverters.toFloat)
    n_estimators = Param(
        Params._dummy(), "n_estimators", "number of trees", TypeConverters.toInt
    )
    max_depth = Param(
        Params._dummy(), "max_depth", "depth of a tree", TypeConverters.toInt
    )

    def __init__(self, settings: Settings) -> None:
        super().__init__()
        self._settings = settings

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        overrides = {
            param.name: value for param, value in self.extractParamMap().items()
        }
        parameters = replace(self._settings.parameters, **overrides)
        model = Model.fit(dataset, self._settings, parameters)
        signature = Signature.infer(dataset.select(*self._settings.features))
        return BoostedTreesModel(replace(model, signature=signature))
