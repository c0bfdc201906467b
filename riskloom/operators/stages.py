"""Feature engineering as a ``pyspark.ml`` stage, for use in custom pipelines."""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from riskloom.functions.names import ExactColumns
from riskloom.operators.features import FeatureState
from riskloom.operators.preprocessing import Feature
from riskloom.schema import CUSTOMER_ID_COL


class CustomerFeaturizer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits per-customer aggregation, imputation and scaling on transactions."""

    def _fit(self, dataset: DataFrame) -> "CustomerFeaturizerModel":
        model = CustomerFeaturizerModel()
        model.set(model.learned, json.dumps(asdict(FeatureState.fit(dataset))))
        return model


class CustomerFeaturizerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Transforms transactions into one row per customer, with its id and a ``features`` vector."""

    learned = Param(
        Params._dummy(), "learned", "the state as JSON", TypeConverters.toString
    )

    def state(self) -> FeatureState:
        """Deserialize the fitted state: the snapshot time and the features in vector order."""
        state_dict = json.loads(self.getOrDefault(self.learned))
        features = [Feature(**feature) for feature in state_dict["features"]]
        return FeatureState(state_dict["snapshot_micros"], features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state()
        table = ExactColumns(state.transform(dataset))
        feature_array = array(*[table[feature.name] for feature in state.features])
        return table.pick(
            [CUSTOMER_ID_COL], {"features": array_to_vector(feature_array)}
        )
