"""The detector as a Spark ML pipeline, which is saved, loaded and applied as one model.

The stages assemble the feature vector, score it with the forest, apply the outlier threshold and
scale it. The forest uses the unscaled vector, so scaling cannot change a score. The stages can
also be used in other pipelines, for instance to feed the scaled vector to another detector.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from logwarden.operators.detector import score_vectors
from logwarden.operators.forest import ForestSettings, IsolationForest
from logwarden.operators.scaling import fit_scaling
from logwarden.sources.store import Store


def detector_pipeline(settings: ForestSettings = ForestSettings()) -> Pipeline:
    """Build the pipeline, to be fitted on a materialised table with ``event_id`` and the features.

    The fitted model adds the ``features`` and ``scaled_features`` vectors, plus ``anomaly_score``,
    ``decision_value`` and ``is_outlier``.
    """
    parameters = asdict(settings)
    feature_columns = list(parameters.pop("features"))
    assembler = VectorAssembler(
        inputCols=feature_columns, outputCol="features", handleInvalid="keep"
    )
    scaler = PopulationScaler(outputCol="scaled_features")
    return Pipeline(stages=[assembler, ForestEstimator(**parameters), scaler])


class ForestEstimator(
    Estimator, HasFeaturesCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Trains and calibrates an isolation forest. Samples are drawn by ``event_id``."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    sample_size = Param(
        Params._dummy(), "sample_size", "rows per tree", TypeConverters.toInt
    )
    contamination = Param(
        Params._dummy(),
        "contamination",
        "share of rows that are outliers",
        TypeConverters.toFloat,
    )
    _SETTINGS = ("trees", "seed", "sample_size", "contamination")

    def __init__(self, **parameters: object):
        super().__init__()
        self._setDefault(
            **{name: getattr(ForestSettings(), name) for name in self._SETTINGS}
        )
        self._set(**parameters)

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        features = _vector_to_columns(dataset, self.getFeaturesCol(), "event_id")
        param_values = {name: self.getOrDefault(name) for name in self._SETTINGS}
        settings = ForestSettings(features=tuple(features.columns[1:]), **param_values)
        forest = IsolationForest.train(features, Store(dataset.sparkSession), settings)
        calibrated = forest.calibrated(
            score_vectors(features, forest), settings.contamination, "load"
        )
        return self._copyValues(ForestModel(calibrated))


class ForestModel(Model, HasFeaturesCol, MLReadable, MLWritable):
    """Adds ``anomaly_score``, ``decision_value`` and ``is_outlier``."""

    def __init__(self, forest: IsolationForest | None = None):
        super().__init__()
        self.forest = forest

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        array_df = dataset.withColumn(
            "_values", vector_to_array(col(self.getFeaturesCol()))
        )
        feature_columns = [col("_values")[i] for i in range(len(self.forest.features))]
        predictions = self.forest.with_decision(
            self.forest.score(array_df, feature_columns)
        )
        return predictions.drop("_values", "mean_path_length")


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        store = Store(self.sparkSession, path)
        store.write("forest_nodes", self.instance.forest.nodes)
        self.instance.forest.save_settings(store)


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.forest = IsolationForest.load(Store(self.sparkSession, path))
        return model


class PopulationScaler(
    Estimator,
    HasFeaturesCol,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Scales to mean 0 and population standard deviation 1; constant features are only centred.

    Spark's ``StandardScaler`` uses the sample standard deviation, and would mask later changes in
    a feature that was constant during fitting.
    """

    def __init__(self, **parameters: object):
        super().__init__()
        self._set(**parameters)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        features = _vector_to_columns(dataset, self.getFeaturesCol())
        feature_stats = fit_scaling(features, features.columns).collect()
        means = [row.mean_value or 0.0 for row in feature_stats]
        divisors = [row.std_dev or 1.0 for row in feature_stats]
        return self._copyValues(PopulationScalerModel(means, divisors))


class PopulationScalerModel(
    Model, HasFeaturesCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the scaled feature vector."""

    means = Param(
        Params._dummy(), "means", "each feature's mean", TypeConverters.toListFloat
    )
    divisors = Param(
        Params._dummy(), "divisors", "each one's spread", TypeConverters.toListFloat
    )

    def __init__(self, means: Sequence[float] = (), divisors: Sequence[float] = ()):
        super().__init__()
        self._set(means=means, divisors=divisors)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array(col(self.getFeaturesCol()))
        feature_stats = zip(
            self.getOrDefault(self.means), self.getOrDefault(self.divisors)
        )
        scaled = [
            (values[i] - mean) / divisor
            for i, (mean, divisor) in enumerate(feature_stats)
        ]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(array(scaled)))


def _vector_to_columns(
    df: DataFrame, vector_column: str, *passthrough_columns: str
) -> DataFrame:
    """Expand a vector into one column per feature, named from the ``VectorAssembler`` metadata."""
    attr_groups = df.schema[vector_column].metadata["ml_attr"]["attrs"].values()
    indexed_names = sorted(
        (attr["idx"], attr["name"]) for group in attr_groups for attr in group
    )
    array_df = df.select(
        *passthrough_columns, vector_to_array(col(vector_column)).alias("_values")
    )
    return array_df.select(
        *passthrough_columns,
        *(col("_values")[i].alias(name) for i, name in indexed_names)
    )
