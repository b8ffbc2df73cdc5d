"""Save and load models as native Spark ML pipelines, which can be used for scoring without this library.

The pipeline transforms the string columns into `predicted_label`. Scoring needs no label column and drops rows with
unseen values. Spark ML keeps vocabularies in memory, so they are collected to the driver on both save and load.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    IndexToString,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import SparkSession

from bandwright.learning.newton import MAX_ITERATIONS, TOLERANCE
from bandwright.model import Feature, Model
from bandwright.operators.scoring import load_levels
from bandwright.operators.vocabulary import code_column
from bandwright.sources.folders import SharedPath, replacing

# The subdirectory that identifies a folder as a saved pipeline.
_PIPELINE_MARKER = "stages"


def pipeline_exists(spark: SparkSession, path: str) -> bool:
    return SharedPath(spark, f"{path}/{_PIPELINE_MARKER}").exists()


def save_pipeline(spark: SparkSession, model: Model, path: str) -> None:
    """Save `model` as a pipeline at `path`. An existing pipeline is moved to a sibling folder for rollback."""
    input_cols = list(model.feature_names)
    index_cols = list(map(code_column, model.feature_names))
    levels = [
        list(feature.levels)
        or load_levels(spark, feature).toArrow().sort_by("code")["category"].to_pylist()
        for feature in model.features
    ]
    stddevs = Vectors.dense([feature.deviation for feature in model.features])
    weights = Matrices.dense(
        len(model.labels),
        len(input_cols),
        [w for feature in model.features for w in feature.weights],
    )
    stages = [
        # Use one indexer per feature, because PySpark would null-pad multiple vocabularies to the same length.
        *(
            StringIndexerModel.from_labels(*args, "skip")
            for args in zip(levels, input_cols, index_cols)
        ),
        VectorAssembler(inputCols=index_cols, outputCol="vec_features"),
        _create_fitted_stage(
            StandardScalerModel,
            stddevs,
            stddevs * 0,
            inputCol="vec_features",
            outputCol="features",
        ),
        _create_fitted_stage(
            LogisticRegressionModel,
            *(weights, Vectors.dense(model.intercepts), len(model.labels), True),
            elasticNetParam=model.elastic_net,
            regParam=model.reg,
            family="multinomial",
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_label",
            labels=list(model.labels),
        ),
    ]
    with replacing(spark, path, _PIPELINE_MARKER) as output_path:
        PipelineModel(stages).save(output_path)


def load_pipeline(path: str) -> Model:
    """Load a model written by `save_pipeline`."""
    *indexers, _, scaler, lr_model, label_decoder = PipelineModel.load(path).stages
    weights = map(tuple, lr_model.coefficientMatrix.toArray().T.tolist())
    input_cols, levels = zip(
        *((indexer.getInputCol(), tuple(indexer.labels)) for indexer in indexers)
    )
    return Model(
        lr_model.getElasticNetParam(),
        lr_model.getRegParam(),
        tuple(label_decoder.getLabels()),
        tuple(lr_model.interceptVector.toArray().tolist()),
        tuple(map(Feature, input_cols, levels, scaler.std.toArray().tolist(), weights)),
    )


def _create_fitted_stage(
    model_class: type[JavaModel], *java_args, **params
) -> JavaModel:
    """Create a stage from fitted values by calling the JVM constructor, which PySpark does not expose."""
    java_class = f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"
    return model_class(
        model_class._new_java_obj(java_class, model_class._randomUID(), *java_args)
    )._set(**params)
