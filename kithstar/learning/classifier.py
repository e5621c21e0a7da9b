"""Train, save and apply a logistic regression model, and compute its exact ROC AUC."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.operators.skew import union_by_name


def fit_and_save(
    examples: DataFrame, label_column: str, feature_columns: list[str], path: str
) -> PipelineModel:
    """Fit the boolean `label_column` on all examples, save the model and return it reloaded."""
    # One all-zero example per class acts as a weak prior, keeping the fit defined on empty input.
    prior = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    labelled = examples.select(
        F.col(label_column).cast("long").alias("label"), *feature_columns
    )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(union_by_name([labelled, prior]).fillna(0)).save(path)
    return PipelineModel.load(path)


def with_probability(
    model: PipelineModel, examples: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Score the examples and return `passthrough_columns` and the positive-class `probability`."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(examples).select(*passthrough_columns, probability)


def area_under_roc(
    scored: DataFrame, label_column: str, score_column: str = "probability"
) -> float | None:
    """Return the exact ROC AUC, or None unless both classes are present."""
    labelled = scored.select(
        F.col(label_column).cast("double").alias("label"), score_column
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_column, numBins=0
    ).evaluate(labelled)
