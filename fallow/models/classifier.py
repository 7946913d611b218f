"""Train, save and evaluate a binary logistic regression classifier."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.session import run_concurrently
from fallow.sources.folders import mark_finished
from fallow.sources.scratch import materialize
from fallow.sources.storage import VersionFolders, publish

Features = Mapping[str, Column]


def fit(
    train_df: DataFrame, features: Features, outcome: str, shrinkage: float
) -> LogisticRegressionModel:
    """Fit an L2-regularized model on the boolean label column ``outcome``. Features must not be null.

    One low-weight synthetic row is added per class, so that empty or single-class training data
    still produces a model with finite odds.
    """
    vector = array_to_vector(
        F.array(*(value.cast("double") for value in features.values()))
    )
    observed = train_df.select(vector, F.col(outcome).cast("double"), F.lit(1.0)).toDF(
        "features", "label", "weight"
    )
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), len(features)))
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        zeros, F.col("id").cast("double"), F.lit(0.01)
    )
    return LogisticRegression(weightCol="weight", regParam=shrinkage, tol=1e-5).fit(
        observed.union(prior)
    )


def predict_probability(model: LogisticRegressionModel, features: Features) -> Column:
    """Return the positive-class probability as a column expression, so that scoring needs no feature vectors."""
    terms = (
        value.cast("double") * float(weight)
        for value, weight in zip(features.values(), model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def save_model(
    spark: SparkSession, model: LogisticRegressionModel, folder: str
) -> None:
    """Save the model as a new version under ``folder``."""
    version = VersionFolders(spark, f"{folder}/model").upcoming()
    model.save(version.folder)
    mark_finished(spark, version.folder)


def load_model(spark: SparkSession, folder: str) -> LogisticRegressionModel:
    """Load the latest model version saved under ``folder``."""
    version = VersionFolders(spark, f"{folder}/model").newest()
    if version is None:
        raise FileNotFoundError(f"{folder} holds no finished model")
    return LogisticRegressionModel.load(version.folder)


def quality(scored_df: DataFrame, outcome: str, probability: str) -> DataFrame:
    """Return one row of evaluation metrics: ROC AUC, and mean squared error for the model and a constant baseline.

    AUC is null unless both classes are present.
    """
    eval_df = scored_df.select(
        F.col(outcome).cast("double").alias("label"),
        F.col(probability).alias("rawPrediction"),
    )
    auc = BinaryClassificationEvaluator(numBins=0).evaluate(eval_df)
    positive_rate = F.avg("label")
    return eval_df.agg(
        F.count("*").alias("row_count"),
        positive_rate.alias("outcome_rate"),
        F.when((positive_rate > 0) & (positive_rate < 1), auc).alias("area_under_roc"),
        F.avg(F.pow(F.col("rawPrediction") - F.col("label"), 2)).alias(
            "mean_squared_error"
        ),
        (positive_rate * (1 - positive_rate)).alias("best_constant_error"),
    )


def train_and_score(
    examples: DataFrame,
    features: Features,
    outcome: str,
    held_out: Column,
    probability: str,
    folder: str,
    shrinkage: float,
) -> DataFrame:
    """Train on the examples that are not ``held_out``, and return all examples with a ``probability`` column.

    The model and its ``quality`` metrics on the holdout set are saved under ``folder``.
    """
    spark = examples.sparkSession
    dataset = materialize(examples)
    model = fit(dataset.filter(~held_out), features, outcome, shrinkage)
    scored_df = dataset.withColumn(probability, predict_probability(model, features))
    run_concurrently(
        spark,
        partial(save_model, spark, model, folder),
        lambda: publish(
            quality(scored_df.filter(held_out), outcome, probability), folder, "quality"
        ),
    )
    return scored_df
