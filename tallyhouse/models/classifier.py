"""Train and save a logistic regression classifier, and score rows with the saved model."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all

# Feature hashing bounds the model size regardless of cardinality, and avoids an extra pass to index categories.
NUM_HASH_FEATURES = 2**12
REGULARIZATION = 0.01
MAX_ITERATIONS = 50
TOLERANCE = 1e-5

# Partial gradients are summed in nondeterministic order, which only affects digits far beyond this precision.
PROBABILITY_DIGITS = 4


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str, models_dir: str
) -> str:
    """Fit a classifier for a boolean ``label`` on numeric and string features, save it and return its path.

    Null features are treated as 0 or as no category. One featureless example per class is added
    as a prior, so the model is defined even if the training data is empty or missing a class.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    labeled = train_df.select(*features, F.col(label).cast("double").alias("label"))
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    model_path = f"{models_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    Pipeline(stages=[hasher, regression]).fit(union_all([labeled, prior])).save(
        model_path
    )
    return model_path


def with_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``probability`` column with the saved classifier's positive-class probability."""
    predictions = PipelineModel.load(model_path).transform(df)
    probability = F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS)
    return predictions.select(*df.columns, probability.alias("probability"))
