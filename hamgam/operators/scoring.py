"""Train and apply a logistic regression model on binary features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from hamgam.sources.datasets import Dataset
from hamgam.sources.folders import materialize

TRAIN, TEST, OPEN = "train", "test", "open"
NEUTRAL_SCORE = 0.5
REGULARISATION = 0.01


def signal_flags(signals: list[Column]) -> Column:
    """Encode boolean conditions as an array of 0s and 1s, treating null as 0."""
    return array(*(signal.eqNullSafe(True).cast("tinyint") for signal in signals))


def assign_split(label: Column, is_held_out: Column) -> Column:
    return when(label.isNull(), OPEN).when(is_held_out, TEST).otherwise(TRAIN)


def train_model(examples_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training split (`signals`, `label`). Return None if either class is missing.

    Rows with identical signals and label are aggregated into one weighted row, which gives the
    same fit and scans the data once regardless of the iteration count. For any input size, n
    signals produce at most 2 * 2**n rows, and summing them in a fixed order makes the model
    bit-for-bit reproducible.
    """
    weighted_df = materialize(
        examples_df.filter(col("data_split") == TRAIN)
        .groupBy("signals", "label")
        .count()
    )
    if weighted_df.select("label").distinct().count() < 2:
        return None
    sorted_df = weighted_df.coalesce(1).sortWithinPartitions("signals", "label")
    return LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(
        _with_features(sorted_df)
    )


def score(
    examples_df: DataFrame, model: LogisticRegressionModel, score_column: str
) -> DataFrame:
    """Add the predicted probability of label 1 as `score_column`."""
    predictions_df = model.transform(_with_features(examples_df))
    return predictions_df.select(
        *examples_df.columns, vector_to_array(col("probability"))[1].alias(score_column)
    )


def train_and_score(
    examples_df: DataFrame, models: Dataset, score_column: str
) -> DataFrame:
    """Train a model, save it as the next version of `models`, and score all rows with the saved copy."""
    examples_df = materialize(examples_df)
    model = train_model(examples_df)
    if model is None:
        return examples_df.withColumn(score_column, lit(NEUTRAL_SCORE))
    return score(
        examples_df,
        LogisticRegressionModel.load(models.commit(model.save).path),
        score_column,
    )


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "features", array_to_vector(col("signals").cast("array<double>"))
    )
