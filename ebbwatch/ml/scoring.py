"""Extract probabilities from any classifier and threshold them into predictions."""

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ebbwatch.columns import ACCOUNT, PREDICTION, PROBABILITY
from ebbwatch.validation import InvalidInputError, require_columns

# Minimum probability at which an account is predicted to become inactive.
DECISION_THRESHOLD = 0.45

SCORES_SCHEMA = "master_account string, prediction int, probability double"


def inactive_probability(scored_df: DataFrame) -> Column:
    """Return the class 1 probability from a model's output. Raise if the column is missing."""
    if PROBABILITY not in scored_df.columns:
        raise InvalidInputError("the model gives no probabilities")
    if isinstance(scored_df.schema[PROBABILITY].dataType, VectorUDT):
        return vector_to_array(col(PROBABILITY))[1]
    return col(PROBABILITY).cast("double")


def with_probability(
    classifier: Transformer, df: DataFrame, output_column: str = PROBABILITY
) -> DataFrame:
    """Add a column with the classifier's predicted probability of inactivity."""
    scored_df = classifier.transform(df)
    return scored_df.select(
        *df.columns, inactive_probability(scored_df).alias(output_column)
    )


def is_flagged(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return whether the probability is greater than or equal to the threshold."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not at {threshold}")
    return col(PROBABILITY) >= threshold


def apply_threshold(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return account, prediction and probability. Works on saved scores without the model."""
    require_columns(scores_df, [ACCOUNT, PROBABILITY], "the score table")
    return scores_df.select(
        ACCOUNT, is_flagged(threshold).cast("int").alias(PREDICTION), PROBABILITY
    )
