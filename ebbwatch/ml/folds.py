"""Deterministic stratified cross-validation folds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ebbwatch.columns import ACCOUNT, FOLD, LABEL
from ebbwatch.operators.ranking import with_position

SEED = 42


def assign_stratified_folds(
    df: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return one row per account with its label and fold.

    Within each label, accounts are sorted by a seeded hash and assigned round-robin. Fold sizes
    thus differ by at most one account, regardless of the row order or partitioning of ``df``.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    accounts_df = df.groupBy(ACCOUNT).agg(F.max(LABEL).alias(LABEL))
    ranked_df = with_position(
        accounts_df, [LABEL], [xxhash64(lit(seed), ACCOUNT), ACCOUNT]
    )
    return ranked_df.select(
        ACCOUNT, LABEL, (col("position") % num_folds).cast("int").alias(FOLD)
    )


def with_folds(df: DataFrame, num_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add a fold column, keeping all rows of an account in the same fold."""
    folds_df = assign_stratified_folds(df, num_folds, seed).select(
        col(ACCOUNT).alias("_account"), FOLD
    )
    return df.join(folds_df, col(ACCOUNT).eqNullSafe(col("_account"))).drop("_account")
