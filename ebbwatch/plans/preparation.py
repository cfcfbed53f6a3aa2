"""Feature preprocessing steps. Wide tables are unpivoted to one row per month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.columns import LABEL
from ebbwatch.ml import folds
from ebbwatch.ml.encoding import CategoryEncoder
from ebbwatch.ml.preparation import Preprocessor
from ebbwatch.ml.scaling import FeatureScaler
from ebbwatch.operators.cleaning import clean, is_eligible
from ebbwatch.operators.features import (
    FeatureSpec,
    build_base_table,
    build_feature_table,
    build_feature_tables,
)
from ebbwatch.operators.reshape import unpivot_months
from ebbwatch.plans.defaults import AS_OF
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.warehouse import Source, open_warehouse


def clean_features(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return eligible training rows, imputed and recoded but not yet encoded or scaled."""
    training_df = build_feature_table(
        open_warehouse(spark, source), FeatureSpec.training(as_of)
    )
    return unpivot_months(clean(training_df))


def category_codes(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the fitted branch and channel encodings, plus scoring values unseen in training."""
    specs = [FeatureSpec.holdout_train(as_of), FeatureSpec.holdout_score(as_of)]
    training_df, scoring_df = build_feature_tables(
        open_warehouse(spark, source), specs, monthly_columns=False
    )
    return CategoryEncoder.fit(clean(training_df), ["branch_code", "channel"]).coverage(
        clean(scoring_df)
    )


def scaler_statistics(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Save and reload the mean and standard deviation of each of the 143 input features."""
    (training_df,) = build_feature_tables(
        open_warehouse(spark, source), [FeatureSpec.training(as_of)]
    )
    store = TableStore(spark, new_scratch_path(spark, "preparation"))
    Preprocessor.fit(training_df).scaling.save(store)
    return FeatureScaler.load(store).to_table(spark)


def prepare_training(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return standardized training features and save the fitted encoder and scaler for scoring."""
    (training_df,) = build_feature_tables(
        open_warehouse(spark, source), [FeatureSpec.training(as_of)]
    )
    preprocessor = Preprocessor.fit(training_df)
    preprocessor.save(TableStore(spark, new_scratch_path(spark, "preparation")))
    return unpivot_months(preprocessor.columns(training_df))


def prepare_scoring(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Transform the scoring features with the encoder and scaler fitted on the training data."""
    specs = [FeatureSpec.training(as_of), FeatureSpec.scoring(as_of)]
    training_df, scoring_df = build_feature_tables(open_warehouse(spark, source), specs)
    return unpivot_months(Preprocessor.fit(training_df).columns(scoring_df.drop(LABEL)))


def stratified_folds(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Assign eligible training accounts to five deterministic folds, stratified by label."""
    base_df = build_base_table(
        open_warehouse(spark, source), FeatureSpec.holdout_train(as_of)
    )
    return folds.assign_stratified_folds(base_df.filter(is_eligible()))
