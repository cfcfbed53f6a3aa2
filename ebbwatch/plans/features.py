"""Feature tables and their components. Wide tables are unpivoted to one row per month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.features import backfill_snapshots, store_features
from ebbwatch.operators import activity, profiles
from ebbwatch.operators.features import FeatureSpec, build_feature_tables
from ebbwatch.operators.reshape import unpivot_months
from ebbwatch.periods import Period, RunDates, shift_month
from ebbwatch.plans.defaults import AS_OF
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import ACCOUNT_DAILY, CUSTOMER_DIM, TRADES
from ebbwatch.sources.warehouse import Source, open_warehouse


def inactivity_label(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return recency and the inactivity label for accounts that traded in the training window.

    An account is inactive if it has no trades in the last month of the window.
    """
    run_dates = RunDates(as_of)
    trades = open_warehouse(spark, source).facts(TRADES, run_dates.training)
    return activity.build_inactivity_labels(
        trades, run_dates.training, run_dates.label_month
    )


def inactivity_label_history(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = 8
) -> DataFrame:
    """Return labels, recency and frequency for consecutive months through the ``as_of`` month."""
    label_months = Period.of_months(shift_month(as_of, 1 - months), months)
    period = RunDates(label_months.start).scoring.spanning(label_months)
    return activity.build_label_history(
        open_warehouse(spark, source).facts(TRADES, period), label_months
    )


def account_tenure(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's earliest open date and its tenure at the previous month end."""
    daily_df = open_warehouse(spark, source).read(ACCOUNT_DAILY)
    return profiles.compute_tenure(daily_df, RunDates(as_of).training.end)


def customer_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated customer profiles with defaults filled in and a count per account."""
    return profiles.get_profiles_with_counts(
        open_warehouse(spark, source).read(CUSTOMER_DIM)
    )


def training_features(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Materialize the labelled training features for thirteen months, including the label month."""
    return unpivot_months(
        _materialize_features(spark, source, FeatureSpec.training(as_of))
    )


def scoring_features(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Materialize the scoring features for the last twelve complete months."""
    return unpivot_months(
        _materialize_features(spark, source, FeatureSpec.scoring(as_of))
    )


def holdout_features(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return training and scoring features without target leakage, tagged by ``role``."""
    specs = [FeatureSpec.holdout_train(as_of), FeatureSpec.holdout_score(as_of)]
    training_df, scoring_df = build_feature_tables(open_warehouse(spark, source), specs)
    combined_df = training_df.selectExpr("'train' AS role", "*").union(
        scoring_df.selectExpr("'score' AS role", "*")
    )
    return unpivot_months(combined_df)


def feature_snapshot_backfill(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Backfill training snapshots for the latest monthly runs, identified by ``as_of_month``."""
    warehouse = open_warehouse(spark, source)
    output_path = new_scratch_path(spark, "snapshots")
    return unpivot_months(
        backfill_snapshots(
            warehouse, shift_month(as_of, 1 - months), as_of, output_path
        )
    )


def _materialize_features(
    spark: SparkSession, source: Source, spec: FeatureSpec
) -> DataFrame:
    store = TableStore(spark, new_scratch_path(spark, "features"))
    return store_features(open_warehouse(spark, source), [spec], store)[0]
