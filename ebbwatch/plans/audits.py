"""Data quality audits of sources, extracts and features, to run before relying on a forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.ml import monitoring
from ebbwatch.operators import quality
from ebbwatch.operators.features import (
    FeatureSpec,
    build_base_table,
    build_feature_table,
    build_feature_tables,
    build_training_tables,
)
from ebbwatch.periods import RunDates
from ebbwatch.plans.defaults import AS_OF
from ebbwatch.sources.tables import ACCOUNT_DAILY, CUSTOMER_DIM, TRADES
from ebbwatch.sources.warehouse import PointInTimeWarehouse, Source, open_warehouse


def source_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and unknown accounts, invalid dates, late rows and duplicates per fact table."""
    return quality.compute_source_quality(open_warehouse(spark, source))


def validate_extracts(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the training and scoring extracts; fail if either is empty or missing a column."""
    warehouse = open_warehouse(spark, source)
    warehouse.verify([TRADES, ACCOUNT_DAILY, CUSTOMER_DIM])
    specs = [FeatureSpec.training(as_of), FeatureSpec.scoring(as_of)]
    feature_tables = build_feature_tables(warehouse, specs, monthly_columns=False)
    training_report, scoring_report = map(quality.extract_report, feature_tables, specs)
    return training_report.union(scoring_report)


def eligibility_rejects(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """List the trading accounts with rows excluded from scoring, and the rejection reasons."""
    base_df = build_base_table(
        open_warehouse(spark, source), FeatureSpec.scoring(as_of)
    )
    return quality.summarize_rejected_accounts(base_df)


def late_trade_label_changes(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find account-months that appeared inactive on the run date due to late-arriving trades."""
    trades = open_warehouse(spark, source).facts(TRADES, RunDates(as_of).training)
    return quality.find_late_trade_months(trades)


def trade_turnover_reconciliation(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find account-days where the trades used for the label disagree with the turnover feature."""
    warehouse = open_warehouse(spark, source)
    window = RunDates(as_of).training
    return quality.find_turnover_mismatches(
        warehouse.facts(TRADES, window), warehouse.facts(ACCOUNT_DAILY, window)
    )


def label_leakage_audit(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Measure each feature's univariate predictive power, with and without the label month."""
    return monitoring.audit_leakage(
        build_training_tables(open_warehouse(spark, source), as_of)
    )


def feature_drift(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and scoring."""
    specs = [FeatureSpec.holdout_train(as_of), FeatureSpec.holdout_score(as_of)]
    train_df, score_df = build_feature_tables(open_warehouse(spark, source), specs)
    return monitoring.compute_psi(train_df, score_df)


def feature_restatements(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Measure how late-arriving rows changed each training feature since the first of the month."""
    warehouse = open_warehouse(spark, source)
    spec = FeatureSpec.training(as_of)
    run_date_snapshot = PointInTimeWarehouse(
        warehouse, RunDates(as_of).forecast_month.start
    )
    return monitoring.compute_restatements(
        build_feature_table(run_date_snapshot, spec),
        build_feature_table(warehouse, spec),
    )
