"""Evaluation, calibration and reporting for stored forecasts. Accounts are not rescored.

``scores`` is the path to the stored forecasts, such as the ``scores`` directory written by the
forecast job. If omitted, they are read from the source's ``forecast_scores`` table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.forecast import read_scores
from ebbwatch.ml import stored_forecasts
from ebbwatch.ml.scoring import DECISION_THRESHOLD
from ebbwatch.plans.defaults import AS_OF
from ebbwatch.sources.tables import FORECAST_SCORES
from ebbwatch.sources.warehouse import Source, Warehouse, open_warehouse


def forecast_review(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold: float = DECISION_THRESHOLD,
    scores: str | None = None,
) -> DataFrame:
    """Evaluate forecasts against actual trades for each month before the ``as_of`` month."""
    warehouse = open_warehouse(spark, source)
    outcomes = stored_forecasts.finished_outcomes(
        _load_forecast_scores(warehouse, scores), warehouse, as_of
    )
    return stored_forecasts.review(outcomes, threshold)


def forecast_calibration(
    spark: SparkSession, source: Source, as_of: date = AS_OF, scores: str | None = None
) -> DataFrame:
    """Calibrate the current month's probabilities using outcomes from completed months."""
    warehouse = open_warehouse(spark, source)
    return stored_forecasts.calibrate(
        _load_forecast_scores(warehouse, scores), warehouse, as_of
    )


def forecast_flag_changes(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold: float = DECISION_THRESHOLD,
    scores: str | None = None,
) -> DataFrame:
    """Return accounts newly flagged, still flagged, cleared or no longer scored since last month."""
    scores_df = _load_forecast_scores(open_warehouse(spark, source), scores)
    return stored_forecasts.flag_changes(scores_df, as_of, threshold)


def explained_call_list(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold: float = DECISION_THRESHOLD,
    scores: str | None = None,
) -> DataFrame:
    """Rank the current month's flagged accounts within each branch by descending net asset value.

    Each row includes the top contributing feature as the reason to call.
    """
    warehouse = open_warehouse(spark, source)
    return stored_forecasts.explained_calls(
        _load_forecast_scores(warehouse, scores), warehouse, as_of, threshold
    )


def _load_forecast_scores(warehouse: Warehouse, scores: str | None) -> DataFrame:
    return (
        read_scores(warehouse.spark, scores)
        if scores
        else warehouse.read(FORECAST_SCORES)
    )
