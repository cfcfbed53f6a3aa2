"""Tests for calibration and for forecasts that are incomplete or stored at a custom path."""

import numpy as np
import pytest

from ebbwatch.ml.scoring import SCORES_SCHEMA
from ebbwatch.plans.forecasts import (
    explained_call_list,
    forecast_calibration,
    forecast_review,
)
from ebbwatch.plans.forecasts_sql import (
    CURRENT_FORECAST_SCORES_SQL,
    FORECAST_OUTCOMES_SQL,
)
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore
from ebbwatch.validation import InvalidInputError
from tests.support import collect_sorted_rows, run_sql


def compute_isotonic_rates(
    inactive_counts: list[int], account_counts: list[int]
) -> list[float]:
    """Compute non-decreasing inactivity rates with the pool adjacent violators algorithm."""
    pools = []
    for pool in zip(
        inactive_counts, account_counts, [1] * len(account_counts), strict=True
    ):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = np.add(pool, pools.pop())
        pools.append(pool)
    return [
        positives / total
        for positives, total, num_points in pools
        for _ in range(num_points)
    ]


def test_calibration_matches_isotonic_regression(spark, awkward_dir, like_a_cluster):
    points_sql = f"""SELECT probability, count(*) FILTER (inactive), count(*)
                 FROM ({FORECAST_OUTCOMES_SQL}) GROUP BY 1"""
    past_scores, inactive_counts, account_counts = zip(
        *sorted(collect_sorted_rows(run_sql(points_sql, awkward_dir)))
    )
    april_sql = (
        f"FROM ({CURRENT_FORECAST_SCORES_SQL}) WHERE forecast_month = DATE '2025-04-01'"
    )

    result = collect_sorted_rows(forecast_calibration(spark, awkward_dir))
    scores = collect_sorted_rows(
        run_sql(april_sql, awkward_dir), "master_account", "probability"
    )
    assert [row[:2] for row in result] == scores
    expected = np.interp(
        [score for _, score in scores],
        past_scores,
        compute_isotonic_rates(inactive_counts, account_counts),
    )
    np.testing.assert_allclose([row[2] for row in result], expected, rtol=0, atol=1e-12)


def test_calibration_interpolates_linearly_and_clips_out_of_range_scores(
    spark, make_warehouse
):
    march_scores = [
        (account, "2025-03-01", score)
        for account, score in zip("abcd", (0.2, 0.4, 0.6, 0.8))
    ]
    april_scores = [
        (account, "2025-04-01", score) for account, score in zip("abc", (0.1, 0.3, 0.9))
    ]
    trades = [("a", "2025-03-03"), ("c", "2025-03-31"), ("d", "2025-04-01")]
    warehouse = make_warehouse(
        forecast_scores=march_scores + april_scores, trades=trades
    )
    result_df = forecast_calibration(spark, warehouse)
    assert [row[2] for row in collect_sorted_rows(result_df)] == pytest.approx(
        [0, 0.25, 1]
    )

    no_history_warehouse = make_warehouse(forecast_scores=april_scores)
    assert [
        row[2]
        for row in collect_sorted_rows(
            forecast_calibration(spark, no_history_warehouse)
        )
    ] == [None] * 3
    assert forecast_review(spark, no_history_warehouse).isEmpty()


def test_call_list_requires_scores_but_not_reasons(spark, make_warehouse, tmp_path):
    warehouse = make_warehouse(forecast_scores=[("a", "2025-03-01", 0.9)])
    with pytest.raises(InvalidInputError, match="the forecast for 2025-04 is empty"):
        explained_call_list(spark, warehouse)

    store = TableStore(spark, tmp_path / "scores")
    store.save(
        "forecast_month=2025-04-01",
        create_literal_df(spark, [("a", 0, 0.3)], SCORES_SCHEMA),
    )
    call_list_df = explained_call_list(
        spark, warehouse, threshold=0.3, scores=store.folder
    )
    assert collect_sorted_rows(call_list_df) == [
        ("unknown", 1, "a", 0.3, None, None, None)
    ]
