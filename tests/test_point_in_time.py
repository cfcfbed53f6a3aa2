"""Tests for customer attribute validity periods and point-in-time forecast backtests."""

import math

import pytest

from ebbwatch.jobs.customer_periods import CustomerPeriods
from ebbwatch.operators.features import FeatureSpec, build_point_in_time_feature_tables
from ebbwatch.sources import files
from ebbwatch.sources.tables import CUSTOMER_HISTORY
from tests.support import AS_OF, build_arrow_table, day, collect_sorted_rows, run_sql


def get_point_in_time_rows(
    data_dir: str, run_date: str, month: str, outcome_cutoff: str
):
    """Return recency and the inactivity label for accounts eligible as of ``run_date``.

    Covers accounts that traded in the 12 months before ``month``. An account is inactive if
    it has no trades in ``month`` that were loaded by ``outcome_cutoff``.
    """
    return run_sql(
        f"""
        SELECT DATE '{month}' - 1 - last_trade AS recency, NOT EXISTS (
            FROM trades WHERE left(account_code, 6) = master_account
              AND last_day(trading_date) = last_day(DATE '{month}')
              AND load_date <= DATE '{outcome_cutoff}') AS inactive
        FROM (SELECT left(account_code, 6) AS master_account, max(trading_date) AS last_trade
              FROM trades WHERE load_date <= DATE '{run_date}'
                AND date_diff('month', trading_date, DATE '{month}') BETWEEN 1 AND 12 GROUP BY 1)
        JOIN (SELECT master_account FROM account_daily WHERE load_date <= DATE '{run_date}'
              GROUP BY 1 HAVING coalesce(min(open_date) < DATE '{month}', true))
             USING (master_account)
        JOIN (SELECT DISTINCT ON (master_account) * FROM customer_history
              WHERE load_date <= DATE '{run_date}' AND valid_from < DATE '{month}'
              ORDER BY valid_from DESC, load_date DESC, age DESC, gender DESC, branch_code DESC,
                       channel DESC, customer_category DESC) USING (master_account)
        WHERE customer_category = 'KDS' AND age BETWEEN 16 AND 99""",
        data_dir,
    ).to_pandas()


def test_feature_tables_with_different_profiles_share_materialized_history(
    make_warehouse,
):
    null_attributes = [None] * 4
    warehouse = make_warehouse(
        trades=[("a", "2025-01-06"), ("b", "2025-01-06"), (None, "2025-01-06")],
        customer_history=[
            ("a", "2025-01-01", 30, *null_attributes, "2025-01-01"),
            ("a", "2025-03-10", 31, *null_attributes, "2025-03-10"),
            ("a", "2025-03-10", 31, *null_attributes, "2025-03-10"),
        ],
    )
    specs = [FeatureSpec.holdout_train(AS_OF), FeatureSpec.holdout_score(AS_OF)]
    train_df, score_df = build_point_in_time_feature_tables(warehouse, specs)
    assert train_df.count() == score_df.count() == 3
    assert collect_sorted_rows(train_df.where("master_account = 'a'"), "age") == [(30,)]
    assert collect_sorted_rows(score_df.where("master_account = 'a'"), "age") == [(31,)]
    assert set(train_df.inputFiles()) == set(score_df.inputFiles())


def test_late_changes_split_and_merge_validity_periods(spark, tmp_path, monkeypatch):
    table = CustomerPeriods(spark, tmp_path)

    def merge_and_collect(delivery_date: str, *changes: tuple) -> list[tuple]:
        rows = [
            ("a", valid_from, age, *[None] * 4, delivery_date)
            for valid_from, age in changes
        ]
        table.merge_all(
            {
                delivery_date: spark.createDataFrame(
                    build_arrow_table(CUSTOMER_HISTORY, rows)
                )
            }
        )
        return collect_sorted_rows(
            table.read().selectExpr("string(valid_from)", "string(valid_to)", "age")
        )

    single_period = [("2025-01-01", None, 30)]
    assert (
        merge_and_collect(
            "2025-03-02", ("2025-01-01", 30), ("2025-03-01", 30), (None, 9)
        )
        == single_period
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "mark_finished", lambda *_: 1 / 0)
        merge_and_collect("2025-03-05", ("2025-02-01", None))
    assert merge_and_collect("2025-03-02") == single_period

    assert merge_and_collect("2025-03-05", ("2025-02-01", None)) == [
        ("2025-01-01", "2025-01-31", 30),
        ("2025-02-01", "2025-02-28", None),
        ("2025-03-01", None, 30),
    ]
    assert merge_and_collect("2025-03-09", ("2025-02-01", 30)) == single_period
    assert collect_sorted_rows(table.quarantined(), "age", "delivery") == [
        (9, "2025-03-02")
    ]
