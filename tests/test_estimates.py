"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pandas as pd

from ebbwatch.operators import sketches
from ebbwatch.plans import estimates
from ebbwatch.plans.monthly_sql import TRAINING_WINDOW
from ebbwatch.plans.steps_sql import WIDE_TRAINING_FEATURES_SQL
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.tables import FEATURES
from tests.support import build_arrow_table, day, collect_sorted_rows, run_sql


def assert_percentiles(estimates_by_percent: pd.Series, values: np.ndarray) -> None:
    sorted_estimates = estimates_by_percent.sort_index()
    assert sorted_estimates.is_monotonic_increasing
    for percent, estimate in sorted_estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (percent / 100 + 0.002) * len(values) + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.002) * len(values) - 1


def test_active_accounts_within_error_bound(spark, large_dir):
    exact = run_sql(
        """WITH dated AS (
               SELECT left(account_code, 6) AS account, date_trunc('month', trading_date)::DATE AS m
               FROM trades WHERE account_code IS NOT NULL
                 AND trading_date BETWEEN DATE '2023-09-01' AND DATE '2025-04-30')
           SELECT m, count(*), count(DISTINCT account),
                  (SELECT count(DISTINCT account) FROM dated year
                   WHERE date_diff('month', year.m, this.m) BETWEEN 0 AND 11)
           FROM dated this GROUP BY m""",
        large_dir,
    )
    estimated = estimates.approx_active_accounts(spark, large_dir)
    for actual, expected in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        np.testing.assert_allclose(actual[2:], expected[2:], rtol=0.05)


def test_trailing_window_spans_months_not_rows(spark, make_warehouse):
    trades = [
        ("a", "2023-09-01"),
        ("", "2024-08-31"),
        ("c", "2024-09-01"),
        (None, "2024-09-01"),
    ]
    warehouse = make_warehouse(trades=trades)
    assert collect_sorted_rows(
        estimates.approx_active_accounts(spark, warehouse.folder)
    ) == [
        (day("2023-09-01"), 1, 1, 1),
        (day("2024-08-01"), 1, 1, 2),
        (day("2024-09-01"), 1, 1, 2),
    ]


def test_monthly_orders_within_error_bound(spark, large_dir):
    exact = run_sql(
        f"""SELECT left(c_account_code, 6), date_trunc('month', c_order_date)::DATE, count(*),
                   count(DISTINCT c_order_no)
            FROM order_history WHERE c_account_code IS NOT NULL AND c_order_date {TRAINING_WINDOW}
            GROUP BY 1, 2""",
        large_dir,
    )
    estimated = estimates.approx_monthly_orders(spark, large_dir)
    for actual, expected in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(1, 0.05 * expected[3])


def test_order_count_includes_empty_strings_and_excludes_nulls(spark, make_warehouse):
    warehouse = make_warehouse(
        order_history=[("a", "2025-01-02", ""), ("b", "2025-01-02", None)]
    )
    estimated = estimates.approx_monthly_orders(spark, warehouse.folder)
    assert collect_sorted_rows(estimated, "master_account", "order_quantity") == [
        ("a", 1),
        ("b", 0),
    ]


def test_nav_percentiles_within_error_bound(spark, large_dir):
    navs = run_sql(
        f"""SELECT date_trunc('month', report_date)::DATE AS month_start, nav::DOUBLE AS nav,
                   EXISTS (FROM trades WHERE left(account_code, 6) = master_account
                           AND last_day(trading_date) = last_day(report_date)) AS traded
            FROM account_daily
            WHERE master_account IS NOT NULL AND nav IS NOT NULL
              AND report_date {TRAINING_WINDOW}""",
        large_dir,
    ).to_pandas()
    group_keys = ["month_start", "traded"]
    estimated = estimates.approx_nav_quantiles(spark, large_dir).toPandas()
    assert len(estimated) == 6 * navs.groupby(group_keys).ngroups
    for key, group in navs.groupby(group_keys):
        group_estimates = (
            estimated.groupby(group_keys).get_group(key).set_index("percent")
        )
        assert set(group_estimates.row_count) == {len(group)}
        assert_percentiles(group_estimates.nav_estimate, group.nav.to_numpy())


def test_feature_percentiles_within_error_bound(spark, large_dir):
    features = run_sql(WIDE_TRAINING_FEATURES_SQL, large_dir).to_pandas()
    estimated = estimates.approx_feature_quantiles(spark, large_dir).toPandas()
    assert len(estimated) == 132 * 5
    for name, feature_estimates in estimated.groupby("feature"):
        values = features[name].dropna().astype(float).to_numpy()
        assert set(feature_estimates.value_count) == {len(values)}
        assert set(feature_estimates.null_count) == {len(features) - len(values)}
        assert_percentiles(feature_estimates.set_index("percent").estimate, values)


def test_all_null_column_has_null_percentiles(spark):
    null_features_df = spark.createDataFrame(build_arrow_table(FEATURES, [("a",)]))
    percentiles_df = sketches.compute_feature_percentiles(null_features_df, [50])
    assert (
        collect_sorted_rows(percentiles_df.drop("feature")) == [(50, 0, 1, None)] * 132
    )


def test_heavy_hitters_match_exact_counts(spark, large_dir):
    exact = run_sql(
        """SELECT left(c_account_code, 6), count(*) AS own, sum(count(*)) OVER ()::BIGINT AS total
           FROM order_history WHERE c_account_code IS NOT NULL GROUP BY 1
           QUALIFY 500 * own >= total""",
        large_dir,
    )
    assert (
        collect_sorted_rows(estimates.approx_heavy_accounts(spark, large_dir))
        == collect_sorted_rows(exact)
        != []
    )


def test_finds_heavy_hitter_in_high_cardinality_input(spark):
    accounts_df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        "if(id % 500 = 0, 'heavy', string(id)) AS master_account"
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_accounts(accounts_df)) == [
        ("heavy", 100, 50_000)
    ]
    assert sketches.find_heavy_hitter_accounts(
        create_literal_df(spark, [], "master_account string")
    ).isEmpty()
