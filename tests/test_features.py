"""Tests for feature table invariants and hand-computed feature values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ebbwatch.columns import FEATURE_COLUMNS, LABEL, MONTHLY_COLUMNS
from ebbwatch.functions.dates import calendar_month
from ebbwatch.operators import monthly
from ebbwatch.operators.features import (
    FeatureSpec,
    build_feature_table,
    build_feature_tables,
)
from ebbwatch.operators.reshape import pivot_months, unpivot_months
from ebbwatch.periods import Period
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.tables import ACCOUNT_DAILY, FEATURES
from ebbwatch.sources.warehouse import ParquetWarehouse
from ebbwatch.validation import InvalidInputError
from tests.support import (
    AS_OF,
    assert_same_rows,
    day,
    collect_sorted_rows,
    write_tables,
)


def make_daily_row(account, report_date, **values):
    return {"master_account": account, "report_date": report_date, **values}


SOURCE_ROWS = {
    "trades": [
        ("0000011", "2024-03-05"),
        ("0000011", "2025-03-05"),
        ("0000016", "2025-03-05"),
        ("0000011", "2025-03-06"),
        ("0000011", "2025-04-01"),
        ("0000021", "2025-02-28"),
        ("0000031", "2025-03-01"),
        ("0000041", "2024-02-29"),
        ("0000051", "2025-01-31"),
        (None, "2025-03-10"),
    ],
    "account_daily": [
        make_daily_row(
            "000001", "2025-01-02", nav="0.01", total_cash_in="3.00", total_cash_out="0"
        ),
        make_daily_row("000001", "2025-01-03", nav="0.02", is_login=2),
        make_daily_row(
            "000001",
            "2025-02-03",
            nav="0",
            total_cash_in="1",
            total_cash_out="0",
            is_login=1,
        ),
        make_daily_row("000001", None, open_date="2024-12-31"),
        make_daily_row("000002", "2020-01-01"),
        make_daily_row(None, "2025-03-10", nav="1.00", open_date="2020-01-01"),
    ],
    "realized_pnl": [
        ("0000011", "2024-06-03", "-0.12"),
        ("0000013", "2024-06-04", "-0.13"),
    ],
    "order_history": [
        ("0000011", "2025-01-02", "7"),
        ("0000016", "2025-01-03", "7"),
        ("0000011", "2025-01-03", "007"),
        ("0000011", "2025-02-03", None),
        ("0000011", "2024-03-05", "9"),
        ("0000011", "2025-03-05", "9"),
    ],
    "margin_loans": [("000001", "L1", "2024-05-02"), ("000001", None, "2024-05-02")],
    "linked_loans": [("000001", "L1", "2024-05-03")],
    "advance_loans": [("000001", "L2", "2024-05-03")],
    "customer_dim": [
        ("000001", 30, "F", "B1", "APP", "KDS"),
        ("000001", 30, "F", "B1", "APP", "KDS"),
        ("000002", 40, "M", "B2", None, "SSG"),
        ("000002", 40, "M", "B2", "unknown", "SSG"),
        (None, 50, "M", "B3", "WEB", "KDS"),
    ],
}
SPECS = [
    FeatureSpec.training(AS_OF),
    FeatureSpec.scoring(AS_OF),
    FeatureSpec.holdout_train(AS_OF),
    FeatureSpec.holdout_score(AS_OF),
    FeatureSpec.holdout_test(AS_OF),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return ParquetWarehouse(
        spark, write_tables(tmp_path_factory.mktemp("book"), **SOURCE_ROWS)
    )


@pytest.fixture(scope="module")
def tables(warehouse):
    return dict(
        zip(
            [spec.name for spec in SPECS],
            build_feature_tables(warehouse, SPECS),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def rows(tables):
    return {
        name: {r.master_account: r for r in df.collect()} for name, df in tables.items()
    }


def test_all_tables_match_declared_schema(tables):
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in FEATURES.schema
    ]
    assert [name for name, _ in expected_dtypes] == list(FEATURE_COLUMNS) and len(
        expected_dtypes
    ) == 142
    assert all(df.dtypes == expected_dtypes for df in tables.values())


def test_population_contains_only_accounts_with_trades_in_window(rows):
    assert set(rows["training"]) == {"000001", "000002", "000003", "000005", None}
    assert set(rows["train"]) == {"000001", "000002", "000005"}


def test_label_and_recency(rows):
    def get_label_and_recency(table, account):
        return rows[table][account].is_inactive, rows[table][account].last_trading_time

    assert get_label_and_recency("training", "000002") == (1, 31)
    assert get_label_and_recency("training", "000003") == (0, 30)
    assert get_label_and_recency("scoring", "000002") == (0, 31)
    assert get_label_and_recency("train", "000001") == (0, 360)
    assert get_label_and_recency("train", "000005") == (1, 28)
    assert get_label_and_recency("score", "000001") == (None, 25)
    assert get_label_and_recency("test", "000001") == (0, 25)
    assert get_label_and_recency("test", "000003") == (1, 30)


def test_tenure_uses_all_history_and_is_null_without_daily_rows(rows):
    training_rows = rows["training"]
    assert [training_rows[key].open_time for key in ("000001", "000002", "000003")] == [
        0.25,
        0,
        None,
    ]


def test_march_is_pooled_in_training_and_uses_separate_calendar_in_scoring(rows):
    assert rows["training"]["000001"].trading_days_3 == 0.14
    assert rows["training"]["000001"].order_frequency_3 == 0.05
    assert rows["scoring"]["000001"].trading_days_3 == 0.11
    assert rows["scoring"]["000001"].order_frequency_3 == 0.05


def test_holdout_suffixes_count_back_from_window_end(rows):
    assert rows["train"]["000001"].trading_days_12 == 0.05
    assert rows["score"]["000001"].trading_days_1 == 0.10
    assert rows["train"]["000001"].order_frequency_2 == 0.12
    assert rows["score"]["000001"].order_frequency_3 == 0.12


def test_monthly_aggregates(rows):
    row = rows["training"]["000001"]
    assert (row.avg_nav_1, row.cash_flow_1, row.cash_flow_2) == (
        Decimal("0.02"),
        150,
        None,
    )
    assert (row.login_count_1, row.login_count_2, row.login_count_4) == (0, 1, None)
    assert (row.order_frequency_1, row.order_frequency_2) == (0.12, 0)
    assert row.avg_profit_loss_value_6 == Decimal("-0.13")
    assert row.loan_quantity_5 == 2


def test_null_account_key_never_matches_in_joins(rows):
    for table in ("training", "scoring"):
        row = rows[table][None]
        assert (row.is_inactive, row.open_time, row.age, row.customer_category) == (
            1,
            None,
            0,
            9,
        )
        assert all(row[name] is None for name in MONTHLY_COLUMNS)


def test_only_distinct_profiles_duplicate_account_rows(tables):
    profiles = collect_sorted_rows(
        tables["training"].filter("age > 0"), "master_account", "channel"
    )
    assert profiles == [("000001", "APP"), ("000002", "unknown"), ("000002", "unknown")]


def test_multi_table_build_matches_single_table_build(warehouse, tables):
    assert_same_rows(tables["training"], build_feature_table(warehouse, SPECS[0]))


def test_label_month_trades_do_not_leak_into_features(make_warehouse, tables):
    trades = [
        trade for trade in SOURCE_ROWS["trades"] if not trade[1].startswith("2025-03")
    ]
    modified_warehouse = make_warehouse(
        **{**SOURCE_ROWS, "trades": [*trades, ("0000051", "2025-03-31")]}
    )
    actual = build_feature_table(
        modified_warehouse, FeatureSpec.holdout_train(AS_OF)
    ).toArrow()
    assert_same_rows(actual.drop_columns(LABEL), tables["train"].drop(LABEL))
    assert dict(collect_sorted_rows(actual, "master_account", LABEL)) == {
        "000001": 1,
        "000002": 1,
        "000005": 0,
    }


def test_empty_table_error_includes_table_name(make_warehouse):
    stale_warehouse = make_warehouse(trades=[("0000011", "2024-03-05")])
    with pytest.raises(InvalidInputError, match="the scoring extract is empty"):
        build_feature_tables(stale_warehouse, SPECS[:2], monthly_columns=False)


def test_windows_must_be_twelve_or_more_whole_months():
    with pytest.raises(ValueError, match="twelve months"):
        FeatureSpec("short", Period.months_before(AS_OF, 11), None)
    with pytest.raises(ValueError, match="whole months"):
        FeatureSpec("ragged", Period(day("2024-01-01"), day("2025-01-15")), None)


def test_aggregate_balances_computes_both_cash_ratios(warehouse):
    balances_df = monthly.aggregate_balances(
        warehouse.facts(ACCOUNT_DAILY), calendar_month()
    )
    january_df = balances_df.filter(
        (col("master_account") == "000001") & (col("month") == 1)
    )
    assert collect_sorted_rows(january_df, "cash_slow", "cash_flow") == [(200, 150)]


def test_pivot_before_join_matches_pivot_after_join(spark):
    key_schema = "master_account string, month int"
    left_df = create_literal_df(
        spark, [("a", 1, 5), ("a", 2, 6)], f"{key_schema}, x int"
    )
    right_df = create_literal_df(
        spark, [("a", 2, 7), ("a", 9, 8)], f"{key_schema}, y int"
    )
    joined_df = left_df.join(
        right_df.withColumnRenamed("month", "other"), "master_account"
    )
    pivot_exprs = [
        F.max(when(col(month_col) == month, col(value_col)))
        for value_col, month_col in [("x", "month"), ("y", "other")]
        for month in range(1, 13)
    ]
    wide_df = pivot_months([left_df, right_df])
    assert_same_rows(wide_df, joined_df.groupBy("master_account").agg(*pivot_exprs))

    long_df = unpivot_months(wide_df, ["x", "y"]).dropna(how="all", subset=["x", "y"])
    assert collect_sorted_rows(long_df) == [
        ("a", 1, 5, None),
        ("a", 2, 6, 7),
        ("a", 9, None, 8),
    ]
