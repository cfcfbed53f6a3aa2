"""Tests for periods and column expressions, using hand-computed expected values."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import array, col, struct

from ebbwatch.functions import accounts, dates, money, recode
from ebbwatch.periods import Period, RunDates
from ebbwatch.runtime import create_literal_df
from tests.support import day


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type: str, inputs: list) -> list:
        df = create_literal_df(spark, zip(inputs), f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    ("as_of", "train_start", "label_month", "predict_start", "end"),
    [
        ("2025-04-15", "2024-03-01", "2025-03-01", "2024-04-01", "2025-03-31"),
        ("2024-03-10", "2023-02-01", "2024-02-01", "2023-03-01", "2024-02-29"),
        ("2025-01-01", "2023-12-01", "2024-12-01", "2024-01-01", "2024-12-31"),
    ],
)
def test_run_windows(evaluate, as_of, train_start, label_month, predict_start, end):
    expected = {
        "train_start": day(train_start),
        "train_end": day(end),
        "train_label_month": day(label_month),
        "predict_start": day(predict_start),
        "predict_end": day(end),
    }
    assert RunDates(day(as_of)).parameters() == expected
    windows = struct(
        *[value.alias(name) for name, value in dates.run_windows("x").items()]
    )
    assert evaluate(windows, "date", [day(as_of)])[0].asDict() == expected


def test_holdout_window_ends_before_label_month():
    assert RunDates(day("2025-04-15")).holdout == Period(
        day("2024-03-01"), day("2025-02-28")
    )


def test_period_lists_all_overlapping_months():
    months = Period(day("2023-12-31"), day("2024-02-01")).months()
    assert [str(month.end) for month in months] == [
        "2023-12-31",
        "2024-01-31",
        "2024-02-29",
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(day("2025-01-02"), day("2025-01-01"))


def test_master_account_is_six_characters_not_bytes(evaluate):
    codes = ["0001231", "000123D1", "12", "", None, " 001231", "０００１２３１"]
    expected = ["000123", "000123", "12", "", None, " 00123", "０００１２３"]
    assert evaluate(accounts.master_account("x"), "string", codes) == expected


def test_tenure_counts_month_boundaries(evaluate):
    open_dates = [
        day("2024-12-31"),
        day("2025-03-31"),
        day("2025-04-01"),
        day("2015-03-01"),
        None,
    ]
    tenure = dates.tenure_years("x", day("2025-03-31"))
    assert evaluate(tenure, "date", open_dates) == [0.25, 0, -0.083333, 10, 0]


def test_sessions_in_month(evaluate):
    sessions = dates.sessions_in_month(col("x"))
    assert evaluate(sessions, "int", [1, 3, 12, None]) == [17, 21, 22, None]


def test_year_month_has_six_digits(evaluate):
    input_dates = [day("2025-03-31"), day("0999-01-01"), None]
    assert evaluate(dates.year_month("x"), "date", input_dates) == [
        "202503",
        "099901",
        None,
    ]


def test_category_code_requires_exact_match(evaluate):
    inputs = ["KDS", "SSG", "kds", "KDS ", None]
    assert evaluate(accounts.category_code("x"), "string", inputs) == [1, 0, 9, 9, 9]


def test_replace_unknown_requires_exact_match(evaluate):
    inputs = ["unknown", None, "Unknown", ""]
    assert evaluate(recode.replace_unknown("x"), "string", inputs) == [
        "-999",
        "-999",
        "Unknown",
        "",
    ]


def test_age_band_lower_bounds_are_inclusive(evaluate):
    ages = [14, 15, 29, 30, 50, 60, 79, 80, None]
    assert evaluate(recode.age_band("x"), "int", ages) == [
        None,
        0,
        0,
        1,
        2,
        3,
        3,
        None,
        None,
    ]
    assert evaluate(recode.age_band_name("x"), "int", [15, 79, 80]) == [
        "15-29",
        "60-79",
        None,
    ]


def test_date_parts_use_sentinel_for_invalid_dates(evaluate):
    date_parts = array(*recode.extract_date_parts("x", "x").values())
    inputs = ["2025-03-07", "2025-02-30", "junk", None]
    assert evaluate(date_parts, "string", inputs) == [[2025, 3, 7], *[[-999] * 3] * 3]


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        (["-0.12", "-0.13"], "-0.13"),
        (["0.01", "0.02", None], "0.02"),
        (["9999999999999999.99"] * 3, "9999999999999999.99"),
        ([None], None),
    ],
)
def test_mean_amount_rounds_ties_away_from_zero(evaluate, amounts, mean):
    values = [amount and Decimal(amount) for amount in amounts]
    assert evaluate(money.mean_amount("x"), money.MONEY_TYPE, values) == [
        mean and Decimal(mean)
    ]


def test_rounded_quotient_avoids_double_rounding_near_ties(spark):
    rng, cent_pairs = Random(1), []
    for _ in range(300):
        step = rng.randrange(1, 10 ** rng.randrange(1, 11))
        tie = step * (2 * rng.randrange(-500, 500) + 1)
        cent_pairs += [
            (tie + offset, 200 * step * rng.choice([-1, 1])) for offset in (-1, 0, 1)
        ]
    amounts = [
        (Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in [*cent_pairs, (1, 0)]
    ]
    df = create_literal_df(spark, amounts, "n decimal(38,2), d decimal(28,2)")
    actual = [
        row[0]
        for row in df.select(money.rounded_quotient(col("n"), col("d"))).collect()
    ]

    def divide_half_up(n: int, d: int) -> Decimal:
        magnitude = int(abs(Fraction(100 * n, d)) + Fraction(1, 2))
        return Decimal(magnitude if n * d > 0 else -magnitude).scaleb(-2)

    assert actual == [*[divide_half_up(n, d) for n, d in cent_pairs], None]
