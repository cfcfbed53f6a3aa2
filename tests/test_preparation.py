"""Tests for cleaning, encoding, scaling, ranking and fold assignment."""

import math
from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from ebbwatch.ml.encoding import CategoryEncoder
from ebbwatch.ml.folds import assign_stratified_folds, with_folds
from ebbwatch.ml.preparation import Preprocessor
from ebbwatch.ml.scaling import FeatureScaler
from ebbwatch.operators.cleaning import clean
from ebbwatch.operators.ranking import with_running_total
from ebbwatch.plans import preparation as plans
from ebbwatch.plans.features_sql import HOLDOUT_BASE_SQL
from ebbwatch.plans.preparation_sql import IS_ELIGIBLE_SQL
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore
from ebbwatch.validation import InvalidInputError
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

REQUIRED_COLUMNS_SCHEMA = "open_time double, customer_category int"


@pytest.fixture
def eligible(spark):
    """Return a factory that builds DataFrames passing the tenure and category filters.

    The given schema and rows supply the additional columns.
    """

    def make_df(schema: str, rows):
        return create_literal_df(
            spark,
            [(1.0, 1, *row) for row in rows],
            f"{REQUIRED_COLUMNS_SCHEMA}, {schema}",
        )

    return make_df


def test_cleaning_requires_only_tenure_and_category(spark):
    rows = [(0.0, 1), (-0.083333, 1), (None, 1), (math.nan, 1), (1.0, 0), (1.0, None)]
    assert collect_sorted_rows(
        clean(create_literal_df(spark, rows, REQUIRED_COLUMNS_SCHEMA))
    ) == [(0.0, 1)]
    with pytest.raises(InvalidInputError, match="customer_category"):
        clean(create_literal_df(spark, [], "open_time double"))


def test_ages_are_filtered_and_bucketed(eligible):
    df = eligible("age int", zip([15, 16, 30, 50, 60, 79, 80, 99, 100, None]))
    expected = [(16, 0), (30, 1), (50, 2), (60, 3), (79, 3), (80, -999), (99, -999)]
    assert collect_sorted_rows(clean(df), "age", "age_group") == expected


def test_gender_encoding_requires_exact_match(eligible):
    df = eligible("n int, gender string", enumerate(["F", "M", "f", "unknown", None]))
    assert [gender for _, gender in collect_sorted_rows(clean(df), "n", "gender")] == [
        0,
        1,
        -999,
        -999,
        -999,
    ]


def test_missing_values_are_imputed_by_column_role(eligible):
    schema = (
        "master_account string, is_inactive int, channel string, note string,"
        " avg_nav_1 decimal(18,2), login_count_1 bigint, ratio double, last_trading_date string"
    )
    rows = [
        (None, None, "unknown", "unknown", None, None, math.nan, "junk"),
        ("unknown", 1, "Unknown", None, Decimal("1.50"), 2, 0.5, "2025-03-07"),
    ]
    assert collect_sorted_rows(
        clean(eligible(schema, rows)).drop("open_time", "customer_category")
    ) == [
        (None, None, "-999", "0", 0.0, 0.0, 0.0, -999, -999, -999),
        ("unknown", 1, "Unknown", "0", 1.5, 2.0, 0.5, 2025, 3, 7),
    ]


def test_encoder_orders_by_code_point_and_gives_unseen_values_next_index(
    spark, like_a_cluster
):
    def make_channel_df(channels):
        return create_literal_df(spark, enumerate(channels), "n int, channel string")

    train_channels = ["b", "b", "A", "10", "9", "-999", "😀", "Ａ"]
    encoder = CategoryEncoder.fit(make_channel_df(train_channels), ["channel"])
    encoded_rows = collect_sorted_rows(
        encoder.encode(make_channel_df([*train_channels, "new"]))
    )
    assert [code for _, code in encoded_rows] == [4, 4, 3, 1, 2, 0, 6, 5, 7]


def test_encoder_joins_rare_values_without_skew_from_common_values(
    spark, like_a_cluster
):
    df = spark.range(3000).selectExpr(
        "string(id) AS master_account", "if(id % 3 = 0, 'APP', 'tag' || id) AS channel"
    )
    encoder = CategoryEncoder.fit(
        df.filter("master_account NOT LIKE '%1'"), ["channel"]
    )
    joined_df = encoder.encode(df)
    inline_df = CategoryEncoder(encoder.table, common_values=3000).encode(df)
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Join" not in get_physical_plan(inline_df)
    assert_same_rows(joined_df, inline_df)
    row_partitions = joined_df.select(
        spark_partition_id().alias("task"), "channel"
    ).toArrow()
    assert max(Counter(row_partitions["task"].to_pylist()).values()) < 600


def test_scaler_uses_population_stddev(spark):
    schema = "x int, constant double"
    scaler = FeatureScaler.fit(
        create_literal_df(spark, [(1, 0.1), (3, 0.1)] * 3, schema), ["x", "constant"]
    )
    assert [(s.mean, s.deviation, s.divisor) for s in scaler.scales] == [
        pytest.approx((2, 1, 1)),
        (0.1, 0, 1),
    ]
    scaled_df = scaler.standardize(
        create_literal_df(spark, [(1, 0.1), (5, 2.1)], schema)
    )
    assert collect_sorted_rows(scaled_df) == [
        (pytest.approx(-1), 0),
        (pytest.approx(3), 2),
    ]


def test_saved_preprocessor_transforms_rows_independently(spark, eligible, tmp_path):
    schema = "master_account string, age int, channel string"
    fitted = Preprocessor.fit(
        eligible(schema, [("a", 20, "APP"), ("b", 40, "WEB"), ("c", 5, "X")])
    )
    fitted.save(TableStore(spark, tmp_path))
    loaded = Preprocessor.load(TableStore(spark, tmp_path))
    assert loaded.inputs == [
        "open_time",
        "customer_category",
        "age",
        "channel",
        "age_group",
    ]

    single_row = [("z", 50, "X")]
    batch_rows = [("y", 99, "AAA"), ("z", 50, "X")]
    expected = ("z", 0, 0, 2, 3, 3)
    assert collect_sorted_rows(fitted.columns(eligible(schema, single_row))) == [
        expected
    ]
    assert (
        collect_sorted_rows(loaded.columns(eligible(schema, batch_rows)))[1] == expected
    )
    assert list(loaded.vectors(eligible(schema, single_row)).first().features) == list(
        expected[1:]
    )

    with pytest.raises(InvalidInputError, match="master_account"):
        loaded.vectors(eligible(schema, single_row).drop("master_account"))
    with pytest.raises(InvalidInputError, match="channel"):
        loaded.vectors(eligible(schema, single_row).drop("channel"))


def test_preprocessor_fit_requires_eligible_rows(eligible):
    with pytest.raises(InvalidInputError, match="is empty"):
        Preprocessor.fit(eligible("master_account string, age int", [("a", 5)]))


def test_running_totals_span_partitions_and_handle_null_groups(spark, like_a_cluster):
    rng = Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randrange(9)) for n in range(2000)
    ]
    df = create_literal_df(spark, rows, "g string, n int, amount int")
    result_df = with_running_total(df, ["g"], [desc("n")], col("amount"))

    group_totals, exclusive_sums = Counter(), {}
    for group, n, amount in reversed(rows):
        exclusive_sums[n] = group_totals[group]
        group_totals[group] += amount
    expected = [(n, exclusive_sums[n], group_totals[group]) for group, n, _ in rows]
    assert (
        collect_sorted_rows(result_df, "n", "total_before", "group_total") == expected
    )


def test_folds_are_balanced_and_independent_of_partitioning_and_duplicates(
    spark, like_a_cluster
):
    df = spark.range(1003).selectExpr(
        "string(id) master_account", "int(id % 7 = 0) is_inactive"
    )
    folds = assign_stratified_folds(df).toArrow()
    fold_sizes = Counter(collect_sorted_rows(folds, "is_inactive", "fold"))
    for label in (0, 1):
        assert np.ptp([fold_sizes[label, fold] for fold in range(5)]) <= 1

    folds_with_duplicates = with_folds(df.union(df).repartition(5)).toArrow()
    assert collect_sorted_rows(folds_with_duplicates) == sorted(
        collect_sorted_rows(folds) * 2
    )
    assert collect_sorted_rows(
        assign_stratified_folds(df, seed=1)
    ) != collect_sorted_rows(folds)


def test_folds_cover_eligible_training_accounts(spark, awkward_dir):
    accounts_sql = (
        f"SELECT DISTINCT master_account, is_inactive FROM ({HOLDOUT_BASE_SQL})"
    )
    expected = run_sql(f"{accounts_sql} WHERE {IS_ELIGIBLE_SQL}", awkward_dir)
    assert_same_rows(plans.stratified_folds(spark, awkward_dir).drop("fold"), expected)
