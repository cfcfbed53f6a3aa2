"""Tests for the physical plan properties that the library relies on to scale to large tables."""

import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbwatch.columns import PROFILE_COLUMNS
from ebbwatch.jobs.monthly_activity import MonthlyActivity
from ebbwatch.operators import retention, sketches
from ebbwatch.operators.features import FeatureSpec, build_feature_table
from ebbwatch.operators.profiles import get_profiles_with_counts, get_latest_nav
from ebbwatch.periods import RunDates
from ebbwatch.plans import audits, features, monthly
from ebbwatch.plans import retention as retention_plans
from ebbwatch.sources.landing import LandedWarehouse
from ebbwatch.sources.tables import ACCOUNT_DAILY, CUSTOMER_DIM, ORDER_HISTORY, TRADES
from ebbwatch.sources.warehouse import ParquetWarehouse
from tests.support import (
    AS_OF,
    assert_same_rows,
    day,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def warehouse(spark, small_dir):
    return ParquetWarehouse(spark, small_dir)


def shuffles_raw_rows(plan: str) -> bool:
    """Return whether any file scan feeds a shuffle or join without being aggregated first."""
    operators = re.findall(r"Exchange|Join|Aggregate|FileScan", plan)
    return bool(
        {("Exchange", "FileScan"), ("Join", "FileScan")} & set(pairwise(operators))
    )


def test_feature_table_prunes_scans_and_aggregates_before_shuffle(warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        build_feature_table(warehouse, FeatureSpec.training(AS_OF))
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 9 and sum("trades.parquet" in scan for scan in scans) == 1
    assert sum("LessThanOrEqual(" in scan for scan in scans) == 7
    assert not any("load_date" in scan or "margin_total" in scan for scan in scans)
    assert plan.count("Join") == 3 and not shuffles_raw_rows(plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_facts_are_not_exploded_when_each_month_has_one_slot(make_warehouse):
    warehouse = make_warehouse(trades=[("0000011", "2025-01-15")])
    plan = get_physical_plan(
        build_feature_table(warehouse, FeatureSpec.holdout_train(AS_OF))
    )
    assert "c_order_no" in plan and "Generate" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.inactivity_label,
        features.inactivity_label_history,
        monthly.monthly_trading_ratio,
        monthly.monthly_balances,
        audits.trade_turnover_reconciliation,
    ],
)
def test_query_uses_single_shuffle(spark, small_dir, query):
    assert get_physical_plan(query(spark, small_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        monthly.account_month_panel,
        audits.source_quality_report,
        audits.eligibility_rejects,
        retention_plans.inactivity_by_segment,
        retention_plans.inactivity_by_loan_mix,
        retention_plans.inactive_assets_by_branch,
        retention_plans.inactive_but_engaged,
        retention_plans.inactivity_after_losses,
        retention_plans.opening_cohort_retention,
    ],
)
def test_reports_never_shuffle_raw_rows(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not shuffles_raw_rows(plan)
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan)


def test_call_list_applies_branch_limit_before_shuffle(warehouse):
    flagged_df = warehouse.facts(TRADES).selectExpr(
        "master_account", "1 prediction", "1D probability"
    )
    nav_df = get_latest_nav(warehouse.facts(ACCOUNT_DAILY), AS_OF)
    call_list_df = retention.build_call_list(
        flagged_df, warehouse.read(CUSTOMER_DIM), nav_df
    )
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial", get_physical_plan(call_list_df)
    )


def test_latest_nav_avoids_sort(warehouse):
    assert "Sort" not in get_physical_plan(
        get_latest_nav(warehouse.facts(ACCOUNT_DAILY), AS_OF)
    )


def test_null_account_profiles_are_counted_without_skew(spark):
    string_exprs = [f"'x' AS {name}" for name in PROFILE_COLUMNS[1:]]
    customers_df = spark.range(800).selectExpr(
        "string(NULL) master_account", "int(id) age", *string_exprs
    )
    partition_counts = collect_sorted_rows(
        get_profiles_with_counts(customers_df)
        .groupBy("profiles", spark_partition_id())
        .count()
    )
    assert len(partition_counts) == 8 and all(
        total == 800 and num_rows < 200 for total, _, num_rows in partition_counts
    )


def test_recount_prunes_partitions_to_requested_months(warehouse, tmp_path):
    landed_warehouse = LandedWarehouse(warehouse, tmp_path)
    landed_warehouse.land([TRADES, ORDER_HISTORY])
    months = [day("2024-06-01"), day("2025-02-01"), day("2025-03-01")]
    counts_df = MonthlyActivity(landed_warehouse, tmp_path).recount(months)
    scans = [
        line for line in get_physical_plan(counts_df).splitlines() if "FileScan" in line
    ]
    assert len(scans) == 4 and all(
        "PartitionFilters: [(((folder" in scan for scan in scans
    )
    assert_same_rows(counts_df, MonthlyActivity(warehouse, tmp_path).recount(months))


def test_skew_join_splits_hot_account_month(spark, warehouse, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    daily_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS master_account",
        "date_add(DATE '2025-03-01', int(id % 31)) AS business_date",
        "rand(1) AS nav",
    )
    result_df = sketches.compute_nav_percentiles(
        daily_df, warehouse.facts(TRADES), RunDates(AS_OF).training
    )
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
