"""Tests for partition overwrites, idempotency and crash recovery in jobs that write tables."""

from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ebbwatch.jobs.daily_snapshots import DailySnapshots
from ebbwatch.jobs.monthly_activity import MonthlyActivity
from ebbwatch.plans.features_sql import SCORING_BASE_SQL
from ebbwatch.plans.preparation_sql import IS_ELIGIBLE_SQL
from ebbwatch.sources import files
from ebbwatch.sources.tables import ACCOUNT_DAILY
from tests.support import AS_OF, build_arrow_table, day, collect_sorted_rows

ELIGIBLE_SQL = f"SELECT * FROM ({SCORING_BASE_SQL}) WHERE {IS_ELIGIBLE_SQL}"


def list_data_files(directory: Path) -> set[Path]:
    """List part files. Names are unique per write, so unchanged names mean no rewrite."""
    return set(directory.rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("forecast")


class TestDailySnapshots:
    @pytest.fixture
    def deliveries(self, spark):
        def create_delivery_df(*rows):
            columns = ("master_account", "report_date", "load_date", "nav", "is_login")
            records = [dict(zip(columns, row, strict=True)) for row in rows]
            return spark.createDataFrame(build_arrow_table(ACCOUNT_DAILY, records))

        return {
            "first": create_delivery_df(
                ("a", "2025-01-06", "2025-01-07", "9.00", 1),
                ("a", "2025-02-03", "2025-02-04", None, 1),
                ("b", "2024-12-02", "2024-12-03", "1.00", 0),
                (None, "2025-01-06", "2025-01-07", "1.00", 0),
            ),
            "2025-02-05": create_delivery_df(
                ("a", "2025-01-06", "2025-02-05", "2.00", None),
                ("a", "2025-02-03", "2025-02-04", "-1.00", 0),
                ("a", None, "2025-02-05", "1.00", 0),
            ),
            "empty": create_delivery_df(),
        }

    expected = [
        ("a", day("2025-01-06"), Decimal("2.00"), None),
        ("a", day("2025-02-03"), Decimal("-1.00"), 0),
        ("b", day("2024-12-02"), Decimal("1.00"), 0),
    ]

    @staticmethod
    def current(table):
        return collect_sorted_rows(
            table.read(), "master_account", "report_date", "nav", "is_login"
        )

    @pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
    def test_merge_is_order_independent_and_idempotent(
        self, spark, deliveries, tmp_path, order
    ):
        table = DailySnapshots(spark, tmp_path)
        for index in order:
            table.merge(*list(deliveries.items())[index])
        assert self.current(table) == self.expected
        assert collect_sorted_rows(table.quarantined(), "delivery") == [
            ("2025-02-05",),
            ("first",),
        ]

    def test_crash_before_commit_preserves_previous_version(
        self, spark, deliveries, tmp_path, monkeypatch
    ):
        table = DailySnapshots(spark, tmp_path)
        table.merge("first", deliveries["first"])
        rows_before = self.current(table)
        original_mark_finished = files.mark_finished

        def crash_before_commit(session, path, stamp):
            return (
                stop()
                if "/versions/" in path
                else original_mark_finished(session, path, stamp)
            )

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(files, "mark_finished", crash_before_commit)
            table.merge_all(deliveries)
        assert self.current(table) == rows_before

        table.merge_all(deliveries)
        assert table.merged_deliveries() == list(deliveries)
        assert self.current(table) == self.expected
        rewritten_partitions = [Path(path).name for path in table.superseded()]
        assert rewritten_partitions == ["report_month=202501", "report_month=202502"]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse(
        trades=[
            ("a", "2025-01-06", "2025-01-07"),
            ("a", "2025-03-03", "2025-03-04"),
            ("a", "2025-03-03", "2025-04-02"),
            ("b", "2025-03-04", "2025-04-01"),
        ],
        order_history=[
            ("a", "2025-03-03", "7", "2025-03-04"),
            ("a", "2025-03-09", "7", "2025-04-09"),
        ],
    )
    table = MonthlyActivity(warehouse, tmp_path)
    run_date = day("2025-04-01")
    table.build(loaded_through=run_date)
    january_files = list_data_files(
        tmp_path / "monthly_activity" / "month_start=2025-01-01"
    )
    for _ in range(2):
        assert table.refresh(loaded_after=run_date) == [day("2025-03-01")]
        assert collect_sorted_rows(table.read().drop("last_load_date")) == [
            ("a", 1, 1, 0, day("2025-01-01")),
            ("a", 2, 1, 1, day("2025-03-01")),
            ("b", 1, 1, 0, day("2025-03-01")),
        ]
    assert january_files and january_files < list_data_files(
        tmp_path / "monthly_activity"
    )
    assert table.refresh(loaded_after=day("2025-04-09")) == []


def test_refresh_handles_min_and_max_dates(make_warehouse, tmp_path):
    warehouse = make_warehouse(trades=[("a", "0001-01-01"), ("a", "9999-12-31")])
    table = MonthlyActivity(warehouse, tmp_path)
    months = [day("0001-01-01"), day("9999-12-01")]
    assert table.refresh(loaded_after=AS_OF) == months
    assert collect_sorted_rows(table.read(), "month_start", "trade_rows") == [
        (month, 1) for month in months
    ]
