"""Check that stream output is independent of batching and survives a failure before commit."""

from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ebbwatch.periods import Period
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.tables import ACCOUNT_DAILY, ORDER_HISTORY, TRADES
from ebbwatch.sources.upsert_table import UpsertTable
from ebbwatch.streaming.base import read_inbox_stream
from ebbwatch.streaming.monthly import MonthlyBalanceStream, MonthlyOrderStream
from ebbwatch.streaming.trades import (
    LastTradeStream,
    ReactivationStream,
    TradingSpellStream,
)
from ebbwatch.streaming.unfilled import UnfilledOrderStream
from tests.support import AS_OF, build_arrow_table, day, collect_sorted_rows

YEAR = Period(day("2025-01-01"), day("2025-12-31"))
LABEL_SCHEMA = "master_account string, is_inactive int, last_trading_date date"


@pytest.fixture
def arriving(spark, tmp_path):
    return lambda table, **options: read_inbox_stream(
        spark, tmp_path / table.name, table, **options
    )


@pytest.fixture
def deliver(tmp_path):
    file_ids = count()

    def write_input_file(table, *rows) -> None:
        pq.write_table(
            build_arrow_table(table, rows),
            tmp_path / table.name / f"{next(file_ids)}.parquet",
        )

    return write_input_file


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that injects a failure into a stream and then restarts it.

    The failure occurs after the table is written but before Spark commits the micro-batch.
    """
    original_apply = UpsertTable.apply

    def apply_and_fail(table, version, changes):
        original_apply(table, version, changes)
        raise RuntimeError("stopped on purpose")

    def fail_and_restart(stream) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(UpsertTable, "apply", apply_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                stream.run()
        stream.run()

    return fail_and_restart


def test_late_trade_does_not_regress_last_trade_date(
    arriving, deliver, run_with_a_stop, tmp_path
):
    stream = LastTradeStream(arriving(TRADES), tmp_path / "job")
    assert stream.read().isEmpty()
    deliver(
        TRADES, ("0000011", "2025-03-03"), ("b", "2025-03-04"), (None, "2025-03-04")
    )
    stream.run()
    deliver(
        TRADES, ("0000016", "2025-01-06"), ("0000011", "2035-01-01"), ("0000011", None)
    )
    run_with_a_stop(LastTradeStream(arriving(TRADES), tmp_path / "job"))
    assert collect_sorted_rows(stream.read()) == [
        ("000001", day("2025-01-06"), day("2025-03-03"), 2),
        ("b", day("2025-03-04"), day("2025-03-04"), 1),
    ]


def test_starting_stream_does_not_modify_session_conf(spark, arriving, tmp_path):
    original_conf = spark.conf.getAll
    LastTradeStream(arriving(TRADES), tmp_path / "job").run()
    assert spark.conf.getAll == original_conf


def test_order_numbers_are_deduplicated_per_month(
    arriving, deliver, run_with_a_stop, tmp_path
):
    stream = MonthlyOrderStream(arriving(ORDER_HISTORY), tmp_path / "job")
    deliver(ORDER_HISTORY, ("0000011", "2025-01-02", "7"), ("b", "2025-01-02", None))
    stream.run()
    deliver(
        ORDER_HISTORY,
        ("0000016", "2025-01-20", "7"),
        ("0000011", "2025-01-20", ""),
        ("0000011", "2025-02-03", "7"),
    )
    run_with_a_stop(stream)
    assert collect_sorted_rows(stream.read()) == [
        ("000001", day("2025-01-01"), 2),
        ("000001", day("2025-02-01"), 1),
    ]


def test_means_are_rounded_once_across_batches(arriving, deliver, tmp_path):
    stream = MonthlyBalanceStream(
        arriving(ACCOUNT_DAILY, files_per_batch=1), tmp_path / "job"
    )
    for navs in (["0.01", "0.02"], ["0.01", None]):
        rows = [
            {"master_account": "a", "report_date": "2025-01-02", "nav": nav}
            for nav in navs
        ]
        deliver(ACCOUNT_DAILY, *rows)
    stream.run()
    stored_rows = collect_sorted_rows(
        stream.read(), "avg_nav", "cash_in", "login_count"
    )
    assert stored_rows == [(Decimal("0.01"), None, 0)]


def test_late_trade_merges_adjacent_spells(
    arriving, deliver, run_with_a_stop, tmp_path
):
    stream = TradingSpellStream(arriving(TRADES), YEAR, tmp_path / "job")
    dates = ["2025-01-10", "2025-01-20", "2025-02-20", "2025-03-22", "2025-04-22"]
    deliver(TRADES, *[("a", date) for date in dates], ("b", "2025-03-31"))
    stream.run()
    assert stream.read().count() == 4

    deliver(TRADES, ("a", "2025-01-02"), ("a", "2025-01-15"), ("a", "2025-02-19"))
    run_with_a_stop(stream)
    assert collect_sorted_rows(stream.read_on(day("2025-04-30"))) == [
        ("a", day("2025-01-02"), day("2025-03-22"), 7, True),
        ("a", day("2025-04-22"), day("2025-04-22"), 1, False),
        ("b", day("2025-03-31"), day("2025-03-31"), 1, False),
    ]


def test_batch_upserts_spells_only_for_affected_accounts(
    spark, arriving, deliver, tmp_path, monkeypatch
):
    monkeypatch.delattr(UpsertTable, "read")
    stream = TradingSpellStream(arriving(TRADES), YEAR, tmp_path / "job")
    for accounts in ("ab", "b"):
        deliver(TRADES, *[(account, "2025-03-31") for account in accounts])
        stream.run()
    changes_df = spark.read.parquet(str(tmp_path / "job" / "table" / "changes"))
    assert collect_sorted_rows(changes_df, "version", "master_account") == [
        (0, "a"),
        (0, "b"),
        (1, "b"),
    ]


def test_reactivation_date_is_earliest_trade_regardless_of_arrival_order(
    spark, arriving, deliver, run_with_a_stop, tmp_path
):
    def create_stream(*labels):
        labels_df = create_literal_df(
            spark, [(*label, day("2025-02-28")) for label in labels], LABEL_SCHEMA
        )
        return ReactivationStream(
            arriving(TRADES), labels_df, Period.of_months(AS_OF), tmp_path / "job"
        )

    stream = create_stream(("a", 1), ("b", 0), ("c", 1))
    deliver(TRADES, ("a", "2025-04-20"), ("c", "2025-05-01"))
    stream.run()
    deliver(TRADES, ("a", "2025-04-01"), ("b", "2025-04-01"))
    run_with_a_stop(create_stream(("b", 1)))
    assert collect_sorted_rows(stream.read()) == [
        ("a", day("2025-02-28"), day("2025-04-01"), 32)
    ]


def test_empty_watchlist_does_not_break_later_batches(
    spark, arriving, deliver, tmp_path
):
    empty_labels_df = create_literal_df(spark, [], LABEL_SCHEMA)
    stream = ReactivationStream(
        arriving(TRADES), empty_labels_df, YEAR, tmp_path / "job"
    )
    for account in "ab":
        deliver(TRADES, (account, "2025-04-20"))
        stream.run()
    assert stream.read().isEmpty()


def test_trade_retracts_unfilled_day_regardless_of_arrival_order(
    arriving, deliver, run_with_a_stop, tmp_path
):
    stream = UnfilledOrderStream(
        arriving(ORDER_HISTORY), arriving(TRADES), tmp_path / "job"
    )
    deliver(
        ORDER_HISTORY, ("0000011", "2025-03-03", "7"), ("0000011", "2025-03-04", None)
    )
    deliver(TRADES, ("0000016", "2025-03-05"))
    stream.run()
    assert stream.read().count() == 2

    deliver(
        ORDER_HISTORY, ("0000011", "2025-03-05", "8"), ("0000011", "2025-03-04", "7")
    )
    deliver(TRADES, ("0000016", "2025-03-03"), ("0000011", "2025-03-04", "2025-03-01"))
    run_with_a_stop(stream)
    assert collect_sorted_rows(stream.read()) == [("000001", day("2025-03-04"), 2)]
