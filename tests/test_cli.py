"""End-to-end tests for the CLI subcommands."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ebbwatch import cli
from ebbwatch.jobs.customer_periods import CustomerPeriods
from ebbwatch.jobs.daily_snapshots import DailySnapshots
from ebbwatch.ml.scoring import SCORES_SCHEMA
from ebbwatch.plans.ingestion_sql import CURRENT_DAILY_ROWS_SQL, CUSTOMER_PERIODS_SQL
from ebbwatch.plans.steps_sql import TRAINING_TRADES_SQL
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore
from ebbwatch.validation import InvalidInputError
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, small_dir, tmp_path):
    return lambda command: cli.main(
        command.format(data=small_dir, out=tmp_path).split()
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def deliver_file(source_path: str, delivery_dir: Path) -> None:
    delivery_dir.mkdir(parents=True)
    shutil.copyfile(source_path, delivery_dir / "delivery.parquet")


def test_forecast_requires_explicit_as_of_date(run, capsys):
    with pytest.raises(SystemExit):
        run("forecast --input {data} --output {out}")
    assert "--as-of" in capsys.readouterr().err


def test_review_evaluates_only_completed_months(
    spark, run, make_warehouse, tmp_path, capsys
):
    scores_df = create_literal_df(
        spark, [("a", 1, 0.9), ("b", 1, 0.6), ("c", 0, 0.1)], SCORES_SCHEMA
    )
    for month in ("2025-03-01", "2025-04-01"):
        TableStore(spark, tmp_path / "scores").save(
            f"forecast_month={month}", scores_df
        )
    trades = [("b", "2025-03-31", "2025-04-01"), ("c", "2025-03-03", "2025-04-09")]
    command = (
        f"review --input {make_warehouse(trades=trades).folder} --output {tmp_path}"
    )

    def run_review(options: str) -> dict[str, list[float]]:
        run(f"{command} {options}")
        lines = re.findall(r"2025.*\d", capsys.readouterr().out)
        return {
            month: [*map(float, metrics)]
            for month, *metrics in (row.split("|") for row in lines)
        }

    full_load_metrics = pytest.approx([3, 1, 2, 1, 0.5, 1.0, 1.6 / 3, 0.38 / 3, 1.0])
    assert run_review("--as-of 2025-04-15") == {"2025-03-01": full_load_metrics}
    partial_load_metrics = pytest.approx([3, 2, 2, 1, 0.5, 0.5, 1.6 / 3, 1.18 / 3, 0.5])
    assert run_review("--as-of 2025-04-15 --loaded-through 2025-04-01") == {
        "2025-03-01": partial_load_metrics
    }
    with pytest.raises(InvalidInputError, match="no forecast"):
        run_review("--as-of 2025-03-31")


def test_sql_command_queries_landed_tables(run, read, small_dir, tmp_path):
    statement = (
        "SELECT * FROM trades WHERE trading_date BETWEEN :train_start AND :train_end"
    )
    (tmp_path / "recent.sql").write_text(statement)
    run("land --input {data} --output {out}/landed")
    run(
        "sql --input {data} --landed {out}/landed --statement {out}/recent.sql"
        " --as-of 2025-04-15 --output {out}"
    )
    assert_matches_sql(read("query_recent"), TRAINING_TRADES_SQL, small_dir)


def test_merge_daily_waits_for_success_marker(spark, run, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/account_daily.parquet")
    delivery_dir = tmp_path / "inbox/monday"
    delivery_dir.mkdir(parents=True)
    pq.write_table(rows[:100], delivery_dir / "first.parquet")
    run("merge-daily --inbox {out}/inbox --output {out}")
    assert DailySnapshots(spark, tmp_path).merged_deliveries() == []

    pq.write_table(rows[100:], delivery_dir / "second.parquet")
    (delivery_dir / "_SUCCESS").touch()
    run("merge-daily --inbox {out}/inbox --output {out}")
    assert_matches_sql(
        DailySnapshots(spark, tmp_path).read(), CURRENT_DAILY_ROWS_SQL, small_dir
    )


def test_merge_customers(spark, run, small_dir, tmp_path):
    deliver_file(f"{small_dir}/customer_history.parquet", tmp_path / "inbox" / "monday")
    (tmp_path / "inbox" / "monday" / "_FINISHED").touch()
    run("merge-customers --inbox {out}/inbox --output {out}")
    assert_matches_sql(
        CustomerPeriods(spark, tmp_path).read(), CUSTOMER_PERIODS_SQL, small_dir
    )


def test_stream_processes_backlog_in_micro_batches(spark, run, small_dir, tmp_path):
    deliver_file(f"{small_dir}/trades.parquet", tmp_path / "inbox" / "trades")
    shutil.copy(f"{small_dir}/trades.parquet", tmp_path / "inbox" / "trades")
    run("stream-last-trade --inbox {out}/inbox --output {out} --files-per-batch 1")
    assert TableStore(spark, tmp_path / "table" / "changes").names() == [
        "version=0",
        "version=1",
    ]


@pytest.mark.parametrize(
    ("line", "result"),
    [
        (
            "backfill --input {data} --first 2025-04-01 --last 2025-04-01",
            "as_of_month=2025-04-01",
        ),
        (
            "report --input {data} --as-of 2025-03-15 --name book_summary",
            "book_summary",
        ),
        (
            "report --input {data} --as-of 2025-03-15 --name trading_spells",
            "trading_spells",
        ),
        (
            "report --input {data} --as-of 2025-03-15 --name forecast_review",
            "forecast_review",
        ),
        ("refresh-activity --input {data}", "monthly_activity"),
        (
            "refresh-activity --input {data} --loaded-after 2025-04-01",
            "monthly_activity",
        ),
        ("stream-last-trade --inbox {out}/inbox", "table/changes"),
        ("stream-orders --inbox {out}/inbox", "table/changes"),
        ("stream-balances --inbox {out}/inbox", "table/changes"),
        ("stream-unfilled --inbox {out}/inbox", "table/changes"),
        (
            "stream-spells --inbox {out}/inbox --first 2025-01-01 --last 2025-04-30",
            "table/changes",
        ),
        (
            "stream-returns --inbox {out}/inbox --input {data} --as-of 2025-04-15",
            "table/changes",
        ),
    ],
)
def test_command_writes_non_empty_output(run, read, small_dir, tmp_path, line, result):
    for name in ("trades", "order_history", "account_daily"):
        deliver_file(f"{small_dir}/{name}.parquet", tmp_path / "inbox" / name)
    run(line + " --output {out}")
    assert read(result).count() > 0


def test_export_summary(run, tmp_path):
    (tmp_path / "list.csv").write_text("master_account\n000777\n")
    run(
        "export-summary --input {data} --list {out}/list.csv --since 2023-10-01"
        " --as-of 2025-04-15 --output {out}"
    )
    (part_file,) = (tmp_path / "account_summary").glob("*.csv")
    header, row = part_file.read_text().splitlines()
    assert header.count(",") == 14 and row.startswith("000777,")
