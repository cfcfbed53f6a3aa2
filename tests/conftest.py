"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from ebbwatch.runtime import SESSION_SETTINGS
from ebbwatch.sources.warehouse import ParquetWarehouse
from tests.support import ALL_TABLES, build_arrow_table, write_tables

# Synthetic edge cases: keys and strings that stress CSV escaping, UTF-16 ordering or trimming,
# dates on window boundaries, and amounts whose averages end in half a cent.
EDGE_CASE_ROWS = {
    "trades": [
        ('a,"b\n 1', "2024-03-01"),
        ("😀😀😀😀😀😀1", "2025-03-31"),
        ("ＺＺＺＺＺＺ1", "2025-02-28"),
        ("ZZZZZZ1", "2024-02-29"),
        ("      ", "2024-04-01"),
        (None, "2025-03-31"),
    ],
    "account_daily": [
        (
            'a,"b\n ',
            "2024-03-01",
            "2025-03-31",
            None,
            "0.01",
            None,
            "-0.12",
            "0.01",
            "3",
            "0",
            1,
        ),
        (
            'a,"b\n ',
            "2025-03-31",
            None,
            None,
            "0.02",
            None,
            "-0.13",
            "0.02",
            None,
            None,
            2,
        ),
        (
            "😀😀😀😀😀😀",
            "2025-03-03",
            "2020-02-29",
            None,
            "-5.00",
            None,
            None,
            None,
            "1.00",
            "0",
        ),
        ("ＺＺＺＺＺＺ", None, None),
        (
            "      ",
            "2024-04-01",
            "2025-04-01",
            None,
            "0.00",
            None,
            None,
            None,
            "1.00",
            "2.00",
        ),
    ],
    "margin_loans": [
        ('a,"b\n ', "", "2024-03-01", ""),
        ("😀😀😀😀😀😀", None, "2025-03-31", "Ｒ1"),
    ],
    "customer_dim": [
        ('a,"b\n ', 16, "F", "", "-999", "KDS"),
        ("😀😀😀😀😀😀", 99, "f", "😀", "😀", "KDS"),
        ("ＺＺＺＺＺＺ", 80, None, "Ｂ1", "Ａ", "KDS"),
        ("ＺＺＺＺＺＺ", 80, "unknown", "Ｂ1", "Ａ", "KDS"),
    ],
    "account_list": [
        ('a,"b\n ',),
        ("😀😀😀😀😀😀",),
        ("      ",),
        ("",),
        ("master_account",),
    ],
    "forecast_scores": [
        ("      ", "2025-04-01", 0.45, [("Ｚ", 0.5), ("a", float("inf")), (None, 2.0)]),
        ("      ", "2025-04-01", 0.45, [("😀", 0.5), ("b", float("nan")), None]),
        ("      ", "2025-04-01", 0.44, [("c", 9.0)]),
        ("      ", "2025-04-01", float("nan")),
        ("      ", "2025-03-02", 0.9),
        ("      ", "2025-05-01", 0.9),
        ("      ", "1900-01-01", 0.9),
    ],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark configs for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Copy the medium dataset, injecting nulls, duplicate rows and :data:`EDGE_CASE_ROWS`."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for table in ALL_TABLES:
        edge_cases = build_arrow_table(table, EDGE_CASE_ROWS.get(table.name, []))
        rows = pq.read_table(data_root / "sf0.01" / f"{table.name}.parquet").cast(
            edge_cases.schema
        )
        rows = pa.concat_tables([rows, rows.filter(rng.random(len(rows)) < 0.05)])
        columns = [
            pc.if_else(
                rng.random(len(rows)) < 0.02 * (name != "load_date"), None, rows[name]
            )
            for name in rows.schema.names
        ]
        rows = pa.concat_tables(
            [pa.table(columns, schema=edge_cases.schema), edge_cases]
        )
        pq.write_table(rows, folder / f"{table.name}.parquet")
    return str(folder)


@pytest.fixture
def make_warehouse(spark, tmp_path) -> Callable[..., ParquetWarehouse]:
    """Return a factory that builds a warehouse from a few rows per table."""
    counter = count()

    def make(**rows) -> ParquetWarehouse:
        return ParquetWarehouse(
            spark, write_tables(tmp_path / f"tables{next(counter)}", **rows)
        )

    return make
