"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.sources.tables import (
    ACCOUNT_LIST,
    CUSTOMER_HISTORY,
    FORECAST_SCORES,
    SOURCE_TABLES,
    Table,
)

ALL_TABLES = (*SOURCE_TABLES, ACCOUNT_LIST, CUSTOMER_HISTORY, FORECAST_SCORES)
AS_OF = date(2025, 4, 15)

day = date.fromisoformat


def build_arrow_table(table: Table, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from positional or dict rows, parsing date and decimal strings.

    Omitted columns are null, except for ``load_date``, which defaults to 2025-05-20.
    """
    schema = to_arrow_schema(table.schema)

    def cast_value(name: str, value):
        data_type = schema.field(name).type
        if isinstance(value, str) and pa.types.is_date(data_type):
            return day(value)
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    records = []
    for row in rows:
        row_dict = (
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        )
        values = {"load_date": "2025-05-20"} | row_dict
        records.append(
            {name: cast_value(name, values.get(name)) for name in schema.names}
        )
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence | dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        path = data_dir / f"{table.name}.parquet"
        pq.write_table(
            build_arrow_table(table, rows_by_table.pop(table.name, [])), path
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        values = [
            round(row[i], 7) if is_float[i] and row[i] else row[i] for i in column_order
        ]
        return [(value is not None, value) for value in values]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches DuckDB's column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def pairwise_auc(
    labels: Sequence[int] | pd.Series, scores: Sequence[float] | pd.Series
) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positive_scores = scores[labels == 1, None]
    negative_scores = scores[None, labels == 0]
    return float(
        np.mean(positive_scores > negative_scores)
        + np.mean(positive_scores == negative_scores) / 2
    )


def fit_newton_logistic(features: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    """Return the intercept and weights that minimize summed log loss plus 0.5 * ||weights||^2."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (probs - labels) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + penalty, gradient
        )
    return coefficients


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
