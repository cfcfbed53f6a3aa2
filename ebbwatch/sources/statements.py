"""Run user-supplied SQL against the source tables, with the run dates as bound parameters."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from ebbwatch.periods import RunDates
from ebbwatch.sources.tables import SOURCE_TABLES, Table
from ebbwatch.sources.warehouse import Warehouse


def run_statement(
    warehouse: Warehouse,
    statement: str,
    as_of: date,
    tables: Sequence[Table] = SOURCE_TABLES,
) -> DataFrame:
    """Run a query that references ``tables`` by name and window dates as ``:train_start`` etc.

    The dates come from :meth:`ebbwatch.periods.RunDates.parameters`. They are bound as parameters,
    never interpolated into the SQL, and Spark rejects any other parameter. The tables are exposed
    as CTEs scoped to this query, so session views are neither used nor replaced.
    """
    source_dfs = {table.name: warehouse.read(table) for table in tables}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in source_dfs)
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return warehouse.spark.sql(
        f"WITH {ctes} (\n{query}\n)", args=RunDates(as_of).parameters(), **source_dfs
    )


def run_statement_file(
    warehouse: Warehouse,
    path: Path | str,
    as_of: date,
    tables: Sequence[Table] = SOURCE_TABLES,
) -> DataFrame:
    """Read a query from a UTF-8 file and run it with :func:`run_statement`."""
    return run_statement(
        warehouse, Path(path).read_text(encoding="utf-8"), as_of, tables
    )
