"""Guards that stop a run early, with a message that names what is wrong."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """The data or model handed to a job cannot be used."""


def require_columns(rows: DataFrame, columns: Iterable[str], name: str) -> DataFrame:
    """Return ``rows``, or fail naming every required column that they lack."""
    present = set(rows.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise InvalidInputError(f"{name} lacks required columns: {', '.join(missing)}")
    return rows


def require_non_empty(rows: DataFrame, name: str) -> DataFrame:
    """Return ``rows``, or fail if there are none. Meant for stored rows, as it runs a job."""
    if rows.isEmpty():
        raise InvalidInputError(f"{name} is empty")
    return rows
