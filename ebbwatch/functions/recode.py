"""Column expressions that encode raw values as model inputs."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, dayofmonth, get, lit, month, when, year

UNKNOWN = "unknown"

# Sentinel for a missing attribute, far outside the range of valid values.
MISSING = -999

# Edges of the age bands: young, middle-aged, senior and elderly.
AGE_BAND_EDGES = (15, 30, 50, 60, 80)


def map_values(
    column: str, mapping: Mapping[str, int], default: int = MISSING
) -> Column:
    """Map strings to codes by exact match; unmapped and null values get ``default``."""
    cases = [when(col(column) == value, code) for value, code in mapping.items()]
    return coalesce(*cases, lit(default))


def replace_unknown(column: str, default: int = MISSING) -> Column:
    """Replace null and ``unknown`` values with ``default`` as a string."""
    return when(col(column) != UNKNOWN, col(column)).otherwise(str(default))


def age_band(column: str, edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Return the zero-based age band index (lower bound inclusive), or null if out of range."""
    age = col(column)
    bands = enumerate(pairwise(edges))
    return coalesce(*[when((age >= low) & (age < high), i) for i, (low, high) in bands])


def age_band_name(column: str, edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Return the age band label, such as ``30-49``, or null if out of range."""
    labels = [f"{low}-{high - 1}" for low, high in pairwise(edges)]
    return get(lit(labels), age_band(column, edges))


def extract_date_parts(column: str, prefix: str) -> dict[str, Column]:
    """Extract year, month and day from a date or string; all are ``MISSING`` if unparseable."""
    parsed = col(column).cast("string").try_cast("date")
    parts = {"year": year(parsed), "month": month(parsed), "day": dayofmonth(parsed)}
    return {
        f"{prefix}_{name}": coalesce(part, lit(MISSING)) for name, part in parts.items()
    }
