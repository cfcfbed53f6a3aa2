"""Helpers for building synthetic documents, plus edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.runtime import create_literal_df
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key size length rank bucket lot copies digest node component group count slot leaf bytes"
    " verdict score host token term cell part piece a.b"
).split()


def generate_text(seed: int, words: int = 60, vocabulary: int = 5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


# Synthetic data: nulls in every column; blank, unusual and very long texts; and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\r\n\x0b\x0c", "en", "web"),
    (
        4,
        "It's  ÉCOLE\u00a0e\u0301 😀 \x01 <|endoftext|> <|ENDOFTEXT|> ΟΔΟΣ\x1f中文",
        None,
        "web",
    ),
    (5, generate_text(5), "en", "web"),
    (5, generate_text(5), "en", "web"),
    (None, generate_text(6), "en", None),
    (-(2**63), generate_text(7, words=40_000), "en", "books"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_matches_table_sql(
    actual_df: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    """Assert that the DataFrame matches a single-table DuckDB query on the query's columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(actual_df.select(*expected.schema.names), expected)
