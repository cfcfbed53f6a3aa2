"""Ordinal encoding of categorical columns, fitted on training data and reused for scoring.

``StringIndexer`` keeps every distinct value in the model object. Channels include one-off campaign
tags whose cardinality grows with the number of customers, so the codes are kept in a table instead.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    lit,
    row_number,
    struct,
    when,
)

from ebbwatch.columns import ACCOUNT
from ebbwatch.functions.recode import map_values
from ebbwatch.operators.ranking import with_position
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore

# How many of a column's most frequent values are inlined in the query plan to avoid a join.
MAX_COMMON_VALUES = 256

_TABLE_NAME = "category_codes"
_SCHEMA = "column_name string, category_value string, code int, training_rows bigint, unseen_code int"
_KEY_COLUMNS = ["column_name", "category_value"]


class CategoryEncoder:
    """Encodes each value as its index among the column's training values in code point order.

    Unseen values get the number of distinct training values, which is one past the last code.
    """

    def __init__(
        self, codes_df: DataFrame, common_values: int = MAX_COMMON_VALUES
    ) -> None:
        self.table = codes_df
        # Spark keeps only each task's top rows for this window, so no task gets a whole column.
        frequency_window = Window.partitionBy("column_name").orderBy(
            desc("training_rows"), "code"
        )
        ranked_df = codes_df.withColumn("rank", row_number().over(frequency_window))
        self._common: dict[str, dict[str, int]] = defaultdict(dict)
        self._unseen_codes: dict[str, int] = {}
        for row in ranked_df.filter(col("rank") <= common_values).collect():
            self._common[row.column_name][row.category_value] = row.code
            self._unseen_codes[row.column_name] = row.unseen_code

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Assign codes to the distinct values of cleaned, and therefore non-null, string columns."""
        if not columns:
            return cls(create_literal_df(df.sparkSession, [], _SCHEMA))
        counts_df = _value_counts(df, columns, "training_rows")
        codes_df = with_position(
            counts_df, ["column_name"], ["category_value"]
        ).selectExpr(
            *_KEY_COLUMNS,
            "int(position) AS code",
            "training_rows",
            "int(group_size) AS unseen_code",
        )
        return cls(codes_df)

    @classmethod
    def load(cls, store: TableStore) -> CategoryEncoder:
        """Load an encoder written by :meth:`save`."""
        return cls(store.load(_TABLE_NAME, _SCHEMA))

    def save(self, store: TableStore) -> None:
        """Save the lookup table as ``category_codes``, overwriting any existing table."""
        store.save(_TABLE_NAME, self.table)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its code. Also supports streaming DataFrames."""
        for column, unseen_code in self._unseen_codes.items():
            common_codes = self._common[column]
            code = from_json(lit(json.dumps(common_codes)), "map<string, int>")[
                col(column)
            ]
            if len(common_codes) < unseen_code:
                df = self._with_rare_code(df, column, is_common=code.isNotNull())
                code = coalesce(code, "_rare_code")
            df = df.withColumn(column, coalesce(code, lit(unseen_code))).drop(
                "_rare_code"
            )
        return df

    def coverage(self, scoring_df: DataFrame) -> DataFrame:
        """Return every training or scoring value with its code and its row count in each dataset."""
        scoring_counts_df = _value_counts(
            scoring_df, list(self._unseen_codes), "scoring_rows"
        )
        return self.table.join(scoring_counts_df, _KEY_COLUMNS, "full").select(
            *_KEY_COLUMNS,
            coalesce("code", map_values("column_name", self._unseen_codes)).alias(
                "code"
            ),
            coalesce("training_rows", lit(0)).alias("training_rows"),
            coalesce("scoring_rows", lit(0)).alias("scoring_rows"),
        )

    def _with_rare_code(
        self, df: DataFrame, column: str, is_common: Column
    ) -> DataFrame:
        """Join the lookup table to get the codes of rare values, which cannot be hot keys.

        Rows with a common value need no match, so they are salted by account to avoid skew.
        """
        codes_df = self.table.filter(col("column_name") == column).selectExpr(
            "struct(category_value AS value, 0 AS salt) AS _key", "code AS _rare_code"
        )
        salt = when(is_common, F.hash(ACCOUNT)).otherwise(0)
        join_key = struct(col(column).alias("value"), salt.alias("salt"))
        return df.join(codes_df, join_key == col("_key"), "left").drop("_key")


def _value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    unpivoted_df = df.unpivot([], list(columns), *_KEY_COLUMNS)
    return unpivoted_df.groupBy(*_KEY_COLUMNS).agg(count("*").alias(count_col))
