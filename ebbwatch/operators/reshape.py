"""Pivot between long format (one row per month) and wide format (columns ``NAME_1 .. NAME_12``).

The wide projections are written as SQL strings: building hundreds of ``Column`` objects costs
several calls into the JVM each, which adds up to seconds per plan.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, split

from ebbwatch.columns import ACCOUNT, MONTH, MONTHLY_MEASURES, MONTH_SUFFIXES, quoted


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Grouping the result can replace a full outer join of all the tables with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


class MonthlyMaps:
    """Collects tables keyed by account and ``month`` into one row per account.

    Each table becomes a map column from month to measures, with at most one entry per month.
    A map lookup per wide column is much cheaper than a conditional aggregate per wide column.
    """

    def __init__(self, tables: Sequence[DataFrame]) -> None:
        self._map_of: dict[str, str] = {}
        entry_dfs, map_aggs = [], []
        for index, df in enumerate(tables):
            map_col = f"months_{index}"
            measures = [
                column for column in df.columns if column not in (ACCOUNT, MONTH)
            ]
            self._map_of.update(dict.fromkeys(measures, map_col))
            entry_sql = f"struct({MONTH}, struct({', '.join(map(quoted, measures))})) AS {map_col}"
            entry_dfs.append(df.selectExpr(ACCOUNT, entry_sql))
            map_aggs.append(
                expr(f"map_from_entries(collect_list({map_col})) AS {map_col}")
            )
        self.rows = (
            union_tables(entry_dfs).repartition(ACCOUNT).groupBy(ACCOUNT).agg(*map_aggs)
        )

    @property
    def measures(self) -> list[str]:
        """The measure column names of all tables, in input order."""
        return list(self._map_of)

    def cell(self, measure: str, month: int) -> str:
        """Return SQL that looks up a month's measure in :attr:`rows`; null for a missing month."""
        return f"{self._map_of[measure]}[{month}].{quoted(measure)}"


def pivot_months(
    tables: Sequence[DataFrame], months: Sequence[int] = MONTH_SUFFIXES
) -> DataFrame:
    """Pivot to one row per account in any table; column suffix n is the n-th of ``months``."""
    monthly_maps = MonthlyMaps(tables)
    pivot_exprs = [
        f"{monthly_maps.cell(measure, month)} AS {quoted(f'{measure}_{suffix}')}"
        for measure in monthly_maps.measures
        for suffix, month in enumerate(months, start=1)
    ]
    return monthly_maps.rows.selectExpr(ACCOUNT, *pivot_exprs)


def unpivot_months(
    wide_df: DataFrame, measures: Sequence[str] = MONTHLY_MEASURES
) -> DataFrame:
    """Unpivot each row into twelve, replacing the suffixed columns with ``month`` and measures."""
    suffixed_cols = {
        f"{name}_{suffix}" for name in measures for suffix in MONTH_SUFFIXES
    }
    columns = wide_df.columns
    insert_index = min(columns.index(name) for name in suffixed_cols)
    id_cols = [quoted(name) for name in columns if name not in suffixed_cols]

    def month_struct_sql(suffix: int) -> str:
        fields = [
            f"{quoted(f'{name}_{suffix}')} AS {quoted(name)}" for name in measures
        ]
        return f"struct({suffix} AS {MONTH}, {', '.join(fields)})"

    unpivot_sql = f"inline(array({', '.join(map(month_struct_sql, MONTH_SUFFIXES))}))"
    return wide_df.selectExpr(
        *id_cols[:insert_index], unpivot_sql, *id_cols[insert_index:]
    )


def feature_array_sql(features: Sequence[str]) -> str:
    """Return SQL that builds an array of doubles from the features, replacing null with 0."""
    return f"array({', '.join(f'coalesce(double({quoted(name)}), 0D)' for name in features)})"


def unpivot_features(
    wide_df: DataFrame, features: Sequence[str], id_exprs: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature: ``id_exprs``, ``feature_index``, ``value``."""
    unpivot_sql = f"posexplode({feature_array_sql(features)}) AS (feature_index, value)"
    return wide_df.selectExpr(*id_exprs, unpivot_sql)


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``feature``, the name for each ``feature_index`` from :func:`unpivot_features`."""
    feature_names = split(lit("\n".join(features)), "\n")
    return df.withColumn("feature", get(feature_names, col("feature_index")))
