"""Standardize features using the mean and population standard deviation of the training data.

Spark's ``StandardScaler`` divides by the sample standard deviation and zeroes out features that
were constant in training, so it would produce different model inputs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbwatch.columns import quoted
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore

_TABLE_NAME = "scaling"
_SCHEMA = (
    "feature string, feature_index int, mean double, deviation double, divisor double"
)


@dataclass(frozen=True)
class FeatureScale:
    """The training mean and standard deviation of one model input."""

    feature: str
    mean: float
    deviation: float

    @property
    def divisor(self) -> float:
        """The standard deviation, or 1 for a constant input."""
        return self.deviation or 1.0

    @property
    def sql(self) -> str:
        """The SQL expression that standardizes this input."""
        return (
            f"(double({quoted(self.feature)}) - ({self.mean!r}D)) / {self.divisor!r}D"
        )


@dataclass(frozen=True)
class FeatureScaler:
    """Scaling parameters for all model inputs, in input order."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, input_columns: Sequence[str]) -> FeatureScaler:
        """Fit all inputs in one pass. A constant input gets a standard deviation of exactly 0."""
        vector = _assemble_vector([f"double({quoted(name)})" for name in input_columns])
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        (summary,) = df.agg(metrics.summary(vector)).first()
        sample_to_population = (summary["count"] - 1) / summary["count"]

        def build_scale(index: int, name: str) -> FeatureScale:
            if summary.min[index] == summary.max[index]:
                return FeatureScale(name, float(summary.min[index]), 0.0)
            stddev = math.sqrt(summary.variance[index] * sample_to_population)
            return FeatureScale(name, float(summary.mean[index]), stddev)

        return cls(
            tuple(build_scale(index, name) for index, name in enumerate(input_columns))
        )

    @classmethod
    def load(cls, store: TableStore) -> FeatureScaler:
        """Load a scaler written by :meth:`save`."""
        rows = sorted(
            store.load(_TABLE_NAME, _SCHEMA).collect(),
            key=lambda row: row.feature_index,
        )
        return cls(
            tuple(FeatureScale(row.feature, row.mean, row.deviation) for row in rows)
        )

    def save(self, store: TableStore) -> None:
        """Save the output of :meth:`to_table` as ``scaling``, overwriting any existing table."""
        store.save(_TABLE_NAME, self.to_table(store.spark))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of scaling parameters per input, for persistence and inspection."""
        rows = [
            (s.feature, i, s.mean, s.deviation, s.divisor)
            for i, s in enumerate(self.scales)
        ]
        return create_literal_df(spark, rows, _SCHEMA)

    @property
    def inputs(self) -> list[str]:
        """The input column names, in order."""
        return [scale.feature for scale in self.scales]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Return the non-input columns of ``df``, followed by the standardized inputs."""
        input_columns = set(self.inputs)
        passthrough_columns = [
            quoted(name) for name in df.columns if name not in input_columns
        ]
        return df.selectExpr(
            *passthrough_columns,
            *[f"{s.sql} AS {quoted(s.feature)}" for s in self.scales],
        )

    def vector(self) -> Column:
        """Assemble all standardized inputs into one vector column."""
        return _assemble_vector([scale.sql for scale in self.scales])


def _assemble_vector(expressions: Sequence[str]) -> Column:
    return array_to_vector(expr(f"array({', '.join(expressions)})"))
