"""Feature preprocessing: clean, encode and scale using state fitted on the training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, when
from pyspark.sql.types import StringType

from ebbwatch.columns import ACCOUNT, LABEL, RECENCY, FEATURE_VECTOR
from ebbwatch.ml.encoding import CategoryEncoder
from ebbwatch.ml.scaling import FeatureScaler
from ebbwatch.operators.cleaning import clean, get_input_columns
from ebbwatch.sources.store import TableStore
from ebbwatch.validation import require_columns, require_non_empty


@dataclass(frozen=True)
class Preprocessor:
    """A fitted category encoder and feature scaler. Both transform each row independently."""

    codes: CategoryEncoder
    scaling: FeatureScaler

    @classmethod
    def fit(cls, features_df: DataFrame) -> Preprocessor:
        """Fit on the eligible rows of a materialized feature table, scanning it several times."""
        require_columns(features_df, [ACCOUNT], "the training table")
        cleaned_df = require_non_empty(
            clean(features_df), "the eligible part of the training table"
        )
        input_columns = get_input_columns(cleaned_df)
        string_columns = [
            name
            for name in input_columns
            if isinstance(cleaned_df.schema[name].dataType, StringType)
        ]
        encoder = CategoryEncoder.fit(cleaned_df, string_columns)
        return cls(
            encoder, FeatureScaler.fit(encoder.encode(cleaned_df), input_columns)
        )

    @classmethod
    def load(cls, store: TableStore) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        return cls(CategoryEncoder.load(store), FeatureScaler.load(store))

    def save(self, store: TableStore) -> None:
        """Save the encoder and scaler as two plain tables, overwriting any existing ones."""
        self.codes.save(store)
        self.scaling.save(store)

    @property
    def inputs(self) -> list[str]:
        """The names of the model inputs, in vector order."""
        return self.scaling.inputs

    def columns(self, features_df: DataFrame) -> DataFrame:
        """Return the eligible rows with one standardized column per input."""
        return self.scaling.standardize(self._encoded(features_df))

    def vectors(self, features_df: DataFrame) -> DataFrame:
        """Return the account, label, raw recency and feature vector of each eligible row."""
        passthrough_columns = [
            name for name in (ACCOUNT, LABEL, RECENCY) if name in features_df.columns
        ]
        # The condition is always true, but it blocks predicate pushdown. Without it, a downstream
        # filter on a score is rewritten in terms of every input, and query planning takes
        # exponential time. Column pruning still drops the vector when it is not selected.
        vector = when(spark_partition_id() >= 0, self.scaling.vector()).alias(
            FEATURE_VECTOR
        )
        return self._encoded(features_df).select(*passthrough_columns, vector)

    def _encoded(self, features_df: DataFrame) -> DataFrame:
        cleaned_df = require_columns(
            clean(features_df), [ACCOUNT, *self.inputs], "the feature table"
        )
        return self.codes.encode(cleaned_df)
