"""Training data partitioned for the thousands of passes that boosting makes over it."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from ebbwatch.columns import ACCOUNT, FOLD, LABEL, FEATURE_VECTOR
from ebbwatch.ml.folds import SEED, with_folds
from ebbwatch.runtime import materialize
from ebbwatch.validation import InvalidInputError

# Below the minimum a task costs more to schedule than to run; the maximum is 300 MB once binned.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 500_000
# At this size and above, task startup and shuffling aggregates are cheap relative to the scan.
_TARGET_ROWS_PER_TASK = 100_000


def choose_num_partitions(df: DataFrame, num_rows: int, concurrency: int = 1) -> int:
    """Choose a partition count for ``num_rows`` rows that are scanned repeatedly.

    On every pass each partition shuffles a full table of aggregates, however few rows it has. The
    cores are therefore divided among ``concurrency`` parallel fits, instead of each using them all.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    preferred_partitions = min(
        num_rows // _MIN_ROWS_PER_TASK, math.ceil(num_cores / concurrency)
    )
    return max(preferred_partitions, math.ceil(num_rows / _MAX_ROWS_PER_TASK), 1)


@dataclass(frozen=True)
class TrainingDataset:
    """Labelled feature vectors in shared storage, evenly partitioned and deterministically ordered.

    Attributes:
        rows: account, label and feature vector, plus the fold if folds are used.
        count: the number of rows.
        folds: the number of folds, or 0.
    """

    rows: DataFrame
    count: int
    folds: int = 0

    @classmethod
    def of(
        cls,
        vectors_df: DataFrame,
        num_folds: int = 0,
        seed: int = SEED,
        concurrency: int = 1,
        num_fits: int = 1,
    ) -> TrainingDataset:
        """Partition labelled vectors for training. Requires both labels 0 and 1, and no others.

        Accounts and labels are scanned before the vectors, so ``vectors_df`` should be materialized.
        ``concurrency`` is the number of such datasets being trained on at the same time.
        ``num_fits`` is the number of models to fit on this dataset. The fits divide the cores as far
        as that gives each task enough rows; on a large dataset, every fit uses all cores.
        """
        label = col(LABEL)
        counts_df = vectors_df.agg(
            F.count("*"), count_if(label == 0), count_if(label == 1)
        )
        num_rows, num_active, num_inactive = counts_df.first()
        if not num_active or not num_inactive or num_active + num_inactive != num_rows:
            raise InvalidInputError(
                "training needs both labels and no others:"
                f" of {num_rows} rows, {num_active} are active and {num_inactive} inactive"
            )
        df = with_folds(vectors_df, num_folds, seed) if num_folds else vectors_df
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        concurrent_fits = min(
            num_fits, math.ceil(num_cores * _TARGET_ROWS_PER_TASK / num_rows)
        )
        num_partitions = choose_num_partitions(
            df, num_rows, concurrency * concurrent_fits
        )
        partitioned_df = df.repartition(
            num_partitions, xxhash64(ACCOUNT, FEATURE_VECTOR)
        )
        return cls(
            materialize(partitioned_df.sortWithinPartitions(ACCOUNT, FEATURE_VECTOR)),
            num_rows,
            num_folds,
        )

    @property
    def fits_at_once(self) -> int:
        """The number of fits that can run concurrently on the available cores.

        Each fit caches a binned copy of the rows, so fits that saturate the cluster run serially.
        """
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(num_cores / self.rows.rdd.getNumPartitions())

    def without(self, fold: int | None) -> DataFrame:
        """Return the rows outside ``fold``, or all rows if it is ``None``."""
        return self.rows if fold is None else self.rows.filter(col(FOLD) != fold)

    def only(self, fold: int) -> DataFrame:
        """Return the rows in ``fold``."""
        return self.rows.filter(col(FOLD) == fold)
