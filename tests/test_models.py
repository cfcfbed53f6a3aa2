"""Tests for learners, stacking and saved models, using synthetic data with a known signal."""

import math
from dataclasses import replace

import numpy as np
import pytest

from ebbwatch.ml import examples as example_layout
from ebbwatch.ml.examples import TrainingDataset
from ebbwatch.ml.preparation import Preprocessor
from ebbwatch.ml.scoring import apply_threshold
from ebbwatch.operators.features import FeatureSpec, build_feature_tables
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.warehouse import ParquetWarehouse
from ebbwatch.validation import InvalidInputError
from tests.support import (
    AS_OF,
    get_physical_plan,
    collect_sorted_rows,
)


def make_synthetic_features(spark, seed: int, branches: list[str]):
    """Generate accounts where low trading and few logins predict inactivity.

    Recency is only a weak predictor.
    """
    rng, num_rows = np.random.default_rng(seed), 2000
    trading_ratio = rng.random(num_rows)
    login_counts = rng.integers(0, 20, num_rows)
    logit = 4.5 - 6 * trading_ratio - login_counts / 6
    columns = {
        "master_account string": [f"{n % (num_rows - 50):06}" for n in range(num_rows)],
        "last_trading_time int": (rng.integers(0, 60, num_rows) + 2 * logit).astype(
            int
        ),
        "open_time double": rng.random(num_rows) * 9,
        "is_inactive int": (rng.random(num_rows) < 1 / (1 + np.exp(-logit))).astype(
            int
        ),
        "branch_code string": rng.choice(branches, num_rows),
        "customer_category int": [1] * num_rows,
        "trading_days_1 double": trading_ratio,
        "login_count_1 bigint": login_counts,
    }
    rows = zip(
        *[np.asarray(values).tolist() for values in columns.values()], strict=True
    )
    return create_literal_df(spark, rows, ", ".join(columns)).checkpoint()


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_features(spark, 1, ["B1", "B2"])


@pytest.fixture(scope="module")
def later(spark):
    return make_synthetic_features(spark, 2, ["B1", "B2", "new"])


@pytest.fixture(scope="module")
def preparation(train):
    return Preprocessor.fit(train)


@pytest.fixture(scope="module")
def small_book(spark, data_root):
    """Return about 500 training rows built from the sf0.01 dataset."""
    warehouse = ParquetWarehouse(spark, data_root / "sf0.01")
    return build_feature_tables(warehouse, [FeatureSpec.holdout_train(AS_OF)])[0]


def test_uses_one_partition_per_core_at_250k_rows_per_core(spark, train):
    num_cores = spark.sparkContext.defaultParallelism
    assert example_layout.choose_num_partitions(train, 250_000 * num_cores) == num_cores


def test_selecting_only_labels_skips_vector_assembly(train, preparation):
    labels_df = preparation.vectors(train).select("master_account", "is_inactive")
    plan_lines = [
        line for line in get_physical_plan(labels_df).splitlines() if "Scan" not in line
    ]
    assert plan_lines and not any("trading_days_1" in line for line in plan_lines)


def test_training_requires_both_classes(train, preparation):
    with pytest.raises(InvalidInputError, match="both labels"):
        TrainingDataset.of(preparation.vectors(train.filter("is_inactive = 1")))


def test_threshold_is_inclusive(spark):
    scores_df = create_literal_df(
        spark, [("a", 0.4499), ("b", 0.45)], "master_account string, probability double"
    )
    assert collect_sorted_rows(apply_threshold(scores_df)) == [
        ("a", 0, 0.4499),
        ("b", 1, 0.45),
    ]
    assert collect_sorted_rows(apply_threshold(scores_df, 0.4), "prediction") == [
        (1,),
        (1,),
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        apply_threshold(scores_df, 45)
