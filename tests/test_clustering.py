"""Tests for k-means clustering of trading patterns, using NumPy as a reference."""

import numpy as np

from ebbwatch.ml.clustering import assign_clusters, fit_centroids
from ebbwatch.plans.retention import trading_pattern_clusters
from ebbwatch.runtime import create_literal_df
from tests.support import collect_sorted_rows, run_sql


def test_clusters_match_numpy_reference(spark, awkward_dir):
    counts = run_sql(
        """SELECT left(account_code, 6) AS account, month(trading_date) AS month,
                  count(DISTINCT trading_date) AS dates
           FROM trades WHERE account_code IS NOT NULL
             AND trading_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' GROUP BY 1, 2""",
        awkward_dir,
    ).to_pandas()
    pivoted = counts.pivot(index="account", columns="month", values="dates").fillna(0)
    points = pivoted.to_numpy()
    centroids = np.outer([0.0, 1, 3, 6, 12], np.ones(12))
    for _ in range(21):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = np.argmax(
            distances <= distances.min(axis=1, keepdims=True) + 1e-9, axis=1
        )
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)

    accounts, clusters, squared_distances = zip(
        *collect_sorted_rows(trading_pattern_clusters(spark, awkward_dir))
    )
    assert list(accounts) == list(pivoted.index) and list(clusters) == list(assignments)
    np.testing.assert_allclose(squared_distances, distances.min(axis=1))


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_centroid(spark):
    points_df = create_literal_df(spark, [([1],), ([4],)], "point array<int>")
    assert collect_sorted_rows(
        assign_clusters(points_df, [[2.0], [0.0]]).drop("point")
    ) == [(0, 1), (0, 4)]
    assert fit_centroids(points_df, [[0.0], [5.0], [-50.0]], steps=5) == [
        [1],
        [4],
        [-50],
    ]
