"""Cluster accounts by monthly trading pattern using k-means (Lloyd, 1982).

Spark's ``KMeans`` initializes centroids randomly. Fixed initial centroids, constant across months,
keep cluster IDs comparable between runs: cluster 0 trades rarely and the last one steadily.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from ebbwatch.columns import ACCOUNT
from ebbwatch.operators.activity import TradingCalendar, drop_null_accounts
from ebbwatch.periods import Period
from ebbwatch.runtime import materialize

# Initial centroid values, in trading dates per month.
INITIAL_CENTROID_LEVELS = (0, 1, 3, 6, 12)

# Squared distances within this tolerance are ties, which go to the lowest cluster ID.
_TIE_TOLERANCE = 1e-9

Centroids = list[list[float]]


def cluster_trading_patterns(
    trades_df: DataFrame,
    window: Period,
    initial_levels: Sequence[int] = INITIAL_CENTROID_LEVELS,
    steps: int = 20,
) -> DataFrame:
    """Cluster the accounts that traded in ``window`` by their distinct trading dates per month."""
    calendar = TradingCalendar(drop_null_accounts(trades_df), window)
    months = window.months()
    point = array(*map(calendar.trade_dates, months)).alias("point")
    points_df = materialize(calendar.rows.select(ACCOUNT, point))
    centroids = fit_centroids(
        points_df, [[float(level)] * len(months) for level in initial_levels], steps
    )
    return assign_clusters(points_df, centroids).drop("point")


def fit_centroids(points_df: DataFrame, centroids: Centroids, steps: int) -> Centroids:
    """Run at most ``steps`` Lloyd iterations. An empty cluster keeps its previous centroid."""
    mean = expr(
        f"array({', '.join(f'avg(point[{i}])' for i in range(len(centroids[0])))})"
    )
    for _ in range(steps):
        means = dict(
            assign_clusters(points_df, centroids)
            .groupBy("cluster_id")
            .agg(mean)
            .collect()
        )
        new_centroids = [
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def assign_clusters(points_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as ``cluster_id``, and the ``squared_distance`` to it."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
        )

    when_clauses = " ".join(
        f"WHEN distances[{i}] <= least + {_TIE_TOLERANCE}D THEN {i}"
        for i in range(len(centroids))
    )
    return (
        points_df.selectExpr(
            "*",
            f"array({', '.join(map(squared_distance_sql, centroids))}) AS distances",
        )
        .selectExpr("*", "array_min(distances) AS least")
        .selectExpr("*", f"CASE {when_clauses} END AS cluster_id")
        .selectExpr(
            *points_df.columns,
            "cluster_id",
            "distances[cluster_id] AS squared_distance",
        )
    )
