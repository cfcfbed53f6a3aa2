"""Feature monitoring: label leakage, drift and restatements."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    posexplode,
    try_divide,
    zip_with,
)

from ebbwatch.columns import (
    ACCOUNT,
    LABEL,
    MONTHLY_COLUMNS,
    NUMERIC_FEATURES,
    RECENCY,
    TENURE,
)
from ebbwatch.ml.evaluation import roc_auc
from ebbwatch.operators.activity import drop_null_accounts
from ebbwatch.operators.ranking import with_running_total
from ebbwatch.operators.reshape import (
    feature_array_sql,
    unpivot_features,
    with_feature_names,
)

# Added to every bin count to avoid log(0) on empty bins.
_SMOOTHING = 0.5

_FACT_FEATURES = (RECENCY, TENURE, *MONTHLY_COLUMNS)


def audit_leakage(
    tables_by_layout: Mapping[str, DataFrame],
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute the univariate ROC AUC of each feature in each labelled table and flag leakage."""
    layout_names = list(tables_by_layout)
    unpivoted_dfs = [
        unpivot_features(
            drop_null_accounts(df), features, [f"{index} AS layout_index", LABEL]
        )
        for index, df in enumerate(tables_by_layout.values())
    ]
    auc_df = roc_auc(
        reduce(DataFrame.union, unpivoted_dfs),
        ["layout_index", "feature_index"],
        "value",
    )
    return with_feature_names(auc_df, features).select(
        get(lit(layout_names), col("layout_index")).alias("layout"),
        "feature",
        "auc",
        col("separates").alias("gives_label_away"),
    )


def compute_psi(
    train_df: DataFrame,
    score_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index over exact quantile bins of ``train_df``.

    Duplicate bin edges are merged, so a feature may have fewer than ``num_bins`` bins.
    """
    feature_window = Window.partitionBy("feature_index")

    def bin_proportion(dataset: str) -> Column:
        smoothed_count = col(dataset) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(feature_window)

    psi_term = (bin_proportion("score") - bin_proportion("train")) * log(
        bin_proportion("score") / bin_proportion("train")
    )
    psi_df = (
        _compute_quantile_bins(train_df, score_df, features, num_bins)
        .withColumn("shift", psi_term)
        .groupBy("feature_index")
        .agg(
            count("*").cast("int").alias("bins"),
            F.sum("shift").alias("psi"),
            try_divide(F.sum("train_sum"), F.sum("train")).alias("train_mean"),
            try_divide(F.sum("score_sum"), F.sum("score")).alias("score_mean"),
        )
    )
    return with_feature_names(psi_df, features).select("feature", *psi_df.columns[1:])


def compute_restatements(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str] = _FACT_FEATURES
) -> DataFrame:
    """Measure how much each feature changed between two builds of a table, treating null as 0.

    ``features`` must not depend on the customer profile. An account missing from one build is
    treated as all zeros in that build.
    """

    def to_feature_arrays(df: DataFrame, alias: str) -> DataFrame:
        arrays_df = drop_null_accounts(df).selectExpr(
            ACCOUNT, f"{feature_array_sql(features)} AS {alias}"
        )
        return arrays_df.dropDuplicates([ACCOUNT])

    joined_df = to_feature_arrays(old_df, "before").join(
        to_feature_arrays(new_df, "after"), ACCOUNT, "full"
    )
    zeros = array_repeat(lit(0.0), len(features))
    abs_diffs = zip_with(
        coalesce("before", zeros),
        coalesce("after", zeros),
        lambda old, new: F.abs(new - old),
    )
    stats_df = (
        joined_df.select(posexplode(abs_diffs).alias("feature_index", "change"))
        .groupBy("feature_index")
        .agg(
            count("*").alias("accounts"),
            count_if(col("change") > 0).alias("changed_accounts"),
            avg("change").alias("mean_change"),
            F.max("change").alias("largest_change"),
        )
    )
    return with_feature_names(stats_df, features).select(
        "feature", *stats_df.columns[1:]
    )


def _compute_quantile_bins(
    train_df: DataFrame, score_df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the row counts and value sums of both tables per feature and bin.

    The k-th edge is below a value if and only if at least k / num_bins of the training rows are.
    A running count over the distinct values therefore assigns bins without an edge lookup.
    """
    values_df = unpivot_features(
        drop_null_accounts(train_df), features, ["true AS in_train"]
    ).union(
        unpivot_features(drop_null_accounts(score_df), features, ["false AS in_train"])
    )
    counts_df = values_df.groupBy("feature_index", "value").agg(
        count_if("in_train").alias("train"), count_if(~col("in_train")).alias("score")
    )
    cumulative_df = with_running_total(
        counts_df, ["feature_index"], ["value"], col("train")
    )
    bin_index = expr(
        f"least({num_bins} * total_before div greatest(group_total, 1), {num_bins - 1}) AS bin"
    )
    binned_df = cumulative_df.groupBy("feature_index", bin_index).agg(
        *[F.sum(dataset).alias(dataset) for dataset in ("train", "score")],
        *[
            F.sum(col(dataset) * col("value")).alias(f"{dataset}_sum")
            for dataset in ("train", "score")
        ],
    )
    # Each bin includes its upper edge, so only the top bin can be missing. Pad it with zeros.
    agg_columns = binned_df.columns[2:]
    padded_df = binned_df.selectExpr(
        "feature_index",
        f"stack(2, bin, {', '.join(agg_columns)}, {num_bins - 1}L, 0L, 0L, 0D, 0D)"
        f" AS (bin, {', '.join(agg_columns)})",
    )
    return padded_df.groupBy("feature_index", "bin").agg(
        *[F.sum(name).alias(name) for name in agg_columns]
    )
