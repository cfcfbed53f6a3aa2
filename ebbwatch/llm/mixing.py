"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document in a source has an expected sample count of ``target / source_size``. These counts
are cumulatively summed within the source and shifted by one random offset, and a document is
sampled once for each integer its interval crosses. Documents are ordered by size, so long and short
ones are sampled evenly and a source misses its target by less than its longest document.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.llm.ranks import compute_bucket_offsets, with_bucket, with_rank
from ebbwatch.llm.scratch import Scratch, materialize
from ebbwatch.llm.texts import word_count
from ebbwatch.operators.ranking import total_before, with_position
from ebbwatch.runtime import create_literal_df

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so rounding error cannot cross an extra integer boundary.
_DECIMAL_PLACES = 12
_RATE = f"decimal(18, {_DECIMAL_PLACES})"
_RANK = "decimal(17, 0)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. The ``None`` key matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna({"weight": default})

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = with_position(sources, [], [asc_nulls_last("source")])
        weight_idx = (col("position") % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_idx]
        return ordered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Settings for mixing sources. All sizes are word counts.

    Attributes:
        weighting: assigns source weights. Sources without a positive weight are excluded.
        volume: output size, as a multiple of the total input size.
        max_repeats: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight, or dropped if all of them are capped.
        seed: determines the sampling offsets and breaks ties between documents of equal size.
    """

    weighting: Weighting
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def compute_sample_counts(docs: DataFrame, config: Mixture) -> DataFrame:
    """Compute how many times each row of ``doc_id``, ``text`` and ``source`` is sampled.

    Returns:
        For each row: ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``
        (words sampled), ``copies`` and ``source``. Null or empty text has size 0, null is treated
        as its own source, and a source with no words gets no copies. Duplicate rows and rows with
        a null ``doc_id`` are treated as regular documents. Other columns are ignored, and empty
        input gives empty output.
    """
    return _sample_documents(
        docs.select("doc_id", "text", "source"), struct("doc_id"), config
    ).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "source",
    )


def mix(docs: DataFrame, config: Mixture) -> DataFrame:
    """Emit each row unchanged, as many times as :func:`compute_sample_counts` specifies."""
    sampled = _sample_documents(docs, struct("*"), config)
    return sampled.select(inline(array_repeat("row", "copies")))


def _sample_documents(docs: DataFrame, payload: Column, config: Mixture) -> DataFrame:
    """Return the payload as ``row`` with its sample count as ``copies``.

    The payload is shuffled once, and is never partitioned by source alone.
    """
    sized = docs.select(
        payload.alias("row"),
        "source",
        word_count("text").alias("size"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("lot"),
    )
    bucketed = with_bucket(sized, ["source", "size"], col("lot"))
    with Scratch(docs.sparkSession, "mixing") as scratch:
        offsets = _compute_source_offsets(
            scratch.store(compute_bucket_offsets(bucketed)), config, scratch
        )
        offsets = materialize(offsets, "mixing")

    rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(_RATE)
    random_start = pmod(xxhash64("source", lit(config.seed)), lit(10**_DECIMAL_PLACES))
    interval_start = (random_start / 10**_DECIMAL_PLACES).cast(_RATE) + col(
        "rank"
    ).cast(_RANK) * rate
    interval_start = interval_start.cast(f"decimal(36, {_DECIMAL_PLACES})")
    copies = (floor(interval_start + rate) - floor(interval_start)).cast("int")
    return with_rank(bucketed, offsets).withColumn("copies", copies)


def _compute_source_offsets(
    bucket_offsets: DataFrame, config: Mixture, scratch: Scratch
) -> DataFrame:
    """Convert ranks within a size stratum to ranks within the source, and add source targets."""
    strata = bucket_offsets.groupBy("group").agg(F.sum("count").alias("documents"))
    # Wrap the join key in a struct to make the join null-safe.
    strata = strata.select("*", "group.size", struct("group.source").alias("key"))
    source_size = F.sum(col("size") * col("documents")).alias("source_size")
    sources = strata.groupBy("key.source").agg(source_size)
    targets = _with_source_targets(scratch.store(config.weighting(sources)), config)
    targets = targets.select(struct("source").alias("key"), "source_size", "target")

    # Each window partition has only one row per distinct size.
    n_shorter = total_before("documents", ["key"], ["size"]).alias("shorter")
    strata = strata.select("group", "key", n_shorter).join(targets, "key")
    rank = (col("shorter") + col("rank")).alias("rank")
    return bucket_offsets.join(strata, "group").select(
        "bucket", rank, "source_size", "target"
    )


def _with_source_targets(sources: DataFrame, config: Mixture) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the remainder.
    """
    weight = greatest("weight", lit(0.0))
    cap = (col("source_size") * config.max_repeats).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (config.volume * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_estimate
