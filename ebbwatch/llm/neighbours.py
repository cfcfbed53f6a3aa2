"""Approximate nearest neighbour search using stable random projections (Sun et al., 2014).

Vectors are projected to a few dimensions and indexed by a single kd-tree. The upper levels define
the cells that Spark partitions by; the subtree within a cell is built by the task that searches it.
Each query first searches its home cell. Those results determine a search radius through the
chi-square stopping test, and only cells within that radius are then probed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from ebbwatch.llm.kd_tree import KdTree, Projection, search_block
from ebbwatch.llm.scratch import Scratch, materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SAMPLES_PER_CELL = 8
_ROUTING_BATCH_SIZE = 32


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a :class:`NeighbourIndex`.

    Attributes:
        projections: the number of projected dimensions; must be even.
        confidence: the minimum probability of finding any given true neighbour.
        part_numbers: the approximate number of indexed vector components per task. Larger cells,
            such as those skewed by duplicates, are split into several partitions.
        block_numbers: the approximate number of query vector components per task.
        sample_rows: the maximum sample size for choosing cell boundaries. All rows are indexed.
    """

    projections: int = 8
    confidence: float = 0.99
    part_numbers: int = 1 << 20
    block_numbers: int = 1 << 16
    sample_rows: int = 1 << 17
    seed: int = 0


DEFAULT_INDEX_SETTINGS = IndexSettings()


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of vectors partitioned by ``cell`` and ``part``, with a ``parts`` count per cell.

    Rows are excluded from both indexing and querying if ``vec_id`` is null or ``embedding`` is
    null, zero or has a null or non-finite component. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    points: DataFrame
    cells: DataFrame
    projection: Projection
    tree: KdTree
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = DEFAULT_INDEX_SETTINGS
    ) -> NeighbourIndex:
        """Build an index from rows of ``vec_id`` and ``embedding``."""
        with Scratch(vectors.sparkSession, "neighbour-index") as scratch:
            valid_vectors = scratch.store(_get_valid_vectors(vectors))
            num_vectors, dim, max_squared_norm = valid_vectors.agg(
                count("*"), F.max(size("embedding")), F.max(_squared_norm("embedding"))
            ).first()
            dim, rng = dim or 1, np.random.default_rng(settings.seed)
            projection = Projection(
                matrix=rng.standard_normal((dim + 1, settings.projections)),
                largest_norm=math.sqrt(max_squared_norm or 1),
                quantile=chi_square_quantile(settings.confidence, settings.projections),
            )
            rows_per_part = max(settings.part_numbers // dim, 1)
            tree = _build_cell_tree(
                valid_vectors,
                num_vectors,
                -(-num_vectors // rows_per_part),
                projection,
                settings,
            )

            @arrow_udf("long")
            def assign_cell(embeddings: pa.Array) -> pa.Array:
                return pa.array(
                    tree.leaf_of(projection.of_points(_to_matrix(embeddings, dim)))
                )

            assigned = materialize(
                valid_vectors.withColumn("cell", assign_cell("embedding")),
                "neighbour-index",
            )
        num_parts = ceil(count("*") / rows_per_part).alias("parts")
        # Safe to broadcast: the number of cells is bounded by the sample size.
        cells = broadcast(
            materialize(assigned.groupBy("cell").agg(num_parts), "neighbour-cells")
        )
        points = assigned.join(cells, "cell").withColumn(
            "part", _hash_bucket("vec_id", "parts")
        )
        return cls(points.drop("parts"), cells, projection, tree, settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the top ``k`` neighbours by inner product for each row of ``vec_id`` and ``embedding``.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
            A query never matches its own id, and ties are broken by the smaller id. If there are
            fewer than ``k`` candidates, all are returned. The result is empty if there are no
            queries or no candidates.
        """
        dim = len(self.projection.matrix) - 1
        # Truncate to the index dimension; extra components do not affect any score.
        queries = _get_valid_vectors(queries).withColumn(
            "embedding", F.slice("embedding", 1, dim)
        )
        queries = queries.filter(_squared_norm("embedding") > 0).toDF(
            "query_id", "embedding"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

        def select_top_k(candidates: DataFrame) -> DataFrame:
            rank = row_number().over(rank_window).alias("rank")
            return candidates.select("query_id", rank, "vec_id", "score").filter(
                col("rank") <= k
            )

        with Scratch(queries.sparkSession, "neighbour-search") as scratch:
            home_probes = scratch.store(self._at_home(queries))
            home_results = scratch.store(
                select_top_k(self._visit(home_probes, k, scratch))
            )
            kth_scores = home_results.filter(col("rank") == k).select(
                "query_id", "score"
            )
            bounded_queries = home_probes.join(
                kth_scores, "query_id", "left"
            ).withColumn("floor", coalesce("score", "floor"))
            other_results = self._visit(
                self._elsewhere(bounded_queries, scratch), k, scratch
            )
            return materialize(
                select_top_k(other_results.unionByName(home_results.drop("rank"))),
                "neighbours",
            )

    def _at_home(self, queries: DataFrame) -> DataFrame:
        """Route each query to one partition of its home cell, with a score ``floor`` of -inf."""
        projection, tree = self.projection, self.tree

        @arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            vectors = _to_matrix(embeddings, len(projection.matrix) - 1)
            return pa.array(tree.leaf_of(projection.of_queries(vectors)))

        assigned = queries.withColumn("cell", assign_cell("embedding")).join(
            self.cells, "cell", "left"
        )
        part = coalesce(_hash_bucket("query_id", "parts"), lit(0))
        return assigned.withColumns({"part": part, "floor": lit(-math.inf)}).drop(
            "parts"
        )

    def _elsewhere(self, queries: DataFrame, scratch: Scratch) -> DataFrame:
        """Route each query to all other partitions within the search radius set by its ``floor``."""
        projection, tree = self.projection, self.tree

        @arrow_udf("array<long>")
        def find_cells_in_radius(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            vectors = _to_matrix(embeddings, len(projection.matrix) - 1)
            squared_radii = projection.squared_radii(
                min_scores.to_numpy(), projection.best_scores(vectors)
            )
            projected = projection.of_queries(vectors)
            cells_per_query = []
            for start in range(0, len(projected), _ROUTING_BATCH_SIZE):
                batch = slice(start, start + _ROUTING_BATCH_SIZE)
                rows, cells, _ = tree.leaves_within(
                    projected[batch], squared_radii[batch]
                )
                cells_per_query += [
                    cells[rows == row] for row in range(len(squared_radii[batch]))
                ]
            return pa.array(cells_per_query, pa.list_(pa.int64()))

        candidate_cells = find_cells_in_radius("embedding", "floor").alias("reach")
        home_partition = struct("cell", "part").alias("home")
        return (
            scratch.store(
                queries.select(
                    "query_id", "embedding", "floor", home_partition, candidate_cells
                )
            )
            .withColumn("cell", explode("reach"))
            .join(self.cells, "cell")
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .filter(struct("cell", "part") != col("home"))
            .drop("reach", "parts", "home")
        )

    def _visit(self, probes: DataFrame, k: int, scratch: Scratch) -> DataFrame:
        """Search each partition for the queries routed to it, in blocks of bounded size."""
        projection = self.projection
        partition_cols = ["cell", "part"]
        dim = len(projection.matrix) - 1
        rows_per_block = max(self.settings.block_numbers // dim, 1)
        block_counts = probes.groupBy(*partition_cols).agg(
            ceil(count("*") / rows_per_block).alias("blocks")
        )
        block_counts = scratch.store(block_counts)
        query_block = _hash_bucket("query_id", "blocks")
        tiled_queries = probes.join(block_counts, partition_cols).select(
            array(*partition_cols, query_block).alias("tile"),
            "query_id",
            "embedding",
            "floor",
        )
        tiled_points = (
            self.points.join(block_counts, partition_cols)
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .select(
                array(*partition_cols, "block").alias("tile"), "vec_id", "embedding"
            )
        )

        def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
            if not len(queries) or not len(points):
                return _RESULT_SCHEMA.empty_table()
            query_ids = queries["query_id"].to_numpy()
            scores, ids = search_block(
                projection,
                _to_matrix(points["embedding"].combine_chunks(), dim),
                points["vec_id"].to_numpy(),
                _to_matrix(queries["embedding"].combine_chunks(), dim),
                query_ids,
                queries["floor"].to_numpy(),
                k,
            )
            is_valid = scores > -np.inf
            return pa.table(
                [query_ids[np.nonzero(is_valid)[0]], ids[is_valid], scores[is_valid]],
                _RESULT_SCHEMA,
            )

        tiles = tiled_queries.groupBy("tile").cogroup(tiled_points.groupBy("tile"))
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile to within 0.001. The degrees of freedom must be even."""
    if degrees_of_freedom % 2:
        raise ValueError("the number of projections must be even")

    def cdf(thousandths: int) -> float:
        half_x = thousandths / 2000
        return 1 - math.exp(-half_x) * sum(
            half_x**n / math.factorial(n) for n in range(degrees_of_freedom // 2)
        )

    return bisect_left(range(1_000_000), probability, key=cdf) / 1000


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the norm null, so both are dropped.
    squared_norm = _squared_norm("embedding")
    valid_rows = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _build_cell_tree(
    vectors: DataFrame,
    num_vectors: int,
    num_cells: int,
    projection: Projection,
    settings: IndexSettings,
) -> KdTree:
    """Build the upper levels of the kd-tree from a bounded sample of projected vectors."""
    dim = len(projection.matrix) - 1
    projected_dim = settings.projections

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(projection.of_points(_to_matrix(embeddings, dim))))

    sampled_vectors = vectors.filter(
        pmod(F.hash("vec_id"), lit(max(num_vectors, 1))) < settings.sample_rows
    )
    sample_table = (
        sampled_vectors.select(project("embedding"))
        .limit(settings.sample_rows)
        .toArrow()
    )
    projected = _to_matrix(sample_table.column(0).combine_chunks(), projected_dim)
    num_cells = max(min(num_cells, len(projected) // _SAMPLES_PER_CELL), 1)
    return KdTree.grow(projected, (num_cells - 1).bit_length())


def _squared_norm(vector_col: str) -> Column:
    doubles = col(vector_col).cast("array<double>")
    return aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x)


def _hash_bucket(id_col: str, num_buckets_col: str) -> Column:
    return pmod(xxhash64(id_col, lit(num_buckets_col)), num_buckets_col)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded, double-precision matrix with one row per vector."""
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
