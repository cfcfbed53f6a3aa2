"""Best-fit packing of documents into training sequences, avoiding unnecessary splits.

Spark tokenizes and chunks the documents, then counts and ranks the chunks of each length. The
packing plan is computed from that histogram, which has at most one row per possible length, and
joined back to the chunks on length and rank. Packing is therefore global, not per partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbwatch.llm.packing_plan import Placement, plan_sequences
from ebbwatch.llm.ranks import compute_bucket_offsets, with_bucket, with_rank
from ebbwatch.llm.scratch import materialize
from ebbwatch.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from ebbwatch.runtime import create_literal_df

MAX_SEQUENCE_LENGTH = 4096
EOD_TOKEN_ID = 1


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eod_token_id: int = EOD_TOKEN_ID,
) -> DataFrame:
    """Tokenize ``text``, append ``eod_token_id``, and split into chunks of up to ``capacity`` tokens.

    Returns:
        One row per chunk with ``doc_id``, ``piece`` (the 0-based chunk index), its ``start`` offset
        in the document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
        A null or empty text yields one chunk containing only ``eod_token_id``. Duplicate rows yield
        duplicate chunks, a null ``doc_id`` stays null, and other columns are ignored.
    """
    eod_bytes = eod_token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    chunk_size = capacity * TOKEN_ID_DTYPE.itemsize

    def split_into_chunks(ids: bytes) -> list[bytes]:
        ids += eod_bytes
        return [
            ids[start : start + chunk_size] for start in range(0, len(ids), chunk_size)
        ]

    chunks = posexplode(
        vocabulary.map_ids("text", split_into_chunks, "array<binary>")
    ).alias("piece", "ids")
    return docs.select("doc_id", chunks).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    large_fraction: float = 1 / 3,
    num_groups: int = 128,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks of equal length are ordered by hash, so the result is deterministic. Duplicate chunks
    are packed separately, and empty input gives an empty result. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten.

    Args:
        chunks: rows with ``doc_id``, ``piece`` and ``length``.
        capacity: the maximum number of tokens per sequence.
        large_fraction: chunks longer than this fraction of the capacity use linear grouping.
        num_groups: the number of size classes that large chunk lengths are rounded up to.

    Raises:
        ValueError: if a length is null or not between 1 and ``capacity``.
    """
    length = col("length").cast("long")
    rows = chunks.select(
        struct("*").alias("row"),
        when(length.between(1, capacity), length).alias("length"),
    )
    bucketed = with_bucket(
        materialize(rows, "pieces"), ["length"], xxhash64("row.doc_id", "row.piece")
    )
    histogram = dict(bucketed.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    placements = plan_sequences(
        histogram, capacity, int(large_fraction * capacity), num_groups
    )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = broadcast(create_literal_df(chunks.sparkSession, placements, schema))
    assigned = (
        with_rank(bucketed, compute_bucket_offsets(bucketed))
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and document ``spans``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
            ).alias("ids"),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("spans"),
        )
    )
