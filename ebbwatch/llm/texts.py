"""Column functions for document text."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Word separators: the same characters that ``bytes.split`` splits on.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

_MAX_BATCH_BYTES = 6 << 20

TextWorker = Callable[[list[bytes]], list]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace; return 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "long"
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact join key that identifies a row even if its ID is null or not unique."""
    # Cast to the exact stored type, otherwise a join would not preserve its partitioning.
    return struct(id_col, xxhash64(*content_cols)).cast(
        "struct<id: long, content: long>"
    )


def map_texts(
    text: Column | str,
    worker_factory: Callable[[], TextWorker],
    return_type: str,
    is_compressed: bool = False,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Args:
        text: the text column. The worker receives UTF-8 bytes, with null as the empty string.
        worker_factory: creates the worker, once per non-empty task. The worker receives batches
            of a few megabytes of whole texts, which bounds its memory use.
        return_type: the Spark type of the worker's values.
        is_compressed: whether the texts were produced by :func:`compress_text`.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        decompress = zstandard.ZstdDecompressor().decompress if is_compressed else bytes
        for batch in batches:
            for texts in _iter_text_batches(
                decompress(value.as_py()) for value in batch
            ):
                worker = worker or worker_factory()
                yield pa.array(worker(texts), arrow_type)
                # Arrow's allocator would otherwise retain a worker's largest buffers.
                pa.default_memory_pool().release_unused()

    return process_batches(
        text if is_compressed else null_to_empty(text).cast("binary")
    )


def compress_text(text: Column | str) -> Column:
    """Compress the text to a Zstandard frame, which is smaller than Spark's shuffle codec output."""

    def create_worker() -> TextWorker:
        compress = zstandard.ZstdCompressor(level=1).compress
        return lambda texts: [compress(text) for text in texts]

    return map_texts(text, create_worker, "binary")


def _iter_text_batches(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
