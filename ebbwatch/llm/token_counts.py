"""Token counts cached by content digest, so the same content is never tokenized twice."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from ebbwatch.llm.scratch import materialize, write_table
from ebbwatch.llm.texts import ASCII_WHITESPACE, compress_text, null_to_empty, row_key
from ebbwatch.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources import files

_CACHE_SCHEMA = "version string, digest binary, n_tokens long"


class CountCache:
    """Persistent token counts keyed by tokenizer ``version`` and content ``digest``.

    Each run appends a subdirectory and marks it once complete. A failed run adds no entries, and
    concurrent runs at worst store duplicate counts.
    """

    def __init__(self, spark: SparkSession, cache_dir: str) -> None:
        self._spark, self._folder = spark, cache_dir

    def entries(self) -> DataFrame:
        """Return all entries written by completed runs."""
        subdirs = files.list_finished_subdirs(self._spark, self._folder)
        if not subdirs:
            return create_literal_df(self._spark, [], _CACHE_SCHEMA)
        paths = [f"{self._folder}/{subdir}" for subdir in subdirs]
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(*paths)

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Append entries to the cache and read them back."""
        path = f"{self._folder}/counts-{uuid.uuid4().hex}"
        stored_df = write_table(entries_df, path)
        files.mark_finished(self._spark, path)
        return stored_df


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, cache: CountCache
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each row of ``doc_id`` and ``text``.

    Only digests are joined with the cache. For each cache miss, one text is fetched and tokenized
    in full without adding special tokens, and its count is cached. A null text is treated as empty.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input gives
    empty output.
    """
    version = vocabulary.version()
    key = row_key("doc_id", "text").alias("key")
    digest = unhex(sha2(_normalise_text("text", vocabulary), 256)).alias("digest")
    n_bytes = octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    digests_df = materialize(docs_df.select(key, digest, n_bytes), "digests")

    cached_df = (
        cache.entries().filter(col("version") == version).dropDuplicates(["digest"])
    )
    distinct_df = digests_df.groupBy("digest").agg(F.min("key").alias("key"))
    distinct_df = materialize(
        distinct_df.join(cached_df, "digest", "left").drop("version"), "cached-counts"
    )
    counts_df = distinct_df.filter("n_tokens IS NOT NULL").select("digest", "n_tokens")

    misses_df = distinct_df.filter("n_tokens IS NULL").select("digest", "key")
    if not misses_df.isEmpty():
        compressed_df = docs_df.select(key, compress_text("text").alias("frame"))
        uncached_df = compressed_df.join(
            materialize(misses_df, "misses"), "key"
        ).dropDuplicates(["key"])
        n_tokens = vocabulary.map_ids(
            "frame",
            lambda ids: len(ids) // TOKEN_ID_DTYPE.itemsize,
            "long",
            is_compressed=True,
        )
        new_entries_df = uncached_df.select(
            lit(version).alias("version"), "digest", n_tokens.alias("n_tokens")
        )
        counts_df = counts_df.union(cache.append(new_entries_df).drop("version"))
    return digests_df.join(counts_df, "digest").selectExpr(
        "key.id AS doc_id", "n_bytes", "n_tokens"
    )


def _normalise_text(text_col: str, vocabulary: Vocabulary) -> Column:
    """Collapse and trim whitespace if the tokenizer is insensitive to it."""
    if not vocabulary.ignores_spacing():
        return null_to_empty(text_col)
    # The pattern skips single spaces, which are by far the most common case.
    return trim(
        regexp_replace(
            null_to_empty(text_col), rf"[{ASCII_WHITESPACE}]{{2,}}|[\x09-\x0D]", " "
        )
    )
