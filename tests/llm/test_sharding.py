"""Tests for shard assignment against a recursive reference split, and write/read round trips."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, octet_length, spark_partition_id, xxhash64

from ebbwatch.llm.queries import read_table, sharded_documents
from ebbwatch.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def split(rows: list[tuple], max_bytes: int, prefix: str = "") -> list[tuple]:
    """Recursively split (ID, hash bits, byte size) rows by hash prefix into (ID, shard) pairs."""
    if len(rows) == 1 or sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, f"s{prefix}") for doc_id, _, _ in rows]
    buckets = {
        bit: [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    }
    return [
        assignment
        for bit, bucket in buckets.items()
        for assignment in split(bucket, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize("limit", [3000, 150_000])
def test_only_oversized_buckets_are_split(spark, corpus_dir, like_a_cluster, limit):
    docs_df = read_table(spark, corpus_dir, "documents")
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    expected = split(
        collect_sorted_rows(docs_df.select("doc_id", hash_bits, octet_length("text"))),
        limit,
    )
    assert collect_sorted_rows(
        assign_shards(docs_df, limit), "doc_id", "shard"
    ) == sorted(expected)
    assert len({len(shard) for _, shard in expected}) > 1


def test_shard_files_contain_all_documents(spark, corpus_dir):
    sizes_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", octet_length("text")
    )
    assert collect_sorted_rows(
        sharded_documents(spark, corpus_dir), "doc_id", "n_bytes"
    ) == collect_sorted_rows(sizes_df)


def test_edge_cases_round_trip_with_one_file_per_shard(spark, tmp_path):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    written_df = write_shards(
        docs_df.withColumn("shard", lit(7)), str(tmp_path / "corpus"), 1000
    )
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(docs_df)
    num_shards = written_df.select("shard").distinct().count()
    assert len(list(tmp_path.glob("corpus/shard=s*/*.parquet"))) == num_shards > 1


def test_duplicate_texts_and_identical_rows_respect_shard_size_limit(spark):
    rows = [(n, "ten bytes!") for n in range(100)] + [(100, "ten bytes!")] * 25
    rows_per_shard = Counter(
        collect_sorted_rows(
            assign_shards(create_documents_df(spark, rows), 100), "shard"
        )
    )
    assert rows_per_shard.total() == 125 and max(rows_per_shard.values()) == 10


def test_identical_rows_do_not_cause_partition_skew(spark, like_a_cluster):
    assigned_df = assign_shards(
        create_documents_df(spark, [(None, "ten bytes!")] * 995), 100
    )
    assignments = collect_sorted_rows(assigned_df.select("shard", spark_partition_id()))
    assert (
        sorted(Counter(shard for shard, _ in assignments).values()) == [5] + [10] * 99
    )
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values())
        < len(assignments) / 2
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        create_documents_df(spark, []), str(tmp_path / "corpus")
    ).isEmpty()
