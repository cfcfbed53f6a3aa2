"""Predefined queries, each applying one operator to a full table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length

from ebbwatch.llm import mixing, packing
from ebbwatch.llm.html_extraction import extract_text
from ebbwatch.llm.language_id import LanguageModel
from ebbwatch.llm.near_duplicates import find_near_duplicate_groups
from ebbwatch.llm.neighbours import NeighbourIndex
from ebbwatch.llm.sharding import write_shards
from ebbwatch.llm.texts import null_to_empty
from ebbwatch.llm.token_counts import CountCache, count_tokens
from ebbwatch.llm.tokenizing import Vocabulary
from ebbwatch.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from ebbwatch.runtime import create_literal_df, new_scratch_path

TRAINING_MIXTURE = mixing.Mixture(
    mixing.cyclic_weights(3, 1, 2), volume=1.5, max_repeats=2
)
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
TOKEN_LIMIT = 2048
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

# DuckDB SQL equivalent of :func:`url_verdicts`, which checks every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token ids."""
    chunks = packing.tokenize_and_chunk(docs, Vocabulary.load())
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chunk all documents and pack the chunks into sequences of at most 4,096 tokens."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under :data:`TRAINING_MIXTURE`."""
    return mixing.compute_sample_counts(
        read_table(spark, sf_dir, "documents"), TRAINING_MIXTURE
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` of training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page according to :data:`URL_RULES`. Unmatched pages are allowed."""
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(read_table(spark, sf_dir, "pages"), rules)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return NeighbourIndex.build(embeddings).search(queries, NUM_NEIGHBOURS)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards to the shared scratch directory and return a manifest."""
    shards = write_shards(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "corpus")
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    return shards.select("doc_id", "shard", n_bytes)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_token_counts(
    spark: SparkSession, sf_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without a ``cache_dir``, the cache starts empty."""
    cache = CountCache(spark, cache_dir or new_scratch_path(spark, "token-counts"))
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(), cache
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
