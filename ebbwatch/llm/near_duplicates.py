"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

1. Compute a sketch for every document and collapse identical shingle sets into one node.
2. Use each pair of a node's half-keys as its key in one LSH table. Half-keys unique to a node
   cannot collide and are pruned before pairing, which eliminates most documents.
3. Verify each bucket member against the bucket's leader using the full shingle sets. This takes
   one comparison per member, regardless of bucket size.
4. If the nodes paired with a leader still span multiple components, :mod:`.remaining_links` finds
   all edges between them. Bucket sizes are not capped.

An edge is missed only if its endpoints share no LSH key. See :meth:`MinHash.miss_probability`,
which is 5 in a million at the default threshold and drops sharply at higher similarities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ebbwatch.llm.components import connected_components, with_component
from ebbwatch.llm.minhash import MinHash
from ebbwatch.llm.remaining_links import find_remaining_edges
from ebbwatch.llm.scratch import Scratch, materialize
from ebbwatch.llm.texts import row_key

DEFAULT_MINHASH = MinHash()


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of near duplicates.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its component) and ``kept`` (true for the document with that id). Texts that are null or
        have no words never match. Duplicate rows count once, and if an id has several texts, the
        one with the smallest hash is used. A row with a null ``doc_id`` never matches, has no
        component and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    return _build_duplicate_groups(docs, minhash).drop("key")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return each row kept by :func:`find_near_duplicate_groups` once, with all its columns."""
    kept_keys = _build_duplicate_groups(docs, minhash).filter("kept").select("key")
    keyed_docs = docs.select(
        row_key("doc_id", "text").alias("key"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(kept_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _build_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(texts, minhash))
        min_doc = F.min(struct(col("doc_id").alias("node"), "key", "size", "halves"))
        by_digest = (
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(min_doc.alias("first"))
        )
        nodes = scratch.store(by_digest.select("digest", "first.*"))

        components = _find_components(nodes, texts, minhash, scratch)
        digest_components = with_component(nodes.select("digest", "node"), components)
        component_id = coalesce("component", "doc_id")
        groups = sketches.join(digest_components, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "key",
        )
        return materialize(groups, "near-duplicates")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute one sketch per document, with a null digest if it has no id or no shingles."""
    doc_id = col("key.id").cast("long")
    sketches = texts.select("key", minhash.sketch("text").alias("sketch"))
    deduplicated = (
        sketches.groupBy(
            doc_id.alias("doc_id"), when(doc_id.isNull(), col("key.content"))
        )
        .agg(F.min(struct("key", "sketch.*")).alias("first"))
        .select("doc_id", "first.*")
    )
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    return deduplicated.withColumn("digest", when(is_matchable, col("digest")))


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    pairs = scratch.store(
        _generate_candidate_pairs(scratch.store(_compute_lsh_buckets(nodes)), scratch)
    )

    # Store shingle sets for candidates only; for all documents they would be larger than the texts.
    candidates = pairs.select(explode(array("node", "leader")).alias("node")).distinct()
    candidate_keys = scratch.store(
        nodes.join(candidates, "node", "left_semi").select("key", "node")
    )
    candidate_texts = texts.join(
        candidate_keys.hint("shuffle_hash"), "key"
    ).dropDuplicates(["key"])
    shingle_sets = scratch.store(
        candidate_texts.select("node", minhash.shingles("text").alias("shingles"))
    )

    components = connected_components(
        _verify_pairs(pairs, shingle_sets, minhash), scratch
    )
    unresolved_nodes = _find_unresolved_nodes(pairs, components, scratch)
    edges = find_remaining_edges(
        shingle_sets.join(unresolved_nodes, "node"), minhash, scratch
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), scratch)
    )


def _compute_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Emit one ``bucket`` per node for each pair of its half-keys that also occur in other nodes."""
    unique_key_masks = (
        nodes.select("node", posexplode("halves").alias("place", "half"))
        .groupBy("half")
        .agg(
            F.min("node").alias("node"),
            F.min("place").alias("place"),
            count("*").alias("n"),
        )
        .filter("n = 1")
        .groupBy("node")
        .agg(bit_or(expr("shiftleft(1L, place)")).alias("lone"))
    )
    mask = coalesce("lone", lit(0))
    shared_keys = F.filter("halves", lambda _, index: getbit(mask, index) == 0)
    subsequent_keys = F.slice("halves", col("place") + 2, size("halves"))
    return (
        nodes.join(unique_key_masks, "node", "left")
        .select("node", "size", shared_keys.alias("halves"))
        .select("*", posexplode("halves").alias("place", "one"))
        .select("node", "size", "one", explode(subsequent_keys).alias("other"))
        .select("node", "size", xxhash64("one", "other").alias("bucket"))
    )


def _generate_candidate_pairs(bucket_members: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each bucket's ``leader`` (its smallest node id) with every other ``node`` in the bucket."""
    leaders = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        min_by("size", "node").alias("leader_size"),
        count("*").alias("n"),
    )
    leaders = scratch.store(leaders.filter("n > 1").drop("n"))
    return (
        bucket_members.join(leaders, "bucket")
        .filter("node != leader")
        .drop("bucket")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``node`` and ``leader`` pairs whose shingle sets meet the similarity threshold."""
    sizes = col("size"), col("leader_size")
    intersection_size = size(array_intersect("shingles", "leader_shingles")).cast(
        "long"
    )
    return (
        pairs.filter(minhash.links(least(*sizes), *sizes))
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("leader", "leader_shingles"), "leader")
        .filter(minhash.links(intersection_size, *sizes))
        .select("node", "leader")
    )


def _find_unresolved_nodes(
    pairs: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return nodes, with their component, that share a leader with a node in another component."""
    labeled_pairs = with_component(pairs.select("leader", "node"), components)
    mixed_leaders = labeled_pairs.groupBy("leader").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    mixed_leaders = scratch.store(mixed_leaders.filter("mixed").select("leader"))
    nodes = pairs.join(mixed_leaders, "leader", "left_semi").select("node").distinct()
    return with_component(nodes, components)
