"""Main-content extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree, stored as a table with one row per node. A
node's layout importance measures how much its layout varies across pages, and its content
importance how much its text varies; both are entropies. Boilerplate scores low on both, and those
branches are pruned from each page. The tree is built using only aggregations, so no task has to
hold all of a host's pages.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.llm.page_outline import OUTLINE_TYPE, parse_outline
from ebbwatch.llm.scratch import Scratch, materialize
from ebbwatch.llm.texts import map_texts, null_to_empty, row_key
from ebbwatch.llm.url_filter import extract_host

# Fraction of a branch's importance that comes from its subtree when it has a single style.
_ATTENUATION = 0.9


def extract_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Args:
        threshold: a branch is pruned if its importance is below this fraction of the importance
            of the page's main content. Because the cutoff is relative, an article is kept even
            if its site contains only duplicates of it.

    Returns:
        ``page_id``, ``url`` and ``text`` for each row. Text blocks are in page order, separated by
        a blank line, with character references decoded and whitespace collapsed. Null, empty or
        malformed HTML yields any recoverable text, or an empty string. A page whose URL has no
        host is treated as its own site. A host's pages with identical text count once in its tree.
        Duplicate rows and null ids pass through, other columns are ignored, and empty input gives
        empty output.
    """

    def parse(documents: list[bytes]) -> list:
        return [parse_outline(html.decode(errors="replace")) for html in documents]

    # Pages are parsed twice, which is cheaper than storing their text on top of shuffling it.
    parsed = pages.select(
        row_key("page_id", "url", "html").alias("key"),
        "url",
        map_texts("html", lambda: parse, OUTLINE_TYPE).alias("outline"),
    )
    with Scratch(pages.sparkSession, "style-trees") as scratch:
        skeletons = scratch.store(_build_page_skeletons(parsed))
        tree = scratch.store(_build_style_tree(skeletons))
        removed = materialize(
            _find_branches_to_prune(skeletons, tree, threshold), "removed-branches"
        )

    removed_indices = coalesce("removed", array().cast("array<int>"))
    blocks = F.filter(
        "blocks", lambda block: ~array_contains(removed_indices, block.branch)
    )
    text = array_join(blocks.text, "\n\n")
    return (
        parsed.select("key", "url", "outline.blocks")
        # This table grows with the page count. A shuffle hash join avoids sorting the page text.
        .join(removed.hint("shuffle_hash"), "key", "left").select(
            col("key.id").alias("page_id"), "url", null_to_empty(text).alias("text")
        )
    )


def _build_page_skeletons(parsed: DataFrame) -> DataFrame:
    """Add a ``site`` key to each outline and replace block text with its hash and length."""

    def summarize_block(block: Column) -> Column:
        return struct(
            block.branch.alias("branch"),
            xxhash64(block.text).alias("feature"),
            F.length(block.text).alias("chars"),
        )

    host = extract_host("url")
    return parsed.select(
        "key",
        when(host != "", xxhash64(host)).otherwise(xxhash64("key")).alias("site"),
        "outline.branches",
        array_distinct(transform("outline.blocks", summarize_block)).alias("blocks"),
    )


def _build_style_tree(skeletons: DataFrame) -> DataFrame:
    """Compute the ``styles`` count and ``layout`` and ``content`` importance per site ``node``.

    Entropies use the node's page count as the log base, so they lie between 0 and 1. A block that
    appears on k of m pages has entropy log k / log m and is weighted by its text length.
    """
    pages = (
        skeletons.groupBy("site", xxhash64("blocks.feature"))
        .agg(F.min(struct("branches", "blocks")).alias("page"))
        .select("site", "page.*")
    )
    branches = pages.select("site", inline("branches"))
    layout_stats = (
        branches.groupBy(xxhash64("site", "node").alias("node"), "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("pages"),
            count("*").alias("styles"),
            expr("sum(count * ln(count)) / sum(count) AS sameness"),
        )
    )
    block_node = col("branches")[col("branch")].node
    content_stats = (
        pages.select("site", "branches", inline("blocks"))
        .groupBy(xxhash64("site", block_node).alias("node"), "feature")
        .agg(count("*").alias("count"), F.sum("chars").alias("weight"))
        .groupBy("node")
        .agg(expr("sum(weight * ln(count)) / sum(weight) AS spread"))
    )

    def compute_importance(entropy_col: str) -> Column:
        return 1 - coalesce(try_divide(entropy_col, log("pages")), lit(0))

    return layout_stats.join(content_stats, "node", "left").select(
        "node",
        "styles",
        compute_importance("sameness").alias("layout"),
        compute_importance("spread").alias("content"),
    )


def _find_branches_to_prune(
    skeletons: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return each page ``key`` with the indices of the branches to prune, as ``removed``."""

    @arrow_udf("array<int>")
    def find_pruned_indices(pages: pa.Array) -> pa.Array:
        indices = [
            _find_low_importance_branches(page.as_py(), threshold) for page in pages
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    branches = skeletons.select(
        "key", "site", posexplode("branches").alias("place", "branch")
    )
    metric_cols = ["styles", "layout", "content"]
    branch_metrics = struct("place", "branch.parent", "branch.in_article", *metric_cols)
    scored_pages = (
        branches.withColumn("node", xxhash64("site", "branch.node"))
        .join(tree, "node", "left")
        .fillna(1, metric_cols)
        .groupBy("key")
        .agg(sort_array(collect_set(branch_metrics)).alias("branches"))
    )
    block_lengths = skeletons.select(
        "key", "blocks.branch", "blocks.chars"
    ).dropDuplicates(["key"])
    removed = find_pruned_indices(struct("branches", "branch", "chars")).alias(
        "removed"
    )
    return scored_pages.join(block_lengths, "key").select("key", removed)


def _find_low_importance_branches(page: dict, threshold: float) -> list[int]:
    """Aggregate importance bottom-up for one page and return the branch indices to prune."""
    branches = page["branches"]
    chars = [0] * len(branches)
    for idx, length in zip(page["branch"], page["chars"], strict=True):
        chars[idx] += length
    weighted_chars = [
        length * branch["content"]
        for length, branch in zip(chars, branches, strict=True)
    ]

    def main_content_key(idx: int) -> tuple:
        content_score = round(weighted_chars[idx], 6)
        return (
            branches[idx]["in_article"] and content_score > 0,
            content_score,
            chars[idx],
        )

    main_idx = max(range(len(branches)), key=main_content_key)
    min_importance = threshold * branches[main_idx]["content"] - 1e-9

    main_path = {main_idx}
    is_important = [False] * len(branches)
    for branch in reversed(branches):
        idx, parent, subtree_weight = (
            branch["place"],
            branch["parent"],
            _ATTENUATION ** branch["styles"],
        )
        # A branch that only wraps ads, menus or similar elements has no text left.
        subtree_score = (
            subtree_weight * weighted_chars[idx] / chars[idx] if chars[idx] else 0.0
        )
        composite = (1 - subtree_weight) * branch["layout"] + subtree_score
        is_important[idx] = composite >= min_importance or idx in main_path
        if parent >= 0:
            weighted_chars[parent] += composite * chars[idx]
            chars[parent] += chars[idx]
            main_path |= {parent} if idx in main_path else set()

    removed = []
    for idx, branch in enumerate(branches):
        is_important[idx] &= branch["parent"] < 0 or is_important[branch["parent"]]
        outside_article = branches[main_idx]["in_article"] and not branch["in_article"]
        if (
            outside_article
            or not is_important[idx]
            or branch["content"] < min_importance
        ):
            removed.append(idx)
    return removed
