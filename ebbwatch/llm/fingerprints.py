"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon holds mid-frequency terms, so stop words and typos do not change a fingerprint. A
text's distinct lexicon terms are sorted and hashed. An additional hash per random subset of the
lexicon lets near-duplicates match even when a few of those terms differ. A text with few lexicon
terms is supplemented with its remaining terms (the secondary lexicon).
The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ebbwatch.llm.scratch import Scratch, materialize
from ebbwatch.llm.texts import null_to_empty
from ebbwatch.sources.store import TableStore

# Natural-log IDF range: terms that occur in between 1 in 4,900 and 1 in 12 distinct texts.
IDF_BAND = (2.5, 8.5)

# Maps the number of random buckets the lexicon is split into to the number that are hashed. Large
# buckets match only for near-duplicates: with four, at least one matches if at most three terms
# differ. Small buckets sometimes match on partial overlap too, which gives a graded similarity.
SUBSET_COUNTS = {2: 2, 4: 4, 16: 8, 64: 12, 256: 16, 1024: 16}

# Number of secondary terms dropped per lexicon term in a text. Secondary terms thus taper off as
# lexicon terms approach 25% of all terms, with no hard threshold for near-duplicates to straddle.
_DISPLACED_TERMS = 3

_TERM = r"[\p{L}\p{M}\p{N}]+"
# Each term is broadcast as one long, so this many take tens of megabytes per executor.
_MAX_BROADCAST_TERMS = 1_000_000
_TABLE_NAME = "lexicon"


@dataclass(frozen=True)
class Lexicon:
    """The ``size`` terms used for fingerprinting, stored as 64-bit hashes in column ``term``."""

    terms: DataFrame
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
        """Build a lexicon of the terms whose IDF over distinct ``text`` values is in the band.

        Terms that are too frequent only because of a large near-duplicate cluster are also kept.
        A term is a lowercased run of letters and digits. Every kept term occurs in a minimum
        fraction of the texts, so the lexicon does not grow with the corpus.
        """
        texts = docs.select(null_to_empty("text").alias("text"))
        n_texts = texts.select(xxhash64("text")).distinct().count()
        words = texts.distinct().select(explode(_extract_terms("text")).alias("word"))
        counts = words.groupBy(xxhash64("word").alias("term")).count()
        idf, (min_idf, max_idf) = log(lit(n_texts) / col("count")), idf_band
        with Scratch(docs.sparkSession, "lexicon") as scratch:
            counts = scratch.store(counts.filter(idf <= max_idf))
            inflated = _find_duplicate_inflated_terms(
                texts, n_texts, counts.filter(idf < min_idf), min_idf, scratch
            )
            terms = materialize(
                counts.filter(idf >= min_idf).select("term").union(inflated), "lexicon"
            )
        return cls(terms, terms.count())

    @classmethod
    def load(cls, store: TableStore) -> Lexicon:
        """Load the most recently saved lexicon from the store."""
        terms = store.load(_TABLE_NAME, "term long")
        return cls(terms, terms.count())

    def save(self, store: TableStore) -> None:
        """Save the lexicon. Fingerprints are only comparable across runs that share a lexicon."""
        store.save(_TABLE_NAME, self.terms)

    def fingerprints(
        self, docs: DataFrame, subsets: Mapping[int, int] = SUBSET_COUNTS
    ) -> DataFrame:
        """Return ``doc_id`` and a ``signatures`` array per distinct ``doc_id`` and ``text``.

        The first signature covers the full lexicon. It is followed by one per subset, which is
        null if the text has no term in that subset. If under 25% of a text's terms are in the
        lexicon, secondary terms are included too: the fewer lexicon terms, the more secondary
        ones, up to all of them. A text with no terms uses its full-text hash as the first
        signature. Null text is treated as empty, and identical texts have identical signatures.
        Null ids pass through, other columns are ignored, and empty input gives empty output.
        """
        lexicon = _broadcast_if_small(
            self.terms.withColumn("listed", lit(True)), self.size
        )
        texts = docs.select(
            "doc_id", xxhash64(null_to_empty("text")).alias("whole"), "text"
        )
        n_secondary = greatest(
            F.size("secondary") - _DISPLACED_TERMS * F.size("primary"), lit(0)
        )
        selected_codes = concat(
            "primary", F.slice(sort_array("secondary"), 1, n_secondary)
        )
        codes = (
            # Use explode_outer so that texts with no terms are not dropped.
            texts.select(
                "doc_id", "whole", explode_outer(_extract_terms("text")).alias("word")
            )
            .withColumn("term", xxhash64("word"))
            .join(lexicon, "term", "left")
            .withColumn("code", when(isnotnull("word"), F.hash("term")))
            .groupBy("doc_id", "whole")
            .agg(
                collect_set(when(col("listed"), col("code"))).alias("primary"),
                collect_set(when(isnull("listed"), col("code"))).alias("secondary"),
            )
            .select("doc_id", "whole", sort_array(selected_codes).alias("codes"))
        )

        def assign_bucket(code: Column, n_buckets: int) -> Column:
            return pmod(F.hash(code, lit(n_buckets)), lit(n_buckets))

        def filter_to_hashed_buckets(n_buckets: int) -> Column:
            return F.filter(
                "codes",
                lambda code: assign_bucket(code, n_buckets) < subsets[n_buckets],
            )

        def compute_bucket_signature(n_buckets: int, bucket: int) -> Column:
            return _compute_signature(
                F.filter(
                    f"of_{n_buckets}",
                    lambda code: assign_bucket(code, n_buckets) == bucket,
                )
            )

        full_signature = coalesce(_compute_signature(col("codes")), "whole")
        subset_signatures = [
            compute_bucket_signature(n, bucket)
            for n in subsets
            for bucket in range(subsets[n])
        ]
        subset_codes = codes.withColumns(
            {f"of_{n}": filter_to_hashed_buckets(n) for n in subsets}
        )
        return subset_codes.select(
            "doc_id", array(full_signature, *subset_signatures).alias("signatures")
        )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null."""
    matches = array_compact(
        zip_with(
            left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
        )
    )
    return F.size(array_remove(matches, False)) / F.size(matches)


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as colon-separated hex, with an empty field for each null."""
    return array_join(transform(signatures, lambda sig: lower(F.hex(sig))), ":", "")


def _find_duplicate_inflated_terms(
    texts: DataFrame,
    n_texts: int,
    common_terms: DataFrame,
    min_idf: float,
    scratch: Scratch,
) -> DataFrame:
    """Find terms that are no longer common once texts made mostly of common terms are excluded.

    Near-duplicates count as distinct texts, so a large cluster inflates the document frequency of
    every term it shares. Stop words, by contrast, remain common in the other texts.
    """
    common_terms_by_text = (
        texts.select(
            xxhash64("text").alias("whole"), _extract_terms("text").alias("words")
        )
        .withColumn("n_terms", F.size("words"))
        .select("whole", "n_terms", explode_outer("words").alias("word"))
        .withColumn("term", xxhash64("word"))
        .join(
            _broadcast_if_small(common_terms.select("term"), common_terms.count()),
            "term",
        )
        .groupBy("whole", "n_terms")
        .agg(collect_set("term").alias("terms"))
    )
    likely_duplicates = scratch.store(
        common_terms_by_text.filter("2 * size(terms) > n_terms").select("terms")
    )
    duplicate_counts = (
        likely_duplicates.select(explode("terms").alias("term")).groupBy("term").count()
    )
    max_doc_freq = (n_texts - likely_duplicates.count()) * math.exp(-min_idf)
    joined = common_terms.join(duplicate_counts.toDF("term", "in_crowd"), "term")
    return joined.filter(col("count") - col("in_crowd") <= max_doc_freq).select("term")


def _broadcast_if_small(terms: DataFrame, size: int) -> DataFrame:
    return broadcast(terms) if size <= _MAX_BROADCAST_TERMS else terms


def _extract_terms(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text_col), lit(_TERM), 0))


def _compute_signature(sorted_codes: Column) -> Column:
    """Hash the codes, returning null for an empty array. The input is evaluated only once."""
    empty_hash = xxhash64(array().cast("array<int>"))
    return get(array_remove(array(xxhash64(sorted_codes)), empty_hash), 0)
