"""URL filtering by pattern rules, each indexed under its rarest literal token.

A URL can match a rule only if it contains all of the rule's literal tokens, so any one of them can
serve as the index key, and the rarest yields the fewest candidates. URL tokens are equi-joined to
the index, and regular expressions are evaluated only for the resulting candidate rules.
Only built-in Spark expressions are used, and the rules table can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from ebbwatch.llm.scratch import Scratch, materialize
from ebbwatch.llm.texts import null_to_empty

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard, since they may match only part of a URL token.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL's tokens, to index the rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return _lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Classify each row of ``page_id`` and ``url`` by the longest matching rule.

    Args:
        rules_df: rows of ``verdict``, ``host`` and ``path``. A rule matches its host and all
            subdomains if its path is a prefix of the URL's path. ``*`` matches any characters, and
            a null or empty host or path matches anything. Ties in length go to a block rule, then
            to the first in code point order. Verdicts other than ``allow`` or ``block`` are ignored.
        default_verdict: the verdict when no rule matches.

    Returns:
        For each row: ``page_id``, ``host``, ``path``, the matching ``rule`` (host plus path, or
        null) and the ``verdict``. Host and path are empty if the URL is null or has no ``://``.
        Duplicate rows and null IDs are preserved, other columns are ignored, and empty input gives
        empty output.
    """
    return _apply_rules(pages_df, col("page_id"), rules_df, default_verdict).select(
        col("payload").alias("page_id"), "host", "path", "rule", "verdict"
    )


def filter_allowed_urls(
    pages_df: DataFrame, rules_df: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Return rows whose ``url`` :func:`classify_urls` allows, keeping all columns and duplicates."""
    classified_df = _apply_rules(pages_df, struct("*"), rules_df, default_verdict)
    return classified_df.filter(col("verdict") == ALLOW).select("payload.*")


def _apply_rules(
    pages_df: DataFrame, payload: Column, rules_df: DataFrame, default_verdict: str
) -> DataFrame:
    urls_df = pages_df.select(
        payload.alias("payload"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    urls_df = urls_df.withColumn("address", concat("host", "path"))

    with Scratch(pages_df.sparkSession, "url-filter") as scratch:
        addresses_df = scratch.store(urls_df.select("address").distinct())
        tokens_df = addresses_df.withColumn(
            "token", explode(_extract_tokens(col("address"), _TOKEN))
        )
        index_df = scratch.store(
            build_rule_index(rules_df, tokens_df.groupBy("token").count(), scratch)
        )
        precedence = struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")
        best_matches_df = (
            tokens_df.join(index_df, "token")
            .filter(regexp_like("address", "pattern"))
            .groupBy("address")
            .agg(F.min(precedence).alias("first"))
        )
        best_matches_df = materialize(
            best_matches_df.select("address", "first.rule", "first.verdict"),
            "url-verdicts",
        )

    verdict = coalesce("verdict", lit(default_verdict)).alias("verdict")
    # The matches table grows with the number of pages, so it is never broadcast.
    classified_df = urls_df.join(
        best_matches_df.hint("shuffle_hash"), "address", "left"
    )
    return classified_df.select("payload", "host", "path", "rule", verdict)


def build_rule_index(
    rules_df: DataFrame, token_counts_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each distinct ``rule`` with its ``verdict``, regex ``pattern`` and rarest ``token``.

    ``token_counts_df`` has the ``count`` of URLs per ``token``. Ties go to the longest token.
    """
    host = _lower_ascii(null_to_empty("host"))
    path = null_to_empty("path")
    host_glob = when(host == "", "*").otherwise(host)
    pattern = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host_glob, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    literal_tokens = _extract_tokens(
        concat(host, lit("/"), path, lit("*")), _LITERAL_TOKEN
    )
    rule_tokens_df = rules_df.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(literal_tokens).alias("token"),
    )
    token_sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        rule_tokens_df.join(scratch.store(token_counts_df), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(token_sort_key).token.alias("token"))
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    tokens = regexp_extract_all(text, lit(pattern), 0)
    return array_append(array_distinct(tokens), _CATCH_ALL_TOKEN)


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
