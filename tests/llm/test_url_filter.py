"""Tests for URL classification, checked against brute-force SQL, and for the rule index."""

from ebbwatch.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from ebbwatch.llm.url_filter import (
    RULE_SCHEMA,
    classify_urls,
    filter_allowed_urls,
    build_rule_index,
)
from ebbwatch.runtime import create_literal_df
from tests.llm.support import assert_matches_table_sql, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string"


def run_url_filter(spark, urls, rules, *columns: str) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_literal_df(spark, enumerate(urls), PAGE_SCHEMA)
    )
    result_df = classify_urls(pages_df, create_literal_df(spark, rules, RULE_SCHEMA))
    return [row[1:] for row in collect_sorted_rows(result_df, "page_id", *columns)]


def test_corpus_verdicts_match_sql(spark, corpus_dir):
    assert_matches_table_sql(
        url_verdicts(spark, corpus_dir), URL_VERDICTS_SQL, corpus_dir, "pages"
    )


def test_classifies_edge_case_urls(spark, like_a_cluster):
    # Synthetic test data.
    long_path = "/fr/" + "a/" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.COM/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://m.example.com/en/#://net/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://example.org/a.net/es/": ("example.org", "/a.net/es/", None, "allow"),
        "://É\n.net/es/\n": ("É\n.net", "/es/\n", "net/es/", "block"),
        f"http://net{long_path}": ("net", long_path, "net/fr/", "block"),
    }
    columns = ("host", "path", "rule", "verdict")
    assert run_url_filter(spark, expected, URL_RULES, *columns) == list(
        expected.values()
    )


def test_rule_matching_handles_wildcards_prefixes_and_ties(spark):
    rules = [
        ("block", "ads*.example.org", None),
        ("block", None, "/*/track(er)"),
        ("block", "Example.NET", "/priv"),
        ("allow", "example.net", "/priv"),
        ("block", "*casino*", ""),
        (None, "org", "/"),
    ]
    expected = {
        "http://x.ads7.example.org": ("ads*.example.org", "block"),
        "http://ads.example.organic/": (None, "allow"),
        "http://example.org/a/b/track(er)s": ("/*/track(er)", "block"),
        "http://example.org/a/tracker": (None, "allow"),
        "http://example.net/private": ("example.net/priv", "block"),
        "http://bigcasinowin.example/": ("*casino*", "block"),
    }
    assert run_url_filter(spark, expected, rules, "rule", "verdict") == list(
        expected.values()
    )


def test_rule_is_indexed_by_rarest_complete_token(spark, scratch):
    rules = [
        ("block", "example.com", "/en/"),
        ("block", "com", "/en/rar"),
        ("block", "*a*", ""),
    ]
    token_counts = [("", 100), ("com", 50), ("example", 90), ("en", 20), ("rar", 1)]
    index_df = build_rule_index(
        create_literal_df(spark, rules, RULE_SCHEMA),
        create_literal_df(spark, token_counts, "token string, count long"),
        scratch,
    )
    expected = [("*a*", ""), ("com/en/rar", "en"), ("example.com/en/", "en")]
    assert collect_sorted_rows(index_df, "rule", "token") == expected


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [
        (None, "http://a.net/es/"),
        (1, "http://a.net/es/"),
        (1, "http://a.net/es/"),
    ]
    pages_df = create_literal_df(spark, rows, PAGE_SCHEMA)
    rules_df = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    verdicts = collect_sorted_rows(
        classify_urls(pages_df, rules_df), "page_id", "verdict"
    )
    assert verdicts == [(None, "block"), (1, "block"), (1, "block")]
    assert (
        collect_sorted_rows(classify_urls(pages_df, rules_df.limit(0), "block"), "rule")
        == [(None,)] * 3
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()


def test_filter_drops_blocked_pages_and_preserves_other_rows(spark):
    rows = [
        (1, "http://a.net/es/"),
        (2, "http://a.net/"),
        (2, "http://a.net/"),
        (None, None),
    ]
    pages_df = with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    allowed_df = filter_allowed_urls(
        pages_df, create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    )
    assert allowed_df.dtypes == pages_df.dtypes
    assert collect_sorted_rows(allowed_df) == [
        row for row in collect_sorted_rows(pages_df) if row[0] != 1
    ]
