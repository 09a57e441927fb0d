"""Test URL filtering against hand-computed verdicts. All URLs and credentials are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from firmlake.llm.urls import canonical_url, apply_url_rules
from tests.helpers import assert_same_rows, get_final_plan, make_df, collect_tuples

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("Example.org", "/es/ok", "allow"),
    ("a.test", "/bb", "allow"),
    ("test", "/bb/c", "block"),
    ("gone.test", None, "block"),
    ("gone.test", None, "block"),
    (None, "/", "block"),
    ("net", "/", "perhaps"),
]
BLOCKLIST = ["https://bad.net/a?x=1&y=2", "bad.org/page", "bad.org/page", None, ""]

# url, host, path, rule, verdict, listed
CASES = [
    (
        "http://M.Example.ORG/es/1#x",
        "m.example.org",
        "/es/1",
        "example.org/es/",
        "block",
        False,
    ),
    (
        "http://example.org/es/okay",
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        "allow",
        False,
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow", False),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow", False),
    ("http://example.org?/es/", "example.org", "", None, "allow", False),
    ("http://a.test/bb/c", "a.test", "/bb/c", "test/bb/c", "block", False),
    ("ftp://x.gone.test", "x.gone.test", "", "gone.test", "block", False),
    (
        "http://www.bad.net/a/?y=2&utm_source=z&x=1",
        "www.bad.net",
        "/a/",
        None,
        "block",
        True,
    ),
    ("http://bad.net/a?x=1", "bad.net", "/a", None, "allow", False),
    ("https://bad.org/page", "bad.org", "/page", "org/", "allow", True),
    ("a://É.net/b://c.org/", "É.net", "/b://c.org/", None, "allow", False),
    (
        "x://long.net/" + "a/" * 50_000,
        "long.net",
        "/" + "a/" * 50_000,
        None,
        "allow",
        False,
    ),
    ("bad.org/page", "", "", None, "allow", False),
    ("", "", "", None, "allow", False),
    (None, "", "", None, "allow", False),
]


def run_url_filter(spark, urls, blocklist=BLOCKLIST, rules=RULES, **options):
    return apply_url_rules(
        urls,
        make_df(spark, "url string", zip(blocklist)),
        make_df(spark, "host string, path string, verdict string", rules),
        **options,
    )


def test_verdicts_with_duplicates_and_column_name_collisions(spark, capsys):
    urls = make_df(spark, "url string", [case[:1] for case in CASES * 2])
    result = run_url_filter(
        spark, urls.selectExpr("1 key", "2 row", "3 Verdict", "4 best", "url")
    )
    assert_same_rows(result, [(1, 2, 4, *case) for case in CASES * 2])
    assert "Python" not in get_final_plan(result, capsys)


@pytest.mark.parametrize("bits_per_key", [12, 0.01])
def test_filter_false_positives_do_not_block_urls(spark, bits_per_key):
    urls = spark.range(30_000).select(
        "id", format_string("http://h.net/%d", "id").alias("url")
    )
    rules = make_df(spark, "host string, path string, verdict string", [])
    result = apply_url_rules(urls, urls.filter("id % 2 = 0"), rules, bits_per_key)
    counts = result.groupBy(col("id") % 2, "verdict").count()
    assert_same_rows(counts, [(0, "block", 15_000), (1, "allow", 15_000)])


def test_equivalent_urls_have_same_canonical_form(spark):
    variants = [
        "HTTPS://me:secret@WWW.Site.test.:443/p//?b=1&a=2#top",
        "x://site.test/p?a=2&&b=1",
    ]
    canonical_df = make_df(spark, "url string", zip(variants)).select(
        canonical_url(col("url"))
    )
    assert collect_tuples(canonical_df) == [("site.test/p?a=2&b=1",)] * 2


def test_empty_tables(spark):
    assert (
        run_url_filter(spark, make_df(spark, "url string", []), [], []).collect() == []
    )
