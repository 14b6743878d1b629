"""Test URL rule matching and propagation across aliases. All URLs and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from rulewatch.llm.jobs import URL_RULES
from rulewatch.llm.url_filter import filter_urls, build_rule_table
from rulewatch.llm.web import resolve_link
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def canonical_link_html(url: str) -> str:
    return f'<head><LINK href="{url}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 5000 + "net"
    cases = [
        (
            "https://WWW.Example.NET/de/1?x=/en/#y",
            "www.example.net",
            "/de/1",
            "net/",
            "block",
        ),
        (
            "http://m.example.net/en/2",
            "m.example.net",
            "/en/2",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/2", "notexample.net", "/en/2", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?next=http://a.org/fr/", "example.net", "", None, "allow"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://Ü.org/fr/x", "Ü.org", "/fr/x", "org/fr/", "allow"),
        ("http://tie.example/", "tie.example", "/", "tie.example/", "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    rules = build_rule_table(
        spark, [*URL_RULES, "block tie.example/", "allow TIE.example/"]
    )
    verdicts_df = filter_urls(
        make_pages_df(
            spark, [(page_id, case[0], None) for page_id, case in cases_with_ids]
        ),
        rules,
    )
    assert_rows(
        verdicts_df, [(page_id, *case[1:], None) for page_id, case in cases_with_ids]
    )


def test_block_propagates_to_aliases_unless_one_is_allowlisted(spark):
    rows = [
        (1, "http://a.example/1", canonical_link_html("https://spam.net/x")),
        (2, "http://a.example/2#top", "<meta http-equiv='Refresh' content='0; URL=1'>"),
        (3, "http://hop.example/0", None),
        (
            4,
            "http://b.example/",
            canonical_link_html("//example.net/en/ok")
            + canonical_link_html("http://other.net/"),
        ),
        (5, "http://other.net/", None),
        (6, "http://example.net/en/ok", None),
        (
            7,
            "http://c.example/",
            f"<!-- {canonical_link_html('https://spam.net/x')} --><link rel=icon href='//spam.net/x'>",
        ),
        (8, "http://d.example/", canonical_link_html("/self")),
        (9, None, canonical_link_html("https://spam.net/x")),
    ]
    redirect_chain = [
        (f"http://hop.example/{hop}", f"/{hop + 1}") for hop in range(12)
    ] + [("http://hop.example/12", "http://a.example/2")]
    redirects_df = spark.createDataFrame(
        [*redirect_chain, (None, None)], "url string, target string"
    ).coalesce(1)
    verdicts_df = filter_urls(
        make_pages_df(spark, rows), build_rule_table(spark, URL_RULES), redirects_df
    )
    expected = [(page_id, None, "block", "net/") for page_id in (1, 2, 3)]
    expected += [
        (4, None, "allow", "example.net/en/"),
        (5, "net/", "block", None),
        (6, "example.net/en/", "allow", None),
    ]
    expected += [(page_id, None, "allow", None) for page_id in (7, 8, 9)]
    assert_rows(verdicts_df.drop("host", "path"), expected)


def test_resolves_links_against_page_url(spark):
    cases = [
        ("c", "://h.example/a/c"),
        ("./c?q#f", "://h.example/a/c?q"),
        ("/c?to=http://x.example", "://h.example/c?to=http://x.example"),
        ("//G.example", "://g.example/"),
        ("?p=2", "://h.example/a/b?p=2"),
        ("mailto:someone@example.com", None),
        ("", None),
    ]
    links_df = spark.createDataFrame(cases, "link string, expected string")
    assert_rows(
        links_df.select(
            "link", resolve_link(F.col("link"), F.lit("https://h.example/a/b?p=1"))
        ),
        cases,
    )


def test_empty_inputs_and_malformed_rule(spark):
    assert_rows(
        filter_urls(make_pages_df(spark, []), build_rule_table(spark, URL_RULES)), []
    )
    verdicts_df = filter_urls(
        make_pages_df(spark, [(1, "http://a.net/", "")]), build_rule_table(spark, [])
    )
    assert_rows(verdicts_df, [(1, "a.net", "/", None, "allow", None)])
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        build_rule_table(spark, ["deny net/"])
