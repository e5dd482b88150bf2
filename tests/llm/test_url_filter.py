"""Tests for URL rules and block propagation to aliases, using synthetic pages."""

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.llm import jobs
from cohortkit.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.compare import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_filter_result(url):
    host, path = (re.findall(r"://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), domain + prefix, action)
        for action, domain, prefix in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_sample_and_edge_case_urls_use_longest_matching_rule(
    spark, medium_data, tmp_path
):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com/",
        "http://telecom/",
    ]
    urls += [
        "HTTP://A.WWW.Example.COM/en/?a#b",
        "http://notexample.com/en/",
        "http://a.net?/es/",
    ]
    urls += [
        "http://a.net/ES/",
        "http://a.net:80/es/",
        "a\nb://a.net/fr/\n://example.com/en/",
    ]
    urls += ["x://É.net/", f"http://{'a.' * 20_000}net/es/{'b/' * 20_000}"]
    urls += pq.read_table(f"{medium_data}/pages.parquet")["url"].to_pylist()
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    rows += [rows[-1], (None, urls[-1], "<link " * 50_000 + "<!--" * 50_000)]
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "verdict", "links", "address"], F.lit("clash")
    )
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA).withColumns(
        conflicting_columns
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, *expected_filter_result(url), None) for page_id, url, _ in rows
    ]
    assert_same_rows(collect_sorted_rows(jobs.url_verdicts(spark, tmp_path)), expected)


def test_blocks_propagate_through_links_and_redirects_until_explicit_allow(spark):
    def make_canonical_tag(href):
        return f'<LINK href="{href}" rel=canonical>'

    blocked = {
        "http://bad.example/": None,
        "https://a.example/x/page?p=1&q=2#top": make_canonical_tag("//BAD.example"),
        "http://a.example/x/y/other": make_canonical_tag("../page?p=1&amp;q=2"),
        "http://a.example/x/page": make_canonical_tag("?p=1&q=2"),
        "http://a.example/moved": "<meta http-equiv='refresh' content='0; URL=/x/./y/other'>",
        "http://short.example/40": None,
        "http://b.example/uncrawled": make_canonical_tag(
            "http://sub.bad.example/never/fetched"
        ),
    }
    allowed = {
        "http://bad.example/good/": make_canonical_tag("http://bad.example/"),
        "http://c.example/behind": make_canonical_tag("http://bad.example/good/"),
        "http://c.example/commented": f"<!-- {make_canonical_tag('http://bad.example/')} -->",
        "http://c.example/styled": '<link rel="stylesheet" href="http://bad.example/">',
        "http://c.example/self": make_canonical_tag("#top")
        + make_canonical_tag("mailto:a@bad.example"),
        "http://tie.example/": None,
        "no url": make_canonical_tag("http://bad.example/"),
    }
    redirects = [
        (f"http://short.example/{n + 1}", f"http://short.example/{n}")
        for n in range(40)
    ]
    redirects += [
        ("http://bad.example/", "http://short.example/0"),
        (None, "http://bad.example/"),
    ]
    rules = [("block", "bad.example", None), ("allow", "bad.example", "/good/")]
    rules += [
        ("block", None, ""),
        ("block", "tie.example", "/"),
        ("allow", "Tie.example", "/"),
    ]
    pages = [
        (page_id, *page) for page_id, page in enumerate((blocked | allowed).items())
    ]
    result_df = filter_urls(
        create_local_df(spark, pages, PAGE_SCHEMA),
        create_local_df(spark, rules, RULE_SCHEMA),
        create_local_df(spark, redirects, "url string, target string"),
    )
    blocked_aliases = [None, *["bad.example/"] * 5, "sub.bad.example/never/fetched"]
    expected = [("block", alias) for alias in blocked_aliases] + [
        ("allow", None)
    ] * len(allowed)
    assert (
        result_df.orderBy("page_id").select("verdict", "blocked_alias").collect()
        == expected
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    pages_df = create_local_df(spark, [], PAGE_SCHEMA)
    rules_df = create_local_df(spark, [], RULE_SCHEMA)
    assert filter_urls(pages_df, rules_df).collect() == []
