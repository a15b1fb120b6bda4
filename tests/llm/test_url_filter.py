from __future__ import annotations

import pytest

from cartwake.llm.jobs import URL_RULES, read_corpus_table, report_url_verdicts
from cartwake.llm.url_filter import extract_alias_edges, filter_urls
from cartwake.operators.frames import create_literal_df
from tests.llm.corpus import assert_extra_columns_preserved, records, with_extra_columns


def make_pages_df(spark, pages):
    return create_literal_df(spark, pages, "url STRING, html STRING")


def make_edges_df(spark, *edges):
    return create_literal_df(spark, edges, "url STRING, target STRING")


def test_longest_matching_rule_applies_and_malformed_urls_are_unmatched(spark):
    expected = [
        (
            "HTTP://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("x://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            "http://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    extra_columns = ("address", "alias", "domain", "node")
    pages = with_extra_columns(
        make_pages_df(spark, [(row[0], None) for row in expected]),
        *extra_columns,
        "rule",
    )
    rows = records(filter_urls(pages, spark.sql(URL_RULES), extract_alias_edges(pages)))
    actual = [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_extra_columns_preserved(rows, *extra_columns)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    canonical = '<LINK href="{}" rel=canonical>'.format
    blocked = {
        "http://a.org/1": canonical("https://uncrawled.net/es/1?a=1&amp;b=2"),
        "http://a.org/2": "<meta http-equiv='refresh' content='0; URL=/1'>",
        "http://a.org/deep/er/3": canonical("../.././2#top"),
        "https://a.org/1/?utm_source=feed": None,
        "http://b.org/4": canonical("//a.org/deep/er/3"),
        "http://short.org/0": "",
        "http://c.org/5": canonical("http://ok.com/6"),
    }
    allowed = {
        "http://ok.com/6": canonical("http://a.org/1"),
        "http://a.org/1?page=2": "",
        "http://d.org/7": f"<!-- {canonical('/x')} --><script>{canonical('//a.org/1')}</script>",
        "http://d.org/8": '<link rel="stylesheet" href="http://a.org/1">'
        + canonical("9"),
    }
    pages = make_pages_df(spark, (blocked | allowed).items())
    chain = [
        (f"http://short.org/{hop}", f"http://short.org/{hop + 1}") for hop in range(20)
    ]
    redirects = make_edges_df(
        spark, *chain, ("http://short.org/20", "http://b.org/4"), (None, "x")
    )
    actual = records(
        filter_urls(
            pages, spark.sql(URL_RULES), redirects.union(extract_alias_edges(pages))
        )
    )
    assert {row["url"]: (row["verdict"], row["blocked_alias"]) for row in actual} == {
        **dict.fromkeys(blocked, ("block", "uncrawled.net/es/1?a=1&b=2")),
        **dict.fromkeys(allowed, ("allow", None)),
    }


def test_ties_resolve_to_allow_and_unknown_verdicts_raise(spark):
    pages = make_pages_df(spark, [("http://a.org/x", "")])
    schema = "verdict STRING, host STRING, path STRING"
    tied_rules = [
        ("block", "a.org", None),
        ("allow", "A.org", ""),
        ("block", None, "/x"),
    ]
    assert (
        filter_urls(
            pages, create_literal_df(spark, tied_rules, schema), make_edges_df(spark)
        )
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="deny"):
        filter_urls(
            pages,
            create_literal_df(spark, [("deny", "a.org", "/")], schema),
            make_edges_df(spark),
        )


def test_empty_table(spark):
    assert (
        records(
            filter_urls(
                make_pages_df(spark, []), spark.sql(URL_RULES), make_edges_df(spark)
            )
        )
        == []
    )


def test_report_on_sample_data(spark, sample):
    rules = spark.sql(URL_RULES).collect()
    actual = records(report_url_verdicts(spark, sample))
    assert len(actual) == read_corpus_table(spark, sample, "pages").count()
    for row in actual:
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert (row["rule"], row["verdict"]) == longest_match
