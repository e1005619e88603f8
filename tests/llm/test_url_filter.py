"""Tests for URL filtering. All URLs are synthetic."""

from dataclasses import astuple

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from viewmill.llm.queries import URL_RULES
from viewmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_declared_aliases,
    drop_blocked,
    classify_urls,
)

SCHEMA = "page_id long, url string, html string"


def pages(spark, *rows):
    return with_conflicting_columns(
        documents(spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMA)
    )


def canonical(target_url):
    return f'<head><LINK href="{target_url}" rel="Canonical"></head>'


def create_rules_df(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows, "action string, site string, path string")
    ).selectExpr("* except (verdict, host)", "action as verdict", "site as host")


@pytest.fixture(params=["listed", "joined"])
def given(request, spark):
    """Return a function that provides rules as either a list or a DataFrame."""
    return lambda rules: (
        rules
        if request.param == "listed"
        else create_rules_df(spark, map(astuple, rules))
    )


def test_longest_matching_rule_takes_precedence(spark, given):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/#top": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, ALLOW),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", BLOCK),
        "http://ÉA.com/fr/"
        + "x" * 10**6: ("Éa.com", "/fr/" + "x" * 10**6, "com/fr/", ALLOW),
        "http://a.telecom/de/": ("a.telecom", "/de/", None, ALLOW),
        "http://me@a.com:443/de/": ("me@a.com:443", "/de/", None, BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "file:///de/": ("", "/de/", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        pages(spark, *[(url, None) for url in cases]), given(URL_RULES)
    )
    assert [tuple(row[1:5]) for row in sorted(classified_df.collect())] == list(
        cases.values()
    )


def test_block_propagates_to_aliases_without_a_matching_rule(spark, given):
    blocked_url = "shop.com/de/item"
    cases = [
        ("http://a.net/1", canonical(f"https://{blocked_url}#part"), blocked_url),
        ("http://a.net/1", canonical(f"https://{blocked_url}#part"), blocked_url),
        (
            "https://a.net/dir/2",
            "<meta http-equiv=Refresh content=\"0; URL='../1'\">",
            blocked_url,
        ),
        (
            "http://b.net/3",
            "x" * 10**6 + '<base href="//a.net/dir/">' + canonical("2"),
            blocked_url,
        ),
        ("http://c.org/4", canonical("http://b.net/3"), None),
        ("http://d.net/5", canonical("http://c.org/4"), blocked_url),
        ("http://a.net/1?page=2", "", None),
        (
            "http://e.net/6",
            f"<!-- {canonical('//a.net/1')} --><script>'{canonical('//a.net/1')}'</script>",
            None,
        ),
        ("http://loop.net/a", canonical("b") + canonical("http://[broken"), None),
        (
            "http://loop.net/b",
            canonical("a") + '<meta http-equiv="refresh" content="30">',
            None,
        ),
        (None, canonical("http://a.net/1"), None),
    ]
    actual = sorted(
        classify_urls(
            pages(spark, *[case[:2] for case in cases]), given(URL_RULES)
        ).collect()
    )
    assert [(row.verdict, row.blocked_alias) for row in actual] == [
        (BLOCK if case[2] else ALLOW, case[2]) for case in cases
    ]


def test_block_propagates_through_redirect_log_chains_and_hubs(spark):
    redirect_chain = [
        (f"http://hop.net/{step}", f"http://hop.net/{step + 1}") for step in range(20)
    ]
    redirect_log = [
        *redirect_chain,
        ("http://hop.net/20", "http://spam.net/"),
        *[(f"http://fan.net/{n}", "http://hop.net/0") for n in range(300)],
    ]
    pages_df = pages(spark, ("http://fan.net/7", None), ("http://fan.net/700", None))
    aliases_df = extract_declared_aliases(pages_df).union(
        documents(spark, redirect_log, "url string, target string")
    )
    assert [
        row.verdict
        for row in sorted(
            classify_urls(pages_df, [Rule(BLOCK, "spam.net")], aliases_df).collect()
        )
    ] == [BLOCK, ALLOW]


@pytest.mark.parametrize(
    "rules",
    [[], [Rule(BLOCK, "net", "/xy"), Rule(ALLOW, "a.net"), Rule(BLOCK, "a.net")]],
)
def test_allows_url_by_default_and_on_tied_rules(spark, given, rules):
    assert (
        classify_urls(pages(spark, ("http://a.net/xy", "")), given(rules))
        .first()
        .verdict
        == ALLOW
    )


def test_large_blocklist_drops_blocked_pages_and_preserves_allowed_rows(spark):
    blocklist = [
        *[(BLOCK, f"site{i}.net", None) for i in range(20_000)],
        *[(BLOCK, "forum.net", f"/user/{i}/") for i in range(20_000)],
        *[(ALLOW, "help.site7.net", None), (BLOCK, None, "/"), (BLOCK, "", "")],
    ]
    allowed_urls = [
        "http://help.site7.net/",
        "http://forum.net/user/20000/",
        "http://forum.net/user/7",
        None,
        None,
    ]
    blocked_urls = [
        "http://" + "a." * 10**5 + "site7.net/",
        "http://m.forum.net/user/7/posts",
    ]
    alias_page = ("http://short.net/", canonical("//site8.net/"))
    pages_df = pages(
        spark, *[(url, None) for url in allowed_urls + blocked_urls], alias_page
    )
    allowed_df = drop_blocked(pages_df, create_rules_df(spark, blocklist))
    assert allowed_df.columns == pages_df.columns
    assert [row.url for row in allowed_df.orderBy("page_id").collect()] == allowed_urls
    assert_conflicting_columns_preserved(allowed_df)


def test_rejects_rules_dataframe_with_invalid_verdicts(spark):
    with pytest.raises(ValueError, match="2 do neither"):
        classify_urls(
            pages(spark),
            create_rules_df(spark, [("deny", "a.net", None), (None, "b.net", None)]),
        )


def test_empty_input_returns_no_rows(spark, given):
    assert classify_urls(pages(spark), given(URL_RULES)).collect() == []
