from orgledger.llm.components import connected_components
from orgledger.llm.url_filter import UrlRule, filter_urls, page_links

from .conftest import table

RULES = [UrlRule("allow", "good.org", "/"), UrlRule("block", "bad.org", "/"), UrlRule("allow", "bad.org", "/fine/"), UrlRule("block", "net", "/es/")]


def judge(spark, scratch, rows, rules=RULES):
    pages = table(spark, "page_id long, url string, html string", rows, host="old", verdict="old")
    judged = filter_urls(pages.drop("html"), page_links(pages), rules, scratch)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}


def test_longest_rule_and_odd_urls(spark, scratch):
    urls = [None, "", "no scheme", "http://BAD.org", "http://BAD.org/x?q#f", "https://a.bad.org/fine/b", "http://notbad.org/x", "ftp://x.net/es/1?a=/b", "http://x.net?/es/", "a://b://c/d"]
    got = judge(spark, scratch, [(i, u, None) for i, u in enumerate(urls)])
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("", "", None, "allow"),
        3: ("bad.org", "", None, "allow"),
        4: ("bad.org", "/x", "bad.org/", "block"),
        5: ("a.bad.org", "/fine/b", "bad.org/fine/", "allow"),
        6: ("notbad.org", "/x", None, "allow"),
        7: ("x.net", "/es/1", "net/es/", "block"),
        8: ("x.net", "", None, "allow"),
        9: ("b:", "//c/d", None, "allow"),
    }


def test_blocks_reach_aliases_but_not_allowed_pages(spark, scratch):
    pages = [
        (1, "http://mirror.com/a", '<link href="//x.bad.org/a" rel="canonical">'),
        (2, "http://chain.com/a", "<META http-equiv=refresh content='0; URL=http://mirror.com/a'>"),
        (3, "http://good.org/a", '<link rel=canonical href="https://chain.com/a#top">'),
        (4, "http://other.com/a", '<!-- <link rel="canonical" href="http://bad.org/a"> --><link rel="stylesheet" href="http://bad.org/a">'),
        (5, "https://chain.com/a", None),
        (6, "http://chain.com/d/b", '<link rel="canonical" href="c">'),
        (7, "http://chain.com/d/c?x", '<link rel="canonical" href="/a">'),
    ]
    verdicts = {i: v[3] for i, v in judge(spark, scratch, pages).items()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "block"}


def test_no_rows_and_no_rules(spark, scratch):
    assert judge(spark, scratch, []) == {}
    assert judge(spark, scratch, [(1, "http://bad.org/x", None)], rules=[]) == {1: ("bad.org", "/x", None, "allow")}


def test_components_of_chains_stars_and_loops(spark, scratch):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {8: 8, 9: 8}
