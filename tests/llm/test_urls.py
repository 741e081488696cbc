"""URL rules and the decisions that aliases inherit."""

import pytest

from cartpulse.llm import url_filter

#: Made-up rules and pages.
RULES = [("com", "/", "allow"), ("bad.example.com", "/", "block"), ("www.bad.example.com", "/ok/", "allow"), ("net", "/x", "block"), ("net", "/x", "allow")]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, action string")


def judge(spark, rules, pages, redirects=()):
    pages = spark.createDataFrame(pages, "page_id int, url string, html string, verdict string")
    links = spark.createDataFrame(list(redirects), "source string, target string")
    return {r.page_id: r for r in url_filter.judge_urls(pages, rules, links).collect()}


def test_the_longest_rule_wins(spark, rules):
    urls = ["https://BAD.example.com/a", "http://www.bad.example.com/ok/1?x#y", "http://notbad.example.com/a", "http://a.net/xyz", "a.com/x", None, "",
            "http://example.com", "http://example.com?u=://b.net/x", "x://É.Bad.example.COM:80/É?q"]
    got = judge(spark, rules, [(i, u, None, "old") for i, u in enumerate(urls)])
    assert [(got[i].rule, got[i].verdict) for i in range(8)] == [
        ("bad.example.com/", "block"), ("www.bad.example.com/ok/", "allow"), ("com/", "allow"), ("net/x", "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow")]
    assert [(got[i].host, got[i].path) for i in (4, 5, 7, 8, 9)] == [("", ""), ("", ""), ("example.com", ""), ("example.com", ""), ("É.bad.example.com:80", "/É")]


def test_aliases_inherit_decisions(spark, rules):
    link = "<head><LINK href='{}' rel=canonical><meta charset=utf-8></head>"
    pages = [(0, "http://a.org/1", link.format("//bad.example.com/2?a=1&amp;b=2"), None), (1, "http://a.org/2", None, None), (2, "http://b.org/dir/1", link.format("2"), None),
             (3, "https://b.org/dir/2#top", '<meta content="0; url=/3" http-equiv="refresh">', None), (4, "http://b.org/3", "", None), (5, "http://c.org/", "", None),
             (6, "http://d.org/", "", None), (6, "http://d.org/", "", None)]
    redirects = [("http://a.org/2", "http://a.org/1"), ("http://b.org/3", "http://bad.example.com/"), ("http://c.org/", "http://bad.example.com/3"),
                 ("http://c.org/", "http://www.bad.example.com/ok/"), ("http://d.org/", "http://d.org/"), (None, "http://bad.example.com/"), ("http://d.org/", None)]
    got = judge(spark, rules, pages, redirects)
    assert {i: r.verdict for i, r in got.items()} == {0: "block", 1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}
    assert judge(spark, rules, []) == {}


def test_without_rules_or_links(spark, rules):
    pages = spark.createDataFrame([(1, "http://bad.example.com/")], "page_id int, url string")
    assert url_filter.judge_urls(pages, rules, html_col=None).first().verdict == "block"
    assert url_filter.judge_urls(pages, rules.filter("false"), html_col=None, default="block").first().verdict == "block"
