from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from shiplag.llm import queries
from shiplag.llm.page_labels import looks_like_spam
from shiplag.llm.url_filter import Rule, TreeSettings, fit_templates, classify_urls
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_df, stored

# The sites and their pages are synthetic test data.
SITE = "https://shop.example.org"
PAGES_SCHEMA = "url string, bad boolean"


@pytest.fixture(scope="module")
def tree(spark):
    sections = {"news": False, "help": False, "casino": True, "pills": True}
    rows = [
        (f"{SITE}/{name}/{i}", is_bad)
        for name, is_bad in sections.items()
        for i in range(20)
    ]
    rows += [(f"{SITE}/{name}/about", False) for name in "abcdefghijkl"]
    rows += [(f"{SITE}/{name}/ads", True) for name in "abcdefghijkl"]
    rows += [
        ("http://once.example.org/x", True),
        (None, None),
        (f"{SITE}/news/7", None),
    ]
    rows += [("http://fine.example.org/", False)] * 400
    return fit_templates(make_df(spark, rows, PAGES_SCHEMA), F.col("bad"))


def collect_url_decisions(spark, tree, urls, rules=()):
    pages = make_df(spark, enumerate(urls), "page_id long, url string")
    pages = pages.withColumns(
        {name: F.lit("clash") for name in ("host", "verdict", "purity")}
    )
    return sorted(
        classify_urls(pages, tree, rules).collect(), key=lambda row: row.page_id
    )


def test_unseen_urls_are_classified_by_template(spark, tree):
    expected = {
        f"{SITE}/pills/9999?x=1": ("/(casino and 1 more)/*", "block"),
        f"{SITE}/casino" + "/deep" * 500: ("/(casino and 1 more)/*", "block"),
        f"{SITE}/news/9999": ("/(help and 1 more)/*", "allow"),
        f"{SITE}/help": ("/(help and 1 more)", "allow"),
        f"{SITE}/newcomer/ads": ("/*/ads", "block"),
        f"{SITE}/newcomer/about": ("/*/about", "allow"),
        "http://once.example.org/x": ("/*", "allow"),
        "http://unknown.example.org/casino/1": (None, "allow"),
    }
    assert {
        r.url: (r.template, r.verdict)
        for r in collect_url_decisions(spark, tree, expected)
    } == expected


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    suffixes = {"ads": True, "news": False}
    rows = [
        (f"{SITE}/a/b/{i}/{suffix}", is_bad)
        for suffix, is_bad in suffixes.items()
        for i in range(20)
    ]
    shallow_tree = fit_templates(
        make_df(spark, rows, PAGES_SCHEMA), F.col("bad"), settings=TreeSettings(depth=1)
    )
    expected = {
        f"{SITE}//a/b/99/ads/": ("/*/b/{n}/ads", "block"),
        f"{SITE}/a/b/99/news": ("/*/b/{n}/news", "allow"),
    }
    assert {
        r.url: (r.template, r.verdict)
        for r in collect_url_decisions(spark, shallow_tree, expected)
    } == expected


def test_longest_matching_rule_takes_precedence(spark, tree):
    cases = [
        (
            "http://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=a://b.net/es/", "example.com", "", None, "allow"),
        ("://net/es/\n", "net", "/es/\n", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = collect_url_decisions(
        spark, tree, [case[0] for case in cases], queries.URL_RULES
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == cases


def test_rule_overrides_template_tree(spark, tree):
    (row,) = collect_url_decisions(
        spark, tree, [f"{SITE}/pills/1"], [Rule("allow", "example.org", "/pills/")]
    )
    assert row.purity > 0.9 and row.verdict == "allow"


def test_empty_tree_allows_all_urls(spark):
    empty_tree = fit_templates(make_df(spark, [], PAGES_SCHEMA), F.col("bad"))
    assert collect_url_decisions(spark, empty_tree, []) == []
    assert [
        row.verdict for row in collect_url_decisions(spark, empty_tree, [SITE])
    ] == ["allow"]


def test_weak_labels_flag_thin_content_and_spam_keywords(spark):
    clean_html = "<p>" + "plain words " * 20
    pages = [
        None,
        "",
        clean_html,
        clean_html + "<b>Casino</b>",
        clean_html + "<script>casino</script><a id=porn>",
    ]
    labelled_df = make_df(spark, enumerate(pages), "n int, html string").select(
        "n", looks_like_spam()
    )
    assert [label for _, label in collect_sorted_rows(labelled_df)] == [
        None,
        True,
        False,
        True,
        False,
    ]


def test_url_verdicts_query_classifies_every_page(spark, data_dir):
    urls = dict(stored(data_dir, "pages", "page_id", "url"))
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all((row.host, row.path) == urlsplit(urls[row.page_id])[1:3] for row in rows)
    tree_verdicts = [row.verdict for row in rows if row.rule is None]
    assert tree_verdicts.count("allow") > 0.8 * len(tree_verdicts)
