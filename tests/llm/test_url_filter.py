import pytest
from pyspark.sql.functions import col, lit

from quayside.llm.url_filter import Rule, canonical_url, classify_urls
from tests.comparison import assert_same_rows, make_df, get_physical_plan


def pages(urls):
    df = make_df(enumerate(urls), "page_id bigint, url string")
    return df.withColumns(
        {name: lit(1) for name in ("host", "verdict", "block", "listed")}
    )


def test_url_variants_share_one_canonical_form():
    cases = {
        "HTTPS://user@WWW.Site.Example:443/A/?b=2&utm_source=x&a=1#top": "site.example/A?a=1&b=2",
        "http://site.example./A?&a=1&b=2": "site.example/A?a=1&b=2",
        "http://site.example:8080": "site.example:8080",
        "http://site.example/?gclid=1": "site.example",
        "site.example/A": None,
        "file:///A": None,
        None: None,
    }
    assert_same_rows(
        pages(cases).select("url", canonical_url(col("url"))), list(cases.items())
    )


def test_longest_matching_rule_applies_and_overrides_blocklist():
    rules = [
        Rule("allow", "example"),
        Rule("block", "Site.example", "/en/1"),
        Rule("allow", "tie.test"),
        Rule("block", "tie.test"),
    ]
    cases = {
        "http://M.SITE.example/en/12?x": (
            "m.site.example",
            "/en/12",
            "Site.example/en/1",
            "block",
        ),
        "http://mysite.example/en/12": (
            "mysite.example",
            "/en/12",
            "example/",
            "allow",
        ),
        "http://site.example/EN/1": ("site.example", "/EN/1", "example/", "allow"),
        "http://site.example?to=a://b/c": ("site.example", "", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "http://ÉCOLE.test/a\nb": ("École.test", "/a\nb", None, "block"),
        "no scheme/path": ("", "", None, "allow"),
        "x" * 100_000: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://mysite.example/en/12",
        "ftp://École.test/a\nb",
        "no scheme/path",
        None,
    ]
    classified_df = classify_urls(pages(cases), pages(blocklist), rules)
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize(
    "filter_bytes, least, most", [(1 << 20, 0, 30), (64, 2000, 3000)]
)
def test_join_removes_bloom_filter_false_positives(
    join_strategy, filter_bytes, least, most
):
    urls = [f"http://site.test/{page_id}" for page_id in range(4000)]
    pages_df = pages(urls + [urls[0]] * 2000).withColumn(
        "page_id", col("page_id") % 4000
    )
    blocklist_df = pages([f"{url}/#listed" for url in urls[:1000]] * 2)
    classified_df = classify_urls(pages_df, blocklist_df, filter_bytes=filter_bytes)
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    rows = classified_df.collect()
    assert len(rows) == 6000
    assert all((row.verdict == "block") == (int(row.path[1:]) < 1000) for row in rows)
    assert least <= sum(row.possible_hit and not row.listed for row in rows) <= most


def test_empty_tables():
    assert classify_urls(pages([]), pages(["http://a.test"])).count() == 0
    assert classify_urls(pages(["http://a.test"]), pages([])).first().verdict == "allow"
