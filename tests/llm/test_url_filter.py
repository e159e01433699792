"""Test that URL verdicts match brute-force rule matching regardless of Bloom filter saturation."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from recordfold.llm import queries
from recordfold.llm.tables import read_table
from recordfold.llm.url_filter import canonical_url, classify_urls
from tests.llm.support import with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"
CORPUS_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
RULES = [
    *CORPUS_RULES,
    ("example.com", "/de/fr", "allow"),
    ("b.example.com", "", "block"),
    ("tie.org", "/", "allow"),
    ("tie.org", "/", "block"),
]
HOSTS = "net example.net A.Example.NET xexample.net b.example.com example.com tie.org É.org a.net:8"
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/de/fr?x=/",
    "/de/free/1#y",
    "/fr/1",
    "?/en/",
    "#/en/",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "x?u=http://a.net/\n",
    "http://a.net" + "/a" * 9000,
]


def expected_row(url, blocked_urls, rules=RULES):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if url in blocked_urls else "allow", None)
    )
    return host, path, rule, verdict


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 1])
def test_verdicts_match_brute_force(spark, monkeypatch, max_filter_bytes):
    monkeypatch.setattr(
        "recordfold.llm.url_filter.MAX_BROADCAST_ROWS", max_filter_bytes
    )
    blocked_urls = [
        f"http://listed.org/{folder}/{n}" for folder in ("fr", "x") for n in range(300)
    ]
    urls = [
        f"http://{host}{path}" for host, path in itertools.product(HOSTS.split(), PATHS)
    ]
    urls += [*EDGE_CASE_URLS, *blocked_urls, *(f"{url}0000" for url in blocked_urls)]
    rows = [*enumerate(urls), (1, urls[1]), (None, urls[1])]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    url_variants = [
        (url.replace("http://", "HTTPS://www.") + "/#top",) for url in blocked_urls
    ]
    blocklist = spark.createDataFrame(
        [*url_variants, url_variants[0], (None,), ("",)], "url string"
    )
    rules = spark.createDataFrame(
        [*RULES, RULES[0], ("org", None, "block")], RULE_SCHEMA
    )

    classified_df = classify_urls(
        pages, blocklist, rules, max_filter_bytes=max_filter_bytes
    )
    actual = [tuple(row) for row in classified_df.drop("canonical_url").collect()]
    expected = [(page_id, *expected_row(url, blocked_urls)) for page_id, url in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_page_verdicts_match_brute_force_on_sample(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages")
    blocklist = pages.filter(F.col("url").rlike("(?i)/en/"))
    urls = pages.select("page_id", "url").collect()
    blocked_urls = {row.url for row in blocklist.collect()}
    expected = [
        (page_id, *expected_row(url, blocked_urls, CORPUS_RULES))
        for page_id, url in urls
    ]
    actual = queries.page_verdicts(pages, blocklist).collect()
    assert blocked_urls and sorted(row[:5] for row in actual) == sorted(expected)


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://User@WWW.Example.org.:80//a//B/?z=1&utm_source=x&a=2&#f": "example.org/a/B?a=2&z=1",
        "https://example.org:8080/?gclid=1": "example.org:8080",
        "http://www2.example.org/a?outmost=1": "www2.example.org/a?outmost=1",
        "example.org/a": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_handles_empty_blocklist_rules_and_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    empty_rules = spark.createDataFrame([], RULE_SCHEMA)
    assert classify_urls(pages, pages.limit(0), empty_rules).first().verdict == "allow"
    assert classify_urls(pages.limit(0), pages, empty_rules).count() == 0
