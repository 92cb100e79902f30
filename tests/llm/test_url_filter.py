"""Tests for URL filtering against a brute-force rule matcher. All hosts are synthetic."""

import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import uses_python_worker
from tiercast.llm import url_filter
from tiercast.llm.url_filter import classify_urls

RULES = [
    ("test", "/", "block"),
    ("A.test", "/en/", "allow"),
    ("a.test", "/en/new", "block"),
    ("b.a.test", None, "allow"),
    ("b.a.test", "/e", "block"),
    ("tie.example", "/", "allow"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "block"),
    (None, "/", "block"),
    *((f"site{k}.example", "/", "block") for k in range(400)),
]
HOSTS = [
    "test",
    "A.Test",
    "b.a.test",
    "ba.test",
    "contest",
    "tie.example",
    "a.test:80",
    "É.test",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/news/1?x=/a#b",
    "?/en/",
    "#x",
    "//en/",
    "/a\nb",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "a.test/en/",
    "x?u=ftp://a.test/en/",
    "http://" + "a." * 9_999 + "test" + "/en" * 9_999,
]


def expected_verdict(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    rules = [(h.lower(), p or "", verdict) for h, p, verdict in RULES if h]
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, "given", host, path, rule, verdict


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        [(u, "given", 0) for u in urls], "url string, prefix string, HOST int"
    )
    return classify_urls(
        pages_df,
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


@pytest.mark.parametrize(("prefix_bytes", "broadcast_bytes"), [(4, 2**20), (1, 0)])
def test_verdicts_are_unaffected_by_hash_collisions_and_join_strategy(
    spark, spread_out, monkeypatch, prefix_bytes, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    result = run_url_filter(spark, URLS * 2, RULES, prefix_bytes=prefix_bytes)
    assert not uses_python_worker(result)
    assert Counter(map(tuple, result.collect())) == Counter(
        map(expected_verdict, URLS * 2)
    )


def test_handles_empty_urls_or_rules(spark):
    assert run_url_filter(spark, [], RULES).collect() == []
    assert {
        row.verdict
        for row in run_url_filter(spark, URLS, [], default="block").collect()
    } == {"block"}


def test_rejects_unknown_verdicts(spark):
    with pytest.raises(ValueError, match="2 rules have a verdict"):
        run_url_filter(spark, URLS, [("a", "/", "maybe"), ("b", "/", None)])
