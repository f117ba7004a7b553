"""Tests for URL filtering. All URLs are synthetic, and some are intentionally malformed."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pumpcast.llm.queries import URL_RULES, url_verdicts
from pumpcast.llm.url_filter import build_url_index, apply_url_rules
from tests.compare import get_physical_plan
from tests.llm.corpus import make_df, read_sample

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"


def brute_force_verdict(url, rules, default="allow"):
    """Scan all rules for the longest match and return (host, path, matched rule, verdict)."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def test_sample_verdicts_match_brute_force(spark, sample_dir):
    expected = [
        (page["page_id"], *brute_force_verdict(page["url"], URL_RULES))
        for page in read_sample(sample_dir, "pages")
    ]
    result = url_verdicts(spark, sample_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert not re.search("Exchange|html", get_physical_plan(result))


def test_edge_case_urls_and_rules(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "x://É.org#http://net/es/": ("É.org", "", "org", "block"),
        "http://net/fr/"
        + "é" * 50_000: ("net", "/fr/" + "é" * 50_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    edge_case_rules = [("ORG", None, "allow"), ("org", "", "block")]
    edge_case_rules += [(None, "/", "allow"), ("", "", "allow"), ("com", "/E", "maybe")]
    index = build_url_index(
        make_df(spark, RULES, [*URL_RULES, *URL_RULES, *edge_case_rules])
    )
    pages = make_df(spark, PAGES, enumerate(cases)).withColumns(
        {"_decision": F.lit(1), "host": F.lit(2)}
    )
    result = apply_url_rules(pages, index, default="block").drop("url")
    assert sorted(result.collect()) == [
        (n, 1, *expected) for n, expected in enumerate(cases.values())
    ]
    assert apply_url_rules(pages.limit(0), index).collect() == []


def test_hash_collisions_in_sharded_index_do_not_affect_verdicts(spark):
    rng = random.Random(0)

    def make_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(5))
        )

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://" + "".join(make_host_and_path()) for _ in range(300)]
    index = build_url_index(
        make_df(spark, RULES, rules), shard_bytes=5000, digest_bits=5
    )
    assert len(index.files) == 3
    result = apply_url_rules(make_df(spark, PAGES, enumerate(urls)), index)
    assert sorted(result.collect()) == [
        (n, url, *brute_force_verdict(url, rules)) for n, url in enumerate(urls)
    ]


def test_empty_shards_with_output_compression_enabled(spark, set_conf):
    set_conf("mapreduce.output.fileoutputformat.compress", "true")
    urls = [
        f"http://{host}/{lang}/"
        for host in ("www.example.com", "a.net", "b.org")
        for lang in ("en", "es", "fr")
    ]
    index = build_url_index(make_df(spark, RULES, URL_RULES), shard_bytes=20)
    assert "" in index.files
    result = apply_url_rules(make_df(spark, PAGES, enumerate(urls)), index)
    assert sorted(result.collect()) == [
        (n, url, *brute_force_verdict(url, URL_RULES)) for n, url in enumerate(urls)
    ]


def test_empty_rules_allow_by_default_and_oversized_index_raises(spark):
    pages = make_df(spark, PAGES, [(1, "http://a.b/")])
    assert apply_url_rules(pages, build_url_index(make_df(spark, RULES, []))).first()[
        -2:
    ] == (None, "allow")
    with pytest.raises(ValueError, match="max_bytes"):
        build_url_index(make_df(spark, RULES, URL_RULES), max_bytes=100)
