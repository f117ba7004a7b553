"""Tests for WARC revisit resolution. All records are synthetic, and some are intentionally malformed."""

import random
import re

from pyspark.sql import functions as F

from pumpcast.llm.revisits import parse_records, resolve_revisits
from pumpcast.llm.urls import canonical_url
from tests.compare import get_physical_plan
from tests.llm.corpus import make_df

PROFILES = "http://netpreserve.org/warc/1.1/revisit"
BODY = b"\xff\x00not text\r\n\r\n" * 20_000


def record(kind, name, url, minute, status, headers, body=b"", **fields) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    date = (
        "yesterday"
        if minute is None
        else f"2024-03-10T{minute // 60:02}:{minute % 60:02}:00Z"
    )
    warc_fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": date,
    } | fields
    lines = [
        f"WARC-{key.replace('_', '-')}: {value}"
        for key, value in warc_fields.items()
        if value
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, minute, *headers, status=200, body=b"body", **fields):
    return record("response", name, url, minute, status, headers, body, **fields)


def revisit(name, url, minute, *headers, profile="server-not-modified", **fields):
    return record(
        "revisit",
        name,
        url,
        minute,
        304,
        headers,
        Profile=f"{PROFILES}/{profile}",
        **fields,
    )


def resolve(spark, records):
    parsed_df = parse_records(
        make_df(spark, "record binary, head int", [(raw, 0) for raw in records])
    )
    return resolve_revisits(parsed_df.withColumns({"url": F.lit(1), "slice": F.lit(2)}))


def test_canonicalizes_urls(spark):
    cases = {
        "<HTTP://Site.TEST:80>": "http://site.test/",
        "https://site.test:443/A/b?Q=1#top": "https://site.test/A/b?Q=1",
        "https://site.test:80?q": "https://site.test:80/?q",
        "http://site.test:8080//a": "http://site.test:8080//a",
        "site.test/a": None,
        "http://site.test/%7euser/%41%2fb%c3%a9%?q=%7A%3d%zz": "http://site.test/~user/A%2Fb%C3%A9%?q=z%3D%zz",
        "http://site.test/a/./b/../c//.d/%2E%2E?p=/../x": "http://site.test/a/c//?p=/../x",
        "http://site.test/../../a../.": "http://site.test/a../",
        None: None,
    }
    urls = make_df(spark, "url string", zip(cases))
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_cache_validators_header_merging_and_malformed_records(spark):
    url_a, url_b, url_c = (f"http://site.test/{name}" for name in "abc")
    modified_mon = "Last-Modified: Mon"
    modified_tue = "Last-Modified: Tue"
    stored_headers = (
        'ETag: "1"',
        modified_mon,
        "Content-Type: image/x-é",
        "Vary: a",
        "Vary: b",
        "Content-Length: 9",
    )
    records = [
        response(
            "a1",
            "HTTP://SITE.test:80/a",
            10,
            *stored_headers,
            body=BODY,
            Payload_Digest="sha1:A",
        ),
        revisit("too early", url_a, 5, 'ETag: "1"'),
        revisit("same time", url_a, 10, 'ETag: "1"'),
        revisit(
            "merged",
            f"{url_a}#x",
            11,
            'etag: "1"',
            "VARY: c,\r\n d",
            "Content-Length: 0",
            "Connection: close",
        ),
        revisit("weak", url_a, 12, 'ETag: W/"1"', modified_tue),
        revisit("by time", url_a, 13, modified_mon),
        revisit("other tag", url_a, 14, 'ETag: "2"', modified_mon),
        revisit("other time", url_a, 15, modified_tue),
        revisit("other digest", url_a, 16, 'ETag: "1"', Payload_Digest="sha1:B"),
        revisit("silent", url_a, 17),
        response("failed", url_a, 18, 'ETag: "9"', status=500),
        response("truncated", url_a, 18, 'ETag: "9"', Truncated="length"),
        response("cut off", url_a, 18, 'ETag: "9"')[:-6],
        revisit("after failures", url_a, 19, 'ETag: "1"'),
        response("b1", url_b, 1, 'ETag: "1"'),
        response("b2", url_b, 1, 'ETag: W/"1"'),
        revisit("strong after weak", url_b, 2, 'ETag: "1"'),
        revisit("unseen", url_c, 50, 'ETag: "1"'),
        revisit("no date", url_a, None),
        revisit("no url", None, 20),
        revisit("other profile", url_a, 20, profile="identical-payload-digest"),
        *(None, b"", b"\xfe junk"),
    ]
    result = resolve(spark, records * 2)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    actual = result.collect()
    expected = {
        "resolved": ["merged", "weak", "by time", "after failures"],
        "mismatch": ["other tag", "other time", "other digest", "strong after weak"],
        "unvalidated": ["silent"],
        "no_response": ["too early", "same time", "unseen"],
        "malformed": ["no date", "no url"],
    }
    assert sorted((row.record_id, row.status) for row in actual) == sorted(
        (record_id, status)
        for status, record_ids in expected.items()
        for record_id in record_ids
    )
    assert all(
        row.payload == (BODY if row.status == "resolved" else None) for row in actual
    )
    assert next(row.headers for row in actual if row.record_id == "merged") == [
        ("last-modified", "Mon"),
        ("content-type", "image/x-é"),
        ("content-length", "9"),
        ("etag", '"1"'),
        ("vary", "c, d"),
    ]


def test_resolves_url_history_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "10")
    rng = random.Random(0)
    visits = [
        (f"{n:04}", f"http://site.test/{n % 2 and n % 40}", rng.randrange(1440))
        for n in range(900)
    ]
    responses = [visit for n, visit in enumerate(visits) if n in (0, 2) or n % 14 == 1]
    revisits = [visit for visit in visits if visit not in responses]
    records = [
        response(*visit, "ETag: x", body=visit[0].encode()) for visit in responses
    ]
    result = resolve(
        spark, records + [revisit(*visit, "ETag: x") for visit in revisits]
    )

    def get_latest_payload(target_url, cutoff):
        return max(
            (
                (minute, name.encode())
                for name, url, minute in responses
                if url == target_url and minute < cutoff
            ),
            default=(0, None),
        )[1]

    assert dict(result.select("record_id", "payload").collect()) == {
        name: get_latest_payload(*visit) for name, *visit in revisits
    }


def test_empty_input(spark):
    assert resolve(spark, []).collect() == []
