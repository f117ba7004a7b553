"""Resolve not-modified revisit records in web archives, using only built-in DataFrame functions.

When a server returns 304, a crawler stores a ``revisit`` record without a payload (WARC 1.1, section 6.7.3). The page
is reconstructed from the latest preceding full response for that URL, provided that the validators match, with some of
its headers updated from the revisit (RFC 9111, sections 4.3.4 and 3.2).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint, get_shuffle_partitions
from pumpcast.llm.lookups import salted_lookup_join, bloom_filter_by_keys
from pumpcast.llm.urls import canonical_url

# Headers that a 304 may update. Excludes hop-by-hop headers and those that describe the stored payload bytes.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_HEADER_TERMINATOR = b"\r\n\r\n"


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse one uncompressed binary WARC record per row into the columns that ``resolve_revisits`` expects.

    ``headers`` lists the HTTP headers in order as structs of lowercase ``name`` and ``value``. Missing or malformed
    fields are null, as is the payload of a truncated record. Other columns are ignored.
    """
    warc_df = raw_df.select(
        F.col(column).alias("record"), _header_length(F.col(column)).alias("n")
    )
    warc_df = warc_df.withColumn(
        "head", F.substring("record", 1, F.col("n")).cast("string")
    )

    def get_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all(
                "head", F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])")
            ),
            0,
        )

    with_length_df = warc_df.withColumn(
        "length", get_field("Content-Length").try_cast("int")
    )
    http_df = with_length_df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        get_field("WARC-Type").alias("warc_type"),
        get_field("WARC-Target-URI").alias("target_uri"),
        get_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            get_field("WARC-Truncated").isNull()
            & (F.length("record") - F.col("n") >= F.col("length"))
        ).alias("is_whole"),
        F.substring("record", F.col("n") + 1, F.col("length")).alias("block"),
    )
    http_df = http_df.withColumn("n", _header_length(F.col("block")))
    http_df = http_df.withColumn(
        "head", F.decode(F.substring("block", 1, F.col("n")), "ISO-8859-1")
    )

    def parse_header(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    lines = F.regexp_extract_all(
        F.regexp_replace("head", r"\r\n[ \t]+", " "), F.lit(r"\n([^\s:]+:[^\r\n]*)")
    )
    return http_df.select(
        *(
            "record_id",
            "warc_type",
            "target_uri",
            "warc_date",
            "profile",
            "payload_digest",
        ),
        F.regexp_extract("head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        F.transform(lines, parse_header).alias("headers"),
        F.when(
            F.col("is_whole") & (F.col("n") > 0), F.substr("block", F.col("n") + 1)
        ).alias("payload"),
    )


def resolve_revisits(
    records: DataFrame, refreshed_headers: Collection[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_records`` output schema.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``warc_date``; a ``status``; the ``response_id`` and
    ``response_date`` of the latest strictly earlier full response; and, if resolved, the merged ``headers`` and the
    ``payload``. A full response has status 200, an id and a payload. Timestamp ties between responses are broken by
    the larger id. The status is one of:

    - ``resolved``: the ETags match or, if either is missing, the Last-Modified values do;
    - ``mismatch``: the validators or the payload digests differ. There is no fallback to an older response;
    - ``unvalidated``: the two records have no common validator and no digests to compare;
    - ``no_response``: there is no earlier full response;
    - ``malformed``: the revisit's URL or date is missing or invalid.

    Records are deduplicated, and other columns are ignored. Payloads are prefiltered with a Bloom filter to roughly
    those that are needed, and then shuffled once.
    """
    is_revisit = (F.col("warc_type") == "revisit") & F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("http_status") == 304
    )
    is_response = (
        (F.col("warc_type") == "response")
        & (F.col("http_status") == 200)
        & F.col("record_id").isNotNull()
        & F.col("payload").isNotNull()
    )
    capture = F.struct(
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        (F.col("warc_type") == "response").alias("is_response"),
        "record_id",
        "payload_digest",
        F.coalesce("headers", F.array()).alias("headers"),
    )
    joined_df = _with_latest_response(
        _filter_without_pushdown(records, is_revisit | is_response, capture).distinct()
    )

    headers = F.col("headers")
    response = F.col("response")
    digests_match = F.col("payload_digest") == response["payload_digest"]
    validators_match = F.coalesce(
        _etags_match(_header(headers, "etag"), _header(response["headers"], "etag")),
        _header(headers, "last-modified")
        == _header(response["headers"], "last-modified"),
        digests_match,
    )
    status = (
        F.when(F.col("url").isNull() | F.col("warc_date").isNull(), "malformed")
        .when(response.isNull(), "no_response")
        .when(validators_match.isNull(), "unvalidated")
        .when(validators_match & F.coalesce(digests_match, F.lit(True)), "resolved")
        .otherwise("mismatch")
    )
    is_resolved = F.col("status") == "resolved"
    revisits = checkpoint(
        joined_df.withColumn("status", status).select(
            *("record_id", "url", "warc_date", "status"),
            response["record_id"].alias("response_id"),
            response["warc_date"].alias("response_date"),
            F.when(
                is_resolved,
                _merge_headers(response["headers"], headers, refreshed_headers),
            ).alias("headers"),
        )
    )

    join_key = F.when(is_resolved, F.col("response_id"))
    payloads = _filter_without_pushdown(
        records, is_response, F.struct("record_id", "payload")
    ).toDF("key", "value")
    payloads = bloom_filter_by_keys(payloads, revisits.select(join_key.alias("key")))
    return salted_lookup_join(
        revisits, join_key, payloads, "payload", F.col("record_id"), only_least=True
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit in ``captures`` to the latest preceding ``response`` for its URL.

    Captures are range-partitioned by URL and time, so a hot URL is spread across many tasks. Each partition is seeded
    with the last response from the preceding partitions, which adds at most one row per partition.
    """
    spark = captures.sparkSession
    sort_cols = ("url", "warc_date", "is_response", "record_id")
    has_url_and_date = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    captures = checkpoint(captures).filter(has_url_and_date | ~F.col("is_response"))
    partitioned_df = captures.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    ).withColumn("slice", F.spark_partition_id())
    partitioned_df = checkpoint(partitioned_df)
    response = F.when(F.col("is_response"), F.struct(*captures.columns))

    preceding_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        partitioned_df.groupBy("slice")
        .agg(F.max(response).alias("last"))
        .select(F.max("last").over(preceding_partitions).alias("seed"), "slice")
        .filter(F.col("seed").isNotNull())
        .select("seed.*", "slice")
    )
    as_of_window = (
        Window.partitionBy("slice", "url")
        .orderBy(*sort_cols[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = partitioned_df.union(seeds).withColumn(
        "response", F.last(response, ignorenulls=True).over(as_of_window)
    )
    return joined_df.filter(~F.col("is_response"))


def _filter_without_pushdown(
    df: DataFrame, condition: Column, fields: Column
) -> DataFrame:
    """Filter and project without predicate pushdown, which would make Spark repeat the parsing many times."""
    return df.select(F.inline(F.when(condition, F.array(fields))))


def _header_length(message: Column) -> Column:
    """Return the header length in bytes, including the terminating blank line, or 0 if there is no blank line."""
    length = F.octet_length(
        F.substring_index(message.cast("string"), _HEADER_TERMINATOR.decode(), 1)
    ) + len(_HEADER_TERMINATOR)
    return F.when(F.contains(message, F.lit(_HEADER_TERMINATOR)), length).otherwise(0)


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _etags_match(new: Column, stored: Column) -> Column:
    """Return whether ``new`` equals the ``stored`` ETag or is its weak form. Null if either is missing."""
    return (new == stored) | (new == F.concat(F.lit("W/"), stored))


def _merge_headers(
    stored: Column, new: Column, refreshed_headers: Collection[str]
) -> Column:
    """Upsert the ``new`` headers listed in ``refreshed_headers``, replacing all ``stored`` headers of the same name."""
    names = [name.lower() for name in refreshed_headers]
    unchanged = F.filter(
        stored,
        lambda old: ~(
            old["name"].isin(names) & F.array_contains(new["name"], old["name"])
        ),
    )
    return F.concat(unchanged, F.filter(new, lambda header: header["name"].isin(names)))
