"""Column expressions for parsing and normalising URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEFAULT_PORTS = {"http": 80, "https": 443}
_PERCENT_ESCAPE = r"%\p{XDigit}{2}"
# Percent-encoded unreserved characters (letters, digits and -._~), which are safe to decode.
_UNRESERVED_ESCAPE = r"(?i)\A%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Lowercases the scheme and host and replaces an empty path with ``/``. Removes enclosing angle brackets, the default
    port, the fragment and dot segments, and decodes unreserved characters (RFC 3986, section 6.2.2). The path and
    query are otherwise unchanged, since a server may treat any variation as a different resource.
    """
    pattern = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#>\s]+)/?([^#>]*)"
    scheme, host = (F.lower(F.regexp_extract(url, pattern, group)) for group in (1, 2))
    default_port_pattern = "|".join(
        f"(?<=^{name}://)(.*):{port}$" for name, port in _DEFAULT_PORTS.items()
    )
    origin = F.regexp_replace(
        F.concat(scheme, F.lit("://"), host), default_port_pattern, "$1$2"
    )
    target = F.rtrim(F.regexp_extract(url, pattern, 3))
    path, query = (
        _normalise_percent_encoding(F.regexp_extract(target, r"(?s)([^?]*)(.*)", group))
        for group in (1, 2)
    )
    target = F.when(
        url.rlike(r"%|/\."), F.concat(_remove_dot_segments(path), query)
    ).otherwise(target)
    return F.when(url.rlike(pattern), F.concat(origin, F.lit("/"), target))


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise_escape(part: Column) -> Column:
        decoded = F.unhex(F.substring(part, 2, 2)).cast("string")
        return (
            F.when(part.rlike(_UNRESERVED_ESCAPE), decoded)
            .when(part.rlike(_PERCENT_ESCAPE), F.upper(part))
            .otherwise(part)
        )

    return F.array_join(
        F.transform(
            F.split(text, f"(?={_PERCENT_ESCAPE})|(?<={_PERCENT_ESCAPE})"),
            normalise_escape,
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments. Expects a path without its leading slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    segments = F.split(F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
