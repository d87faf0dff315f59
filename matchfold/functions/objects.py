"""Column expressions for object keys and queue notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feeds that the per-match table consumes, named by the second segment of an object key.
FEEDS = ["bets", "odds", "match_result"]

def decode_object_key(raw: str | Column) -> Column:
    """Percent-decode an object key as UTF-8, with '+' as a space.

    A '%' not followed by two hex digits is kept as it is: it is escaped to '%25'
    first, because ``url_decode`` raises on it.  Invalid UTF-8 becomes U+FFFD.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    escaped = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def path_segment(key: str | Column, index: int = 1) -> Column:
    """The ``index``-th '/'-separated segment of a key (0-based).

    Null when the key has no '/' (for index 1), or too few segments.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.when(c.contains("/"), F.get(F.split(c, "/", -1), index))


def feed_route(key: str | Column) -> Column:
    """'bets', 'odds' or 'match_result' when the second segment names that feed exactly,
    'other' for any other segment (an empty one included), 'fail' for a key with no '/'."""
    c = F.col(key) if isinstance(key, str) else key
    seg = path_segment(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(~c.contains("/"), F.lit("fail"))
        .when(seg.isin(FEEDS), seg)
        .otherwise(F.lit("other"))
    )


def object_uri(bucket: str | Column, key: str | Column, scheme: str = "s3") -> Column:
    """``<scheme>://<bucket>/<key>``."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(f"{scheme}://"), b, F.lit("/"), k)


def has_prefix(key: str | Column, prefix: str) -> Column:
    """Exact, case-sensitive prefix test; an empty prefix keeps every key."""
    c = F.col(key) if isinstance(key, str) else key
    if not prefix:
        return F.lit(True)
    return c.startswith(prefix)


def _parsed(body: str | Column) -> Column:
    """The body as a variant if it is one JSON object and nothing else; otherwise null.

    The parser stops after the first value.  So the body is read as the first element of an
    array whose second one is a digest of the body: text behind the object, even if it closes
    the array itself, leaves an error or other elements.
    """
    b = F.col(body) if isinstance(body, str) else body
    listed = F.concat(F.lit("["), b, F.lit(',"'), F.md5(b), F.lit('"]'))
    elements = F.try_variant_get(F.try_parse_json(listed), "$", "array<variant>")
    whole = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, 1), "$", "string") == F.md5(b))
    only = F.when(whole, F.get(elements, 0))
    return F.when(F.schema_of_variant(only).startswith("OBJECT"), only)


def body_records(body: str | Column) -> Column:
    """The elements of the body's ``Records`` array, each a variant of any kind.

    Null if the body is not one JSON object, or has no such array.
    """
    return F.try_variant_get(_parsed(body), "$.Records", "array<variant>")


def body_kind(body: str | Column) -> Column:
    """Classify a message body: 'fail' (null, not JSON or not an object), 'skip'
    (an object without a non-empty ``Records`` array), or 'records'."""
    return (
        F.when(_parsed(body).isNull(), F.lit("fail"))
        .when(F.coalesce(F.size(body_records(body)), F.lit(0)) <= 0, F.lit("skip"))
        .otherwise(F.lit("records"))
    )
