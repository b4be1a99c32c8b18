"""Resolve WARC "not modified" revisit records to their original responses.

When a server returns 304 to a crawler, the archive stores only headers. The payload comes from the
latest earlier full response for the same URL, provided that the validators match. The revisit's
headers update the stored ones as they would in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.rows import UNBOUNDED, broadcast_or_salted_join
from cardsift.llm.storage import materialize_compressed
from cardsift.llm.warc import header
from cardsift.sources.folders import materialize

# A 304 must not update hop-by-hop headers or headers that describe the stored bytes.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = (
    r"^\s*<?([A-Za-z][\w+.-]*)://(?:[^/?#]*@)?([^/?#>\s]*)([^?#>\s]*)\??([^#>\s]*)"
)
_IGNORED_PARAM_PATTERN = r"(?i)^($|utm_\w*=|gclid=|fbclid=)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lowercased. Credentials, a default port, the fragment and tracking
    parameters are dropped, other parameters are sorted, and an empty path becomes a slash.
    Percent-encoding and dot segments are normalized as in RFC 3986, section 6.2.2.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, idx) for idx in range(1, 5)
    )
    origin = F.lower(F.concat(scheme, F.lit("://"), host))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    params = F.split(_normalize_percent_encoding(query), "&")
    sorted_params = F.array_sort(
        F.filter(params, lambda x: ~x.rlike(_IGNORED_PARAM_PATTERN))
    )
    base_url = F.concat(origin, _remove_dot_segments(_normalize_percent_encoding(path)))
    canonical_query = F.nullif(F.array_join(sorted_params, "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, canonical_query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the `records` from `warc.parse_archives`.

    These are revisit records with the server-not-modified profile and records with status 304. Each
    is matched to the latest strictly earlier full response (status 200, not truncated) for its
    `canonical_url`, breaking date ties by greatest record id. `outcome` is `resolved`,
    `validators_differ`, `no_common_validator` or `no_earlier_response`; there is no fallback to an
    older response. Resolved rows have the merged `headers` and the stored `payload`, regardless of
    size. Both columns are null for other outcomes.

    Records without a valid URL or date never match. Duplicate revisits are preserved, duplicate
    responses do not add rows, and empty input gives an empty result.
    """
    is_revisit = F.expr(
        """record_type in ('response', 'revisit') and status <=> 304
        or record_type = 'revisit' and endswith(profile, '/server-not-modified') is true"""
    )
    is_full_response = F.expr(
        "record_type = 'response' and status = 200 and truncated is null"
    )
    captures = materialize_compressed(
        records.filter(is_revisit | is_full_response).select(
            F.monotonically_increasing_id().alias("row_no"),
            is_revisit.alias("is_revisit"),
            canonical_url("url").alias("canonical_url"),
            F.coalesce("headers", F.array()).alias("headers"),
            *["record_id", "url", "date", "payload_digest", "payload"],
        )
    )
    revisits = captures.filter("is_revisit").drop("payload")
    originals = captures.filter("not is_revisit").select(
        F.col("row_no").alias("original_no"),
        F.struct("record_id", "date", "payload_digest", "headers", "payload").alias(
            "original"
        ),
    )
    keyed_revisits = materialize(
        revisits.join(_asof_join_responses(captures), "row_no", "left")
    )
    joined = broadcast_or_salted_join(
        keyed_revisits, originals, ["original_no"], UNBOUNDED, "left"
    )

    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", _classify_revisit()).select(
        *["record_id", "url", "canonical_url", "date", "outcome"],
        F.col("original.record_id").alias("original_id"),
        F.col("original.date").alias("original_date"),
        F.when(is_resolved, merge_headers("original.headers", "headers")).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def merge_headers(old: Column | str, new: Column | str) -> Column:
    """Return the `old` headers that `new` does not replace, then the unprotected `new` headers.

    Protected headers are `PROTECTED_HEADERS` plus any listed in a Connection header of `new`.
    """
    connection_values = F.filter(new, lambda field: field["name"] == "connection")[
        "value"
    ]
    hop_by_hop_names = F.split(F.lower(F.concat_ws(",", connection_values)), r"\s*,\s*")
    protected_names = F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop_names)

    def is_protected(field: Column) -> Column:
        return F.array_contains(protected_names, field["name"])

    def is_replaced(field: Column) -> Column:
        return F.exists(
            new, lambda other: other["name"] == field["name"]
        ) & ~is_protected(field)

    retained_headers = F.filter(old, lambda field: ~is_replaced(field))
    return F.concat(retained_headers, F.filter(new, lambda field: ~is_protected(field)))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_part(part: Column) -> Column:
        escape = F.when(
            part.rlike(_UNRESERVED_ESCAPE_PATTERN), F.url_decode(part)
        ).otherwise(F.upper(part))
        return F.when(part.startswith("%"), escape).otherwise(part)

    parts = F.regexp_extract_all(text, F.lit(r"%\p{XDigit}{2}|%|[^%]+"), 0)
    return F.array_join(F.transform(parts, normalize_part), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve "." and ".." path segments without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = F.when(segment == "/..", F.regexp_replace(acc, "/[^/]*$", ""))
        return parent_case.when(segment == "/.", acc).otherwise(F.concat(acc, segment))

    # An empty path or a trailing dot segment refers to a directory, so append a slash.
    padded_path = F.regexp_replace(path, r"^$|/\.\.?$", "$0/")
    return F.aggregate(
        F.regexp_extract_all(padded_path, F.lit("/[^/]*"), 0), F.lit(""), apply_segment
    )


def _asof_join_responses(captures: DataFrame) -> DataFrame:
    """As-of join revisits to earlier responses, returning (row_no, original_no) for each match.

    Windowing by URL alone would send all rows for a hot URL to one task. To avoid that skew, rows
    are range-partitioned, and each partition is seeded with the URL's latest response from earlier
    partitions.
    """
    # On equal dates revisits sort first, so that only strictly earlier responses precede them.
    sort_cols = ["date", F.desc("is_revisit"), "record_id", "row_no"]
    partitioned = materialize(
        captures.select("canonical_url", "date", "is_revisit", "record_id", "row_no")
        .filter("canonical_url is not null and date is not null")
        .repartitionByRange("canonical_url", *sort_cols)
        .withColumn("range", F.spark_partition_id())
    )
    response = F.when(~F.col("is_revisit"), F.struct("date", "record_id", "row_no"))
    url_window = Window.partitionBy("canonical_url").orderBy("range")
    seed_rows = (
        partitioned.groupBy("canonical_url", "range")
        .agg(F.max(response).alias("response"))
        .withColumn("response", _latest_prior_response(url_window))
        .filter("response is not null")
    )
    # Seed rows have a null date, so they sort first within their range.
    timeline = partitioned.withColumn("response", response).unionByName(seed_rows, True)
    latest = _latest_prior_response(
        Window.partitionBy("canonical_url", "range").orderBy(*sort_cols)
    )
    return (
        timeline.withColumn("original_no", latest["row_no"])
        .filter("is_revisit and original_no is not null")
        .select("row_no", "original_no")
    )


def _latest_prior_response(window) -> Column:
    return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _digests_match(old: str, new: str) -> Column:
    """Compare two `algorithm:value` digests case-insensitively.

    Returns null if they are not comparable: their algorithms or lengths (hence encodings) differ.
    """
    old_algo, new_algo = (
        F.regexp_extract(F.lower(x), "^[^:]*:", 0) for x in (old, new)
    )
    is_comparable = (old_algo == new_algo) & (F.length(old) == F.length(new))
    return F.when(is_comparable, F.lower(old) == F.lower(new))


def _classify_revisit() -> Column:
    """Return a revisit's outcome by comparing its validators with the original response's.

    ETag takes precedence over Last-Modified. Payload digests must match whenever comparable.
    """
    old_etag = header("original.headers", "etag")
    new_etag = header("headers", "etag")
    same_etag = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    same_date = header("original.headers", "last-modified") == header(
        "headers", "last-modified"
    )
    same_digest = _digests_match("original.payload_digest", "payload_digest")
    validators_match = F.coalesce(same_etag, same_date, same_digest)
    return (
        F.when(F.isnull("original"), "no_earlier_response")
        .when(validators_match.isNull(), "no_common_validator")
        .when(validators_match & F.coalesce(same_digest, F.lit(True)), "resolved")
        .otherwise("validators_differ")
    )
