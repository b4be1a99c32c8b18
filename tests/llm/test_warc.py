"""Tests for parsing synthetic WARC files, and for revisit resolution against brute force."""

import gzip
import random

import pytest

from cardsift.llm import revisits, warc
from cardsift.plans.staging import local_table
from tests.llm.corpus import LONG_TEXT, sort_rows

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(kind, name, url, second, block=b"", **fields) -> bytes:
    date = None if second is None else f"2025-01-01T00:00:{second:02d}Z"
    fields |= {"Type": kind, "Record-ID": name, "Target-URI": url, "Date": date}
    lines = [
        f"WARC-{key.replace('_', '-')}: {value}"
        for key, value in fields.items()
        if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def response(name, url, second, *headers, status=200, body=None, **fields) -> bytes:
    block = "\r\n".join(
        [f"HTTP/1.1 {status} X", *headers, "", name if body is None else body]
    )
    return record("response", name, url, second, block.encode(), **fields)


def revisit(name, url, second, *headers, **fields) -> bytes:
    block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""])
    return record(
        "revisit", name, url, second, block.encode(), Profile=REVISIT_PROFILE, **fields
    )


def parsed(spark, archives):
    rows = [(content, "x") for content in archives]
    return warc.parse_archives(
        local_table(spark, rows, "content binary, payload string")
    )


def test_reads_uncompressed_and_gzipped_archives(spark, tmp_path):
    body = f"WARC/1.1\r\n\r\né{LONG_TEXT}"
    records = [
        record("warcinfo", "i", None, 0, b"\xff\x00"),
        response(
            "a", "http://x/", 1, "Set-Cookie: 1", "set-cookie:2,", "\t3", body=body
        ),
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(records))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    df = warc.read_archives(spark, str(tmp_path))
    rows = df.selectExpr(
        "record_id", "second(date)", "status", "headers", "payload"
    ).collect()
    expected_response = (
        "a",
        1,
        200,
        [("set-cookie", "1"), ("set-cookie", "2, 3")],
        body.encode(),
    )
    assert (
        sorted(rows)
        == [expected_response] * 2 + [("i", 0, None, None, b"\xff\x00")] * 2
    )


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid = response("a", "http://x/", 1)
    # These archives are corrupted on purpose.
    archives = [
        None,
        b"",
        b"junk\nmore\n" + valid,
        valid.replace(b"Length", b"") + valid,
        valid[:-6],
    ]
    rows = parsed(
        spark, [*archives, gzip.compress(valid) + gzip.compress(valid)[:20]]
    ).collect()
    assert sum(row.record_id == "a" for row in rows) == 3
    assert sorted(row.error for row in rows if row.error) == [
        "broken compression",
        "bytes outside a record",
        "no usable Content-Length",
        "truncated record",
    ]


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTP://user:pw@Ex.ORG:80?b=2&utm_source=x&a=1#top": "http://ex.org/?a=1&b=2",
        "<https://ex.org:443/Path/>": "https://ex.org/Path/",
        "https://ex.org:80/a?gclid=1&": "https://ex.org:80/a",
        "http://ex.org/%7euser/a%2fb%zz%?q=%41%c3%a9": "http://ex.org/~user/a%2Fb%zz%?q=A%C3%A9",
        "http://ex.org/a/./b/../c//d": "http://ex.org/a/c//d",
        "http://ex.org/../a/b/%2E%2e": "http://ex.org/a/",
        "http://ex.org/..a/.../.": "http://ex.org/..a/.../",
        "no url": None,
        "": None,
        None: None,
    }
    urls_df = local_table(spark, zip(expected_by_url), "url string")
    assert (
        dict(urls_df.select("url", revisits.canonical_url("url")).collect())
        == expected_by_url
    )


def test_resolves_revisits_by_validator_and_merges_allowed_headers(spark):
    url = "http://x/"
    last_modified = "Last-Modified: then"
    stored_headers = (
        'ETag: "1"',
        last_modified,
        "Content-Length: 4",
        "Cache-Control: a",
        "Cache-Control: b",
    )
    new_headers = (
        "Content-Length: 0",
        "Connection: X-Hop",
        "X-Hop: 1",
        "cache-control: c",
        'ETag: "1"',
    )
    records = [
        response("old", url, 1, 'ETag: "0"'),
        *[
            response(
                "page", "HTTP://X:80#a", 2, *stored_headers, Payload_Digest="sha1:A"
            )
        ]
        * 2,
        response("error", url, 3, 'ETag: "1"', status=500),
        response("cut short", url, 4, 'ETag: "1"', Truncated="length"),
        response("weak page", "http://y/", 1, 'ETag: W/"1"', body=""),
        response("nowhere", None, 1, 'ETag: "1"'),
        *[revisit("merged", url, 9, *new_headers)] * 2,
        revisit("weak", url, 9, 'ETag: W/"1"'),
        revisit("by date", url, 9, last_modified),
        response("plain 304", url, 9, last_modified, status=304),
        record(
            "revisit",
            "by digest",
            url,
            9,
            Profile=REVISIT_PROFILE,
            Payload_Digest="sha1:A",
        ),
        record("revisit", "other profile", url, 9, Profile="identical-payload-digest"),
        revisit("stale", url, 9, 'ETag: "0"', last_modified),
        revisit("other digest", url, 9, 'ETag: "1"', Payload_Digest="sha1:B"),
        revisit("strong for weak", "http://y/", 9, 'ETag: "1"'),
        revisit("bare", url, 9),
        revisit("same moment", url, 1, 'ETag: "0"'),
        revisit("no date", url, None, 'ETag: "1"'),
        revisit(None, None, 9, 'ETag: "1"'),
    ]
    df = parsed(spark, records).selectExpr(
        "*", "1 as outcome", "1 as row_no", "1 as original"
    )
    actual = revisits.resolve_revisits(df).collect()
    ids_by_outcome = {
        ("resolved", b"page"): [
            "merged",
            "merged",
            "weak",
            "by date",
            "plain 304",
            "by digest",
        ],
        ("validators_differ", None): ["stale", "other digest", "strong for weak"],
        ("no_common_validator", None): ["bare"],
        ("no_earlier_response", None): ["same moment", "no date", None],
    }
    expected = [
        (record_id, *outcome)
        for outcome, ids in ids_by_outcome.items()
        for record_id in ids
    ]
    assert sort_rows((x.record_id, x.outcome, x.payload) for x in actual) == sort_rows(
        expected
    )
    assert next(row.headers for row in actual if row.record_id == "merged") == [
        ("last-modified", "then"),
        ("content-length", "4"),
        ("cache-control", "c"),
        ("etag", '"1"'),
    ]


def test_compares_digests_only_with_same_algorithm_and_encoding(spark):
    url, etag = "http://x/", 'ETag: "1"'
    records = [
        response("page", url, 1, etag, Payload_Digest="sha1:AB"),
        revisit("other case", url, 2, Payload_Digest="SHA1:ab"),
        revisit("other algorithm", url, 2, etag, Payload_Digest="md5:CDE"),
        revisit("other encoding", url, 2, etag, Payload_Digest="sha1:00f"),
        revisit("nothing else", url, 2, Payload_Digest="md5:CDE"),
        revisit("other value", url, 2, etag, Payload_Digest="sha1:CD"),
    ]
    result_df = revisits.resolve_revisits(parsed(spark, records)).select(
        "record_id", "outcome"
    )
    assert dict(result_df.collect()) == {
        **dict.fromkeys(
            ["other case", "other algorithm", "other encoding"], "resolved"
        ),
        "nothing else": "no_common_validator",
        "other value": "validators_differ",
    }


def test_merge_excludes_fields_listed_in_any_connection_header(spark):
    new_headers = ("Connection: A", "Connection: b , C", "A: 1", "B: 1", "C: 1", "D: 1")
    df = parsed(spark, [revisit("a", "http://x/", 1, *new_headers)])
    df = df.selectExpr("slice(headers, 1, 0) as none", "headers")
    assert df.select(revisits.merge_headers("none", "headers")).first()[0] == [
        ("d", "1")
    ]


@pytest.mark.parametrize("n_responses", [4, 150])
def test_resolves_skewed_url_across_range_partitions(
    spark, many_partitions, n_responses
):
    rng = random.Random(0)
    urls = [f"http://{host}/" for host in rng.choices("aaaabc", k=400)]
    captures = [(url, rng.randrange(60), f"{n:03d}") for n, url in enumerate(urls)]
    response_rows = captures[:n_responses]
    revisit_rows = captures[n_responses:]
    records = [
        response(name, url, second, 'ETag: "1"') for url, second, name in response_rows
    ]
    records += [
        revisit(name, url, second, 'ETag: "1"') for url, second, name in revisit_rows
    ]
    actual = revisits.resolve_revisits(parsed(spark, records)).collect()
    expected = {
        name: max(
            (x for x in response_rows if x[0] == url and x[1] < second), default=[None]
        )[-1]
        for url, second, name in revisit_rows
    }
    assert sort_rows((x.record_id, x.original_id) for x in actual) == sort_rows(
        expected.items()
    )
    assert all(
        row.payload == row.original_id.encode() for row in actual if row.original_id
    )


def test_empty_input_returns_no_revisits(spark):
    assert revisits.resolve_revisits(parsed(spark, [])).collect() == []
