"""Test that WARC revisit records resolve to the correct earlier response, using synthetic crawl data."""

import random

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tankledger.llm.warc import canonicalize_url, parse_records, resolve_revisits
from tests.llm.corpora import to_sorted_tuples, table, add_conflicting_columns

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
URL = "http://example.org/a"
RECORDS_SCHEMA = (
    "record_id string, record_type string, target_uri string, fetched_at bigint, profile string, truncated boolean,"
    " status int, headers array<struct<name: string, value: string>>, payload binary"
)


def response(
    record_id, fetched_at, headers, payload=b"page", uri=URL, status=200, truncated=None
):
    return (
        record_id,
        "response",
        uri,
        fetched_at,
        None,
        truncated,
        status,
        headers and list(headers.items()),
        payload,
    )


def revisit(record_id, fetched_at, headers, uri=URL, profile=PROFILE):
    return (
        record_id,
        "revisit",
        uri,
        fetched_at,
        profile,
        None,
        304,
        headers and list(headers.items()),
        None,
    )


def make_records_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, RECORDS_SCHEMA).withColumn(
            "fetched_at", timestamp_seconds("fetched_at")
        )
    )


def test_splits_binary_record_at_correct_byte_offsets(spark):
    payload = b"\xff\xf0\r\n\r\n" + bytes(range(256)) * 20_000
    http_response = (
        b'HTTP/1.1 200 OK\r\nETag:  "a:b"\r\nVary: x,\r\n\ty\r\nX-Name: \xc3\xa9\r\n\r\n'
        + payload
    )
    warc_header = f"WARC/1.1\r\nwarc-type: Response\r\nWARC-Record-ID: <urn:1>\r\nWARC-Target-URI: {URL}é\r\n"
    warc_header += f"WARC-Date: 1970-01-02T00:00:00Z\r\nContent-Length: {len(http_response)}\r\n\r\n"
    record = warc_header.encode() + http_response + b"\r\n\r\n"
    parsed_df = parse_records(
        add_conflicting_columns(
            table(
                spark,
                [(record,), (record[:-9],), (b"junk",), (b"",), (None,)],
                "record binary",
            )
        )
    )
    complete_row, truncated_row, *malformed_rows = parsed_df.withColumn(
        "fetched_at", unix_seconds("fetched_at")
    ).collect()
    assert (
        complete_row[:7] == ("<urn:1>", "response", f"{URL}é", 86400, None, False, 200)
        and complete_row.payload == payload
    )
    assert list(map(tuple, complete_row.headers)) == [
        ("ETag", '"a:b"'),
        ("Vary", "x, y"),
        ("X-Name", "é"),
    ]
    assert (
        truncated_row.truncated
        and [row.record_type for row in malformed_rows] == [None] * 3
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "<HTTPS://me@WWW.Example.org.:443?b=2&utm_source=x&a=1#top>": "example.org/?a=1&b=2",
        "http://example.org:8080/A/?": "example.org:8080/A/",
        " example.org/a?gclid=1&gclidx=2 ": "example.org/a?gclidx=2",
        "http://%45xample.org/%7euser/%41%2fb%c3%a9?%61=%26&utm%5Fid=1": "example.org/~user/A%2Fb%C3%A9?a=%26",
        "http://example.org/100%/%zz%2541%4": "example.org/100%/%zz%2541%4",
        "http://example.org/a/b/./../c/.hidden/%2e%2E/d?to=../e": "example.org/a/c/d?to=../e",
        "http://example.org/../../a//b/..": "example.org/a//",
        "": None,
        None: None,
    }
    result_df = table(spark, [(uri,) for uri in expected], "uri string").select(
        "uri", canonicalize_url("uri")
    )
    assert dict(result_df.collect()) == expected


def test_resolves_by_cache_validators_and_merges_only_allowed_headers(spark):
    original_headers = {
        "Content-Length": "4",
        "ETag": '"1"',
        "Last-Modified": "Mon",
        "cache-control": "old",
    }
    revisit_headers = {
        "Content-Length": "0",
        "Cache-Control": "new",
        "etag": 'W/"1"',
        "Set-Cookie": "a",
    }
    rows = [
        *[response("full", 10, original_headers)] * 2,
        response("partial", 11, original_headers, b"pa", status=206),
        response("cut", 12, original_headers, b"p", truncated=True),
        *[revisit("by tag", 20, revisit_headers, uri="https://www.example.org/a#b")]
        * 2,
        revisit("by date", 10**6, {"Last-Modified": "Mon"}, profile=None),
        revisit("other tag", 20, {"ETag": '"2"', "Last-Modified": "Mon"}),
        revisit("no headers", 20, None),
        revisit("same time", 10, revisit_headers),
        revisit("no time", None, revisit_headers),
        revisit(None, 20, revisit_headers, uri=None),
        revisit(
            "other profile", 20, revisit_headers, profile="identical-payload-digest"
        ),
        (None,) * 9,
    ]
    results = resolve_revisits(make_records_df(spark, rows)).collect()
    assert to_sorted_tuples(
        (row.record_id, row.outcome, row.original_id, row.payload) for row in results
    ) == [
        ("by date", "resolved", "full", b"page"),
        ("by tag", "resolved", "full", b"page"),
        ("no headers", "no_validator", "full", None),
        ("no time", "no_earlier_response", None, None),
        ("other tag", "validator_mismatch", "full", None),
        ("same time", "no_earlier_response", None, None),
        (None, "no_earlier_response", None, None),
    ]
    merged_headers = next(
        list(map(tuple, row.headers)) for row in results if row.record_id == "by tag"
    )
    assert merged_headers == [
        ("Content-Length", "4"),
        ("Last-Modified", "Mon"),
        ("Cache-Control", "new"),
        ("etag", 'W/"1"'),
    ]


@pytest.mark.parametrize("joins", ["salted"], indirect=True)
def test_as_of_join_matches_brute_force_with_skewed_urls(spark, joins):
    rng = random.Random(4)

    def make_capture(n):
        return (
            f"r{n:03}",
            40_000 * rng.randrange(30),
            {"ETag": rng.choice("ab")},
            f"{URL}{max(rng.randrange(-9, 9), 0)}",
        )

    responses = [make_capture(n) for n in range(40)]
    revisits = [make_capture(n) for n in range(100, 600)]
    rows = [
        response(record_id, fetched_at, headers, record_id.encode(), uri)
        for record_id, fetched_at, headers, uri in responses
    ] + [revisit(*row) for row in revisits]
    expected = []
    for record_id, fetched_at, headers, uri in revisits:
        _, original_id, original_headers = max(
            [
                (row[1], row[0], row[2])
                for row in responses
                if row[3] == uri and row[1] < fetched_at
            ],
            default=[None] * 3,
        )
        expected.append(
            (
                record_id,
                original_id,
                original_id.encode() if original_headers == headers else None,
            )
        )
    result_df = resolve_revisits(
        make_records_df(spark, rows), revisits_per_task=5
    ).select("record_id", "original_id", "payload")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert resolve_revisits(make_records_df(spark, [])).collect() == []


def test_tie_break_is_deterministic_for_responses_differing_only_in_payload(spark):
    rows = [
        *(response("a", 1, {"ETag": '"1"'}, body) for body in (b"AAAA", b"BBBB")),
        revisit("r", 2, {"ETag": '"1"'}),
    ]
    forward_result, reversed_result = (
        resolve_revisits(make_records_df(spark, ordering).coalesce(1)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and forward_result[0].payload
