"""Tests for WARC parsing and revisit resolution, using synthetic and deliberately corrupt archives."""

import gzip
import random

from pyspark.sql.functions import col

from riskgrove.llm.revisits import resolve_revisits
from riskgrove.llm.urls import canonical_url
from riskgrove.llm.warc import parse_warc, read_warc
from riskgrove.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

URL = "http://a.test/"
NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    record_id: str, seconds: int | None, url: str, fields: list[str], block: bytes
) -> bytes:
    date = (
        "never"
        if seconds is None
        else f"2024-03-10T10:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    lines = [
        "WARC/1.1",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    lines += [f"WARC-Date: {date}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, seconds, *headers, url=URL, status=200, fields=(), body=None
) -> bytes:
    http_header = "\r\n".join(
        [f"HTTP/1.1 {status} Whatever", *headers, "", ""]
    ).encode()
    return make_warc_record(
        record_id,
        seconds,
        url,
        ["WARC-Type: response", *fields],
        http_header + (body or record_id.encode()),
    )


def make_revisit_record(
    record_id, seconds, *headers, url=URL, fields=(NOT_MODIFIED_HEADER,)
) -> bytes:
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        record_id, seconds, url, ["WARC-Type: revisit", *fields], http_header
    )


def parse_warc_contents(spark, contents):
    return parse_warc(
        create_local_df(spark, [(content,) for content in contents], "content binary")
    )


def test_reads_plain_gzipped_and_corrupt_files(spark, tmp_path):
    warc_like_body = b"\xff\r\n\r\nWARC/1.1\r\n" * 100_000
    response = make_response_record("a", 1, "X: 1", " more", body=warc_like_body)
    revisit = make_revisit_record("b", 2)
    (tmp_path / "plain.warc").write_bytes(
        response + b"junk\r\njunk\r\n" + revisit + response[:-9]
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(response) + gzip.compress(revisit)[:20]
    )
    intact_row = ("a", 200, [("X", "1 more")], warc_like_body, None)
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select(
            "record_id", "status", "headers", "body", "error"
        ),
        [
            intact_row,
            (None, None, None, None, "bytes outside a record"),
            ("b", 304, [], b"", None),
            (*intact_row[:3], warc_like_body[:-5], "block cut short"),
            intact_row,
            (None, None, None, None, "damaged compression"),
        ],
    )


def test_canonical_url_normalizes_variants(spark):
    expected = [
        (" HTTP://A.Test:80?b=2&utm_source=x&a=1#top", "http://a.test/?a=1&b=2"),
        ("https://a.test:443/Path/?", "https://a.test/Path/"),
        ("http://a.test:443/x#y?z", "http://a.test:443/x"),
        ("a.test/x", None),
        (None, None),
    ]
    urls_df = create_local_df(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(urls_df.select("url", canonical_url(col("url"))), expected)


def test_resolves_each_revisit_type_to_expected_outcome(spark):
    last_modified = "Last-Modified: Monday"
    digest = "WARC-Payload-Digest: sha1:AB"
    cached_headers = [
        'ETag: "1"',
        last_modified,
        "Content-Length: 3",
        "Age: 1",
        "Set-Cookie: a",
        "Hop: kept",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Length: 0",
        "Set-Cookie: b",
        "Set-Cookie: c",
        "Connection: x, Hop",
    ]
    old_response = make_response_record("old", 10, *cached_headers, fields=[digest])
    contents = [
        old_response
        + old_response
        + make_response_record("new", 30, 'ETag: W/"2"')
        + make_response_record("lost tie", 30, 'ETag: "3"'),
        make_response_record("failed", 12, status=503)
        + make_response_record("cut", 13, fields=["WARC-Truncated: length"]),
        make_response_record("undated", None)
        + make_response_record("nowhere", 1, url=""),
        make_revisit_record(
            "merged", 20, *revisit_headers, "Hop: dropped", url="HTTP://A.TEST:80#x"
        ),
        make_revisit_record("same moment", 30, 'ETag: W/"1"', fields=[]),
        make_revisit_record("by date", 21, last_modified) * 2,
        make_revisit_record("by digest", 22, fields=[NOT_MODIFIED_HEADER, digest]),
        make_revisit_record("tag beats date", 23, 'ETag: "9"', last_modified)
        + make_revisit_record("too strong", 31, 'ETag: "2"'),
        make_warc_record(
            "bare", 24, URL, ["WARC-Type: revisit", NOT_MODIFIED_HEADER], b""
        ),
        make_revisit_record("early", 10)
        + make_revisit_record("no date", None)
        + make_revisit_record("no url", 40, url=""),
        make_revisit_record(
            "other profile",
            25,
            fields=["WARC-Profile: /revisit/identical-payload-digest"],
        ),
        None,
        b"",
    ]
    rows = resolve_revisits(
        with_conflicting_columns(
            parse_warc_contents(spark, contents), "latest", "range"
        )
    ).collect()
    assert_same_rows(
        [(r.record_id, r.outcome, r.validator, r.response_id, r.body) for r in rows],
        [
            ("merged", "resolved", "etag", "old", b"old"),
            ("same moment", "resolved", "etag", "old", b"old"),
            *[("by date", "resolved", "last-modified", "old", b"old")] * 2,
            ("by digest", "resolved", "payload-digest", "old", b"old"),
            ("tag beats date", "changed", "etag", "old", None),
            ("too strong", "changed", "etag", "new", None),
            ("bare", "unverified", None, "old", None),
            *[
                (record_id, "no_response", None, None, None)
                for record_id in ("early", "no date", "no url")
            ],
        ],
    )
    merged_row = next(row for row in rows if row.record_id == "merged")
    assert merged_row.status == 200
    assert [": ".join(header) for header in merged_row.headers] == [
        *(last_modified, "Content-Length: 3", "Age: 1", "Hop: kept"),
        *('etag: "1"', "Set-Cookie: b", "Set-Cookie: c"),
    ]


def test_skewed_url_across_range_partitions_matches_brute_force(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    urls = [URL] * 6 + ["http://b.test/", "http://0.test/"]
    responses = [(rng.randrange(3600), f"f{i}", rng.choice(urls)) for i in range(6)]
    revisits = [(rng.randrange(3600), f"v{i}", rng.choice(urls)) for i in range(600)]
    contents = [
        make_response_record(record_id, seconds, "ETag: t", url=url)
        for seconds, record_id, url in responses
    ]
    contents += [
        make_revisit_record(record_id, seconds, "ETag: t", url=url)
        for seconds, record_id, url in revisits
    ]
    expected = []
    for seconds, record_id, url in revisits:
        prior_responses = [
            response
            for response in responses
            if response[0] < seconds and response[2] == url
        ]
        expected.append(
            (record_id, max(prior_responses)[1].encode() if prior_responses else None)
        )
    assert_same_rows(
        resolve_revisits(parse_warc_contents(spark, contents)).select(
            "record_id", "body"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_warc_contents(spark, [])).count() == 0
