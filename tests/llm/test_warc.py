"""WARC records and archives. All pages, and all damage to the archives, are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from panelmill.llm import joins
from panelmill.llm.warc import list_archives, build_page_index, read_warc, write_warc
from panelmill.llm.warc_format import encode_record, read_records
from panelmill.storage.scratch import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, to_multiset

VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound", 6)


def read(*members: bytes) -> list[dict]:
    return list(read_records(io.BytesIO(b"".join(members))))


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def make_pages(spark, rows: list[tuple]):
    pages_df = create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return pages_df.withColumns(
        {name: lit("extra") for name in ("digest", "payload", "original", "key")}
    )


def test_payload_with_embedded_records_is_framed_by_content_length():
    payloads = [
        b"",
        b"\r\n\r\n" + gzip.decompress(VALID_RECORD) + VALID_RECORD,
        random.Random(0).randbytes(600_000),
        bytes(3 << 20),
    ]
    members = [
        encode_record({"WARC-Type": "resource"}, payload, 1) for payload in payloads
    ]
    records = read(*members)
    assert [record["payload"] for record in records] == payloads
    assert [record["compressed_bytes"] for record in records] == list(map(len, members))
    assert records[2]["offset"] == len(members[0]) + len(members[1])


def test_third_party_record_is_verified_by_base32_sha1_digest():
    body = b"<p>hello</p>"
    block = (
        b"HTTP/1.1 200 OK\r\nVary: a\r\nVary: b\r\nX-Long: one\r\n two\r\n\r\n" + body
    )
    header_template = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:%s\r\n"
    record = (
        header_template % base64.b32encode(hashlib.sha1(body).digest())
        + b"Content-Length: %d\r\n\r\n" % len(block)
        + block
    )
    record += b"\r\n\r\n"
    valid, tampered = read(
        gzip.compress(record), gzip.compress(record.replace(b"hello", b"jello"))
    )
    assert (valid["payload"], valid["http_headers"]) == (
        body,
        {"vary": "a, b", "x-long": "one two"},
    )
    assert tampered["error"] == "the payload does not match its digest"


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        pytest.param(
            make_modified_record(b"sound", b"found"),
            "block does not match",
            id="content",
        ),
        pytest.param(
            make_modified_record(b"Length: 5", b"Length: 4"),
            "does not end where",
            id="short length",
        ),
        pytest.param(
            make_modified_record(b"Length: 5", b"Length: 500"),
            "does not end where",
            id="long length",
        ),
        pytest.param(
            make_modified_record(b"Length: 5", b"Length: -5"),
            "no valid Content-Length",
            id="negative length",
        ),
        pytest.param(gzip.compress(b"plain text"), "not a WARC record", id="no record"),
        pytest.param(
            VALID_RECORD[:-6] + b"xx" + VALID_RECORD[-4:], "damaged gzip", id="checksum"
        ),
        pytest.param(VALID_RECORD[:30], "damaged gzip", id="cut short"),
        pytest.param(b"junk \x1f\x8b\x08\xff" * 3000, "damaged gzip", id="junk"),
    ],
)
def test_corrupt_record_is_reported_once_and_other_records_are_read(damaged, problem):
    before, corrupt_middle, after, corrupt_last = read(
        VALID_RECORD, damaged, VALID_RECORD, damaged
    )
    assert before["payload"] == after["payload"] == b"sound"
    assert (
        problem in corrupt_middle["error"]
        and problem in corrupt_last["error"]
        and "payload" not in corrupt_middle
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    htmls = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "<p>\r\n\r\nWARC/1.1\r\n" * 9,
        LONG_TEXT,
    ] * 2 + ["é" * 50] * 9
    rows = [(100 - n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    output_dir = str(tmp_path / "with space")
    manifest_df = write_warc(make_pages(spark, rows), output_dir)
    records_df = read_warc(list_archives(spark, output_dir))
    expected = brute_force.build_archive_records(
        (page_id, html) for page_id, _, html in rows
    )
    assert sorted(row[:5] for row in build_page_index(records_df).collect()) == expected

    payloads_by_id = dict(
        records_df.where("record_type = 'response'")
        .select("page_id", "payload")
        .collect()
    )
    assert all(
        payloads_by_id[page_id] == (html or "").encode()
        for page_id, _, html in rows
        if page_id in payloads_by_id
    )
    files = list((tmp_path / "with space").iterdir())
    assert tuple(manifest_df.groupBy().sum().first()) == (
        len(rows),
        sum(file.stat().st_size for file in files),
    )
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in files).count(
            LONG_TEXT.encode()
        )
        == 1
    )


def test_handles_null_ids_duplicate_rows_and_header_injection_in_urls(spark, tmp_path):
    html_a, html_b = "a" * 100, "b" * 100
    rows = [
        (2, None, html_a),
        (2, None, html_a),
        (3, "x y\r\nWARC-Type: é", html_a),
        (None, "", html_a),
        (None, "u", html_b),
        (None, "u", html_b),
    ]
    index_df = build_page_index(
        read_warc(write_warc(make_pages(spark, rows), str(tmp_path)))
    )
    assert to_multiset(
        index_df, "page_id", "record_type", "refers_to", "url", "error"
    ) == Counter(
        {
            (2, "response", None, "about:blank", None): 2,
            (3, "revisit", 2, "x%20y%0D%0AWARC-Type:%20%C3%A9", None): 1,
            (None, "revisit", 2, "about:blank", None): 1,
            (None, "response", None, "u", None): 2,
        }
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert build_page_index(
        read_warc(write_warc(make_pages(spark, []), str(tmp_path)))
    ).isEmpty()
    assert not list(tmp_path.iterdir())
