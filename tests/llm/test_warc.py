"""Archives are valid WARC, and the index locates every record. All pages are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest

from firmlake.llm import warc
from firmlake.llm.warc_records import pack_record, payload_digest, unpack_record
from tests.helpers import assert_same_rows, at, make_df, collect_tuples
from tests.llm.corpus import random_text

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = at("2025-01-02 03:04:05")
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"

# page_id, url, html, original page_id (revisit records only)
ROWS = [
    (0, "http://a.test/0", "<p>same</p>", None),
    (7, "http://a.test/é 7\r\nWARC-Type: x", "<p>same</p>", 0),
    (None, "http://a.test/", "<p>same</p>", 0),
    (2, None, None, None),
    (3, "http://a.test/3", "", 2),
    (4, "http://a.test/4", WARC_LIKE_PAYLOAD, None),
    (4, "http://a.test/4", WARC_LIKE_PAYLOAD, None),
    (4, "http://b.test/4", WARC_LIKE_PAYLOAD, 4),
    (None, None, random_text(1, 300_000), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archives")
    pages = make_df(spark, PAGE_SCHEMA, [row[:3] for row in ROWS]).repartition(3)
    warc.write_archives(
        pages.selectExpr("*", "1 payload", "2 original"), str(path), CAPTURED_AT
    )
    return path


def test_record_metadata_matches_full_payload(spark, folder):
    records = warc.read_records(warc.read_index(spark, str(folder)), str(folder))
    expected = []
    for page_id, _, html, original_id in ROWS:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected.append(
            (page_id, record_type, digest, len(payload), original_id, stored_payload)
        )
    assert_same_rows(records.drop("target_uri"), expected)


def test_read_pages_resolves_revisit_payloads(spark, folder):
    filtered_index = warc.read_index(spark, str(folder)).filter("page_id > 2")
    expected = [
        (page_id, url, html)
        for page_id, url, html, _ in ROWS
        if page_id and page_id > 2
    ]
    assert_same_rows(warc.read_pages(filtered_index, str(folder)), expected)


def test_archives_can_be_read_sequentially_without_index(folder):
    headers = []
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                lines = [line.decode().strip() for line in iter(file.readline, b"\r\n")]
                headers.append(dict(line.split(": ", 1) for line in lines))
                block = file.read(int(headers[-1]["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1 200")
                assert file.read(4) == b"\r\n\r\n"
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(ROWS)
    assert {header["WARC-Date"] for header in headers} == {"2025-01-02T03:04:05Z"}
    assert all(
        re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", record_id)
        for record_id in response_ids
    )
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } <= response_ids


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")],
    )
    warc.write_archives(pages, str(tmp_path), CAPTURED_AT, min_revisit_bytes=3)
    revisits = warc.read_index(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert collect_tuples(revisits.select("page_id")) == [(4,)]


def test_coalesce_ranges_respects_max_gap_and_max_read():
    ranges = [(0, 10), (10, 20), (24, 30), (36, 40), (40, 90), (90, 300), (300, 301)]
    requests = list(warc.coalesce_ranges(ranges, max_gap=5, max_read=100))
    assert requests == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]


def test_rejects_payload_digest_mismatch():
    page = {"page_id": 1, "url": "u", "payload": b"one"}
    with pytest.raises(ValueError, match="digest"):
        unpack_record(
            pack_record(page, payload_digest(b"other"), None, "2025-01-02T03:04:05Z")
        )


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
