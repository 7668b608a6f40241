import gzip
import hashlib
import io
import random
import zlib
from datetime import UTC, datetime

import pytest

from tablelab.llm.warc import (
    read_archives,
    resolve_revisits,
    rewrite_archives,
    write_archives,
)
from tablelab.llm.warc_format import pack_record, extract_payload, unpack_records
from tests.llm.corpora import LONG_TEXT
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
CHUNKED_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", FAKE_WARC_HEADERS)
        for page_id in range(400, 100, -1)
    ),
    *((page_id, None, "é" * 50) for page_id in (1, 2)),
    *((page_id, "", "x" * 99) for page_id in (3, 4)),
    (5, "http://example.com/é", None),
    (6, "http://example.com/", ""),
    (-7, "http://example.com/long", LONG_TEXT),
]


def test_deduplicated_payloads_round_trip(spark, table, tmp_path, without_broadcasts):
    folder = str(tmp_path / "web archive")
    manifest = write_archives(table(SCHEMA, PAGES), folder, file_bytes=10_000).collect()
    assert len(manifest) > 4 and sum(row.n_records for row in manifest) == len(PAGES)
    records = read_archives(spark, folder)
    assert records.where("payload IS NOT NULL").count() == 7
    original_ids = {2: 1} | dict.fromkeys(range(102, 401), 101)
    assert_same_rows(
        resolve_revisits(records).select("page_id", "url", "payload", "refers_to"),
        [
            (page_id, url, (html or "").encode(), original_ids.get(page_id))
            for page_id, url, html in PAGES
        ],
    )


def test_records_conform_to_warc_spec_and_are_deterministic(table, tmp_path):
    def write_and_read_bytes(name):
        date = datetime(2024, 3, 1, tzinfo=UTC)
        write_archives(table(SCHEMA, PAGES), str(tmp_path / name), date=date)
        return b"".join(
            file.read_bytes() for file in sorted((tmp_path / name).glob("*.warc.gz"))
        )

    remaining = write_and_read_bytes("first")
    records = {}
    assert remaining == write_and_read_bytes("second")
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        [(fields, block)] = unpack_records(
            io.BytesIO(decompressor.decompress(remaining))
        )
        remaining = decompressor.unused_data
        assert (
            fields["warc-block-digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert fields["warc-date"] == "2024-03-01T00:00:00Z"
        assert records.setdefault(fields["warc-record-id"], fields) is fields
    revisits = [
        fields for fields in records.values() if fields["warc-type"] == "revisit"
    ]
    assert len(revisits) == 300
    for fields in revisits:
        original = records[fields["warc-refers-to"]]
        assert original["warc-type"] == "response"
        assert original["warc-payload-digest"] == fields["warc-payload-digest"]
        assert original["warc-target-uri"] == fields["warc-refers-to-target-uri"]


def test_resolves_revisits_in_third_party_archives(spark, tmp_path):
    def make_record(record_type, record_id, digest, body=b""):
        fields = {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:x:{record_id}>"}
        fields |= {
            "warc-payload-digest": f"\r\n {digest}",
            "Content-Type": "application/http",
        }
        return gzip.decompress(pack_record(fields, b"HTTP/1.0 200 OK\r\n\r\n" + body))

    leading_records = make_record("request", 1, "sha1:A") + make_record(
        "revisit", 2, "sha1:A"
    )
    (tmp_path / "a.warc").write_bytes(
        leading_records + make_record("revisit", 3, "sha1:LOST")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_record("response", 4, "sha1:A", b"\xff"))
    )
    resolved = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "record_id", "payload"
    )
    expected = [("<urn:x:2>", b"\xff"), ("<urn:x:3>", None), ("<urn:x:4>", b"\xff")]
    assert_same_rows(resolved, expected)


def test_merging_crawls_keeps_earliest_capture_as_original(
    spark, tmp_path, without_broadcasts
):
    # Synthetic crawls that use different payload digest algorithms.
    def make_record(record_type, day, digest, block, content_type="application/http"):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:x:{day}>",
            "WARC-Target-URI": day,
        }
        fields |= {
            "WARC-Date": f"2024-03-0{day}T00:00:00Z",
            "WARC-Payload-Digest": digest,
        }
        return pack_record(fields | {"Content-Type": content_type}, block)

    body = b"x" * 160
    headers_410 = b"HTTP/1.1 410 Gone\r\nServer: test"
    late_response = make_record(
        "response", 2, "sha1:A", headers_410 + b"\r\n\r\n" + body
    )
    revisits = make_record("revisit", 3, "sha1:A", headers_410) + make_record(
        "revisit", 4, "sha1:LOST", headers_410
    )
    early_response = make_record(
        "response",
        1,
        "md5:B",
        CHUNKED_HTTP_HEADERS + b"a0\r\n" + body + b"\r\n0\r\n\r\n",
    )
    dns_response = make_record("response", 5, None, b"A 192.0.2.1", "text/dns")
    (tmp_path / "a.warc.gz").write_bytes(late_response + revisits)
    (tmp_path / "b.warc.gz").write_bytes(early_response + late_response + dns_response)
    rewrite_archives(spark, str(tmp_path), str(tmp_path / "merged"))

    merged = read_archives(spark, str(tmp_path / "merged"))
    length_header = b"\r\nContent-Length: 160"
    rows = merged.orderBy("date").collect()
    assert [(row.url, row.record_type, row.http_head, row.payload) for row in rows] == [
        ("1", "response", b"HTTP/1.1 200 OK" + length_header, body),
        ("2", "revisit", headers_410 + length_header, None),
        ("3", "revisit", headers_410 + length_header, None),
        ("4", "revisit", headers_410, None),
        ("5", "response", None, b"A 192.0.2.1"),
    ]
    assert [row.date[9] for row in rows] == [*"12345"]
    assert (
        rows[1].refers_to_record
        == rows[2].refers_to_record
        == rows[0].record_id
        != "<urn:x:1>"
    )
    assert rows[3].stated_digest == "sha1:LOST"
    resolved = resolve_revisits(merged).orderBy("date").collect()
    assert [row.payload for row in resolved] == [body, body, body, None, b"A 192.0.2.1"]


def test_rewriting_empty_folder_produces_empty_output(spark, tmp_path):
    assert rewrite_archives(spark, str(tmp_path), str(tmp_path / "merged")).isEmpty()
    assert read_archives(spark, str(tmp_path / "merged")).isEmpty()


def test_truncated_record_raises():
    record = gzip.decompress(pack_record({"WARC-Type": "response"}, b"twelve bytes"))
    with pytest.raises(ValueError, match="wrong length"):
        list(unpack_records(io.BytesIO(record[:-6])))


def test_read_ahead_is_bounded():
    block = random.Random(1).randbytes(100_000)
    file = io.BytesIO(pack_record({"WARC-Type": "response"}, block) * 200)
    offsets = [file.tell() for _, actual in unpack_records(file) if actual == block]
    assert len(offsets) == 200
    assert all(offset - i * len(block) < 2 * 2**20 for i, offset in enumerate(offsets))


# Synthetic responses; the third is deliberately truncated.
@pytest.mark.parametrize(
    ("block", "payload"),
    [
        (
            CHUNKED_HTTP_HEADERS
            + b"3\r\n<p>\r\nA;x=1\r\n\r\n0\r\n\r\n123\r\n0\r\n\r\n",
            b"<p>\r\n0\r\n\r\n123",
        ),
        (CHUNKED_HTTP_HEADERS + b"0\r\n\r\n", b""),
        (CHUNKED_HTTP_HEADERS + b"2\r\nab\r\n" + b"f" * 40 + b"\r\ncd", b"abcd"),
        (
            CHUNKED_HTTP_HEADERS + b"<p>joined by the crawler",
            b"<p>joined by the crawler",
        ),
        (b"HTTP/1.0 200 OK\nServer: old\n\n3\r\nabc\r\n\r\n", b"3\r\nabc\r\n\r\n"),
        (b"HTTP/1.1 204 No Content", b""),
    ],
)
def test_extracts_payload_regardless_of_transfer_encoding(block, payload):
    assert extract_payload({"content-type": "application/http"}, block) == payload


def test_handles_edge_case_rows(spark, table, tmp_path):
    # The first URL simulates a header injection attempt.
    rows = [
        (1, "a\r\nPage-ID: 9", "x"),
        (None, "b", "x"),
        *[(2, "c", FAKE_WARC_HEADERS)] * 2,
        (2, "c", ""),
    ]
    pages = table(SCHEMA, rows).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS original"
    )
    write_archives(pages, str(tmp_path / "out"))
    actual = read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "url", "payload"
    )
    assert_same_rows(
        actual, [(1, "a%0D%0APage-ID:%209", b"x"), (2, "c", FAKE_WARC_HEADERS.encode())]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "out"))
