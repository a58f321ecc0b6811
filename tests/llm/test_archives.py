"""Tests for lossless ARC to WARC conversion. All archives are synthetic, and any corruption is intentional."""

from __future__ import annotations

import gzip
import random
import zlib
from base64 import b32encode
from hashlib import sha1

from pyspark.sql.functions import col, lit

from tests.llm.support import table, with_conflicting_columns
from tillwise.llm.archive_formats import parse_arc_records
from tillwise.llm.archives import (
    convert_arc_to_warc,
    read_archive_files,
    read_warc_records,
)

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x/ 1.1.1.1 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\x00\xff"
)


def _build_arc_records(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    file_header = (
        "filedesc://crawl.arc",
        "19960923142103",
        f"{version} 0 Crawler\nURL IP-address\n".encode(),
    )
    return [
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (file_header, *captures)
    ]


def _convert_and_read_records(spark, output_dir, files, **options):
    archives_df = with_conflicting_columns(
        table(spark, "path string, content binary", files)
    )
    convert_arc_to_warc(
        archives_df.withColumn("revisits", lit(1)), str(output_dir), **options
    )
    return read_warc_records(read_archive_files(spark, str(output_dir))).collect()


def test_converts_v1_and_v2_files_and_links_revisits_to_earliest_capture(
    spark, tmp_path
):
    v1_records = _build_arc_records(
        1,
        ("http://a/x y", "20010203040506", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        ("dns:a", "200102030405", b"a IN A"),
    )
    v2_records = _build_arc_records(
        2,
        ("http://b/", "19991231235959", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        ("http://c/", "20019999000000", HTTP_HEADER),
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "1.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "arc" / "2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    convert_arc_to_warc(
        read_archive_files(spark, str(tmp_path / "arc")), str(tmp_path / "warc")
    )

    records = read_warc_records(
        read_archive_files(spark, str(tmp_path / "warc"))
    ).collect()
    assert len({row.record_id for row in records}) == 6 and all(
        row.is_intact for row in records
    )
    by_url = {row.url: row for row in records if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, row.date, row.payload) for url, row in by_url.items()
    } == {
        "http://a/x%20y": ("revisit", "2001-02-03T04:05:06Z", b""),
        "dns:a": ("resource", "2001-02-03T04:05:00Z", b"a IN A"),
        "http://b/": ("response", "1999-12-31T23:59:59Z", RECORD_LIKE_PAYLOAD),
        "http://c/": ("response", "1970-01-01T00:00:00Z", b""),
    }
    revisit = by_url["http://a/x%20y"]
    original = by_url["http://b/"]
    assert (
        revisit.refers_to == original.record_id
        and revisit.http_head == HTTP_HEADER.decode()
    )
    digest = b32encode(sha1(RECORD_LIKE_PAYLOAD).digest()).decode()
    assert revisit.payload_digest == original.payload_digest == f"sha1:{digest}"


def test_writes_one_gzip_member_per_record_for_arbitrary_payloads(spark, tmp_path):
    rng = random.Random(0)
    payloads = [*(rng.randbytes(size) for size in range(1, 40)), b"long" * 2**22]
    content = b"".join(
        _build_arc_records(
            1,
            *[
                ("http://a/", "20010203040506", HTTP_HEADER + payload)
                for payload in payloads
            ],
        )
    )
    records = _convert_and_read_records(spark, tmp_path / "warc", [("a.arc", content)])
    assert [row.payload for row in records if row.record_type == "response"] == payloads

    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    assert (
        sum(
            member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
            for member in members
        )
        == 41
    )


def test_revisits_respect_precedence_and_min_payload_size(spark, tmp_path):
    captures = [
        (f"http://a/{i}", "20010203040506", HTTP_HEADER + body)
        for i, body in enumerate([b"big", b"big", b"s", b"s"])
    ]
    files = [("a.arc", b"".join(_build_arc_records(2, *captures)))]
    records = _convert_and_read_records(
        spark, tmp_path / "warc", files, precedence=-col("offset"), min_revisit_bytes=3
    )
    assert [row.record_type for row in records] == [
        "warcinfo",
        "revisit",
        "response",
        "response",
        "response",
    ]


def test_parser_preserves_corrupt_data_and_recovers_subsequent_records():
    file_header, first, second = _build_arc_records(
        1,
        ("http://a/", "20010203040506", HTTP_HEADER),
        ("http://b/", "20010203040506", HTTP_HEADER),
    )
    records = list(parse_arc_records(file_header + first + b"noise\n" + second[:-9]))
    assert [(record.record_type, record.is_truncated) for record in records] == [
        ("warcinfo", False),
        ("response", False),
        ("metadata", False),
        ("response", True),
    ]
    assert records[2].block == b"noise\n"
    truncated_gzip = gzip.compress(file_header + first) + gzip.compress(second)[:12]
    assert (
        b"cannot be decompressed" in list(parse_arc_records(truncated_gzip))[-1].block
    )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    content = b"".join(
        _build_arc_records(
            1,
            ("http://a/", "20010203040506", HTTP_HEADER),
            ("http://b/", "20010203040506", HTTP_HEADER),
        )
    )
    records = _convert_and_read_records(
        spark,
        tmp_path / "odd",
        [(None, content), (None, content), ("b", None), ("c", b"")],
    )
    assert (
        sorted(row.record_type for row in records)
        == ["response"] * 2 + ["revisit"] * 2 + ["warcinfo"] * 2
    )
    assert {row.url for row in records if row.record_type == "response"} == {
        "http://a/"
    }
    assert _convert_and_read_records(spark, tmp_path / "none", []) == []
