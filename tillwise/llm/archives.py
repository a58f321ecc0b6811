"""Convert legacy ARC web archives to WARC with payload deduplication, and read WARC files.

Archives are rows of ``path`` and ``content``, as returned by :func:`read_archive_files`, so any storage supported by
Spark works. Each task processes one file at a time. The first pass indexes the records and the second rewrites them;
only the index is grouped by payload.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.archive_formats import (
    ArcRecord,
    parse_arc_records,
    sha1_digest,
    split_http,
    warc_record,
    parse_warc_records,
)
from tillwise.operators.joins import lookup_join
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.scratch import materialize

_TEXT_COLUMNS = ("path", "record_id", "url", "date", "http_head", "payload_digest")
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_TEXT_COLUMNS, pa.string()),
        "offset": pa.int64(),
        "payload_bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys((*_TEXT_COLUMNS, "record_type", "refers_to"), pa.string())
    | {"is_intact": pa.bool_(), "payload": pa.binary()}
)
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})

_BATCH_BYTES = 4 * 2**20
_GZIP_WBITS = 31


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as rows of ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def convert_arc_to_warc(
    archives: DataFrame,
    output: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> None:
    """Convert ARC records to WARC and write ``.warc.gz`` files to a new directory, one gzip member per record.

    File descriptions map to ``warcinfo``, HTTP captures to ``response`` and other captures to ``resource``. Record IDs
    are derived from the file path and record offset, so they are stable across reruns and task retries. Complete
    responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest
    ``precedence`` keeps its payload and the others become ``revisit`` records that refer to it. ``precedence`` is an
    expression over ``path``, ``offset``, ``url``, ``date`` and ``http_head``, and defaults to the date. Ties are broken
    by path, then offset.

    Null and empty files produce no records, null paths are treated as empty, and other columns are ignored. Duplicate
    input files produce duplicate records. Unparseable data becomes ``metadata`` records, and incomplete records are
    marked as truncated. Payloads may be empty or of any length that fits in a file.
    """
    archives = archives.selectExpr("coalesce(path, '') as path", "content").where(
        "content is not null"
    )
    index = materialize(
        archives.mapInArrow(_index_responses, from_arrow_schema(_INDEX_SCHEMA))
    )
    rank = col("date") if precedence is None else precedence
    revisits = materialize(
        _find_revisits_by_file(
            index.where(col("payload_bytes") >= min_revisit_bytes), rank
        )
    )

    def iter_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        for path, content, file_revisits in _files(batches):
            originals_by_offset = {
                revisit["offset"]: revisit["original"]
                for revisit in file_revisits or ()
            }
            for record in parse_arc_records(content):
                warc = _to_warc_record(
                    path, record, originals_by_offset.get(record.offset)
                )
                yield (
                    _strip_trailing_null_byte(
                        zlib.compress(warc, compression_level, _GZIP_WBITS)
                    ),
                )

    members = archives.join(revisits, "path", "left").mapInArrow(
        lambda batches: _to_record_batches(iter_gzip_members(batches), _MEMBER_SCHEMA),
        from_arrow_schema(_MEMBER_SCHEMA),
    )
    members.selectExpr("string(member)").write.text(output, lineSep="\0")
    fs = FileSystem(archives.sparkSession, output)
    for name in fs.names(output):
        if name.endswith(".txt"):
            fs.move(f"{output}/{name}", f"{output}/{name.removesuffix('.txt')}.warc.gz")


def read_warc_records(archives: DataFrame) -> DataFrame:
    """Return one row per WARC record, with its main header fields, ``http_head`` and stored ``payload``.

    ``is_intact`` indicates whether the block matches its declared digest, and is null if no digest is declared.
    """

    def iter_record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, content in _files(batches):
            for fields, block in parse_warc_records(content or b""):
                http_head, payload = split_http(block)
                expected_digest = fields.get("warc-block-digest")
                yield (
                    path,
                    *map(
                        fields.get, ("warc-record-id", "warc-target-uri", "warc-date")
                    ),
                    http_head.decode("latin-1"),
                    *map(
                        fields.get,
                        ("warc-payload-digest", "warc-type", "warc-refers-to"),
                    ),
                    expected_digest == sha1_digest(block) if expected_digest else None,
                    payload,
                )

    files = archives.select("path", "content")
    return files.mapInArrow(
        lambda batches: _to_record_batches(iter_record_rows(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, flushing whenever the buffer reaches ``_BATCH_BYTES``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))


def _record_id(path: str, record: ArcRecord) -> str:
    name = (
        f"{path}#{record.offset} {record.fields.get('url')} {record.fields.get('date')}"
    )
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _index_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_index_rows() -> Iterator[tuple]:
        for path, content in _files(batches):
            for record in parse_arc_records(content):
                if record.record_type == "response" and not record.is_truncated:
                    http_head, payload = split_http(record.block)
                    id_fields = (
                        path,
                        _record_id(path, record),
                        record.fields.get("url"),
                        record.date,
                    )
                    yield *id_fields, http_head.decode("latin-1"), sha1_digest(
                        payload
                    ), record.offset, len(payload)

    return _to_record_batches(iter_index_rows(), _INDEX_SCHEMA)


def _find_revisits_by_file(index: DataFrame, rank: Column) -> DataFrame:
    """List the offsets of each file's duplicate responses with their originals. Each list is bounded by file size."""
    first_capture = F.min(
        struct(
            rank.alias("rank"),
            "path",
            "offset",
            "record_id",
            "url",
            "date",
            "payload_digest",
        )
    )
    originals = index.groupBy("payload_digest").agg(
        first_capture.alias("original"), count("*").alias("captures")
    )
    duplicates = lookup_join(index, originals.where("captures > 1"), ["payload_digest"])
    duplicates = duplicates.where("record_id != original.record_id")
    revisit = struct(
        "offset", col("original").dropFields("rank", "path", "offset").alias("original")
    )
    return duplicates.groupBy("path").agg(collect_list(revisit).alias("revisits"))


def _to_warc_record(
    path: str, record: ArcRecord, original: Mapping[str, str] | None
) -> bytes:
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(path, record),
        "WARC-Date": record.date,
    }
    if record.record_type in ("warcinfo", "metadata"):
        content_type = (
            "text/plain"
            if record.record_type == "warcinfo"
            else "application/octet-stream"
        )
        return warc_record({**fields, "Content-Type": content_type}, record.block)

    http_head, payload = split_http(record.block)
    is_http = record.record_type == "response"
    fields |= {
        "WARC-Target-URI": record.fields.get("url", "about:blank").replace(" ", "%20"),
        "WARC-IP-Address": record.fields.get("ip"),
        "WARC-Payload-Digest": sha1_digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            "application/http; msgtype=response"
            if is_http
            else record.fields.get("content_type")
        ),
    }
    if not original or original["payload_digest"] != fields["WARC-Payload-Digest"]:
        return warc_record(fields, record.block)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": (original["url"] or "about:blank").replace(
            " ", "%20"
        ),
        "WARC-Refers-To-Date": original["date"],
    }
    return warc_record(fields, http_head)


def _strip_trailing_null_byte(member: bytes) -> bytes:
    """Prepare a gzip member for Spark's text writer, which commits files safely but appends a separator to each row.

    A member ends with the most significant byte of its uncompressed size. Below 16 MB that byte is zero, so the NUL
    separator restores it. For larger members, an empty member is appended first to provide a trailing zero byte.
    """
    return (
        member if member[-1] == 0 else member + zlib.compress(b"", wbits=_GZIP_WBITS)
    )[:-1]
