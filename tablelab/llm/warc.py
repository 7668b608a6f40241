"""Read and write WARC archives, deduplicating payloads with revisit records.

Duplicate detection shuffles only headers, keyed by payload digest and aggregated map-side, so a
page may have any number of duplicates.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelab.execution import spread
from tablelab.llm.arrays import split_batches_by_bytes
from tablelab.llm.corpus import limit_arrow_batches, deduplicate_by_key
from tablelab.llm.outputs import (
    batch_by_size,
    write_manifest,
    list_files,
    create_output_folder,
)
from tablelab.llm.warc_format import (
    HTTP_RESPONSE,
    extract_http_headers,
    http_head,
    is_http,
    pack_record,
    extract_payload,
    unpack_records,
)
from tablelab.operators.lookup import join_lookup
from tablelab.sources.tables import materialize_to_parquet
from tablelab.sources.task_files import open_file, write_files

# Standard WARC profile for a revisit whose payload is identical to that of an earlier response.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BATCH_BYTES = 4 * 2**20
_FILE_BYTES = 32 * 2**20
# Among captures with the same payload, the first in this sort order stores the payload.
_PRECEDENCE_COLUMNS = ("date", "page_id", "record_id")

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string,"
    " stated_digest string, refers_to_record string, content_type string, http_head binary,"
    " payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    file_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Write one record per page to a new folder; return a manifest of ``file`` and ``n_records``.

    The payload is ``html``, as UTF-8 text or raw bytes; NULL is treated as empty. Among pages with
    identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` is written as a
    response and the rest as revisits. All headers are newly generated with ``date`` (default: now).

    A NULL ``url`` is written as ``about:invalid`` and read back as NULL; spaces and control
    characters in URLs are percent-encoded. Rows with a NULL id are dropped, and rows that share an
    id are deduplicated to one page (``deduplicate_by_key``). Task retries write identical files.
    """
    warc_date = _format_warc_date(date)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    captures = pages.select("page_id", F.col("url").cast("string"), payload)
    captures = deduplicate_by_key(captures, "page_id", "payload").withColumns(
        {"record_id": F.col("page_id"), "date": F.lit(warc_date)}
    )
    return _write_captures(captures, folder, min_revisit_bytes, warc_date, file_bytes)


def rewrite_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Merge and deduplicate the archives in ``source``, from any writer, into a new folder.

    Revisits are resolved first, so identical payloads match regardless of the original digest
    algorithm. The earliest capture of each payload becomes the response. Captures keep their date,
    URL, HTTP status and HTTP headers, and get new ids and digests. Revisits whose response is
    missing keep their reference to it. Records are deduplicated by id; those without an id, or of a
    type other than response or revisit, are dropped. Returns a manifest like ``write_archives``.
    """
    records = deduplicate_by_key(
        materialize_to_parquet(read_archives(spark, source), "records"),
        "record_id",
        "payload",
    )
    return _write_captures(
        resolve_revisits(records),
        folder,
        min_revisit_bytes,
        _format_warc_date(None),
        file_bytes,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    ``stated_digest`` is the payload digest declared in the header. Revisits have no ``payload``,
    and records from other writers have no ``page_id``. Files are streamed record by record, so
    they may be larger than a task's memory.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = (row for path in paths for row in _read_archive_rows(path))
        for batch_rows in batch_by_size(
            rows, _BATCH_BYTES, lambda row: 256 + len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return list_files(spark, folder, "*.{warc,warc.gz}").mapInArrow(
        read_partition, schema
    )


def resolve_revisits(
    records: DataFrame, restore: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``restore`` columns from the response with the same payload digest.

    Adds a ``refers_to`` column with that response's ``page_id`` (the smallest if several match).
    Unmatched revisits keep their NULLs. ``records`` is scanned more than once, so materialize it
    first, dropping the payloads unless they are being restored.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisit_digests = records.where(is_revisit).select("stated_digest").distinct()
    responses = join_lookup(
        records.where(~is_revisit),
        revisit_digests,
        "stated_digest",
        "left_semi",
        spread_by="record_id",
    )
    first_response = F.min(F.struct("page_id", "record_id", *restore)).alias(
        "_original"
    )
    originals = responses.groupBy("stated_digest").agg(first_response)
    joined = join_lookup(records, originals, "stated_digest", spread_by="record_id")
    original = F.when(is_revisit, F.col("_original"))
    restored_cols = {name: F.coalesce(original[name], name) for name in restore}
    return joined.withColumns({**restored_cols, "refers_to": original["page_id"]}).drop(
        "_original"
    )


def _write_captures(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int,
    warc_date: str,
    file_bytes: int,
) -> DataFrame:
    limit_arrow_batches(captures)
    output_dir = create_output_folder(captures.sparkSession, folder)
    captures = captures.withColumn(
        "digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct(*_PRECEDENCE_COLUMNS, "url")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    joined = join_lookup(spread(captures), originals, "digest", spread_by="record_id")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_bytes(batches, _BATCH_BYTES, "payload")
        records = (
            _pack_capture(capture) for batch in batches for capture in batch.to_pylist()
        )
        for file_idx, file_records in enumerate(batch_by_size(records, file_bytes)):
            filename = (
                f"pages-{TaskContext.get().partitionId():010d}-{file_idx:06d}.warc.gz"
            )
            write_files(
                [
                    (
                        f"{output_dir}/{filename}",
                        b"".join([_pack_warcinfo(filename, warc_date), *file_records]),
                    )
                ]
            )
            yield pa.record_batch(
                {"file": [filename], "n_records": [len(file_records)]}
            )

    sorted_captures = joined.sortWithinPartitions(*_PRECEDENCE_COLUMNS)
    return write_manifest(
        sorted_captures.mapInArrow(write_partition, "file string, n_records long"),
        output_dir,
    )


def _pack_capture(capture: dict) -> bytes:
    revisit_fields = _revisit_fields(capture)
    content_type = capture.get("content_type", HTTP_RESPONSE)
    fields = {
        "WARC-Type": "revisit" if revisit_fields else "response",
        "WARC-Record-ID": _record_id(
            capture["date"], capture["record_id"], capture["digest"]
        ),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": capture["digest"] or capture["stated_digest"],
        "Page-ID": capture["page_id"],
        "Content-Type": content_type,
    }
    headers = (
        http_head(capture.get("http_head"), capture["payload"])
        if is_http(content_type)
        else b""
    )
    return pack_record(
        fields | revisit_fields,
        headers if revisit_fields else headers + capture["payload"],
    )


def _revisit_fields(capture: dict) -> dict:
    """Return the header fields linking a revisit to its response, or ``{}`` for a response."""
    if capture["payload"] is None:
        return {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": capture["refers_to_record"],
        }
    original = capture["original"] or capture
    if original["record_id"] == capture["record_id"]:
        return {}
    return {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["date"], original["record_id"], capture["digest"]
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }


def _format_warc_date(date: datetime | None) -> str:
    return (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _pack_warcinfo(filename: str, warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(warc_date, filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return pack_record(
        fields, b"software: tablelab\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    )


def _read_archive_rows(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        for fields, block in unpack_records(file):
            record_type, url = fields.get("warc-type"), fields.get("warc-target-uri")
            if record_type in ("response", "revisit"):
                yield {
                    "record_id": fields.get("warc-record-id"),
                    "record_type": record_type,
                    "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                    "url": None if url == _PLACEHOLDER_URL else url,
                    "date": fields.get("warc-date"),
                    "stated_digest": fields.get("warc-payload-digest"),
                    "refers_to_record": fields.get("warc-refers-to"),
                    "content_type": fields.get("content-type"),
                    "http_head": extract_http_headers(fields, block),
                    "payload": (
                        extract_payload(fields, block)
                        if record_type == "response"
                        else None
                    ),
                }
