"""Write pages to WARC 1.1 archives, with one gzip member per record and revisits for duplicates."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
)

from chartwright.llm.batches import map_batches, slice_text_batches
from chartwright.llm.ranged_files import create_output_folder, publish_file
from chartwright.sources.scratch import materialize, scratch_path, scratch_scope

_ID_PREFIX = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
    gzip_level: int | None = 3,
) -> DataFrame:
    """Eagerly write one record per (``page_id``, ``url``, ``html``) row to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets the response record and the others get revisit records that reference it. Files roll
    over at about ``file_bytes`` and are uncompressed if ``gzip_level`` is None. Returns a manifest
    of each file's ``path``, ``length`` and ``n_records``. A retried task overwrites its own files.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Whitespace and
    non-ASCII characters in urls are percent-encoded. Payloads are never truncated. Duplicate rows
    produce duplicate records. Rows with a null id are written with the id ``none`` and are never
    referenced. Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    write = partial(
        _write_files,
        folder=create_output_folder(spark, folder),
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        gzip_level=gzip_level,
    )
    manifest_path = scratch_path(spark, "archives")
    with scratch_scope(spark):
        canonical_pages = materialize(
            _find_canonical_pages(payloads, min_revisit_bytes)
        )
        records = payloads.join(canonical_pages, "content", "left")
        # Sort deterministically so that a retried task splits its files at the same records.
        sorted_records = records.sortWithinPartitions("content", "page_id").drop(
            "content"
        )
        manifest = map_batches(
            sorted_records, write, "path string, length long, n_records long"
        )
        return materialize(manifest, manifest_path)


def page_id_of(record_id: Column) -> Column:
    """Extract the integer page id from a ``write_archives`` record id; null for any other id."""
    return regexp_extract(record_id, rf"^<{_ID_PREFIX}(-?\d+)>$", 1).try_cast("long")


def _find_canonical_pages(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the id of the page that stores each duplicated payload."""
    return (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    gzip_level: int | None,
):
    def iter_members_with_file_index():
        n_bytes = 0
        for page in (
            row
            for batch in slice_text_batches(batches, "payload")
            for row in batch.to_pylist()
        ):
            record = _serialize_record(page, date)
            member = (
                record
                if gzip_level is None
                else zlib.compress(record, gzip_level, _GZIP)
            )
            yield n_bytes // file_bytes, member
            n_bytes += len(member)

    suffix = "warc" if gzip_level is None else "warc.gz"
    for file_index, members in groupby(
        iter_members_with_file_index(), key=lambda pair: pair[0]
    ):
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:04d}.{suffix}"
        with publish_file(path) as file:
            sizes = [file.write(member) for _, member in members]
        yield [path], [sum(sizes)], [len(sizes)]


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original_id"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original_id"])
    return _serialize_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _record_id(page_id: int | None) -> str:
    return f"<{_ID_PREFIX}{'none' if page_id is None else quote(str(page_id))}>"


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
