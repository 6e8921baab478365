"""Read plain or gzipped WARC archives, recovering valid records after corrupt data.

A record is valid only if it passes every check: gzip checksum, version line, header syntax,
required fields, length, trailing CRLFs and digests. After a failure, the reader resynchronizes at
the next gzip member or version line that passes all checks. The skipped byte range is reported as
a *gap*, so records and gaps together account for every byte of a file.

A gzip member may contain multiple records, or a whole archive, and is scanned in the same way. If
the member itself is corrupt, its checksum cannot validate its contents: a record before the
corruption is accepted only if its block digest matches and the next record immediately follows it.
"""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from chartwright.llm.batches import map_batches
from chartwright.llm.gzip_member import GzipMember
from chartwright.llm.ranged_files import split_byte_ranges, open_file

_SCHEMA = """
    path string, offset long, length long, problem string, record_type string, record_id string,
    target_uri string, date string, refers_to string, payload_digest string, payload_bytes long,
    payload binary
"""
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(_GZIP_MAGIC)
_RESYNC_MARKER = re.compile(_GZIP_MAGIC + b"|" + _VERSION.pattern)
_MARKER_BYTES = 10
_FIELD = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_PREFIXES = ("md5:", "sha1:", "sha256:", "sha512:")
_STEP_BYTES = 8 << 10
_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 4 << 20


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


class _Record(NamedTuple):
    record_type: str | None = None
    record_id: str | None = None
    target_uri: str | None = None
    date: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


class _ParseResult(NamedTuple):
    """Either a valid record or the validation error at the start of a gap."""

    problem: str | None = None
    record: _Record = _Record()


def read_archives(
    files: DataFrame, split_bytes: int = 2 << 30, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read records and gaps from ``files``, the ``path`` and ``length`` rows from ``list_files``.

    Every output row has a ``path``, ``offset`` and ``length``. Gaps add only ``problem``, the first
    check that failed. Records have a null ``problem``, their main header fields and a ``payload``
    without HTTP headers. Revisit records have no payload, but carry the digest and size of the
    referenced payload. Records and gaps within a gzip member share its offset and length.

    Files and members are streamed, and records larger than ``max_record_bytes`` are reported as
    gaps. Files larger than ``split_bytes`` are split across tasks, which resynchronize to find
    their first record. As a result, an archive embedded verbatim in a record that spans a split
    boundary is also read. Empty files, null paths and empty input produce no rows, and duplicate
    file entries are read once.
    """
    read = partial(_read_ranges, max_record_bytes=max_record_bytes)
    return map_batches(split_byte_ranges(files, split_bytes), read, _SCHEMA)


def valid_records(df: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``read_archives``."""
    return df.filter("problem IS NULL").drop("problem")


def quarantined_gaps(df: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` skipped, with the reason for each."""
    return df.filter("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def _read_ranges(batches: Iterator[pa.RecordBatch], max_record_bytes: int):
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(split["path"]) as file:
            archive = _Archive(file, split["length"], max_record_bytes)
            rows, n_bytes = [], 0
            for *metadata, record in archive.salvage(
                split["range_start"], split["range_end"]
            ):
                rows.append((split["path"], *metadata, *record))
                n_bytes += len(record.payload or b"") + 512
                if n_bytes > _BUFFER_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, n_bytes = [], 0
            if rows:
                yield list(zip(*rows, strict=True))


class _Archive:
    """Reader for a single open archive, backed by a sliding buffer."""

    def __init__(
        self, file: pa.NativeFile | GzipMember, length: int, max_record_bytes: int
    ):
        self._file = file
        self._length = length
        self._max_record_bytes = max_record_bytes
        self._buffer, self._buffer_start = b"", 0

    def salvage(
        self, start: int, end: int
    ) -> Iterator[tuple[int, int, str | None, _Record]]:
        """Yield (offset, length, problem, record) for each entry that starts in the byte range.

        Gaps that immediately follow those entries are included, even if they start past ``end``.
        """
        offset = self._next_sound(start, end) if start else 0
        if offset >= end:
            return
        while offset < self._length:
            try:
                results, next_offset, is_corrupt = self._findings_at(offset)
            except _CorruptRecordError as error:
                results, next_offset, is_corrupt = (
                    [_ParseResult(str(error))],
                    offset + 1,
                    True,
                )
            else:
                if offset >= end:
                    return
            if is_corrupt:
                # A truncated member may overrun the next one, so search for a gzip header first.
                # Any uncompressed records before that header belong to the truncated member.
                next_offset = self._next_sound(offset + 1, next_offset, _MEMBER_START)
                next_offset = self._next_sound(next_offset, self._length)
            yield from ((offset, next_offset - offset, *result) for result in results)
            offset = next_offset

    def _next_sound(
        self, offset: int, limit: int, pattern: re.Pattern = _RESYNC_MARKER
    ) -> int:
        """Return the first offset at or after ``offset`` that passes validation, or ``limit``."""
        while offset < limit:
            match = pattern.search(self._read(offset, _STEP_BYTES + _MARKER_BYTES))
            if not match or match.start() >= _STEP_BYTES:
                offset += _STEP_BYTES
                continue
            offset += match.start()
            try:
                self._findings_at(offset)
            except _CorruptRecordError:
                offset += 1
            else:
                break
        return min(offset, limit)

    def _findings_at(self, offset: int) -> tuple[Iterable[_ParseResult], int, bool]:
        """Parse the record or gzip member at ``offset`` into (results, end offset, is_corrupt).

        Raises ``_CorruptRecordError`` if there is no valid record.
        """
        if self._read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            record, next_offset = _parse_record(
                self._read, offset, self._max_record_bytes
            )
            return [_ParseResult(record=record)], next_offset, False
        member = GzipMember(self._read, offset)
        content = _MemberContent(member, member.size, self._max_record_bytes)
        results = (
            _ParseResult(*parsed) for _, _, *parsed in content.salvage(0, member.size)
        )
        # A gap extends to the next valid record, so two results are enough to tell if one exists.
        peeked = list(islice(results, 2)) or [_ParseResult("no_version_line")]
        if all(result.problem for result in peeked):
            raise _CorruptRecordError(member.problem or peeked[0].problem)
        if not member.problem:
            return chain(peeked, results), member.end, False
        valid_results = (
            result for result in chain(peeked, results) if not result.problem
        )
        return chain(valid_results, [_ParseResult(member.problem)]), member.end, True

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._length - offset)
        if size <= 0:
            return b""
        buffer_offset = offset - self._buffer_start
        if buffer_offset < 0 or buffer_offset + size > len(self._buffer):
            self._buffer = self._file.read_at(max(size, _BUFFER_BYTES), offset)
            self._buffer_start, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + size]


class _MemberContent(_Archive):
    """Reader for the decompressed records in a gzip member."""

    def _next_sound(
        self, offset: int, limit: int, pattern: re.Pattern = _RESYNC_MARKER
    ) -> int:
        """Find the next valid offset without crossing into the next gzip member.

        A truncated stored block copies the next member's header into the decompressed output.
        """
        candidate = super()._next_sound(offset, limit, pattern)
        starts = range(offset, candidate, _STEP_BYTES) if self._file.problem else ()
        skipped = (
            self._read(i, min(_STEP_BYTES + _MARKER_BYTES, candidate - i))
            for i in starts
        )
        return limit if any(_GZIP_MAGIC in chunk for chunk in skipped) else candidate

    def _findings_at(self, offset: int) -> tuple[Iterable[_ParseResult], int, bool]:
        is_corrupt = bool(self._file.problem)
        record, next_offset = _parse_record(
            self._read, offset, self._max_record_bytes, is_corrupt
        )
        if is_corrupt and not _VERSION.match(self._read(next_offset, _MARKER_BYTES)):
            raise _CorruptRecordError(self._file.problem)
        return [_ParseResult(record=record)], next_offset, False


def _parse_record(
    read: Callable[[int, int], bytes],
    offset: int,
    max_bytes: int,
    require_digest: bool = False,
) -> tuple[_Record, int]:
    """Parse and validate the uncompressed record at ``offset``; return it and its end offset."""
    header = read(offset, _STEP_BYTES)
    if not _VERSION.match(header):
        raise _CorruptRecordError("no_version_line")
    if _BLANK_LINE not in header:
        # Validate the lines read so far to avoid reading a megabyte for every false match.
        _parse_fields(header.rpartition(b"\r\n")[0])
        header = read(offset, _HEADER_BYTES)
    header, terminator, _ = header.partition(_BLANK_LINE)
    fields = _parse_fields(header) if terminator else {}
    size = fields.get("content-length", "")
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", size
    ):
        raise _CorruptRecordError("bad_header")
    start = offset + len(header) + len(_BLANK_LINE)
    size = int(size)
    if read(start + size, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong_length")
    if size > max_bytes:
        raise _CorruptRecordError("oversized_record")
    if require_digest and not _is_supported_digest(fields.get("warc-block-digest")):
        raise _CorruptRecordError("no_digest")
    return _unpack_record(fields, read(start, size)), start + size + len(_BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        field = _FIELD.fullmatch(line)
        # A duplicate required field means that a truncated header ran into the next record.
        if not field or (
            field[1].lower() in _REQUIRED_FIELDS and field[1].lower() in fields
        ):
            raise _CorruptRecordError("bad_header")
        fields[field[1].lower()] = field[2].strip()
    return fields


def _unpack_record(fields: dict[str, str], block: bytes) -> _Record:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    digest = fields.get("warc-payload-digest")
    payload_bytes = len(payload)
    if not _passes_digest_check(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong_digest")
    if fields["warc-type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_header)
        payload = None
        payload_bytes = int(length_match[1]) if length_match else None
    elif not _is_partial_or_encoded(fields, http_header) and not _passes_digest_check(
        digest, payload
    ):
        raise _CorruptRecordError("wrong_digest")
    names = (
        "warc-type",
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    return _Record(*map(fields.get, names), digest, payload_bytes, payload)


def _is_partial_or_encoded(fields: dict[str, str], http_header: bytes) -> bool:
    """Return whether the payload is truncated, segmented or transfer-encoded.

    In these cases the payload digest may not match the stored bytes.
    """
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    return is_partial or b"\ntransfer-encoding:" in http_header.lower()


def _is_supported_digest(digest: str | None) -> bool:
    return (digest or "").lower().startswith(_DIGEST_PREFIXES)


def _passes_digest_check(expected_digest: str | None, data: bytes) -> bool:
    """Verify a base32 or hex digest. Missing digests and unsupported algorithms pass."""
    if not _is_supported_digest(expected_digest):
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32_digest, digest.hex())
