"""Tests for WARC round trips and recovery of all valid records from corrupt archives.

The pages are synthetic, and the corruption is intentional.
"""

import base64
import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from chartwright.llm import gzip_member, queries
from chartwright.llm.ranged_files import list_files
from chartwright.llm.warc_reader import quarantined_gaps, read_archives, valid_records
from chartwright.llm.warc_writer import page_id_of, write_archives
from tests.helpers import make_timestamp, collect_sorted_rows
from tests.llm.corpus import generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"


def make_uncompressed_record(record_id, block, extra_headers=""):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: {record_id}\r\n{extra_headers}"
        f"WARC-Date:\r\n 2026-01-04T00:00:00Z\r\nContent-Length: {len(block)}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def read_pages(files):
    id_columns = {name: page_id_of(col(name)) for name in ("record_id", "refers_to")}
    return valid_records(read_archives(files)).withColumns(id_columns)


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, gzip_level):
    nested_record = make_uncompressed_record("<inner>", b"not a page").decode()
    htmls = [
        "é😀\x00\r\n\r\n",
        nested_record,
        "long " * 2_000_000,
        *(generate_prose(50, n) for n in range(20)),
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [(-1, None, None), (None, "a b\r\nWARC-Type: é", "no id"), rows[0]]
    pages = (
        spark.createDataFrame(rows, PAGES_SCHEMA)
        .withColumn("payload", lit(1))
        .coalesce(2)
    )
    folder = str(tmp_path / "the archives")
    files = write_archives(
        pages, folder, make_timestamp(0), file_bytes=2000, gzip_level=gzip_level
    )
    assert collect_sorted_rows(files, "path", "length") == collect_sorted_rows(
        list_files(spark, folder)
    )
    assert files.count() > 2
    records = read_pages(files).withColumn("payload", col("payload").cast("string"))
    assert collect_sorted_rows(records, "record_id", "target_uri", "payload") == [
        (None, "a%20b%0D%0AWARC-Type:%20%C3%A9", "no id"),
        (-1, "about:blank", ""),
        rows[0],
        *rows[: len(htmls)],
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, folder, make_timestamp(0))


def test_duplicates_become_revisits_of_max_id_unless_below_min_size(spark, tmp_path):
    rows = [
        (1, "u", "copy"),
        (9, "u", "copy"),
        (4, "u", "copy"),
        (2, "u", "é"),
        (3, "u", "é"),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    files = write_archives(
        pages, str(tmp_path / "warc"), make_timestamp(0), min_revisit_bytes=3
    )
    assert collect_sorted_rows(
        read_pages(files), "record_id", "refers_to", "payload_bytes", "payload"
    ) == [
        (1, 9, 4, None),
        (2, None, 2, "é".encode()),
        (3, None, 2, "é".encode()),
        (4, 9, 4, None),
        (9, None, 4, b"copy"),
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.gz")
    )
    assert (
        decompressed.count(b"WARC-Type: revisit") == 2
        and decompressed.count(b"copy") == 1
    )


def test_empty_input_writes_no_files(spark, tmp_path):
    files = write_archives(
        spark.createDataFrame([], PAGES_SCHEMA),
        str(tmp_path / "warc"),
        make_timestamp(0),
    )
    assert files.count() == read_archives(files).count() == 0


def corrupt_member(member, rng):
    offset = rng.randrange(len(member) - 40, len(member) - 12)
    return rng.choice(
        [
            member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :],
            member[: rng.randrange(1, len(member) - 1)],
            member[rng.randrange(1, len(member) - 1) :],
            b"WARC/1.1\r\n\x1f\x8b\x08" * 3 + rng.randbytes(20_000),
        ]
    )


@pytest.mark.parametrize("split_bytes", [700, 1 << 30])
def test_recovers_all_valid_records_and_quarantines_corrupt_ranges(
    spark, tmp_path, split_bytes
):
    rng, expected_records, gaps = Random(5), [], []
    for file_index in range(30):
        path, data = tmp_path / f"{file_index}.warc", b""
        for record_id in (f"<{file_index}-{n}>" for n in range(12)):
            member = make_uncompressed_record(
                record_id, generate_prose(40, record_id).encode()
            )
            member = gzip.compress(member, mtime=0) if file_index % 2 else member
            if rng.random() < 0.6:
                expected_records.append((record_id, len(data), len(member)))
            else:
                member = corrupt_member(member, rng)
                follows_gap = (
                    gaps and gaps[-1][0] == path.name and gaps[-1][2] == len(data)
                )
                start = gaps.pop()[1] if follows_gap else len(data)
                gaps.append((path.name, start, len(data) + len(member)))
            data += member
        path.write_bytes(data)
    result_df = read_archives(list_files(spark, str(tmp_path)), split_bytes)
    assert collect_sorted_rows(
        valid_records(result_df), "record_id", "offset", "length"
    ) == sorted(expected_records)
    actual_gaps = collect_sorted_rows(quarantined_gaps(result_df))
    assert [
        (Path(path).name, offset, offset + size)
        for path, offset, size, _ in actual_gaps
    ] == sorted(gaps)


def test_each_gap_reports_failed_check(spark, tmp_path):
    record = make_uncompressed_record("<good>", b"text")
    cases = {
        "no_version_line": b"junk",
        "bad_header": record.replace(b"Content-Length", b"Size"),
        "wrong_length": record.replace(b"Length: 4", b"Length: 9999999999"),
        "wrong_digest": record.replace(b"text", b"test"),
        "oversized_record": gzip.compress(
            make_uncompressed_record("<big>", bytes(5000))
        ),
        "corrupt_member": gzip.compress(record)[:-8] + bytes(8),
        "truncated_member": gzip.compress(record)[:-3],
    }
    (tmp_path / "a.warc").write_bytes(
        gzip.compress(record * 2) + record.join(cases.values())
    )
    result_df = read_archives(list_files(spark, str(tmp_path)), max_record_bytes=1000)
    assert [
        problem for *_, problem in collect_sorted_rows(quarantined_gaps(result_df))
    ] == list(cases)
    assert valid_records(result_df).count() == 2 + len(cases) - 1


def salvage(spark, folder, data, **options):
    (folder / "a.warc.gz").write_bytes(data)
    result_df = read_archives(list_files(spark, str(folder)), **options)
    record_ids = [
        int(record_id.strip("<>"))
        for (record_id,) in collect_sorted_rows(valid_records(result_df), "record_id")
    ]
    return sorted(record_ids), [
        gap[1:] for gap in collect_sorted_rows(quarantined_gaps(result_df))
    ]


@pytest.mark.parametrize("split_bytes", [3 << 20, 1 << 30])
def test_large_single_member_archive_loses_only_corrupt_record(
    spark, tmp_path, split_bytes
):
    records = [
        make_uncompressed_record(f"<{n}>", Random(n).randbytes(50_000) * 2)
        for n in range(120)
    ]
    records[70] = records[70].replace(b"Length: 1", b"Length: 2")
    member = gzip.compress(b"".join(records), compresslevel=1)
    actual = salvage(
        spark, tmp_path, member, split_bytes=split_bytes, max_record_bytes=1 << 20
    )
    assert actual == ([*range(70), *range(71, 120)], [(0, len(member), "wrong_length")])


def test_truncated_member_yields_only_digest_verified_records(spark, tmp_path):
    records = [
        make_uncompressed_record(f"<{n}>", generate_prose(40, n).encode())
        for n in range(10)
    ]
    records[2] = records[2].replace(b"WARC-Block-Digest", b"X-Note")
    member = gzip.compress(b"".join(records[:9]), compresslevel=0)
    truncated = member[: member.index(b"<6>")]
    record_ids, gaps = salvage(spark, tmp_path, truncated + gzip.compress(records[9]))
    assert (record_ids, gaps) == (
        [0, 1, 3, 4, 5, 9],
        [(0, len(truncated), "truncated_member")],
    )


def test_truncated_member_does_not_duplicate_records_from_next_member(spark, tmp_path):
    records = [
        make_uncompressed_record(f"<{n}>", generate_prose(40, n).encode())
        for n in range(12)
    ]
    first, second = (
        gzip.compress(b"".join(batch), 0) for batch in (records[:9], records[9:])
    )
    record_ids, _ = salvage(spark, tmp_path, first[: first.index(b"<2>")] + second)
    assert record_ids == [0, 1, 9, 10, 11]


def test_repeated_version_lines_are_reported_as_one_gap(spark, tmp_path):
    version_lines = b"WARC/1.0\r\n" * 20_000
    actual = salvage(
        spark, tmp_path, version_lines + make_uncompressed_record("<1>", b"text")
    )
    assert actual == ([1], [(0, len(version_lines), "bad_header")])


def test_large_member_supports_random_access_with_few_resume_points(monkeypatch):
    monkeypatch.setattr(gzip_member, "_FIRST_SPACING", 10_000)
    monkeypatch.setattr(gzip_member, "_MAX_RESUME_POINTS", 4)
    rng = Random(0)
    content = generate_prose(60_000).encode()
    data = b"before" + gzip.compress(content) + b"after"
    member = gzip_member.GzipMember(
        lambda start, size: data[start : start + size], len(b"before")
    )
    assert (member.size, data[member.end :], member.problem) == (
        len(content),
        b"after",
        None,
    )
    for _ in range(100):
        offset, size = rng.randrange(len(content)), rng.randrange(100_000)
        assert member.read_at(size, offset) == content[offset : offset + size]


def test_report_includes_full_payload_size_and_digest_for_revisits(spark, tmp_path):
    rows = [
        (1, "u", "é"),
        (2, None, "é"),
        (3, "u", None),
        (4, "u", ""),
        (5, "u", "alone"),
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def compute_digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (1, 2, compute_digest("é"), "revisit", 2),
        (2, 2, compute_digest("é"), "response", None),
        (3, 0, compute_digest(""), "revisit", 4),
        (4, 0, compute_digest(""), "response", None),
        (5, 5, compute_digest("alone"), "response", None),
    ]
