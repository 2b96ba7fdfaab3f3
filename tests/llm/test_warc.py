"""Tests for WARC reading, writing and recovery. All pages and archive corruption are synthetic."""

import base64
import codecs
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import override_spark_conf
from tests.llm.corpus import generate_text, with_conflicting_columns
from txrisk.llm.definitions import ARCHIVED_PAGES
from txrisk.llm.jobs import archive_pages, salvage_archives
from txrisk.llm.warc import salvage
from txrisk.llm.warc.reading import resolve_revisits, scan_archives
from txrisk.llm.warc.salvage import Gap, Record
from txrisk.llm.warc.writing import serialize_record, write_archives
from txrisk.sources.tables import Folder

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [generate_text("cc", 10 + 30 * idx, idx).encode() for idx in range(6)]


def make_record(page_id, payload):
    return serialize_record(
        page_id,
        "http://example.org",
        payload,
        hashlib.sha256(payload).hexdigest(),
        None,
        "2020-01-01",
    )


RECORDS = [make_record(*item) for item in enumerate(PAYLOADS)]


def scan_archive(archive, chunk_bytes=1 << 20):
    chunks = (
        archive[start : start + chunk_bytes]
        for start in range(0, len(archive), chunk_bytes)
    )
    return salvage.scan(chunks, len(archive))


def extract_payloads(archive):
    return [item.payload for item in scan_archive(archive) if isinstance(item, Record)]


@settings(max_examples=500)
@given(
    zipped=st.booleans(),
    where=st.floats(0, 1),
    n_lost=st.integers(0, 900),
    junk=st.binary(max_size=20),
)
def test_records_outside_corrupted_range_are_recovered(zipped, where, n_lost, junk):
    segments = (
        [gzip.compress(record, mtime=0) for record in RECORDS] if zipped else RECORDS
    )
    archive = b"".join(segments)
    bounds = list(accumulate(map(len, segments), initial=0))
    start = int(where * len(archive))
    corrupted = archive[:start] + junk + archive[start + n_lost :]
    intact = {
        payload
        for payload, a, b in zip(PAYLOADS, bounds, bounds[1:])
        if b <= start or a >= start + n_lost
    }
    assert intact <= set(extract_payloads(corrupted)) <= set(PAYLOADS)
    items = list(scan_archive(corrupted))
    assert [0, *accumulate(item.length for item in items)] == [
        *(item.offset for item in items),
        len(corrupted),
    ]
    assert list(scan_archive(corrupted, chunk_bytes=1 + n_lost % 40)) == items


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (b"junk \x1f\x8b\x08 WARC/1.0\r\n", "no version line"),
        (RECORDS[1][:60], "malformed header"),
        (RECORDS[1][:-30], "wrong content length"),
        (RECORDS[1][:-9] + b"#" + RECORDS[1][-8:], "wrong block digest"),
        (gzip.compress(RECORDS[1])[:-8] + bytes(8), "corrupt gzip member"),
    ],
    ids=range(5),
)
def test_gap_reports_failure_reason(broken, reason):
    first, gap, last = scan_archive(RECORDS[0] + broken + gzip.compress(RECORDS[2]))
    assert (first.payload, last.payload) == (PAYLOADS[0], PAYLOADS[2])
    assert gap == Gap(len(RECORDS[0]), len(broken), reason, broken)


def test_reads_third_party_archives():
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020\r\nNote: folded\r\n line\r\n"
        b"WARC-Payload-Digest: SHA-1:%b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    ) % base64.b32encode(hashlib.sha1(b"hello").digest())
    assert extract_payloads(gzip.compress(record + RECORDS[0])) == [
        b"hello",
        PAYLOADS[0],
    ]
    assert next(scan_archive(record)).headers["note"] == "folded line"
    assert (
        next(scan_archive(record.replace(b"hello", b"hallo"))).reason
        == "wrong payload digest"
    )
    assert (
        extract_payloads(make_record(9, RECORDS[0])) == [RECORDS[0]]
        and extract_payloads(b"") == []
    )


def test_nested_gzip_members_are_read_up_to_depth_limit():
    layers = list(
        accumulate(
            range(1_200), lambda inner, _: gzip.compress(inner), initial=RECORDS[0]
        )
    )
    assert extract_payloads(layers[2]) == [PAYLOADS[0]]
    gap, *_, last = scan_archive(layers[-1] + RECORDS[1])
    assert (gap.reason, last.payload) == ("gzip members nested too deeply", PAYLOADS[1])


def test_scan_memory_is_bounded_for_large_corrupted_archive():
    record = make_record(1, b"x" * 100_000)
    zeros = bytes(100_000)
    bad_length_record = record.replace(b"Content-Length: ", b"Content-Length: 99999", 1)
    chunks = [bad_length_record, *[record] * 500, *[zeros] * 1_000, *[record] * 500]
    lengths = Counter()
    tracemalloc.start()
    for item in salvage.scan(chunks, sum(map(len, chunks))):
        lengths[type(item)] += item.length
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lengths == {
        Record: 1_000 * len(record),
        Gap: len(bad_length_record) + 1_000 * len(zeros),
    }
    assert peak < 6 * salvage.GAP_BYTES


def make_random_records(n_records, payload_bytes):
    payloads = [
        random.Random(seed).randbytes(payload_bytes // 2).hex().encode()
        for seed in range(n_records)
    ]
    return payloads, [make_record(*item) for item in enumerate(payloads)]


@settings(max_examples=200, deadline=None)
@given(where=st.floats(0.1, 0.999), is_followed=st.booleans())
def test_truncated_multi_record_member_preserves_earlier_records_and_next_member(
    where, is_followed
):
    payloads, records = make_random_records(60, 1_000)
    member = gzip.compress(b"".join(records), mtime=0)
    truncated = member[: int(where * len(member))]
    archive = truncated + gzip.compress(b"".join(RECORDS), mtime=0) * is_followed
    # The decompressor discards the entire current 8 KiB chunk when it runs into the next member.
    n_decompressed = len(
        zlib.decompressobj(31).decompress(
            truncated[: len(truncated) - is_followed * len(truncated) % 8_192]
        )
    )
    n_complete = sum(end <= n_decompressed for end in accumulate(map(len, records)))
    actual = extract_payloads(archive)
    n_recovered = len(actual) - len(PAYLOADS) * is_followed
    assert (
        n_recovered >= n_complete
        and actual == payloads[:n_recovered] + PAYLOADS * is_followed
    )
    items = list(scan_archive(archive))
    *_, gap = (item for item in items if isinstance(item, Gap))
    assert gap.reason.endswith("gzip member") and gap.content == truncated[gap.offset :]
    assert list(scan_archive(archive, chunk_bytes=777)) == items


def test_records_without_digest_require_valid_gzip_checksum():
    payloads, records = make_random_records(60, 1_000)
    records[0] = records[0].replace(b"WARC-Block-Digest", b"Comment")
    archive = gzip.compress(b"".join(records))
    assert sorted(extract_payloads(archive)) == sorted(payloads)
    corrupted = archive[:-8] + bytes(8)
    *recovered, gap = scan_archive(corrupted)
    assert [record.payload for record in recovered] == payloads[
        1 : 1 + len(recovered)
    ] and len(recovered) > 40
    assert gap == Gap(0, len(corrupted), "corrupt gzip member", corrupted)


def test_single_member_gzip_archive_is_streamed():
    archive = gzip.compress(
        b"".join(make_random_records(400, 50_000)[1]), compresslevel=1
    )
    tracemalloc.start()
    type_counts = Counter(map(type, scan_archive(archive, chunk_bytes=1 << 16)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert type_counts == {Record: 400} and peak < len(archive) / 10


def test_spark_scan_reads_all_bytes_in_order(spark, tmp_path):
    rng = random.Random(0)
    fragments = [b"\x1f", b"\x8b", b"\x1f\x8b", b"WARC/", b"WAR", b"\r\n", b"\xff\x00"]
    noise = b"".join(rng.choices(fragments, k=100_000))
    contents = [
        b"",
        *fragments,
        *(
            noise + RECORDS[0] + gzip.compress(RECORDS[1]) + suffix
            for suffix in fragments
        ),
    ]
    archives = {
        f"{idx}{extension}": data
        for idx, data in enumerate(contents)
        for extension in (".warc", ".warc.gz")
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "marked.warc").write_bytes(codecs.BOM_UTF8 + RECORDS[2])
    (tmp_path / "notes.txt").write_bytes(RECORDS[3])

    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        rows = scan_archives(spark, str(tmp_path)).collect()
    actual = [
        (row.file.rpartition("/")[2], row.offset, row.length, row.payload)
        for row in rows
    ]
    archives["marked.warc"] = RECORDS[2]
    expected = [
        (name, item.offset, item.length, item[-1])
        for name, data in archives.items()
        for item in scan_archive(data)
    ]
    assert sorted(actual) == sorted(expected)


def test_archived_pages_match_reference_query(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(ARCHIVED_PAGES).fetchall()
    assert Counter(archive_pages(spark, medium_dir).collect()) == Counter(expected)


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_huge):
    pages = [
        *(
            (idx, "http://example.org/é \r\nWARC-Type: x", "é" * 50)
            for idx in range(90, 10, -1)
        ),
        *((idx, None, "x" * 99) for idx in (1, 2)),
        *[
            (11, "", "é" * 50),
            (None, None, "é" * 50),
            (None, None, None),
            (3, "u", None),
            (4, "u", ""),
        ],
        (5, "u", "\r\n\r\nWARC/1.1\r\n\x00" * 9),
        (6, "u", "long " * 3_400_000),
    ]
    with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 11)
            if html == "é" * 50 and page_id != 11
            else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    assert (
        Counter(
            archive_pages(spark, str(tmp_path), str(tmp_path / "archives")).collect()
        )
        == expected
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(pages)


def test_salvage_job_recovers_later_records_and_logs_the_gap(spark, tmp_path):
    pages = [
        (page_id, "u", payload.decode() * 5)
        for page_id, payload in enumerate([*PAYLOADS, *PAYLOADS[:2]])
    ]
    write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "archives"),
    )
    (file,) = (tmp_path / "archives").glob("*.warc.gz")
    data = bytearray(file.read_bytes())
    lost_record = list(scan_archive(bytes(data)))[1]
    data[lost_record.offset + 40] ^= 0xFF
    file.write_bytes(data)

    (gap,) = salvage_archives(
        spark, str(tmp_path / "archives"), str(tmp_path / "out")
    ).collect()
    assert (gap.offset, gap.length, gap.content) == (
        *lost_record[:2],
        data[lost_record.offset : lost_record.offset + lost_record.length],
    )
    records = resolve_revisits(
        Folder(spark, str(tmp_path / "out")).read("records"), {"payload": "payload"}
    )
    actual = {
        int(row.headers["x-page-id"]): row.payload and row.payload.decode()
        for row in records.collect()
    }
    assert actual == {page_id: html for page_id, _, html in pages if page_id != 1} | {
        7: None
    }


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archive_pages(spark, str(tmp_path)).isEmpty()
