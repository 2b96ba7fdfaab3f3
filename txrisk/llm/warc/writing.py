"""Write pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2

from txrisk.llm.rows import quoted_col, map_rows, text_or_empty
from txrisk.operators.joins import lookup_join
from txrisk.session import run_concurrently
from txrisk.sources import files
from txrisk.sources.scratch import stage

PAGE_ID_HEADER = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ORIGINAL_ROW_BYTES = 112
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
    compress_level: int = 4,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in the new directory ``path``.

    Among rows with identical payloads of at least ``min_revisit_bytes``, those with the smallest id become response
    records and the rest become revisit records. Duplicate rows therefore produce duplicate records, and a row with
    a null id is never referenced. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and
    payloads are never truncated. Other columns are ignored. Empty input produces a directory with no records.

    Output goes through Spark's own writer, so any file system works and task retries do not create duplicates.
    """
    payload = text_or_empty(html_col).cast("binary")
    rows = pages.select(
        quoted_col(id_col).cast("bigint").alias("page_id"),
        quoted_col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = stage(
        by_digest.agg(
            F.min("page_id").alias("original_id"), count("*").alias("n")
        ).filter("n > 1")
    )
    rows = lookup_join(
        rows, originals, ["digest"], "page_id", originals.count() * _ORIGINAL_ROW_BYTES
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_records(records: Iterator[tuple]) -> Iterator[list[bytes]]:
        for record in records:
            yield [
                _member_to_line(
                    gzip.compress(
                        serialize_record(*record, date), compress_level, mtime=0
                    )
                )
            ]

    lines = map_rows(
        rows.select("page_id", "url", "payload", "digest", "original_id"),
        compress_records,
        "line binary",
    )
    writer = lines.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    spark = pages.sparkSession
    rename_tasks = (
        partial(_finalize_archive, spark, part)
        for part in files.glob_paths(spark, f"{path}/part-*.txt")
    )
    run_concurrently(spark, *rename_tasks, at_once=_MAX_CONCURRENT_RENAMES)


def _finalize_archive(spark: SparkSession, part: str) -> None:
    """Rename a part file to ``.warc.gz`` and delete the ``.crc`` sidecar file left by a local write.

    The sidecar would make Hadoop reject a corrupt archive entirely. Each gzip member has its own checksum.
    """
    directory, _, filename = part.rpartition("/")
    files.delete(spark, f"{directory}/.{filename}.crc")
    files.rename(spark, part, part.removesuffix(".txt") + ".warc.gz")


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as the line separator.

    This is the high byte of the uncompressed size. It is nonzero from 16 MiB up, so an empty member is then appended.
    """
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a response record, or as a revisit record if another page holds the original payload."""
    is_revisit = original_id is not None and original_id != page_id
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
