"""Read directories of WARC archives into DataFrames of records and quarantined gaps (unreadable byte ranges)."""

import codecs
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from txrisk.llm.rows import nest_row, quoted_col, map_rows, unnest_row
from txrisk.llm.warc.salvage import Gap, scan
from txrisk.operators.joins import salted_join
from txrisk.operators.wide import union_all

_SCAN_SCHEMA = "file string, offset bigint, length bigint, headers map<string, string>, payload binary, gap_reason string"

# Archive file suffixes, mapped to the magic bytes that start a gzip member or record in that format.
_MAGIC_BYTES_BY_SUFFIX = {".warc.gz": b"\x1f\x8b", ".warc": b"WARC/"}


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return a row per valid record or gap in the archives under ``path``; see ``select_records`` and ``select_gaps``.

    Corruption never fails the job; only the affected records are lost. Files must end in ``.warc`` or ``.warc.gz``,
    and empty files produce no rows. Each file is streamed by a task that buffers one member or record at a time, so
    memory use is independent of file size. A leading byte order mark is skipped and excluded from offsets.
    """
    return union_all(
        _scan_files(spark, path, suffix, magic)
        for suffix, magic in _MAGIC_BYTES_BY_SUFFIX.items()
    )


def _scan_files(spark: SparkSession, path: str, suffix: str, magic: bytes) -> DataFrame:
    """Scan files as raw bytes with Spark's text reader, using the magic bytes as the line separator.

    Hadoop's pass-through codec disables both file splitting and decompression, which would fail at the first
    corrupt member.
    """

    def parse_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (file, n_bytes), lines in groupby(rows, itemgetter(0, 1)):
            for item in scan(
                _restore_separators(map(itemgetter(2), lines), magic, n_bytes), n_bytes
            ):
                if isinstance(item, Gap):
                    yield file, item.offset, item.length, None, item.content, item.reason
                else:
                    yield file, item.offset, item.length, item.headers, item.payload, None

    read_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The same setting, under the key used by the shaded Hadoop client that ships with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
        "encoding": "ISO-8859-1",
        "lineSep": magic.decode("ISO-8859-1"),
    }
    lines = spark.read.options(**read_options).text(
        path, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    return map_rows(
        lines.selectExpr("_metadata.file_path", "_metadata.file_size", "binary(value)"),
        parse_rows,
        _SCAN_SCHEMA,
    )


def _restore_separators(
    lines: Iterator[bytes], separator: bytes, n_bytes: int
) -> Iterator[bytes]:
    """Restore the separators stripped by the reader. A trailing one can only be detected from the file size."""
    for i, line in enumerate(lines):
        chunk = separator + line if i else line
        n_bytes -= len(chunk)
        yield chunk
    if n_bytes not in (0, len(codecs.BOM_UTF8)):
        yield separator


def select_records(scan_df: DataFrame) -> DataFrame:
    """Return the valid records, with their main headers as columns. Revisit records have an empty ``payload``."""
    headers = col("headers")
    return scan_df.filter("gap_reason IS NULL").select(
        "file",
        "offset",
        "length",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        headers["warc-target-uri"].alias("url"),
        "headers",
        "payload",
    )


def select_gaps(scan_df: DataFrame) -> DataFrame:
    """Return the quarantine log: the location, failure reason and raw bytes of each gap."""
    gaps = scan_df.filter("gap_reason IS NOT NULL")
    return gaps.selectExpr(
        "file", "offset", "length", "gap_reason AS reason", "payload AS content"
    )


def resolve_revisits(
    records: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add columns from the record that stores the payload: the original for a revisit, otherwise the record itself.

    ``column_mapping`` maps lowercase output names to columns of ``records``. The new columns are null for a revisit
    whose original is missing. Only revisits are joined, with salting for skewed join keys.
    """
    rows = nest_row(
        records, **{name: quoted_col(source) for name, source in column_mapping.items()}
    )
    is_revisit = col("row.record_type") == "revisit"
    originals = rows.filter(~is_revisit)
    originals_by_id = originals.select(
        col("row.record_id").alias("link"), *column_mapping
    ).dropDuplicates(["link"])
    salt_source = xxhash64("row.file", "row.offset", "row.record_id").alias("scatter")
    revisits = rows.filter(is_revisit).select(
        "row", col("row.original_id").alias("link"), salt_source
    )
    resolved = salted_join(
        revisits, originals_by_id, ["link"], "scatter", "left"
    ).select(*rows.columns)
    return unnest_row(originals.unionByName(resolved), *column_mapping)
