"""Parse the bytes of a single archive, recovering from corruption.

An archive is a sequence of gzip members or uncompressed records. Each must pass every applicable check: the gzip
checksum, the header syntax, the declared length and trailing blank lines, and the digests. After a failure, the
scanner resynchronizes by trying each subsequent gzip signature or version line until one passes. The skipped
bytes are reported as a gap, so every byte of the file belongs to a valid member, a valid record or a gap.

The archive is streamed and only the current record is buffered, so files can be any size. This also applies to
a file gzipped as a single member, as long as it is intact and its records have block digests.
"""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_CANDIDATE_START = re.compile(re.escape(_GZIP_SIGNATURE) + b"|" + _VERSION_LINE.pattern)
_HEADER_LINE = re.compile(rb"([\w-]++):((?:[^\r\n]++|\r\n[ \t])*+)\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 1 << 13
_MAX_SIGNATURE_BYTES = len(b"WARC/0.18\r\n")

# Allow for accidentally re-gzipped archives, but cap the depth: a crafted member can decompress to itself forever.
_MAX_NESTING = 4

# A corrupt single-record member can yield that record plus a gap. More items imply a multi-record member.
_SHARED_MEMBER_MIN_ITEMS = 3

# Maximum gap size. Longer corrupt ranges are reported as consecutive gaps.
GAP_BYTES = 1 << 22


class Record(NamedTuple):
    """A valid record, with its byte range in the file (or that of its gzip member). Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """An unreadable byte range, with the first check that failed in it."""

    offset: int
    length: int
    reason: str
    content: bytes


class _ParseResult(NamedTuple):
    """Items ready to emit, and the number of bytes that can be discarded from the start of the window."""

    length: int
    items: list[Record | Gap]


class _CorruptDataError(Exception):
    """Raised when a gzip member or record fails validation."""


class _StreamBuffer:
    """A sliding window over a byte stream, starting at ``offset`` and filled on demand."""

    def __init__(self, chunks: Iterable[bytes], n_bytes: float):
        self.chunks, self.n_bytes = iter(chunks), n_bytes
        self.data, self.offset = bytearray(), 0

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes and return True on success. Read nothing if that would exceed ``n_bytes``."""
        if self.offset + size > self.n_bytes:
            return False
        while len(self.data) < size and (chunk := next(self.chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def peek(self, position: int, size: int) -> bytearray:
        """Return up to ``size`` bytes from an absolute stream position without consuming them."""
        start = position - self.offset
        self.fill(min(start + size, self.n_bytes - self.offset))
        return self.data[start : start + size]

    def advance(self, size: int) -> None:
        del self.data[:size]
        self.offset += size


class _GzipMember:
    """The gzip member at the start of a window. The last compressed chunk read spans ``step_start`` to ``end``."""

    def __init__(self, window: _StreamBuffer):
        self.window, self.failure = window, None
        self.start = self.step_start = self.end = window.offset

    def content(self) -> Iterator[bytes]:
        """Yield decompressed chunks. If the member is corrupt or truncated, set ``failure`` to the reason."""
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof and (
            chunk := self.window.peek(self.end, _INFLATE_CHUNK_BYTES)
        ):
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                self.failure = "corrupt gzip member"
                return
            self.step_start, self.end = self.end, self.end + len(chunk) - len(
                decompressor.unused_data
            )
            yield decompressed
        if not decompressor.eof:
            self.failure = "truncated gzip member"

    def placed(self, items: list[Record | Gap]) -> list[Record | Gap]:
        return [
            item._replace(offset=self.start, length=self.end - self.start)
            for item in items
        ]


def scan(
    chunks: Iterable[bytes], n_bytes: float, depth: int = 0
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of an archive of at most ``n_bytes`` in offset order, regardless of chunking."""
    window, skipped, reason = _StreamBuffer(chunks, n_bytes), bytearray(), None

    def flush_gaps(min_bytes: int) -> Iterator[Gap]:
        while len(skipped) >= min_bytes:
            content = bytes(skipped[:GAP_BYTES])
            yield Gap(window.offset - len(skipped), len(content), reason, content)
            del skipped[:GAP_BYTES]

    while window.fill(1):
        is_gzip = window.peek(window.offset, _MAX_SIGNATURE_BYTES).startswith(
            _GZIP_SIGNATURE
        )
        try:
            for length, items in (
                _read_member(window, depth) if is_gzip else [_read_record(window)]
            ):
                yield from flush_gaps(min_bytes=1)
                yield from items
                window.advance(length)
                reason = None
        except _CorruptDataError as error:
            reason, length = reason or str(error), _find_candidate_start(window.data)
            skipped += window.data[:length]
            window.advance(length)
            yield from flush_gaps(min_bytes=GAP_BYTES)
    yield from flush_gaps(min_bytes=1)


def _find_candidate_start(data: bytearray) -> int:
    """Find the next gzip signature or version line, or else the trailing bytes that could be the start of one."""
    candidate = _CANDIDATE_START.search(data, 1)
    return (
        candidate.start() if candidate else max(1, len(data) - _MAX_SIGNATURE_BYTES + 1)
    )


def _read_member(window: _StreamBuffer, depth: int) -> Iterator[_ParseResult]:
    """Yield the records and gaps in a gzip member, each with the byte range of the member read so far.

    Items are buffered until the gzip checksum is verified. In a multi-record member, records with a block digest
    are emitted immediately, which bounds memory and preserves the records before a truncation. After corruption,
    scanning resumes at the chunk in which the last such record ended, because the next member may start there.
    """
    if depth >= _MAX_NESTING:
        raise _CorruptDataError("gzip members nested too deeply")
    member, pending = _GzipMember(window), []
    parsed = (
        (item, member.step_start)
        for item in scan(member.content(), math.inf, depth + 1)
    )
    lookahead = list(islice(parsed, _SHARED_MEMBER_MIN_ITEMS))
    for item, chunk_start in chain(lookahead, parsed):
        is_record = isinstance(item, Record)
        # Data truncated by a decompression failure is reported as part of the member's own gap.
        can_emit_early = _has_block_digest(item) if is_record else not member.failure
        if can_emit_early and len(lookahead) == _SHARED_MEMBER_MIN_ITEMS:
            yield _ParseResult(
                chunk_start - window.offset if is_record and not pending else 0,
                member.placed([item]),
            )
        else:
            pending.append(item)
    if member.failure:
        raise _CorruptDataError(member.failure)
    yield _ParseResult(member.end - window.offset, member.placed(pending))


def _read_record(window: _StreamBuffer) -> _ParseResult:
    headers, block_start = _read_headers(window)
    block_end = block_start + int(headers["content-length"])
    length = block_end + len(_BLANK_LINE)
    if not (window.fill(length) and window.data.startswith(_BLANK_LINE, block_end)):
        raise _CorruptDataError("wrong content length")
    block = bytes(window.data[block_start:block_end])
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )

    _verify_digest(headers.get("warc-block-digest", ""), block, "wrong block digest")
    # The payload digest covers the complete content, before any transfer encoding.
    is_complete = headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if is_complete and b"\ntransfer-encoding:" not in http_head.lower():
        _verify_digest(
            headers.get("warc-payload-digest", ""), payload, "wrong payload digest"
        )
    return _ParseResult(length, [Record(window.offset, length, headers, payload)])


def _read_headers(window: _StreamBuffer) -> tuple[dict[str, str], int]:
    data = window.data
    line = _VERSION_LINE.match(data)
    if not line:
        raise _CorruptDataError("no version line")
    headers, position = {}, line.end()
    search_start = 0
    while data.find(_BLANK_LINE, search_start) < 0:
        search_start = len(data) - len(_BLANK_LINE)
        if not window.fill(len(data) + 1):
            raise _CorruptDataError("malformed header")
    while line := _HEADER_LINE.match(data, position):
        name = line[1].decode().lower()
        position = line.end()
        # A truncated header runs into the next record's. Reject duplicate required fields to avoid merging the two.
        if name in headers and name in _REQUIRED_HEADERS:
            raise _CorruptDataError("malformed header")
        headers[name] = line[2].replace(b"\r\n", b"").strip().decode(errors="replace")
    is_complete = (
        data.startswith(b"\r\n", position) and _REQUIRED_HEADERS <= headers.keys()
    )
    if not is_complete or not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptDataError("malformed header")
    return headers, position + 2


def _split_digest(digest_header: str) -> tuple[str, str]:
    algorithm, _, value = digest_header.lower().replace("-", "").partition(":")
    return algorithm, value


def _has_block_digest(record: Record) -> bool:
    return (
        _split_digest(record.headers.get("warc-block-digest", ""))[0]
        in _DIGEST_ALGORITHMS
    )


def _verify_digest(digest_header: str, content: bytes, reason: str) -> None:
    """Verify a hex or base32 digest. Skip the check if the digest is missing or its algorithm is unknown."""
    algorithm, expected = _split_digest(digest_header)
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptDataError(reason)
