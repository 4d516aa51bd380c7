"""Serialize WARC records and recover the valid records from a corrupt file."""

import base64
import contextlib
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START_PATTERN = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE_PATTERN.pattern)
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
READ_BYTES = 8192
# A record start marker that spans two reads has at most this many bytes in the first.
OVERLAP_BYTES = len(b"WARC/1.1\r\n") - 1
# Gzip members with more content are decompressed again instead of being buffered during validation.
MAX_BUFFERED_MEMBER_BYTES = 2**24
TRUNCATED_MEMBER = "truncated gzip member"
CORRUPT_MEMBER = "corrupt gzip member"
# Records with a larger header or block are rejected unread. Such a block would not fit in a row.
MAX_HEADER_BYTES, MAX_BLOCK_BYTES = 2**24, 2**30


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


class DigestMismatchError(CorruptRecordError):
    """Raised when a record ending at `end` fails only a digest check.

    WARC content embedded in its payload must not be parsed as separate records.
    """

    def __init__(self, reason: str, end: int):
        super().__init__(reason)
        self.end = end


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes
    payload_digest: str | None


@dataclass(frozen=True)
class Span:
    """The byte range [`start`, `end`) of a record or a gap of corrupt data.

    All spans within one gzip member share its `start` and `member_end`. The last span covers the
    member's bytes, and the others have zero length.
    """

    start: int
    end: int
    records: list[Record]
    damage: str | None = None
    member_end: int | None = None


def sha1_base32(data: bytes) -> str:
    return encode_base32(hashlib.sha1(data).digest())


def format_record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """Serialize a record, omitting `None` fields and adding the digest and length of `block`."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in (fields | block_fields).items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def salvage(file: BinaryIO, start: int, stop: int) -> Iterator[Span]:
    """Lazily yield contiguous spans from `start` until one reaches `stop`.

    When validation fails, a gap extends to the next gzip member or version line that passes all
    checks, or to the end of the file. Inside a gzip member, which may be of any size, it extends to
    the next valid record in the decompressed content. The search skips over a record with a valid
    length, since its payload may embed other records.
    """
    while start < stop:
        try:
            for span in _read_spans(file, start):
                yield span
                start = span.end
        except CorruptRecordError as error:
            resume_offset = (
                error.end if isinstance(error, DigestMismatchError) else start + 1
            )
            gap = Span(
                start, _find_next_valid_offset(file, resume_offset), [], str(error)
            )
            yield gap
            start = gap.end


def _find_next_valid_offset(file: BinaryIO, offset: int) -> int:
    while True:
        file.seek(offset)
        data = file.read(READ_BYTES + OVERLAP_BYTES)
        for match in RECORD_START_PATTERN.finditer(data):
            try:
                return next(_read_spans(file, offset + match.start())).start
            except DigestMismatchError as error:
                offset = error.end
                break
            except CorruptRecordError:
                continue
        else:
            if len(data) <= READ_BYTES:
                return offset + len(data)
            offset += READ_BYTES


def _read_spans(file: BinaryIO, start: int) -> Iterator[Span]:
    """Yield the spans of the uncompressed record or gzip member at `start`.

    Raises `CorruptRecordError` when a gap must follow.
    """
    file.seek(start)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        file.seek(start)
        record = _read_record(file)
        yield Span(start, file.tell(), [record])
        return

    member = _GzipMember(file, start)
    end, items = member.salvage()
    for item, next_item in itertools.pairwise(itertools.chain(items, [None])):
        records, gap_reason = ([item], None) if isinstance(item, Record) else ([], item)
        yield Span(start, start if next_item else end, records, gap_reason, end)
    if member.damage:
        raise CorruptRecordError(member.damage)


class _GzipMember:
    """A gzip member whose CRC and length are validated before any record is read."""

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._start = start
        self._end = start
        self.damage: str | None = None
        chunks, size = [], 0
        try:
            for chunk, self._end in self._inflate():
                size += len(chunk)
                if size <= MAX_BUFFERED_MEMBER_BYTES:
                    chunks.append(chunk)
        except CorruptRecordError as error:
            self.damage = str(error)
        self._held = (
            chunks if size <= MAX_BUFFERED_MEMBER_BYTES and not self.damage else None
        )

    def salvage(self) -> tuple[int, Iterator[Record | str]]:
        """Return the end offset of the recoverable bytes, and their records and gap reasons.

        A corrupt member is recoverable up to its last valid record, unless that record is its
        entire content. Raises `CorruptRecordError` if no record can be recovered.
        """
        if not self.damage:
            items = (item for item, _ in self._items())
            head = list(itertools.islice(items, 2))
            if not any(isinstance(item, Record) for item in head):
                raise CorruptRecordError(head[0] if head else "no version line")
            return self._end, itertools.chain(head, items)

        item_count = usable_count = usable_size = 0
        for item_count, (item, end) in enumerate(self._items(), 1):
            if isinstance(item, Record):
                usable_count, usable_size = item_count, end
        if not usable_count or item_count == 1:
            raise CorruptRecordError(self.damage)
        items = (item for item, _ in itertools.islice(self._items(), usable_count))
        return self._offset_of(usable_size - 1), items

    def _items(self) -> Iterator[tuple[Record | str, int]]:
        return _DecompressedStream(self._held or self._pieces()).items(
            self.damage == CORRUPT_MEMBER
        )

    def _pieces(self) -> Iterator[bytes]:
        with contextlib.suppress(CorruptRecordError):
            yield from (chunk for chunk, _ in self._inflate(bytewise_from=self._end))

    def _offset_of(self, position: int) -> int:
        """Return the offset of the compressed byte that produces the content byte at `position`."""

        def find_chunk_start(bytewise_from: int) -> int:
            size, offset = 0, self._start
            for chunk, end in self._inflate(bytewise_from):
                if (size := size + len(chunk)) > position:
                    break
                offset = end
            return offset

        return find_chunk_start(min(find_chunk_start(self._end), self._end))

    def _inflate(self, bytewise_from: int | None = None) -> Iterator[tuple[bytes, int]]:
        """Yield decompressed chunks, each with the file offset consumed so far.

        A failed decompression call returns no output, so the data just before a corruption can only
        be recovered by reading byte by byte.
        """
        decompressor = zlib.decompressobj(wbits=31)
        offset = self._start
        while not decompressor.eof:
            self._file.seek(offset)
            is_bytewise = bytewise_from is not None and offset >= bytewise_from
            if not (data := self._file.read(1 if is_bytewise else READ_BYTES)):
                raise CorruptRecordError(TRUNCATED_MEMBER)
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                raise CorruptRecordError(CORRUPT_MEMBER) from None
            offset += len(data) - len(decompressor.unused_data)
            yield chunk, offset


class _DecompressedStream:
    """A file-like view of decompressed bytes, buffered only from the start of the current record."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._held = bytearray()
        self._dropped = self._at = 0

    def items(self, require_digest: bool) -> Iterator[tuple[Record | str, int]]:
        """Yield each valid record with its end offset, and each gap reason with its start offset."""
        is_in_gap = False
        while self._held or self._extend():
            try:
                record = _read_record(self)
            except CorruptRecordError as error:
                if not is_in_gap:
                    yield str(error), self._dropped
                is_in_gap = True
                self._drop(
                    error.end - self._dropped
                    if isinstance(error, DigestMismatchError)
                    else 1
                )
                self._skip_to_version_line()
                continue
            is_verified = not require_digest or _has_verifiable_digest(record)
            if is_verified:
                self._drop(self._at)
                yield record, self._dropped
            else:
                if not is_in_gap:
                    yield CORRUPT_MEMBER, self._dropped
                self._drop(self._at)
            is_in_gap = not is_verified

    def read(self, size: int) -> bytes:
        while len(self._held) < self._at + size and self._extend():
            pass
        data = bytes(memoryview(self._held)[self._at : self._at + size])
        self._at += len(data)
        return data

    def tell(self) -> int:
        return self._dropped + self._at

    def readline(self, limit: int) -> bytes:
        search_start, stop = self._at, self._at + limit
        while (newline_index := self._held.find(b"\n", search_start, stop)) < 0:
            search_start = len(self._held)
            if search_start >= stop or not self._extend():
                return self.read(limit)
        return self.read(newline_index + 1 - self._at)

    def _skip_to_version_line(self) -> None:
        while not (match := VERSION_LINE_PATTERN.search(self._held)):
            self._drop(max(len(self._held) - OVERLAP_BYTES, 0))
            if not self._extend():
                break
        self._drop(match.start() if match else len(self._held))

    def _extend(self) -> bool:
        self._held += (chunk := next(self._pieces, b""))
        return bool(chunk)

    def _drop(self, size: int) -> None:
        del self._held[:size]
        self._dropped, self._at = self._dropped + size, 0


def _has_verifiable_digest(record: Record) -> bool:
    """Return whether a record's own digest verifies it, for when its gzip member's CRC does not."""
    block_digest, payload_digest = (
        record.fields.get(f"warc-{part}-digest", "") for part in ("block", "payload")
    )
    prefixes = tuple(f"{algorithm}:" for algorithm in DIGEST_ALGORITHMS)
    return block_digest.lower().startswith(prefixes) or (
        payload_digest.lower().startswith(prefixes)
        and _matches_digest(record.payload, payload_digest)
    )


def _read_record(file: BinaryIO) -> Record:
    fields = _read_header(file)
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length):
        raise CorruptRecordError("bad content length")
    if int(length) > MAX_BLOCK_BYTES:
        raise CorruptRecordError("block too large")
    block = file.read(int(length))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("block does not end where its length says")
    if not _matches_digest(block, fields.get("warc-block-digest")):
        raise _make_digest_error(file, "wrong block digest")

    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    declared_digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        return Record(
            fields, payload, declared_digest and declared_digest.removeprefix("sha1:")
        )
    # For chunked or truncated bodies, writers may compute the digest over bytes other than those stored.
    is_verbatim = (
        b"transfer-encoding" not in http_headers.lower()
        and "warc-truncated" not in fields
    )
    if is_verbatim and not _matches_digest(payload, declared_digest):
        raise _make_digest_error(file, "wrong payload digest")
    return Record(fields, payload, sha1_base32(payload))


def _make_digest_error(file: BinaryIO, reason: str) -> CorruptRecordError:
    """Return a `DigestMismatchError` if the record is complete, else a `CorruptRecordError`.

    A truncated record may end on a blank line by chance, so a record only counts as complete when
    it is followed by another record or the end of the file.
    """
    end = file.tell()
    next_bytes = file.read(OVERLAP_BYTES + 1)
    is_complete = not next_bytes or RECORD_START_PATTERN.match(next_bytes)
    return (
        DigestMismatchError(reason, end) if is_complete else CorruptRecordError(reason)
    )


def _read_header(file: BinaryIO) -> dict[str, str]:
    if not VERSION_LINE_PATTERN.fullmatch(file.readline(16)):
        raise CorruptRecordError("no version line")
    fields, name, remaining_bytes = {}, "", MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not text.endswith("\r\n"):
            raise CorruptRecordError(
                "truncated header" if remaining_bytes else "header too large"
            )
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate required field indicates a truncated header running into the next record.
        if not colon or (name in REQUIRED_FIELDS and name in fields):
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if not all(name in fields for name in REQUIRED_FIELDS):
        raise CorruptRecordError("required field missing")
    return fields


def _matches_digest(data: bytes, declared_digest: str | None) -> bool:
    """Return whether `data` matches a base32 or hex digest. Missing or unknown algorithms pass."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == encode_base32(
        digest
    ).lower().rstrip("=")


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
