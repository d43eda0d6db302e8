"""Encode and decode compressed WARC files (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 15
MAX_HEADER_BYTES = 1 << 24

_INFLATE_BYTES = 1 << 20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record and the ``offset`` of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class CorruptMemberError(Exception):
    """Raised when a gzip member cannot be decompressed or does not contain complete records."""


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting null headers and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WINDOW
    )


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield the records of a seekable file in order, keeping only one in memory at a time.

    A record with a digest mismatch has its ``problem`` set. A corrupt member yields a record with only ``offset``
    and ``problem`` set, and reading resumes at the next gzip header.
    """
    offset, buffer = 0, b""
    while buffer := buffer or file.read(READ_BYTES):
        reader = _GzipMemberReader(file, buffer)
        try:
            while not reader.is_exhausted():
                headers, block = _read_record(reader, max_record_bytes)
                yield Record(offset, headers, *_verify_payload(headers, block))
        except CorruptMemberError as error:
            yield Record(offset, {}, None, str(error))
            buffer = _skip_to_member(file, offset + 1)
        else:
            buffer = reader.unused()
        offset = file.tell() - len(buffer)


class _GzipMemberReader:
    """A reader that decompresses a single gzip member on demand."""

    def __init__(self, file: BinaryIO, unread: bytes) -> None:
        self._file, self._unread = file, unread
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._content = bytearray()

    def is_exhausted(self) -> bool:
        while not self._content and not self._inflater.eof:
            self._inflate()
        return not self._content

    def take(self, size: int) -> bytes:
        while len(self._content) < size:
            self._inflate()
        chunk = bytes(self._content[:size])
        del self._content[:size]
        return chunk

    def take_header(self) -> bytes:
        while (end := self._content.find(_BLANK_LINE)) < 0:
            if len(self._content) > MAX_HEADER_BYTES:
                raise CorruptMemberError("the header does not end")
            self._inflate()
        return self.take(end + len(_BLANK_LINE))[:end]

    def unused(self) -> bytes:
        """Return the bytes read from the file past the end of the member."""
        return self._inflater.unused_data

    def _inflate(self) -> None:
        if self._inflater.eof:
            raise CorruptMemberError("the record is longer than its gzip member")
        compressed = self._unread or self._file.read(READ_BYTES)
        try:
            inflated = self._inflater.decompress(compressed, _INFLATE_BYTES)
        except zlib.error as error:
            raise CorruptMemberError(f"corrupt gzip data: {error}") from error
        if not (compressed or inflated or self._inflater.eof):
            raise CorruptMemberError("the file ends inside a gzip member")
        self._content += inflated
        self._unread = self._inflater.unconsumed_tail


def _read_record(
    reader: _GzipMemberReader, max_record_bytes: int
) -> tuple[dict[str, str], bytes]:
    header_text = reader.take_header().decode(errors="replace")
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise CorruptMemberError("not a WARC header with a Content-Length")
    if float(length) > max_record_bytes:
        raise CorruptMemberError(f"the record is longer than {max_record_bytes} bytes")
    block = reader.take(int(length))
    if reader.take(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptMemberError("the block does not end at its Content-Length")
    return headers, block


def _skip_to_member(file: BinaryIO, start: int) -> bytes:
    """Scan from ``start`` to the next gzip header and return the buffered bytes beginning at that header."""
    file.seek(start)
    buffer = b""
    while (header_pos := buffer.find(_GZIP_MAGIC)) < 0:
        if not (chunk := file.read(READ_BYTES)):
            return b""
        buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
    return buffer[header_pos:]


def _verify_payload(headers: dict[str, str], block: bytes) -> tuple[bytes, str | None]:
    """Return the block without its HTTP header, along with any digest error.

    The payload digest of a revisit is not checked because it describes another record's payload.
    """
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(block, headers.get("warc-block-digest")):
        return payload, "wrong block digest"
    if headers.get("warc-type") != "revisit" and not _digest_matches(
        payload, headers.get("warc-payload-digest")
    ):
        return payload, "wrong payload digest"
    return payload, None


def _digest_matches(content: bytes, expected: str | None) -> bool:
    """Return whether ``expected`` is None or matches the content's digest (``algorithm:value``, base32 or hex)."""
    if expected is None:
        return True
    algorithm, _, value = expected.replace("-", "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
