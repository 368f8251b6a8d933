"""WARC 1.1 record serialization and executor-side I/O for multi-member gzip files."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple, Self
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = 31
_READ_BYTES = 2**16
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: header fields, HTTP header and payload."""

    fields: Mapping[str, str | None]
    http_header: bytes = b""
    payload: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse one uncompressed record, lowercasing its field names."""
        header, _, rest = content.partition(_BLANK_LINE)
        fields = parse_header_fields(header)
        if not header.startswith(b"WARC/") or len(rest) < int(fields["content-length"]):
            raise ValueError("not a whole WARC record")
        block = rest[: int(fields["content-length"])]
        if not fields.get("content-type", "").startswith("application/http"):
            return cls(fields, b"", block)
        http_header, _, payload = block.partition(_BLANK_LINE)
        return cls(fields, http_header, payload)

    def format(self) -> bytes:
        """Serialize the record to uncompressed bytes, omitting fields set to ``None``."""
        block = (self.http_header and self.http_header + _BLANK_LINE) + self.payload
        lines = [
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
        return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict with lowercase keys, skipping the first line."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def base32_sha1(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_members(
    folder: str, suffix: str, members: Iterable[bytes]
) -> tuple[str, list[int]]:
    """Write a multi-member gzip file and return its name and member offsets.

    The last offset is the file size. Data is written to a hidden temporary file, which is renamed
    to its content hash once complete. A failed task therefore leaves no visible file, and retries
    are idempotent.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}"
    digest = hashlib.sha1()
    offsets = [0]
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for member in members:
            compressed = zlib.compress(member, wbits=_GZIP_WBITS)
            stream.write(compressed)
            digest.update(compressed)
            offsets.append(offsets[-1] + len(compressed))
    file_name = digest.hexdigest() + suffix
    file_system.move(temp_path, f"{path}/{file_name}")
    return file_name, offsets


def open_file(folder: str, file_name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{file_name}")


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a single range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def scan_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while offset < file.size():
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive is cut off in the record at byte {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            buffer = decompressor.unused_data
        end = file.tell() - len(buffer)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
