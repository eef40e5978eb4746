"""Read and write individual Zstandard-compressed WARC 1.1 files in the IIPC `.warc.zst` format.

A file starts with a skippable frame containing a dictionary. Each record follows in its own frame,
compressed with that dictionary, which allows random access while keeping a good compression ratio.
"""

import io
import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import urlsplit
from uuid import uuid4

import zstandard
from pyarrow import fs

SUFFIX = ".warc.zst"
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_LINE_END = b"\r\n"


class CorruptArchive(ValueError):
    """Raised when a file is truncated, is not a WARC file, or fails digest verification."""


def format_digest(sha1_digest: bytes) -> str:
    return f"sha1:{b32encode(sha1_digest).decode()}"


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting headers set to None."""
    digest = format_digest(sha1(block).digest())
    headers = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + 2 * _LINE_END


class ArchiveWriter:
    """Writes an archive to a hidden temporary file and moves it to its final path when complete."""

    def __init__(self, path: str, dictionary: bytes, level: int):
        self._system, self._path = _locate(path)
        self._draft = f"{self._path.rpartition('/')[0]}/.{uuid4().hex}.draft"
        self._file = self._system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        self.size = 0
        self._write(
            struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(dictionary))
            + dictionary
        )

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        offset = self.size
        self._write(self._compressor.compress(record))
        return offset, self.size - offset

    def finish(self) -> None:
        self._file.close()
        self._system.move(self._draft, self._path)

    def _write(self, data: bytes) -> None:
        self._file.write(data)
        self.size += len(data)


def read_records(
    path: str, offset: int | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record, starting at the frame at `offset` if given.

    Header names are lowercased. The dictionary may be uncompressed, compressed or absent. Only one
    record is held in memory at a time.
    """
    filesystem, resolved_path = _locate(path)
    try:
        with filesystem.open_input_file(resolved_path) as file:
            decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
            if offset is not None:
                file.seek(offset)
            stream = io.BufferedReader(_FrameReader(file, decompressor))
            while version_line := stream.readline():
                yield _read_record(version_line, stream)
    except (zstandard.ZstdError, struct.error, KeyError, ValueError) as error:
        raise CorruptArchive(f"{path}: {error}") from error


class _FrameReader(io.RawIOBase):
    """Decompresses consecutive frames. Unlike the `zstandard` reader, it detects truncated frames."""

    def __init__(self, file: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._parts = filter(None, self._decompress(file, decompressor))
        self._ready = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._ready = self._ready or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(self._ready))
        buffer[:size], self._ready = self._ready[:size], self._ready[size:]
        return size

    @staticmethod
    def _decompress(
        file: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        frame, data = None, b""
        while data := data or file.read(1 << 16):
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(data)
            frame, data = (None, frame.unused_data) if frame.eof else (frame, b"")
        if frame:
            raise ValueError("the last frame is cut off")


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    header = file.read(struct.calcsize(_SKIPPABLE_HEADER))
    magic, size = struct.unpack(_SKIPPABLE_HEADER, header)
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(size)
    if len(content) < size:
        raise ValueError("the dictionary is cut off")
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    headers = {}
    while line := stream.readline().rstrip(_LINE_END):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip(" \t")
    block = stream.read(int(headers["content-length"]))
    if stream.read(4) != 2 * _LINE_END:
        raise ValueError("a record does not end where its length says")
    expected_digest = headers.get("warc-block-digest", "")
    if expected_digest.startswith("sha1:") and expected_digest != format_digest(
        sha1(block).digest()
    ):
        raise ValueError("a block does not agree with its digest")
    return headers, block


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(
        path.replace("s3a://", "s3://", 1) if scheme == "s3a" else path
    )
