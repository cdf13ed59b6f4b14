"""Files of gzip members, each of which can be fetched by its byte range alone. Used inside tasks."""

from __future__ import annotations

import posixpath
import re
import zlib
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

READ_AHEAD_BYTES = 4 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class GzipMemberWriter:
    """Writes a file that appears under its name only when complete.

    A task that runs again writes the same bytes under the same name, so it does not matter which attempt wins.
    """

    def __init__(self, folder: str, name: str):
        self._system, path = _locate(folder)
        self._target = posixpath.join(path, name)
        self._draft = posixpath.join(path, f".{uuid4().hex}.draft")
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member; returns its offset and length."""
        packer = zlib.compressobj(wbits=_GZIP_WBITS)
        member = packer.compress(content) + packer.flush()
        self._stream.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __enter__(self) -> GzipMemberWriter:
        return self

    def __exit__(self, failure, *_) -> None:
        self._stream.close()
        if failure is None:
            self._system.move(self._draft, self._target)


class GzipMemberReader:
    """Range reads in the files of a folder. Members asked for in file order share one request."""

    def __init__(self, folder: str):
        self._system, self._path = _locate(folder)
        self._name = self._next = None
        self._start, self._buffer = 0, b""

    def read(self, file: str, offset: int, length: int) -> bytes:
        """The content of one member."""
        if (
            file != self._name
            or offset < self._start
            or offset + length > self._start + len(self._buffer)
        ):
            ahead = (
                READ_AHEAD_BYTES if (file, offset) == (self._name, self._next) else 0
            )
            with self._system.open_input_file(
                posixpath.join(self._path, file)
            ) as stream:
                self._name, self._start, self._buffer = (
                    file,
                    offset,
                    stream.read_at(length + ahead, offset),
                )
        self._next = offset + length
        return zlib.decompress(
            self._buffer[offset - self._start : self._next - self._start], _GZIP_WBITS
        )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop URI, which is not percent-encoded and has its own name for S3."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
