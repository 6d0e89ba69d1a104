"""Multi-member gzip files in a folder shared by all executors. Each member can be read independently by byte range."""

import gzip
import hashlib
import uuid
from typing import NamedTuple

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

COMPRESSION_LEVEL = 5
_WRITE_BUFFER_BYTES = 1 << 20


class ByteRange(NamedTuple):
    offset: int
    length: int


class Folder:
    """A per-task folder handle. The most recently read file stays open until the ``with`` block exits."""

    def __init__(self, location: str):
        if location.startswith("file:"):
            self.file_system = LocalFileSystem()
            self.path = "/" + location.removeprefix("file:").lstrip("/")
        else:
            # Hadoop and Arrow use different URI schemes for S3.
            self.file_system, self.path = FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )
        self._open: dict[str, NativeFile] = {}

    def __enter__(self) -> "Folder":
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def read_member(self, file_name: str, offset: int, length: int) -> bytes:
        if file_name not in self._open:
            self._close()
            self._open[file_name] = self.file_system.open_input_file(
                f"{self.path}/{file_name}"
            )
        return gzip.decompress(self._open[file_name].read_at(length, offset))

    def _close(self) -> None:
        while self._open:
            self._open.popitem()[1].close()


class MemberFileWriter:
    """Writes gzip members to a hidden temporary file, then renames it using its content hash once it is complete.

    A failed task therefore leaves no visible partial file, and a retry never changes a file whose byte ranges were
    reported by an earlier attempt.
    """

    def __init__(self, folder: Folder):
        self.size = 0
        self._folder = folder
        self._digest = hashlib.sha256()
        self._hidden = f"{folder.path}/.{uuid.uuid4().hex}.open"
        folder.file_system.create_dir(folder.path)
        self._stream = folder.file_system.open_output_stream(
            self._hidden, None, _WRITE_BUFFER_BYTES
        )

    def append(self, content: bytes) -> ByteRange:
        member = gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return ByteRange(self.size - len(member), len(member))

    def publish(self, extension: str) -> str:
        self._stream.close()
        file_name = f"part-{TaskContext.get().partitionId():05}-{self._digest.hexdigest()[:24]}.{extension}"
        self._folder.file_system.move(self._hidden, f"{self._folder.path}/{file_name}")
        return file_name
