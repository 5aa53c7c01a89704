"""File writes and byte-range reads for Spark tasks, on any file system that Arrow supports."""

import re
import uuid
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


class TaskFolder:
    """Task-side access to a shared folder, identified by its fully qualified Hadoop path."""

    def __init__(self, path: str):
        if path.startswith("file:"):
            self._system = fs.LocalFileSystem()
            self._root = path.removeprefix("file:")
        else:
            uri = quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
            self._system, self._root = fs.FileSystem.from_uri(uri)
        self._open = lru_cache(maxsize=16)(self._system.open_input_file)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing, without inferring compression from its extension."""
        path = f"{self._root}/{name}"
        self._system.create_dir(path.rpartition("/")[0])
        return self._system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range from a file, or the whole file by default."""
        file = self._open(f"{self._root}/{name}")
        return file.read_at(file.size() - offset if length is None else length, offset)


def attempt_file_name(subfolder: str) -> str:
    """Generate a file name that is unique across all tasks and task attempts.

    This keeps failed or speculative attempts from corrupting the output. Their files are never
    read, because only the attempt that Spark commits reports its file names.
    """
    return f"{subfolder}/{uuid.uuid4().hex}"
