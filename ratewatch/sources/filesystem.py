"""Driver-side file operations on any file system accessible to the Spark session.

Only file names, header lines and small control files go through this module. Data is always read
and written on the executors.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark ignores names that start with "_" or "." or end in "._COPYING_", and Hadoop cannot address
# names containing ":" or a backslash. A "%" is escaped only if it looks like an escape sequence.
_ESCAPE = "%(25|2E|3A|5C|5F)"
_NEEDS_ESCAPE = rf"\A[_.]|[:\\]|\.(?=_COPYING_\Z)|(?={_ESCAPE})%"

# Matches part files, their checksums, and Spark committers' marker files and staging directories.
_SPARK_OUTPUT_GLOB = "{part-,.part-,_,._,.spark-}*"


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or the upstream job has not finished writing it."""


@dataclass(frozen=True)
class FileInfo:
    """Metadata for a single file. ``uri`` matches the format of Spark's ``_metadata.file_path``."""

    name: str
    path: str
    uri: str
    n_bytes: int
    modified_at: int


def is_safe_file_name(name: str) -> bool:
    return name not in ("", ".", "..") and "/" not in name


def stored_name(name: str) -> str:
    """Escape a file name so that Spark can read the file. Most names are unchanged."""
    return re.sub(_NEEDS_ESCAPE, lambda match: f"%{ord(match[0]):02X}", name)


def unescape_file_name(escaped_name: str) -> str:
    return re.sub(_ESCAPE, lambda match: chr(int(match[1], 16)), escaped_name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the session's Hadoop file systems, resolved per path."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, jpath = self._locate(path)
        return fs.exists(jpath)

    def is_folder(self, path: str) -> bool:
        fs, jpath = self._locate(path)
        return fs.isDirectory(jpath)

    def make_folder(self, path: str) -> None:
        fs, jpath = self._locate(path)
        fs.mkdirs(jpath)

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary path under ``parent`` for staging files before a rename.

        Anything left at that path is deleted when the context exits.
        """
        path = f"{parent}/.scratch-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            fs, jpath = self._locate(path)
            fs.delete(jpath, True)

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        fs, jpath = self._locate(path)
        return fs.makeQualified(jpath).toString()

    def modified_at(self, path: str) -> int | None:
        fs, jpath = self._locate(path)
        return (
            fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else None
        )

    def files_in(self, directory: str) -> dict[str, FileInfo]:
        """List files non-recursively, including hidden ones. Empty if the directory is missing."""
        return {file.name: file for file in self._listed(directory)}

    def any_part(self, path: str) -> str:
        """Return the first non-empty part file, or else ``path`` itself. Files are listed lazily."""
        parts = (
            file
            for file in self._listed(path)
            if file.n_bytes and file.name[0] not in "_."
        )
        return next((part.path for part in parts), path)

    def holds_more_than_a_table(self, path: str) -> bool:
        """Return whether the path is a directory containing anything other than Spark output."""
        fs, jpath = self._locate(path)
        if not fs.isDirectory(jpath):
            return False
        spark_outputs = fs.globStatus(
            self._path(f"{escape_glob(path)}/{_SPARK_OUTPUT_GLOB}")
        )
        return len(fs.listStatus(jpath)) > len(spark_outputs)

    def first_line(self, path: str) -> str:
        """Return the first non-empty line of an optionally compressed UTF-8 file, or '' if none."""
        fs, jpath = self._locate(path)
        codecs = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._conf
        )
        codec = codecs.getCodec(jpath)
        with closing(fs.open(jpath)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            lines = iter(self._java("java.io.BufferedReader")(reader).readLine, None)
            return next(
                filter(None, (line.removeprefix(_BYTE_ORDER_MARK) for line in lines)),
                "",
            )

    def write_line(self, path: str, line: str) -> None:
        self.write_bytes(path, line.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file under a hidden name first, so it is never seen half-written."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        fs, jpath = self._locate(temp_path)
        with closing(fs.create(jpath)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. A file overwrites any existing file at the destination."""
        fs, jpath = self._locate(destination)
        if not fs.exists(jpath):
            if not fs.rename(self._path(source), jpath):
                raise OSError(f"Could not move {source} to {destination}")
            return
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        overwrite = self._gateway.new_array(rename_option, 1)
        overwrite[0] = rename_option.OVERWRITE
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.rename(fs, self._path(source), jpath, overwrite)

    def can_concat(self, path: str) -> bool:
        """Return whether files can be concatenated without copying data through this process."""
        fs, jpath = self._locate(path)
        # The local file system also supports concat, but implements it as a client-side copy.
        is_local = fs.getUri().getScheme() == "file"
        return not is_local and fs.hasPathCapability(
            jpath, "fs.capability.paths.concat"
        )

    def concat(self, path: str, parts: Sequence[str]) -> None:
        """Concatenate non-empty part files into a new file in the same directory.

        The file system may delete the part files in the process.
        """
        fs, jpath = self._locate(path)
        # Start with an empty target, since some file systems append to it and others overwrite it.
        fs.create(jpath, False).close()
        sources = self._gateway.new_array(self._path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = self._path(part)
        fs.concat(jpath, sources)

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)

    def _locate(self, path: str):
        jpath = self._path(path)
        fs = jpath.getFileSystem(self._conf)
        # Bypass local checksum sidecar files, which go stale when a file is replaced manually.
        if fs.getUri().getScheme() == "file":
            fs = self._java("org.apache.hadoop.fs.RawLocalFileSystem")()
            fs.initialize(fs.getUri(), self._conf)
        return fs, jpath

    def _listed(self, path: str) -> Iterator[FileInfo]:
        fs, jpath = self._locate(path)
        if not fs.exists(jpath):
            return
        statuses = fs.listStatusIterator(jpath)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile():
                file_path = status.getPath().toString()
                uri = self._path(file_path).toUri().toString()
                size_and_mtime = status.getLen(), status.getModificationTime()
                yield FileInfo(
                    file_path.rpartition("/")[2], file_path, uri, *size_and_mtime
                )
