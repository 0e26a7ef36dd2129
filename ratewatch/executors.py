"""Helpers for running Python code on Spark executors."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import pyarrow.fs
from pyspark.sql import SparkSession

from ratewatch.sources.filesystem import FileSystem
from ratewatch.workspace import resolve_output_folder


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, even if the executors do not have it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_python_files(files("ratewatch"), "ratewatch"):
            archive.writestr(name, source)
    path = f"{resolve_output_folder(spark)}.zip"
    FileSystem(spark).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    path = re.sub(r"^file:(//)?", "", path)
    if not re.match(r"\w+:", path):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _iter_python_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_python_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()
