"""Merge Spark part files into single output files of any size.

Uses native file system concatenation where supported. Otherwise executors stream the bytes, one
task per file, from compressed part files so that the uncompressed text is written only once. Each
output file is then committed with a single rename.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, replace

from ratewatch.executors import locate, ship_package
from ratewatch.session import default_setting
from ratewatch.sources.filesystem import FileSystem

_BUFFER_BYTES = 8 * 1024 * 1024

# Maximum concurrent file writers per task. Beyond this, Spark sorts the remaining lines by file.
_OPEN_FILES = 128


@dataclass(frozen=True)
class FileSize:
    n_lines: int
    n_bytes: int


def write_text_files(
    lines_df: DataFrame, folder: str, names: Sequence[str]
) -> list[FileSize]:
    """Write each ``line`` to the file ``names[file_no]``, ordered by ``line_id`` with nulls first.

    Existing files are overwritten, and files with no lines are created empty. Without a
    ``line_id`` column, lines are written in partition order with no shuffle.
    """
    spark = lines_df.sparkSession
    sort_cols = ("file_no", "line_id")
    if "line_id" in lines_df.columns:
        ordered_df = lines_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        conf_scope = nullcontext()
    else:
        ordered_df = lines_df
        conf_scope = default_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
        )
    fs = FileSystem(spark)
    with conf_scope, fs.scratch_folder(folder) as parts_dir:
        writer = ordered_df.select("file_no", "line").write.partitionBy("file_no")
        compression = "none" if fs.can_concat(parts_dir) else "gzip"
        writer.option("maxRecordsPerFile", 0).text(parts_dir, compression=compression)
        sizes, to_copy = _sizes(lines_df), {}
        for file_no, name in enumerate(names):
            source = f"{parts_dir}/file_no={file_no}"
            if merged_path := _concat_part_files(fs, source):
                fs.move(merged_path, f"{folder}/{name}")
            else:
                to_copy[name] = source
        copy_into(spark, folder, to_copy)
    return [sizes.get(file_no, FileSize(0, 0)) for file_no in range(len(names))]


def copy_into(spark: SparkSession, folder: str, sources: Mapping[str, str]) -> None:
    """Copy ``sources``, a mapping of target file name to source path, into ``folder``.

    A source may be a file or a directory of part files. A missing source produces an empty file.
    """
    if not sources:
        return
    ship_package(spark)
    fs, sc = FileSystem(spark), spark.sparkContext
    with fs.scratch_folder(fs.qualified(folder)) as temp_dir:
        fs.make_folder(temp_dir)
        paths = [fs.qualified(source) for source in sources.values()]
        paths_rdd = sc.parallelize(paths, min(len(paths), sc.defaultParallelism))
        temp_files = paths_rdd.map(
            lambda source: _copy_to_temp_file(source, temp_dir)
        ).collect()
        for name, temp_file in zip(sources, temp_files):
            fs.move(temp_file, f"{folder}/{name}")


def _sizes(lines_df: DataFrame) -> dict[int, FileSize]:
    """Compute sizes per ``file_no``, counting embedded newlines and treating nulls as empty."""
    line = coalesce("line", lit(""))
    n_bytes = octet_length(line) + 1
    n_lines = n_bytes - octet_length(replace(line, lit("\n"), lit("")))
    totals_df = lines_df.groupBy("file_no").agg(F.sum(n_lines), F.sum(n_bytes))
    return {file_no: FileSize(*size) for file_no, *size in totals_df.collect()}


def _concat_part_files(fs: FileSystem, parts_dir: str) -> str | None:
    """Concatenate part files and return the merged path, or None if unsupported or none exist."""
    if not fs.can_concat(parts_dir):
        return None
    files = fs.files_in(parts_dir)
    part_names = sorted(
        (name for name in files if name.startswith("part-")), key=_parse_part_no
    )
    if not part_names:
        return None
    merged_path = f"{parts_dir}/joined"
    fs.concat(merged_path, [files[name].path for name in part_names])
    return merged_path


def _copy_to_temp_file(source: str, folder: str) -> str:
    """Copy ``source`` to a temporary file unique to this task attempt and return its path."""
    temp_file = f"{folder}/{uuid.uuid4().hex}"
    (source_fs, source_path), (target_fs, target_path) = locate(source), locate(
        temp_file
    )
    with target_fs.open_output_stream(target_path) as output_stream:
        for part in _list_sorted_parts(source_fs, source_path):
            # Decompress part files, but copy a single file verbatim regardless of its extension.
            compression = None if part == source_path else "detect"
            with source_fs.open_input_stream(
                part, compression=compression
            ) as input_stream:
                while chunk := input_stream.read(_BUFFER_BYTES):
                    output_stream.write(chunk)
    return temp_file


def _list_sorted_parts(system: pyarrow.fs.FileSystem, path: str) -> list[str]:
    if system.get_file_info(path).is_file:
        return [path]
    children = system.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True))
    parts = [child for child in children if child.base_name.startswith("part-")]
    return [
        part.path
        for part in sorted(parts, key=lambda part: _parse_part_no(part.base_name))
    ]


def _parse_part_no(name: str) -> int:
    return int(name.split("-")[1])
