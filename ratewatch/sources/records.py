"""Scan raw CSV files as lines, or as records whose quoted fields may contain line breaks.

Both scans split files of any size across tasks. A task cannot know whether its input split starts
inside a quoted field, so a first pass evaluates both initial quote states and emits a few summary
rows that determine the actual state. Lines are then assembled into records within each partition.
Only lines at split boundaries, whose records may span multiple splits, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratewatch.executors import ship_package
from ratewatch.functions.csv_fields import ends_inside_quotes
from ratewatch.session import default_setting
from ratewatch.sources.filesystem import FileInfo, escape_glob
from ratewatch.sources.tables import create_local_df
from ratewatch.workspace import materialize

_SPLIT_KEY = ["file_no", "split_start"]

# Summary of a run of consecutive lines for each initial quote state (0 = outside, 1 = inside):
# the final quote state, and the numbers of the first and last lines that end a record.
_RUN_SCHEMA = pa.schema(
    {
        "file_no": pa.int32(),
        "split_start": pa.int64(),
        "line_no": pa.int64(),
        "after_0": pa.int32(),
        "after_1": pa.int32(),
        "ends_0": pa.list_(pa.int64()),
        "ends_1": pa.list_(pa.int64()),
    }
)


def scan_lines(
    spark: SparkSession, files: Mapping[int, FileInfo], **options
) -> DataFrame:
    """Read every ``line`` of the files with its ``file_no`` and ``split_start`` byte offset."""
    paths = [escape_glob(file.path) for file in files.values()]
    lines = spark.read.text(paths, **options).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )
    uri_rows = [(file.uri, file_no) for file_no, file in files.items()]
    file_no_lookup = create_local_df(spark, uri_rows, "uri string, file_no int")
    return lines.join(broadcast(file_no_lookup), "uri").drop("uri")


@contextmanager
def scan_records(
    spark: SparkSession, files: Mapping[int, FileInfo]
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``file_no`` and ``line``, with one complete CSV record per row.

    Files that end inside quotes produce no rows. Consume the DataFrame inside the ``with`` block,
    where all passes use the same input splits even if executors are added or removed.
    """
    ship_package(spark)
    # The lower 33 bits of the ID are the row number within the partition.
    line_no = monotonically_increasing_id() % 2**33
    with default_setting(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    ):
        lines = scan_lines(spark, files, lineSep="\n").withColumn("line_no", line_no)
        annotated = lines.join(
            broadcast(materialize(_find_split_boundaries(lines))), _SPLIT_KEY
        )
        records = _assemble_inner_records(annotated).union(
            _assemble_boundary_records(annotated)
        )
        yield records.withColumn("line", regexp_replace("line", r"\r\z", ""))


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (0) or inside (1) them."""
    ends_quoted = ~col("line").contains('"') | ends_inside_quotes(
        concat(lit('"'), "line")
    )
    return lines.withColumns(
        {"after_0": ends_inside_quotes("line"), "after_1": ends_quoted}
    )


def _find_split_boundaries(lines: DataFrame) -> DataFrame:
    """Find the first and last lines that end a record in each split.

    ``first_end`` and ``last_end`` are their line numbers, or null if no record ends in the split.
    ``edge_no`` identifies, within the file, the record that contains the split's first line.
    """
    states = _with_quote_states(lines).drop("line")
    runs = states.mapInArrow(_summarise_runs, from_arrow_schema(_RUN_SCHEMA))
    run_window = Window.partitionBy("file_no").orderBy("split_start", "line_no")
    file_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry_state = lag("after_0", 1, 0).over(run_window)
    runs = _accumulate_quote_states(runs, run_window).select(
        *_SPLIT_KEY,
        when(entry_state == 0, col("ends_0")).otherwise(col("ends_1")).alias("ends"),
        last("after_0").over(file_window).alias("final_state"),
    )
    splits = (
        runs.where(col("final_state") == 0)
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.min(array_min("ends")).alias("first_end"),
            F.max(array_max("ends")).alias("last_end"),
        )
    )
    split_window = Window.partitionBy("file_no").orderBy("split_start")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("edge_no", count("first_end").over(preceding_window))


def _assemble_inner_records(annotated: DataFrame) -> DataFrame:
    """Assemble records from each split's lines after ``first_end`` through ``last_end``."""
    inner = annotated.where(
        col("line_no").between(col("first_end") + 1, col("last_end"))
    )
    # Cast the lines to binary, because Arrow strings must be valid UTF-8.
    lines = _with_quote_states(inner).select(
        "file_no", "after_0", "after_1", inner.line.cast("binary")
    )
    records = lines.mapInArrow(_concat_record_lines, "file_no int, line binary")
    return records.withColumn("line", col("line").cast("string"))


def _assemble_boundary_records(annotated: DataFrame) -> DataFrame:
    """Assemble the records between one split's ``last_end`` and a later split's ``first_end``."""
    is_head = col("first_end").isNull() | (col("line_no") <= col("first_end"))
    is_tail = col("line_no") > col("last_end")
    record_no = when(is_head, col("edge_no")).otherwise(col("edge_no") + 1)
    sorted_lines = sort_array(collect_list(struct("split_start", "line_no", "line")))[
        "line"
    ]
    records = annotated.where(is_head | is_tail).groupBy("file_no", record_no)
    return records.agg(array_join(sorted_lines, "\n").alias("line")).select(
        "file_no", "line"
    )


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into cumulative states over the window.

    Each transition preserves the state, toggles it, or resets it to a fixed value. The cumulative
    state is the last reset value (or the initial state) with all subsequent toggles applied.
    """
    is_toggle = col("after_0") > col("after_1")
    transitions = transitions.withColumn("n_flips", count_if(is_toggle).over(window))
    reset_value = when(
        col("after_0") == col("after_1"), col("after_0") + col("n_flips")
    )
    last_reset = last(reset_value, ignorenulls=True).over(window)
    return transitions.withColumns(
        {
            f"after_{initial}": (coalesce(last_reset, lit(initial)) + col("n_flips"))
            % 2
            for initial in (0, 1)
        }
    )


def _find_record_ends(lines: pa.RecordBatch, entry: int) -> np.ndarray:
    """Return the indices of lines that end outside quotes, given the initial state ``entry``.

    Uses the same logic as :func:`_accumulate_quote_states`.
    """
    after_0, after_1 = (np.asarray(lines[name]) for name in ("after_0", "after_1"))
    n_toggles = np.cumsum(after_0 > after_1)
    is_reset = after_0 == after_1
    last_reset = np.append(entry, (after_0 + n_toggles)[is_reset])[np.cumsum(is_reset)]
    return np.flatnonzero((last_reset + n_toggles) % 2 == 0)


def _summarise_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one summary row per input split in each Arrow batch."""
    for batch in filter(len, batches):
        file_diff, split_diff = (np.diff(batch[name]) for name in _SPLIT_KEY)
        runs = []
        for start, stop in pairwise(
            [0, *np.flatnonzero(file_diff | split_diff) + 1, len(batch)]
        ):
            lines = batch[start:stop]
            run = {name: lines[name][0].as_py() for name in (*_SPLIT_KEY, "line_no")}
            for entry_state in (0, 1):
                ends = _find_record_ends(lines, entry_state)
                run[f"after_{entry_state}"] = int(len(lines) - 1 not in ends[-1:])
                run[f"ends_{entry_state}"] = run["line_no"] + np.append(
                    ends[:1], ends[-1:]
                )
            runs.append(run)
        yield pa.RecordBatch.from_pylist(runs, _RUN_SCHEMA)


def _concat_record_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into complete records, buffering records that span Arrow batches."""
    buffer = []
    for batch in batches:
        lines = batch["line"]
        ends = _find_record_ends(batch, entry=1 if buffer else 0)
        if len(ends):
            offsets = np.append(0, sum(map(len, buffer)) + ends + 1)
            records = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays([*buffer, lines])
            )
            joined = pc.binary_join(records, pa.scalar(b"\n", lines.type))
            yield pa.record_batch(
                {"file_no": batch["file_no"].take(ends), "line": joined}
            )
            buffer, lines = [], lines[ends[-1] + 1 :]
        if len(lines):
            buffer.append(lines)
