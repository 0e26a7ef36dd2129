"""Land published files in the raw directory.

The publisher consists of two tables: ``raw_files`` holds each file's name and header, and
``raw_lines`` holds its remaining lines. Each file is written by multiple tasks and committed
atomically as a single file.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ratewatch.sources.filesystem import is_safe_file_name, stored_name
from ratewatch.sources.manifest import Entry
from ratewatch.sources.tables import create_local_df
from ratewatch.sources.whole_files import FileSize, write_text_files

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "entry_no bigint, file_name string, status string, n_lines bigint, n_bytes bigint"
)


@dataclass(frozen=True)
class Publisher:
    """The published source files, represented as DataFrames."""

    raw_files: DataFrame
    raw_lines: DataFrame

    def land(
        self, raw_dir: str, file_names: Collection[str] | None = None
    ) -> dict[str, FileSize]:
        """Write the requested files (all by default) and return their sizes.

        Existing files are overwritten. Unsafe names are skipped to prevent path traversal.
        """
        published_files = self.raw_files.select(
            "landed_at", "file_name", "header"
        ).collect()
        headers = {
            name: header
            for _, name, header in sorted(published_files, key=lambda row: row[:2])
            if is_safe_file_name(name) and (file_names is None or name in file_names)
        }
        rows = [
            (i, name, header)
            for i, (name, header) in enumerate(headers.items())
            if header
        ]
        schema = "file_no int, file_name string, line string"
        header_lines = create_local_df(self.raw_files.sparkSession, rows, schema)
        data_lines = self.raw_lines.join(
            broadcast(header_lines.drop("line")), "file_name"
        )
        lines = data_lines.unionByName(header_lines, allowMissingColumns=True)
        return dict(
            zip(
                headers,
                write_text_files(lines, raw_dir, list(map(stored_name, headers))),
            )
        )


def land_listed_files(
    publisher: Publisher, entries: Sequence[Entry], raw_dir: str, mirror: bool = False
) -> DataFrame:
    """Land the file for every manifest entry that has a URL and report each entry's status.

    With ``mirror``, also land the publisher's other files, as if they had been added manually.
    """
    listed_names = {entry.file_name for entry in entries if entry.url}
    landed = publisher.land(raw_dir, None if mirror else listed_names)
    report_rows = []
    for entry in entries:
        status = _get_landing_status(entry, landed)
        n_lines = None
        n_bytes = None
        if status == "landed":
            n_lines = landed[entry.file_name].n_lines
            n_bytes = landed[entry.file_name].n_bytes
        elif status == "failed":
            log.warning(
                "Entry %d: the publisher has no file %r",
                entry.entry_no,
                entry.file_name,
            )
        report_rows.append((entry.entry_no, entry.file_name, status, n_lines, n_bytes))
    return create_local_df(publisher.raw_files.sparkSession, report_rows, REPORT_SCHEMA)


def _get_landing_status(entry: Entry, landed_names: Collection[str]) -> str:
    if not entry.file_name:
        return "no_file_name"
    if not entry.url:
        return "no_url"
    return "landed" if entry.file_name in landed_names else "failed"
