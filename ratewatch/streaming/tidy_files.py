"""Ingest prescribing files into the tidy table as they land."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewatch.operators.tidy import build_tidy_rows
from ratewatch.settings import Settings
from ratewatch.sources.delivery import LOADED, Delivery
from ratewatch.sources.filesystem import FileSystem, unescape_file_name, stored_name
from ratewatch.sources.manifest import LIST_SIZE, Entry
from ratewatch.sources.stored_table import BatchTable
from ratewatch.sources.tables import create_local_df
from ratewatch.streaming.job import StreamingJob, create_file_stream_reader

log = logging.getLogger(__name__)

_TIDY_SCHEMA = (
    "file_name string, practice_code string, month string, bnf_code string, items string, "
    "list_size string, imd_quintile int"
)
_OUTCOME_SCHEMA = "file_name string, status string"


class TidyFileIngestion(StreamingJob):
    """Ingest files from a landing directory, processing each file name only once.

    Files must be moved into the directory atomically. The stream carries only paths. Each batch
    loads its files as the clean stage does: using each file's own header, split across many
    tasks, and only after all lines have been validated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        landing_dir: str,
        entries: Sequence[Entry],
        list_sizes: DataFrame | None = None,
        lookup: DataFrame | None = None,
        settings: Settings | None = None,
    ):
        super().__init__(spark, output_dir)
        self._landing_dir = landing_dir
        self._entries = entries
        self._lookups = list_sizes, lookup
        self._settings = settings or Settings()
        self._files = FileSystem(spark)
        self._tidy = BatchTable(spark, f"{output_dir}/tidy", _TIDY_SCHEMA)
        self._outcomes = BatchTable(spark, f"{output_dir}/files", _OUTCOME_SCHEMA)

    def watch(self, max_files_per_batch: int = 1000) -> DataFrame:
        """Return a stream of landing directory files, to pass to ``start`` or ``catch_up``."""
        self._files.make_folder(self._landing_dir)
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = create_file_stream_reader(self.spark, schema, max_files_per_batch)
        return reader.load(self._landing_dir, format="binaryFile")

    def changes(self, files_df: DataFrame) -> DataFrame:
        return files_df.select("path")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        file_names = self._names_of({row.path for row in batch_df.collect()})
        processed_df = self._outcomes.read(before=batch_id).filter(
            col("file_name").isin(file_names)
        )
        file_names -= {row.file_name for row in processed_df.collect()}
        if not file_names:
            return

        matched_entries = [
            entry for entry in self._entries if entry.file_name in file_names
        ]
        entries = [entry for entry in matched_entries if entry.type != LIST_SIZE]
        column_map = self._settings.column_map
        staging_dir = f"{self.output_dir}/staging"
        delivery = Delivery(
            self.spark, entries, self._landing_dir, column_map, staging_dir
        )
        prescribing = delivery.measured_prescribing(
            self._settings.code_prefix, extras={}
        )
        self._tidy.write(build_tidy_rows(prescribing, *self._lookups), batch_id)

        outcomes = {(entry.file_name, delivery.status(entry)) for entry in entries}
        for name in file_names - {entry.file_name for entry in matched_entries}:
            log.warning("Skipping %r: the manifest does not list it", name)
            outcomes.add((name, "unlisted"))
        outcomes_df = create_local_df(self.spark, outcomes, _OUTCOME_SCHEMA)
        self._outcomes.write(outcomes_df.coalesce(1), batch_id)

    def result(self) -> DataFrame:
        return self._tidy.read()

    def skipped_files(self) -> DataFrame:
        """Return the files that were not loaded, with the reason in ``status``."""
        return self._outcomes.read().filter(col("status") != LOADED)

    def _names_of(self, paths: set[str]) -> set[str]:
        """Return the file names for ``paths``, plus those of files that the stream omits.

        The added files are those that are empty, or hidden but listed in the manifest.
        """
        manifest_names = {entry.file_name for entry in self._entries}
        file_names = set()
        for name, file in self._files.files_in(self._landing_dir).items():
            if name in manifest_names and stored_name(name) != name:
                file_names.add(name)
            elif file.path in paths or (
                file.n_bytes == 0 and not name.startswith(("_", "."))
            ):
                file_names.add(unescape_file_name(name))
        return file_names
