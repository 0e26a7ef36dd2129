"""Load a delivery: the files listed in a manifest, combined under standard column names."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    length,
    posexplode,
    when,
)

from ratewatch.functions.drug_codes import ANTIBACTERIALS
from ratewatch.functions.values import marker_to_null, null_to_zero
from ratewatch.operators.tidy import is_in_measure
from ratewatch.sources.manifest import LIST_SIZE, PRESCRIBING, Entry
from ratewatch.sources.raw_files import READABLE, validate_files, scan_rows
from ratewatch.sources.tables import create_local_df
from ratewatch.workspace import digest

log = logging.getLogger(__name__)

ColumnMap = Mapping[str, Mapping[str, str]]

# Maps standard column names to the publisher's headers for each file type.
DEFAULT_COLUMN_MAP: ColumnMap = {
    PRESCRIBING: {
        "practice_code": "Practice",
        "month": "Month",
        "bnf_code": "BNF_CODE",
        "items": "Items",
    },
    LIST_SIZE: {"practice_code": "Practice", "month": "Month", "list_size": "ListSize"},
}

# Maps optional prescribing columns to the publisher's headers.
DETAIL_COLUMNS = {"description": "Description", "quantity": "Quantity", "cost": "Cost"}

LOADED = "loaded"
OUTCOME_SCHEMA = (
    "entry_no bigint, file_name string, type string, status string, n_rows bigint"
)

# Row lineage columns, and columns added later by the clean stage's joins.
ORIGIN_COLUMNS = ("entry_no", "file_name", "has_code_column")
_JOINED_COLUMNS = ("list_size", "imd_quintile")


def standardise_headers(
    headers: Sequence[str], header_map: Mapping[str, str]
) -> list[str]:
    """Rename headers in one case-sensitive pass using a ``{standard name: header}`` mapping."""
    name_by_header = {header: name for name, header in header_map.items()}
    return [name_by_header.get(header, header) for header in headers]


class Delivery:
    """Validates the manifest's files on construction and logs a warning for each skipped entry.

    Records are staged in ``staging_dir``, by default a new directory in the shared workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        entries: Sequence[Entry],
        raw_dir: str,
        column_map: ColumnMap = DEFAULT_COLUMN_MAP,
        staging_dir: str | None = None,
    ):
        self._spark = spark
        self._column_map = column_map
        file_names = {entry.file_name for entry in entries if entry.file_name}
        self._files = validate_files(spark, raw_dir, file_names, staging_dir)
        self.entries = list(entries)
        for entry in self.skipped():
            log.warning(
                "Skipping entry %d, %r: %s",
                entry.entry_no,
                entry.file_name,
                self.status(entry),
            )

    def status(self, entry: Entry) -> str:
        """Return 'loaded', or the first reason for skipping the entry."""
        if not entry.file_name:
            return "no_file_name"
        if self._files[entry.file_name].status != READABLE:
            return self._files[entry.file_name].status
        return LOADED if entry.type in (PRESCRIBING, LIST_SIZE) else "unknown_type"

    def skipped(self) -> list[Entry]:
        return [entry for entry in self.entries if self.status(entry) != LOADED]

    def source_ids(self) -> dict[int, str]:
        """Map each loaded ``entry_no`` to a hash of the entry's metadata and file checksum."""
        loaded_entries = (
            entry for entry in self.entries if self.status(entry) == LOADED
        )
        return {
            e.entry_no: digest(
                e.type, e.month, e.file_name, self._files[e.file_name].checksum
            )
            for e in loaded_entries
        }

    def name(self) -> str:
        """Return a hash that two deliveries share only if they load the same entries and data."""
        return digest(sorted(self.source_ids().values()))

    def list_sizes(self, with_origin: bool = False) -> DataFrame:
        """Return all list-size rows: ``practice_code``, ``month`` and ``list_size`` as strings."""
        df = self._stack(LIST_SIZE, {})
        return df if with_origin else df.drop(*ORIGIN_COLUMNS)

    def prescribing(self, extras: Mapping[str, str] | None = None) -> DataFrame:
        """Return all prescribing rows with lineage columns and string-typed standard columns.

        ``extras`` maps additional output columns to their source headers. By default, all other
        columns from all files are passed through.
        """
        return self._stack(
            PRESCRIBING, self._other_columns() if extras is None else extras
        )

    def measured_prescribing(
        self, prefix: str = ANTIBACTERIALS, extras: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the prescribing rows whose BNF code starts with ``prefix``.

        A file without a code column is assumed to be pre-filtered, so all its rows are kept.
        """
        df = self.prescribing(extras)
        return df.filter(is_in_measure(df, prefix))

    def outcomes(self) -> DataFrame:
        """Return each entry's ``status`` and loaded ``n_rows`` without rescanning the files."""
        outcomes = []
        for entry in self.entries:
            status = self.status(entry)
            n_rows = self._files[entry.file_name].n_rows if status == LOADED else 0
            outcomes.append(
                (entry.entry_no, entry.file_name, entry.type, status, n_rows)
            )
        return create_local_df(self._spark, outcomes, OUTCOME_SCHEMA)

    def report(self, prefix: str = ANTIBACTERIALS) -> DataFrame:
        """Return :meth:`outcomes` with ``n_kept``, each entry's row count after the code filter."""
        counts_df = (
            self.measured_prescribing(prefix, extras={}).groupBy("entry_no").count()
        )
        n_kept = when(col("type") == PRESCRIBING, null_to_zero("count")).otherwise(
            col("n_rows")
        )
        report_df = self.outcomes().join(counts_df, "entry_no", "left")
        return report_df.withColumn("n_kept", n_kept).drop("type", "count")

    def _loaded(self, file_type: str) -> dict[Entry, list[str]]:
        """Map each loaded entry of ``file_type`` to its file's standardised column names."""
        header_map = self._column_map.get(file_type) or {}
        return {
            entry: standardise_headers(self._files[entry.file_name].columns, header_map)
            for entry in self.entries
            if entry.type == file_type and self.status(entry) == LOADED
        }

    def _other_columns(self) -> dict[str, str]:
        """Map output column names to non-standard headers.

        Spark column names are case-insensitive, so colliding names get a suffix.
        """
        standard_columns = DEFAULT_COLUMN_MAP[PRESCRIBING]
        headers = {
            name for names in self._loaded(PRESCRIBING).values() for name in names
        }
        used_names = {"", *standard_columns, *ORIGIN_COLUMNS, *_JOINED_COLUMNS}
        extras = {}
        for header in sorted(headers - set(standard_columns)):
            name = header
            while name.lower() in used_names:
                name += "_extra"
            used_names.add(name.lower())
            extras[name] = header
        return extras

    def _stack(self, file_type: str, extras: Mapping[str, str]) -> DataFrame:
        """Combine files into one schema by joining their rows to each entry's column positions."""
        projection = {name: name for name in DEFAULT_COLUMN_MAP[file_type]} | dict(
            extras
        )
        columns_by_entry = self._loaded(file_type)
        layouts = [
            (
                self._files[entry.file_name].file_no,
                entry.entry_no,
                entry.file_name,
                "bnf_code" in names,
                None if "month" in names else entry.month,
                [
                    names.index(header) if header in names else None
                    for header in projection.values()
                ],
            )
            for entry, names in columns_by_entry.items()
        ]
        schema = (
            "file_no int, entry_no bigint, file_name string, has_code_column boolean, "
            "default_month string, positions array<int>"
        )
        df = scan_rows(
            self._spark, {self._files[entry.file_name] for entry in columns_by_entry}
        )
        df = df.join(
            broadcast(create_local_df(self._spark, layouts, schema)), "file_no"
        )
        exprs = {
            name: _field_at(col("positions")[i]) for i, name in enumerate(projection)
        }
        exprs["month"] = coalesce("default_month", exprs["month"])
        return df.select(
            *ORIGIN_COLUMNS, *(expr.alias(name) for name, expr in exprs.items())
        )


def _field_at(position: Column) -> Column:
    """Return the field at ``position``, or null if the column is missing or the row is short."""
    return marker_to_null(get("fields", position))


def profile_columns(
    spark: SparkSession,
    raw_dir: str,
    column_map: ColumnMap = DEFAULT_COLUMN_MAP,
    staging_dir: str | None = None,
) -> DataFrame:
    """Profile every column of every readable file.

    Reports each column's standard name, null count, distinct count and maximum length.
    """
    validated_files = validate_files(spark, raw_dir, staging_dir=staging_dir)
    readable_files = [
        file for file in validated_files.values() if file.status == READABLE
    ]
    name_by_header = {
        name: name for header_map in DEFAULT_COLUMN_MAP.values() for name in header_map
    }
    for header_map in column_map.values():
        name_by_header |= {header: name for name, header in header_map.items()}
    columns_df = create_local_df(
        spark,
        [
            (
                file.file_no,
                file.name,
                column_no,
                header,
                name_by_header.get(header),
                file.n_rows,
            )
            for file in readable_files
            for column_no, header in enumerate(file.columns, 1)
        ],
        "file_no int, file_name string, column_no int, source_name string, standard_name string, "
        "n_rows bigint",
    )
    cells_df = scan_rows(spark, readable_files).select(
        "file_no", posexplode("fields").alias("pos", "value")
    )
    value_counts_df = cells_df.groupBy(
        "file_no", (col("pos") + 1).alias("column_no"), "value"
    ).count()
    value = marker_to_null("value")
    stats_df = value_counts_df.groupBy("file_no", "column_no").agg(
        F.sum(when(value.isNotNull(), col("count"))).alias("n_filled"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
    )
    return columns_df.join(stats_df, ["file_no", "column_no"], "left").select(
        *columns_df.drop("file_no").columns,
        (col("n_rows") - null_to_zero("n_filled")).alias("n_null"),
        null_to_zero("n_distinct").alias("n_distinct"),
        "max_length",
    )
