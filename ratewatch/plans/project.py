"""Staged pipeline: ingest, clean, analysis, figures and report, each reading upstream outputs."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewatch.functions.rates import NO_FLAG
from ratewatch.operators import charts
from ratewatch.operators.funnel import funnel
from ratewatch.operators.reviews import summarise_outliers_by_region
from ratewatch.operators.spc import build_smoothed_chart
from ratewatch.operators.tidy import build_tidy_rows
from ratewatch.operators.totals import (
    COUNT_COLUMNS,
    practice_months_from_tidy,
    aggregate_pooled_rate,
    practice_totals,
)
from ratewatch.plans.history_tables import ImportCounts, import_delivery
from ratewatch.settings import Settings
from ratewatch.sources import outputs
from ratewatch.sources.delivery import ORIGIN_COLUMNS, Delivery
from ratewatch.sources.filesystem import FileSystem, MissingInputError
from ratewatch.sources.landing import Publisher, land_listed_files
from ratewatch.sources.lookup import read_lookup
from ratewatch.sources.manifest import Entry, read_manifest, append_list_size_manifest
from ratewatch.sources.tables import SCHEMAS, create_local_df
from ratewatch.workspace import digest, materialize

log = logging.getLogger(__name__)

DEFAULT_STAGES = ("ingest", "clean", "analysis", "figures")
STAGES = (*DEFAULT_STAGES, "report")
_FILE_STAGES = {"ingest", "clean"}

SERIES_SCHEMA = (
    "practice_code string, month date, total_items double, total_list_size double, "
    "rate_per_1000 double, rolling_rate double, centre double, ucl double, lcl double, "
    "signal string"
)
TREND_SCHEMA = "month date, rate_per_1000 double"
FUNNEL_SCHEMA = (
    "point_no bigint, practice_code string, total_list_size double, rate_per_1000 double, "
    "ucl95 double, lcl95 double, ucl998 double, lcl998 double, centre_line double"
)

RowCounts = dict[str, int]


@dataclass(frozen=True)
class StageOutput:
    """A table written by a stage. ``reused`` is true if it comes from a previous run."""

    name: str
    n_rows: int
    reused: bool


@dataclass(frozen=True)
class Project:
    """A pipeline's working directory and the inputs used to build its tables.

    Without a ``publisher``, the files must already be in the raw directory. ``manifest``,
    ``raw_dir`` and ``tidy`` default to paths under the working directory. ``list_size_manifest``
    is an optional separate manifest for list-size files, and ``practices`` is the path to the
    practice register used by the report stage.
    """

    spark: SparkSession
    work_dir: str
    manifest: str | None = None
    lookup: str | None = None
    publisher: Publisher | None = None
    mirror: bool = False
    raw_dir: str | None = None
    tidy: str | None = None
    list_size_manifest: str | None = None
    practices: str | None = None
    settings: Settings = field(default_factory=Settings)

    def path(self, output: str) -> str:
        """Return the path of the named output."""
        return {
            "raw": self.raw_dir or f"{self.work_dir}/raw",
            "manifest": self.manifest or f"{self.work_dir}/manifest.csv",
            "landing_report": f"{self.work_dir}/reports/landing.csv",
            "load_report": f"{self.work_dir}/reports/load.csv",
            "tidy": self.tidy or f"{self.work_dir}/tidy.csv",
            "metrics": f"{self.work_dir}/metrics.csv",
            "trend": f"{self.work_dir}/figures/trend.csv",
            "funnel": f"{self.work_dir}/figures/funnel.csv",
            "national_series": f"{self.work_dir}/report/national_series.csv",
            "practice_series": f"{self.work_dir}/report/practice_series.csv",
            "manager_brief": f"{self.work_dir}/report/manager_brief.csv",
            "staging": f"{self.work_dir}/staging",
            "progress": f"{self.work_dir}/progress.json",
        }[output]

    def run(
        self, stages: Sequence[str] = DEFAULT_STAGES, resume: bool = False
    ) -> list[StageOutput]:
        """Run the given stages in pipeline order and return the row count of each output.

        With ``resume``, the run starts at the first stage that is not recorded as complete, or
        whose manifest entries, files or settings have changed. Starting a stage invalidates its
        progress record and those of all downstream stages.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        progress, results = self._read_progress(), []
        needs_entries = not _FILE_STAGES.isdisjoint(stages)
        entries = self._entries(required="ingest" in stages) if needs_entries else []
        for stage in sorted(set(stages), key=STAGES.index):
            input_hash = self._inputs_of(stage, entries)
            stage_state = progress.get(stage, {})
            is_current = resume and stage_state.get("inputs") == input_hash
            reused = is_current and self._are_complete(stage_state["rows"])
            if not reused:
                upstream_stages = STAGES[: STAGES.index(stage)]
                progress = {
                    name: progress[name] for name in upstream_stages if name in progress
                }
                self._write_progress(progress)
                args = [entries] if stage in _FILE_STAGES else []
                progress[stage] = {
                    "inputs": input_hash,
                    "rows": getattr(self, stage)(*args),
                }
                self._write_progress(progress)
            results += [
                StageOutput(*output, reused)
                for output in progress[stage]["rows"].items()
            ]
        return results

    def ingest(self, entries: Sequence[Entry]) -> RowCounts:
        """Land the files listed in the manifest in the raw directory."""
        if self.publisher is None:
            return {}
        report_df = land_listed_files(
            self.publisher, entries, self.path("raw"), self.mirror
        )
        return self._write("landing_report", report_df.coalesce(1))

    def clean(self, entries: Sequence[Entry]) -> RowCounts:
        """Build the tidy table from the manifest's files. The table is empty if no file loads."""
        delivery = self._delivery(entries)
        measure_df = delivery.measured_prescribing(self.settings.code_prefix).drop(
            *ORIGIN_COLUMNS
        )
        lookup_df = read_lookup(self.spark, self.lookup)
        counts = self._write("load_report", delivery.outcomes().coalesce(1))
        return counts | self.store_tidy(
            build_tidy_rows(measure_df, delivery.list_sizes(), lookup_df)
        )

    def analysis(self) -> RowCounts:
        """Compute practice metrics from the tidy table. Fails if the tidy table is missing."""
        return self.store_metrics(
            practice_totals(self.read_tidy(), self.settings.denominator)
        )

    def figures(self) -> RowCounts:
        """Write the funnel and trend chart tables. Fails if the metrics table is missing."""
        funnel_counts = self.funnel_figure()
        return self.trend_figure() | funnel_counts

    def report(self) -> RowCounts:
        """Write the monthly control chart series and the manager brief.

        Fails if the tidy or metrics table is missing.
        """
        brief_df = summarise_outliers_by_region(self.read_metrics(), self._register())
        monthly_df = materialize(practice_months_from_tidy(self.read_tidy()))
        national_df = monthly_df.withColumn("practice_code", lit(None).cast("string"))
        series_by_output = {
            "national_series": aggregate_pooled_rate(
                national_df, ["practice_code", "month"]
            ),
            "practice_series": monthly_df.withColumnsRenamed(
                {c: f"total_{c}" for c in COUNT_COLUMNS}
            ),
        }
        counts = {}
        for output, series_df in series_by_output.items():
            chart_df = build_smoothed_chart(
                series_df, n_months=self.settings.rolling_window
            )
            counts |= self._write(output, chart_df)
        return counts | self._write("manager_brief", brief_df)

    def import_files(self, data_dir: str) -> dict[str, ImportCounts]:
        """Merge the manifest's files into the tables read by other jobs, and store any lookup."""
        entries = self._entries(required=True)
        self.ingest(entries)
        lookup_df = read_lookup(self.spark, self.lookup)
        return import_delivery(self.spark, data_dir, self._delivery(entries), lookup_df)

    def store_tidy(self, tidy_df: DataFrame) -> RowCounts:
        return {"tidy": outputs.write_tidy(tidy_df, self.path("tidy"))}

    def store_metrics(self, totals_df: DataFrame) -> RowCounts:
        metrics_df = funnel(totals_df, z95=self.settings.z95, z998=self.settings.z998)
        return {"metrics": outputs.write_metrics(metrics_df, self.path("metrics"))}

    def trend_figure(self) -> RowCounts:
        """Write the trend table, or skip it with a warning if the tidy table is missing."""
        if not outputs.is_complete(self.spark, self.path("tidy")):
            log.warning(
                "Skipping the trend: there is no tidy table at %s", self.path("tidy")
            )
            return {}
        return self._write("trend", charts.trend_series(self.read_tidy()))

    def funnel_figure(self) -> RowCounts:
        return self._write("funnel", charts.funnel_series(self.read_metrics()))

    def read_tidy(self) -> DataFrame:
        return outputs.read_tidy(self.spark, self.path("tidy"))

    def read_metrics(self) -> DataFrame:
        return outputs.read_metrics(self.spark, self.path("metrics"))

    def read_trend(self) -> DataFrame:
        return outputs.read_csv(self.spark, self.path("trend"), TREND_SCHEMA)

    def read_funnel(self) -> DataFrame:
        return outputs.read_csv(self.spark, self.path("funnel"), FUNNEL_SCHEMA)

    def read_series(self) -> DataFrame:
        """Read the practice and national report series. National rows have a null practice code."""
        practice_df, national_df = (
            outputs.read_csv(self.spark, self.path(output), SERIES_SCHEMA)
            for output in ("practice_series", "national_series")
        )
        return practice_df.union(national_df).fillna({"signal": NO_FLAG})

    def _entries(self, required: bool) -> list[Entry]:
        try:
            entries = read_manifest(self.spark, self.path("manifest"))
        except MissingInputError as error:
            if required:
                raise
            log.warning("%s The tidy table will be empty.", error)
            return []
        if self.list_size_manifest is None:
            return entries
        return append_list_size_manifest(self.spark, entries, self.list_size_manifest)

    def _delivery(self, entries: Sequence[Entry]) -> Delivery:
        column_map = self.settings.column_map
        return Delivery(
            self.spark, entries, self.path("raw"), column_map, self.path("staging")
        )

    def _register(self) -> DataFrame:
        if self.practices is None:
            return create_local_df(self.spark, [], SCHEMAS["practices"])
        return self.spark.read.schema(SCHEMAS["practices"]).parquet(self.practices)

    def _inputs_of(self, stage: str, entries: Sequence[Entry]) -> str:
        """Return a hash of the stage's dependencies, excluding upstream stages."""
        fs = FileSystem(self.spark)
        settings = self.settings
        if stage == "ingest":
            return digest(
                entries, self.path("raw"), self.publisher is None, self.mirror
            )
        if stage == "clean":
            raw_files = sorted(fs.files_in(self.path("raw")).items())
            lookup_version = self.lookup and (self.lookup, fs.modified_at(self.lookup))
            return digest(
                entries,
                raw_files,
                lookup_version,
                settings.column_map,
                settings.code_prefix,
            )
        if stage == "report":
            register_version = self.practices and (
                self.practices,
                fs.modified_at(self.practices),
            )
            return digest(register_version, settings.rolling_window)
        return digest(
            self.path("tidy"), settings.denominator, settings.z95, settings.z998
        )

    def _write(self, output: str, df: DataFrame) -> RowCounts:
        return {output: outputs.write_csv(df, self.path(output))}

    def _are_complete(self, counts: RowCounts) -> bool:
        return all(outputs.is_complete(self.spark, self.path(name)) for name in counts)

    def _read_progress(self) -> dict[str, dict]:
        fs = FileSystem(self.spark)
        path = self.path("progress")
        return json.loads(fs.first_line(path)) if fs.exists(path) else {}

    def _write_progress(self, progress: dict[str, dict]) -> None:
        FileSystem(self.spark).write_line(self.path("progress"), json.dumps(progress))
