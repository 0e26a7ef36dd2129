"""Monitor antibacterial prescribing rates with Spark."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratewatch.plans import (
    areas,
    deprivation,
    drugs,
    files,
    funnels,
    headline,
    incremental,
    models,
    quality,
    steps,
    trends,
)
from ratewatch.plans.project import DEFAULT_STAGES, STAGES, Project
from ratewatch.session import build_session
from ratewatch.settings import load_settings
from ratewatch.sources.filesystem import MissingInputError
from ratewatch.sources.outputs import write_csv, write_parquet
from ratewatch.streaming import replay

JOB_MODULES = (
    files,
    headline,
    quality,
    trends,
    funnels,
    deprivation,
    areas,
    drugs,
    models,
    incremental,
    replay,
    steps,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs by name: public functions that take ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ratewatch").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingInputError, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def _run_stages(options: argparse.Namespace) -> None:
    for output in _create_project(options).run(
        options.stage or DEFAULT_STAGES, options.resume
    ):
        print(
            f"{output.name}: {output.n_rows} rows{' (reused)' if output.reused else ''}"
        )


def _import_files(options: argparse.Namespace) -> None:
    for name, counts in _create_project(options).import_files(options.data_dir).items():
        print(f"{name}: {counts}")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    parameters = _parse_job_parameters(job, options.set)
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = options.output_dir
    result_df = job(build_session(options.master), options.data_dir, **parameters)
    path = f"{options.output_dir}/results/{options.name}.{options.format}"
    n_rows = (
        write_csv(result_df, path)
        if options.format == "csv"
        else write_parquet(result_df, path)
    )
    print(f"{path}: {n_rows} rows")


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in jobs().items():
        defaults = "".join(
            f" [{key}={value}]" for key, value in _parse_job_parameters(job, []).items()
        )
        print(f"{name}{defaults}\n    {inspect.getdoc(job).splitlines()[0]}")


def _parse_job_parameters(
    job: Callable[..., DataFrame], overrides: Sequence[str]
) -> dict:
    """Return the job's default parameters with ``NAME=VALUE`` overrides applied."""
    parameters = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty and name != "output_dir"
    }
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}, only {list(parameters)}"
            )
        value_type = str if parameters[name] is None else type(parameters[name])
        try:
            parameters[name] = (
                dt.date.fromisoformat(raw_value)
                if value_type is dt.date
                else value_type(raw_value)
            )
        except ValueError as error:
            raise SystemExit(
                f"{name} takes a value such as {parameters[name]}"
            ) from error
    return parameters


def _create_project(options: argparse.Namespace) -> Project:
    spark = build_session(options.master)
    return Project(
        spark,
        options.work_dir,
        manifest=options.manifest,
        lookup=options.lookup,
        publisher=(
            files.load_publisher(spark, options.publisher)
            if options.publisher
            else None
        ),
        raw_dir=options.raw_dir,
        tidy=options.tidy,
        list_size_manifest=options.list_size_manifest,
        practices=options.practices,
        settings=load_settings(spark, options.column_map, options.parameters),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratewatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    project_parser = argparse.ArgumentParser(add_help=False)
    project_parser.add_argument(
        "--work-dir", required=True, help="folder for the stages' outputs"
    )
    project_parser.add_argument(
        "--manifest", help="list of files (default: WORK_DIR/manifest.csv)"
    )
    project_parser.add_argument(
        "--list-size-manifest", help="separate list of month, url and file_name"
    )
    project_parser.add_argument(
        "--practices", help="Parquet register of practices, for the report stage"
    )
    project_parser.add_argument(
        "--raw-dir", help="folder of the CSV files (default: WORK_DIR/raw)"
    )
    project_parser.add_argument(
        "--publisher", help="folder of raw_files and raw_lines to land files from"
    )
    project_parser.add_argument(
        "--lookup", help="table of practice_code and imd_quintile"
    )
    project_parser.add_argument(
        "--column-map", help="YAML or JSON map of standard names to headers"
    )
    project_parser.add_argument(
        "--parameters", help="YAML or JSON file of the analysis parameters"
    )
    project_parser.add_argument(
        "--tidy", help="CSV or Parquet tidy table (default: WORK_DIR/tidy.csv)"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[project_parser], help="run the stages over CSV files"
    )
    run_parser.add_argument(
        "--stage", action="append", choices=STAGES, help="default: all but report"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="start at the first unfinished stage"
    )
    run_parser.set_defaults(command=_run_stages)

    import_parser = subparsers.add_parser(
        "import", parents=[project_parser], help="add CSV files to input tables"
    )
    import_parser.add_argument(
        "--data-dir", required=True, help="folder for prescribing and list_sizes"
    )
    import_parser.set_defaults(command=_import_files)

    job_parser = subparsers.add_parser("job", help="run one job over the input tables")
    job_parser.add_argument("name", choices=jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    job_parser.add_argument("--output-dir", required=True)
    job_parser.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    job_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
