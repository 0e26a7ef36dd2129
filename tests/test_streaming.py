"""Streaming jobs give the batch results, whatever the order of arrival and wherever they stop."""

import datetime as dt
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ratewatch.definitions import build_definition_sql
from ratewatch.sources.manifest import Entry
from ratewatch.sources.tables import read_table, table_path
from ratewatch.streaming import replay
from ratewatch.streaming.distinct_rows import DistinctRows
from ratewatch.streaming.job import read_landing_stream
from ratewatch.streaming.monthly_close import MonthlyClose
from ratewatch.streaming.rates import (
    ControlChartAlerts,
    PracticeMetrics,
    PracticeMonthRates,
)
from ratewatch.streaming.tidy_files import TidyFileIngestion
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    drug_row,
    make_input_df,
    month,
    count_shuffled_rows,
    size_row,
    write_rows,
)

# For each job: its streamed tables, its fixed tables and the definition of its final result.
JOBS = {
    PracticeMonthRates: (["prescribing", "list_sizes"], [], "practice_month_rates"),
    PracticeMetrics: (
        ["prescribing"],
        ["list_sizes", "imd_lookup"],
        "practice_metrics",
    ),
    ControlChartAlerts: (["prescribing"], ["list_sizes"], "baseline_alerts"),
    MonthlyClose: (["prescribing"], ["practices"], "monthly_close"),
    DistinctRows: (["prescribing"], [], "distinct_antibacterial_rows"),
}


class LandingFolder:
    """A landing folder for one table."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = read_landing_stream(
            spark, str(self.folder), table, max_files_per_batch=1
        )

    def deliver(self, rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


def stop_before_checkpoint_commit(job, monkeypatch, stopped_batch, *streams):
    """Stop a run when one batch is in the tables, but not yet in the stream's checkpoint."""
    apply = job.apply

    def apply_and_stop(batch, batch_no):
        apply(batch, batch_no)
        if batch_no == stopped_batch:
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(job, "apply", apply_and_stop)
        job.catch_up(*streams)


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_shuffled_arrivals_with_repeated_batches(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    streamed, fixed, expected = JOBS[job_type]
    landings = [LandingFolder(spark, tmp_path, table) for table in streamed]
    for landing in landings:
        rows = make_edge_case_tables()[landing.table]
        Random(2).shuffle(rows)
        for part in (rows[:200], rows[200:-3], rows[-3:]):
            landing.deliver(part)
    streams = [landing.stream for landing in landings]

    def new_job():
        lookups = [read_table(spark, awkward_dir, table) for table in fixed]
        return job_type(spark, str(tmp_path / "output"), *lookups)

    for stopped_batch in (0, 1):
        stop_before_checkpoint_commit(new_job(), monkeypatch, stopped_batch, *streams)
    assert_matches_sql(
        new_job().catch_up(*streams), build_definition_sql(expected), awkward_dir
    )


def test_a_list_size_that_comes_later_sets_the_rate(spark, tmp_path):
    drugs = LandingFolder(spark, tmp_path, "prescribing")
    sizes = LandingFolder(spark, tmp_path, "list_sizes")
    job = PracticeMonthRates(spark, str(tmp_path / "output"))
    drugs.deliver([drug_row("A", "2024-01", "5")])
    job.catch_up(drugs.stream, sizes.stream)
    assert_same_rows(job.result(), [("A", month(1), 5.0, 0.0, None)])
    sizes.deliver([size_row("B", "2024-01", "100")])
    sizes.deliver([size_row("A", "202401", "100")])
    job.catch_up(drugs.stream, sizes.stream)
    assert_same_rows(job.result(), [("A", month(1), 5.0, 100.0, 50.0)])


def test_a_late_row_in_the_baseline_withdraws_an_alert(spark, tmp_path):
    texts = [f"{month(no):%Y-%m}" for no in range(1, 14)]
    sizes = [size_row(practice, text, "1000") for practice in "AB" for text in texts]
    job = ControlChartAlerts(
        spark, str(tmp_path / "output"), make_input_df(spark, "list_sizes", sizes)
    )
    drugs = LandingFolder(spark, tmp_path, "prescribing")
    items = ["10", "12"] * 6 + ["20"]

    def alerted_after(rows):
        drugs.deliver(rows)
        job.catch_up(drugs.stream)
        return column(job.result(), "practice_code", order_by="practice_code")

    history = [
        drug_row(practice, *row) for practice in "AB" for row in zip(texts, items)
    ]
    assert alerted_after(history) == ["A", "B"]
    assert alerted_after([drug_row("A", texts[5], "40")]) == ["B"]
    assert alerted_after([drug_row("B", texts[12], "-9")]) == []


def test_a_month_closes_at_midnight_and_late_rows_are_kept_aside(spark, tmp_path):
    deadline = dt.datetime(2024, 4, 1)
    drugs = LandingFolder(spark, tmp_path, "prescribing")
    drugs.deliver([drug_row("A", "2024-01", "7", received=deadline)])
    drugs.deliver(
        [
            drug_row(
                "A", "2024-01", "5", received=deadline - dt.timedelta(microseconds=1)
            )
        ]
    )
    job = MonthlyClose(
        spark, str(tmp_path / "output"), make_input_df(spark, "practices", [])
    )
    query = job.start(drugs.stream, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job.result(), [(None, month(1), 1, 5.0, 1, 7.0)])
    assert column(job.late_rows(), "received_at") == [deadline]


def test_files_are_appended_once_and_bad_ones_reported(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    names = ["first one.csv", "_b.csv", "false.csv.gz", "long.csv", "empty.csv"]
    entries = [
        Entry(no, "2024-01", None, name, "prescribing") for no, name in enumerate(names)
    ]
    sizes = make_input_df(spark, "list_sizes", [size_row("A", "2024-01", "900")])
    job = TidyFileIngestion(
        spark, str(tmp_path / "output"), str(landing), entries, sizes
    )
    stream = job.watch(max_files_per_batch=1)

    (landing / "first one.csv").write_text("Practice,Items\nA,1\n")
    stop_before_checkpoint_commit(job, monkeypatch, 0, stream)
    (landing / "_b.csv").write_text("Items,Practice\n2,A\n3,B\n")
    (landing / "false.csv.gz").write_text("Practice,Items\nA,1\n")
    (landing / "long.csv").write_text("Practice,Items\nA,1\nA,1,surplus\n")
    (landing / "empty.csv").write_text("")
    (landing / "stray.csv").write_text("Practice,Items\nA,1\n")
    job.catch_up(stream)

    expected = [
        ("first one.csv", "1", "900"),
        ("_b.csv", "2", "900"),
        ("_b.csv", "3", None),
    ]
    assert_same_rows(job.result().select("file_name", "items", "list_size"), expected)
    skipped = {
        "long.csv": "malformed",
        "empty.csv": "zero_byte",
        "stray.csv": "unlisted",
    }
    assert_same_rows(
        job.skipped_files(), [*skipped.items(), ("false.csv.gz", "malformed")]
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_a_replay_takes_several_batches_and_then_only_new_files(
    spark, tmp_path, n_files
):
    tables = tmp_path / "tables [1]"
    output_dir = tmp_path / "output"
    write_rows(table_path(tables, "practices"), "practices", [])
    rows = [drug_row(f"P{no}", "2024-01", "1") for no in range(60)]
    for no in range(n_files):
        part = tables / "prescribing.parquet" / f"{no}.parquet"
        write_rows(part, "prescribing", rows[no::n_files])

    def total_after_replay():
        (totals,) = replay.stream_monthly_close(
            spark, str(tables), str(output_dir)
        ).collect()
        return totals.on_time_items

    assert total_after_replay() == 60
    assert len(list(output_dir.rglob("late_rows/batch_no=*"))) == 3
    late_file = tables / "prescribing.parquet" / "late.parquet"
    write_rows(late_file, "prescribing", [drug_row("A", "2024-01", "100")])
    assert total_after_replay() == 160
    assert total_after_replay() == 160


@pytest.mark.parametrize(
    "job_type", [PracticeMetrics, ControlChartAlerts, DistinctRows]
)
def test_a_one_row_batch_does_not_shuffle_the_history(spark, tmp_path, job_type):
    keys = [
        (f"P{no}", f"{month(step):%Y-%m}") for no in range(20) for step in range(1, 201)
    ]
    fixed = {"list_sizes": [size_row(*key, "1000") for key in keys], "imd_lookup": []}
    lookups = [make_input_df(spark, name, fixed[name]) for name in JOBS[job_type][1]]
    job = job_type(spark, str(tmp_path / "output"), *lookups)
    drugs = LandingFolder(spark, tmp_path, "prescribing")
    months = (
        ["2024-01"] * len(keys)
        if job_type is DistinctRows
        else [text for _, text in keys]
    )
    drugs.deliver(
        [drug_row(keys[no][0], text, str(no)) for no, text in enumerate(months)]
    )
    job.catch_up(drugs.stream)

    drugs.deliver([drug_row("P1", "2024-01", "5")])
    assert (
        0
        < count_shuffled_rows(
            spark, tmp_path / "log", lambda: job.catch_up(drugs.stream)
        )
        < 2000
    )
