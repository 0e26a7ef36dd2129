"""Write/read round-trip tests for outputs. All edge-case strings are synthetic."""

from itertools import product

import pytest

from ratewatch.sources import outputs
from ratewatch.sources.filesystem import MissingInputError
from ratewatch.sources.tables import create_local_df
from tests.support import assert_same_rows

TIDY_SCHEMA = "practice_code string, `Drug, name` string, items string, list_size string, imd_quintile int"


def texts(alphabet):
    return [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]


def read_part_lines(output_dir):
    return [part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))]


@pytest.mark.parametrize("name", ["tidy.csv", "tidy.parquet"])
def test_tidy_round_trips_with_and_without_column_pruning(spark, tmp_path, name):
    rows = [(text, text, " 1 ", "007", 3) for text in texts('a ,"\\#é\t\0\ufeff\r\n')]
    rows.append((None,) * 5)
    tidy_df = create_local_df(spark, rows, TIDY_SCHEMA)
    path = str(tmp_path / name)
    assert outputs.write_tidy(tidy_df, path) == len(rows)
    loaded_df = outputs.read_tidy(spark, path)
    assert loaded_df.dtypes == tidy_df.dtypes
    assert_same_rows(loaded_df, rows)
    assert_same_rows(
        loaded_df.select("items", "list_size"), tidy_df.select("items", "list_size")
    )


def test_metrics_round_trip_preserves_precision_and_line_breaks(spark, tmp_path):
    metric_values = 1 / 3, 1e-300, 1.2345678901234567e22, -0.1, None, None, None, None
    rows = [(code, *metric_values, "") for code in texts('a ,"\r\n\0#')]
    metrics_df = create_local_df(spark, rows, outputs.METRICS_SCHEMA)
    outputs.write_metrics(metrics_df, str(tmp_path / "metrics.csv"))
    assert_same_rows(
        outputs.read_metrics(spark, str(tmp_path / "metrics.csv")), rows, tolerance=0
    )


def test_metrics_are_sorted_by_practice_with_nulls_as_empty_fields(spark, tmp_path):
    rows = [(code, 1.0, 0.0, *[None] * 6, "") for code in ("b", "B", "a")]
    outputs.write_metrics(
        create_local_df(spark, rows, outputs.METRICS_SCHEMA), str(tmp_path)
    )
    assert [line for part in read_part_lines(tmp_path) for line in part[1:]] == [
        f"{code},1.0,0.0,,,,,,," for code in ("B", "a", "b")
    ]


def test_empty_dataframe_overwrites_output_with_header_only(spark, tmp_path):
    df = create_local_df(spark, [("A", 1)], "code string, n int")
    assert outputs.write_csv(df, str(tmp_path)) == 1
    assert outputs.write_csv(df.filter("n > 1"), str(tmp_path)) == 0
    assert read_part_lines(tmp_path) == [["code,n"]]


@pytest.mark.parametrize("write", [outputs.write_csv, outputs.write_parquet])
@pytest.mark.parametrize("name", ["manifest.csv", "raw/drugs.csv", ".git/HEAD"])
def test_refuses_to_overwrite_directory_with_unrelated_files(
    spark, tmp_path, write, name
):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("mine")
    with pytest.raises(FileExistsError, match="more than an earlier output"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "mine"


def test_overwrites_interrupted_write_in_path_with_glob_characters(spark, tmp_path):
    output_dir = tmp_path / "rates [2025] {a,b}*"
    assert outputs.write_csv(spark.range(5), str(output_dir)) == 5
    (output_dir / "_temporary").mkdir()
    assert outputs.write_csv(spark.range(1).coalesce(1), str(output_dir)) == 1
    assert read_part_lines(output_dir) == [["id", "0"]]


def test_read_tidy_rejects_partially_written_output(spark, tmp_path):
    (tmp_path / "tidy.csv").mkdir()
    (tmp_path / "tidy.csv" / "part-0.csv").write_text("practice_code,items\nA,1\n")
    with pytest.raises(MissingInputError, match="half-written"):
        outputs.read_tidy(spark, str(tmp_path / "tidy.csv"))


def test_read_tidy_accepts_single_external_csv_file(spark, tmp_path):
    (tmp_path / "tidy.csv").write_text("practice_code,month,items\nA,2024-01,1\n")
    tidy_df = outputs.read_tidy(spark, str(tmp_path / "tidy.csv"))
    assert_same_rows(tidy_df, [("A", "2024-01", "1", None)])


@pytest.mark.parametrize("record", ["A,2024-01", "A,2024-01,1,surplus", 'A,"2024-01,1'])
def test_read_tidy_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "tidy.csv").write_text(
        f"practice_code,month,items\n{record}\nB,2024-01,2\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        outputs.read_tidy(spark, str(tmp_path / "tidy.csv")).select(
            "practice_code"
        ).collect()
