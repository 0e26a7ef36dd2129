"""Tests for loading CSV files listed in a manifest. All malformed files here are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from ratewatch.sources.delivery import ORIGIN_COLUMNS, Delivery
from ratewatch.sources.filesystem import FileSystem, MissingInputError
from ratewatch.sources.lookup import read_lookup
from ratewatch.sources.manifest import Entry, read_manifest
from ratewatch.sources.records import scan_records
from tests.support import assert_same_rows, count_shuffled_rows

HEADER = "Practice,Month,BNF_CODE,Items\n"


@pytest.fixture
def deliver(spark, tmp_path):
    def make_delivery(files, file_type="prescribing", **options):
        for name, content in files.items():
            if content is not None:
                (tmp_path / name).write_bytes(
                    content if isinstance(content, bytes) else content.encode()
                )
        entries = [
            Entry(i, "2030-01", None, name, file_type) for i, name in enumerate(files)
        ]
        return Delivery(spark, entries, str(tmp_path), **options)

    return make_delivery


def get_measure_rows(delivery):
    return delivery.measured_prescribing().drop(*ORIGIN_COLUMNS)


def test_each_file_is_parsed_with_its_own_header(deliver):
    files = {
        "standard.csv": HEADER
        + "A,2024-01,0501011,1\nA,2024-01,0401011,99\nA,,0501011,NA\n",
        "reordered.csv": "Items,BNF_CODE,Practice,Month\n2,0501012,B,2024-02\n",
        "no month.csv": "practice_code,bnf_code,items\nC,0501013,3\nC,0501013\n",
        "no code.csv": "Practice,Month,Items\nD,2024-04,4\n",
    }
    expected = [
        ("A", "2024-01", "0501011", "1"),
        ("A", None, "0501011", None),
        ("B", "2024-02", "0501012", "2"),
        ("C", "2030-01", "0501013", "3"),
        ("C", "2030-01", "0501013", None),
        ("D", "2024-04", None, "4"),
    ]
    assert_same_rows(get_measure_rows(deliver(files)), expected)


def test_invalid_files_are_skipped_entirely_with_a_warning(deliver, caplog):
    valid_row = "A,2024-01,0501,1\n"
    files = {
        "good.csv": HEADER + valid_row,
        "missing.csv": None,
        "empty.csv": "",
        "long.csv": HEADER + valid_row + "A,2024-01,0501,1,9\n",
        "trailing comma.csv": HEADER + valid_row + "A,2024-01,0501,1,\n",
        "latin.csv": (HEADER + valid_row + "é,2024-01,0501,1\n").encode("latin-1"),
    }
    delivery = deliver(files)
    statuses = [delivery.status(entry) for entry in delivery.entries]
    assert statuses == [
        "loaded",
        "absent",
        "zero_byte",
        "malformed",
        "malformed",
        "malformed",
    ]
    assert get_measure_rows(delivery).count() == 1
    assert [name for name in files if name not in caplog.text] == ["good.csv"]


def test_handles_crlf_bom_gzip_and_leading_blank_lines(deliver):
    text = HEADER + "A,2024-01,0501,1"
    files = {
        "excel.csv": text.replace("\n", "\r\n").encode("utf-8-sig") + b"\r\n",
        "packed.csv.gz": gzip.compress(text.encode()),
        "late header.csv": "\n\n" + text,
    }
    assert_same_rows(
        get_measure_rows(deliver(files)), [("A", "2024-01", "0501", "1")] * 3
    )


def test_corrupt_gzip_files_are_skipped_without_failing_the_load(deliver):
    compressed = gzip.compress(
        (HEADER + "".join(f"B,{i},0501,1\n" for i in range(50_000))).encode()
    )
    files = {
        "cut short.csv.gz": compressed[: len(compressed) // 2],
        "not packed.csv.gz": HEADER + "C,2024-01,0501,1\n",
        "good.csv": HEADER + "A,2024-01,0501,1\n",
    }
    delivery = deliver(files)
    assert list(map(delivery.status, delivery.entries)) == [
        "malformed",
        "malformed",
        "loaded",
    ]
    assert_same_rows(get_measure_rows(delivery), [("A", "2024-01", "0501", "1")])


def test_loads_manually_added_files_with_hidden_or_special_names(deliver):
    files = dict.fromkeys(
        ["_b.csv", ".c.csv", "rx 10:30.csv"], HEADER + "A,2024-01,0501,1\n"
    )
    assert_same_rows(deliver(files).prescribing().select("file_name"), zip(files))


def test_file_split_across_partitions_drops_only_first_header(
    deliver, session_conf, tmp_path
):
    text = HEADER + "A,2024-01,0501,1\n" * 300 + HEADER * 2 + "A,2024-01,0501,1\n" * 300
    with session_conf({"spark.sql.files.maxPartitionBytes": "500"}):
        df = deliver(
            {"big.csv": text}, staging_dir=str(tmp_path / "staging")
        ).prescribing()
    assert len(list(tmp_path.glob("staging/lines/part-*"))) > 10
    assert_same_rows(df.groupBy("practice_code").count(), [("A", 600), ("Practice", 2)])


def test_quoted_newlines_are_preserved_across_splits(deliver, session_conf):
    rng = Random(5)
    fragments = ["\n", "\r\n", "\n\n", '"', ",", '",', "plain text\n" * 30]
    notes = [
        "é" + "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(60)
    ]
    rows = [
        (note, "2024-01", "0501", str(i), notes[-i]) for i, note in enumerate(notes)
    ]
    files = {}
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        buffer = io.StringIO()
        header = [*HEADER.strip().split(","), "Note"]
        csv.writer(buffer, lineterminator=line_ending).writerows([header, *rows])
        files[name] = buffer.getvalue()
    with session_conf({"spark.sql.files.maxPartitionBytes": "700"}):
        delivery = deliver(files)
    assert_same_rows(
        delivery.outcomes().select("status", "n_rows"), [("loaded", 60)] * 2
    )
    assert_same_rows(get_measure_rows(delivery), rows * 2)


def test_multiline_records_are_staged_once_and_not_shuffled(
    spark, deliver, session_conf, tmp_path
):
    rows = [("A,\nB", "2024-01", "0501", str(i)) for i in range(5000)]
    files = {"f.csv": HEADER + "".join('"{}",{},{},{}\n'.format(*row) for row in rows)}
    staging_dir = tmp_path / "staging"
    loaded_rows = []

    def load():
        loaded_rows.extend(
            get_measure_rows(deliver(files, staging_dir=str(staging_dir))).collect()
        )

    with session_conf({"spark.sql.files.maxPartitionBytes": "20000"}):
        assert count_shuffled_rows(spark, tmp_path / "log", load) < 100
    assert_same_rows(loaded_rows, rows)
    assert [path.name for path in staging_dir.iterdir()] == ["records"]


@pytest.mark.parametrize("split_bytes, batch_rows", [("61", "10000"), ("900", "3")])
def test_records_stay_intact_across_splits_batches_and_files(
    spark, session_conf, tmp_path, split_bytes, batch_rows
):
    rng = Random(7)
    fields = [
        "",
        "é",
        '5" wide',
        '""',
        '"a"b',
        '"\n"',
        '",\r\n"""',
        '"' + "long\n" * 40 + '"',
    ]
    records = [(i % 3, ",".join(rng.choices(fields, k=3))) for i in range(60)]
    for i in range(3):
        text = "\n".join(record for file_id, record in records if file_id == i)
        (tmp_path / str(i)).write_bytes(text.encode())
    (tmp_path / "3").write_text('a\n"b\nc"\n' * 20 + '"never closed\n')
    files = {
        int(name): file
        for name, file in FileSystem(spark).files_in(str(tmp_path)).items()
    }
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with session_conf(settings), scan_records(spark, files) as actual:
        assert_same_rows(actual, records)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_manually_added_hidden_gzip_file_is_read_as_gzip(deliver):
    files = {"_a.csv.gz": gzip.compress((HEADER + '"A\nB",2024-01,0501,1\n').encode())}
    assert_same_rows(
        get_measure_rows(deliver(files)), [("A\nB", "2024-01", "0501", "1")]
    )


def test_unbalanced_quotes_do_not_drop_rows(deliver, caplog):
    files = {
        "inches.csv": HEADER + 'A 5" wide,2024-01,0501,1\nB 6" wide,2024-01,0501,2\n',
        "unclosed.csv": HEADER + '"C,2024-01,0501,3\nD,2024-01,0501,4\n',
    }
    assert_same_rows(get_measure_rows(deliver(files)).select("items"), zip("1234"))
    assert "unclosed.csv" in caplog.text and "inches.csv" not in caplog.text


def test_extra_columns_pass_through_for_prescribing_only(deliver):
    text = "Practice,Items,ListSize,ITEMS,list_size,a.b\nA,1,900,x,y,z\n"
    row = get_measure_rows(deliver({"f.csv": text})).first().asDict()
    assert list(row)[4:] == ["ITEMS_extra", "ListSize", "a.b", "list_size_extra"]
    assert list(row.values()) == ["A", "2030-01", None, "1", "x", "900", "z", "y"]
    assert_same_rows(
        deliver({"f.csv": text}, "list_size").list_sizes(), [("A", "2030-01", "900")]
    )


def test_column_map_renames_simultaneously_and_is_case_sensitive(deliver):
    column_map = {
        "prescribing": {
            "practice_code": "month",
            "month": "practice_code",
            "items": "N",
        }
    }
    delivery = deliver(
        {"f.csv": "month,practice_code,n\nA,2024-01,5\n"}, column_map=column_map
    )
    assert_same_rows(get_measure_rows(delivery), [("A", "2024-01", None, None, "5")])


def test_file_loads_once_per_manifest_entry_and_unknown_types_are_skipped(
    spark, tmp_path
):
    (tmp_path / "f.csv").write_text("Practice,Items\nA,1\n")
    entry_specs = [
        ("2024-01", "prescribing"),
        ("2024-02", "prescribing"),
        ("2024-03", "other"),
    ]
    entries = [
        Entry(i, month, None, "f.csv", file_type)
        for i, (month, file_type) in enumerate(entry_specs)
    ]
    df = Delivery(spark, entries, str(tmp_path)).prescribing()
    assert_same_rows(df.select("entry_no", "month"), [(0, "2024-01"), (1, "2024-02")])


@pytest.mark.parametrize(
    "text",
    [
        '# sources\nmonth,url,file_name,type\n2024-01,,"a, b.csv",prescribing\n\nNA,u,c.csv\n',
        '# month,url,file_name,type\n2024-01,,"a, b.csv",prescribing\n#2024-02,,x,y\nNA,u,c.csv\n',
        'file_name,url,month,type\n"a, b.csv",,2024-01,prescribing\nc.csv,u,\n',
    ],
)
def test_reads_csv_manifest_with_or_without_header(spark, tmp_path, text):
    (tmp_path / "list.csv").write_text(text)
    expected = [
        Entry(1, "2024-01", "", "a, b.csv", "prescribing"),
        Entry(2, None, "u", "c.csv", None),
    ]
    assert read_manifest(spark, str(tmp_path / "list.csv")) == expected


def test_manifest_is_required_and_has_no_row_limit(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no manifest"):
        read_manifest(spark, str(tmp_path / "list.csv"))
    (tmp_path / "list.csv").write_text("2024-01,,a.csv,prescribing\n" * 100_001)
    assert len(read_manifest(spark, str(tmp_path / "list.csv"))) == 100_001


def test_lookup_ignores_comments_and_extra_columns(spark, tmp_path):
    (tmp_path / "imd.csv").write_text(
        "# note\nimd_quintile,name,practice_code\n3.0,x,007\n?,y,NA\n"
    )
    assert_same_rows(
        read_lookup(spark, str(tmp_path / "imd.csv")), [("007", 3), (None, None)]
    )


@pytest.mark.parametrize(
    "name, text",
    [
        ("imd.csv", None),
        ("imd.csv", "# only a comment\n"),
        ("imd.csv", "practice_code\nA\n"),
        ("imd.parquet", "not parquet"),
    ],
)
def test_missing_or_invalid_lookup_is_skipped_with_a_warning(
    spark, tmp_path, caplog, name, text
):
    if text is not None:
        (tmp_path / name).write_text(text)
    assert read_lookup(spark, str(tmp_path / name)) is None
    assert "Skipping the deprivation lookup" in caplog.text
