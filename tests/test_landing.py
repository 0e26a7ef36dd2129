import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewatch.sources import whole_files
from ratewatch.sources.filesystem import FileSystem, unescape_file_name, stored_name
from ratewatch.sources.landing import Publisher, land_listed_files
from ratewatch.sources.manifest import Entry
from ratewatch.sources.raw_files import validate_files
from ratewatch.sources.whole_files import FileSize, write_text_files
from tests.support import (
    RECEIVED_AT,
    assert_same_rows,
    make_input_df,
    count_shuffled_rows,
)

LONG_FILE = ["Practice,Items", *(f"é{i},{i}" for i in range(3000))]


def make_publisher(spark, files):
    headers = [(name, header, RECEIVED_AT) for name, (header, *_) in files.items()]
    lines = [(name, line) for name, (_, *body) in files.items() for line in body]
    lines_with_ids = [(i * i - 50, *line) for i, line in enumerate(lines)]
    raw_lines_df = make_input_df(spark, "raw_lines", lines_with_ids).repartition(5)
    return Publisher(make_input_df(spark, "raw_files", headers), raw_lines_df)


def as_bytes(lines):
    return "".join(f"{line}\n" for line in lines).encode()


def test_landed_files_match_source_bytes(spark, tmp_path):
    files = {
        "a (1).csv": ["h,é", "", " x ", '"q",2', ""],
        "b.csv": ["only header"],
        "long.csv": LONG_FILE,
    }
    sizes = make_publisher(spark, {**files, "none.csv": [None, "lost"]}).land(
        str(tmp_path)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [*files, "none.csv"]
    assert (tmp_path / "none.csv").read_bytes() == b""
    for name, lines in files.items():
        assert (tmp_path / name).read_bytes() == as_bytes(lines)
        assert sizes[name] == FileSize(len(lines), len(as_bytes(lines)))


def test_multi_task_write_produces_single_file_on_each_overwrite(
    spark, tmp_path, session_conf
):
    (tmp_path / "by hand.csv").write_text("stays")
    with session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for lines in (["h", "1"], LONG_FILE, LONG_FILE, ["h"], [""]):
            make_publisher(spark, {"f.csv": lines}).land(str(tmp_path))
            assert (tmp_path / "f.csv").read_bytes() == as_bytes(
                lines if lines[0] else []
            )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["by hand.csv", "f.csv"]
    assert (tmp_path / "by hand.csv").read_text() == "stays"


def test_part_files_are_not_copied_when_filesystem_supports_concat(
    spark, tmp_path, monkeypatch, session_conf
):
    original_copy_into = whole_files.copy_into
    copied_names = []

    def copy_into_spy(session, folder, sources):
        copied_names.extend(sources)
        return original_copy_into(session, folder, sources)

    assert not FileSystem(spark).can_concat(str(tmp_path))
    # Use the local filesystem's concat to simulate a distributed filesystem.
    monkeypatch.setattr(FileSystem, "can_concat", lambda *_: True)
    monkeypatch.setattr(whole_files, "copy_into", copy_into_spy)
    files = {
        "long.csv": [*LONG_FILE, None, '"a\r\nb\nc"'],
        "one.csv": ["h"],
        "none.csv": [],
    }
    rows = [
        (i, *line)
        for i, lines in enumerate(files.values())
        for line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(rows, "file_no int, line_id bigint, line string")
    (tmp_path / "long.csv").write_text("earlier")
    with session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = write_text_files(lines_df, str(tmp_path), list(files))
    assert copied_names == ["none.csv"]
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(files)
    for (name, lines), size in zip(files.items(), sizes):
        expected = as_bytes(line or "" for line in lines)
        assert (tmp_path / name).read_bytes() == expected
        assert size == FileSize(expected.count(b"\n"), len(expected))


def test_part_files_are_compressed_when_copy_is_required(spark, tmp_path, monkeypatch):
    original_copy_into = whole_files.copy_into
    part_sizes = []

    def copy_into_spy(*args):
        part_sizes.extend(path.stat().st_size for path in tmp_path.rglob("part-*"))
        return original_copy_into(*args)

    monkeypatch.setattr(whole_files, "copy_into", copy_into_spy)
    make_publisher(spark, {"f.csv": LONG_FILE}).land(str(tmp_path))
    assert (tmp_path / "f.csv").read_bytes() == as_bytes(LONG_FILE)
    assert 0 < sum(part_sizes) < len(as_bytes(LONG_FILE)) / 2


@pytest.mark.parametrize("n_files", [2, 150])
def test_lines_without_ids_keep_partition_order_without_shuffle(
    spark, tmp_path, n_files
):
    names = [f"{i}.csv" for i in range(n_files)]
    headers_df = spark.range(n_files).selectExpr("id AS file_no", "'h' AS line")
    body_df = spark.range(1500, numPartitions=5).selectExpr(
        f"id % {n_files}", "string(id)"
    )

    def write_files():
        write_text_files(headers_df.union(body_df), str(tmp_path), names)

    # Only each task's per-file totals are shuffled.
    assert count_shuffled_rows(spark, tmp_path / "log", write_files) <= 6 * n_files
    for i, name in enumerate(names):
        header, *lines = (tmp_path / name).read_text().splitlines()
        assert (header, sorted(map(int, lines))) == ("h", list(range(i, 1500, n_files)))


def test_interrupted_write_preserves_existing_file(spark, tmp_path, monkeypatch):
    def fail_move(*args):
        raise RuntimeError("stopped")

    make_publisher(spark, {"f.csv": ["h", "1"]}).land(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(FileSystem, "move", fail_move)
        make_publisher(spark, {"f.csv": LONG_FILE}).land(str(tmp_path))
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"h\n1\n"]


def test_lands_and_loads_files_with_names_spark_would_ignore(spark, tmp_path):
    names = ["_b.csv", "%5Fb.csv", ".c.csv", "rx 10:30.csv", "a\\b.csv", "d._COPYING_"]
    files = {name: ["h", *"1" * i] for i, name in enumerate(names)}
    assert set(make_publisher(spark, files).land(str(tmp_path))) == set(names)
    validated_files = validate_files(spark, str(tmp_path))
    assert [validated_files[name].n_rows for name in names] == list(
        range(len(validated_files))
    )


@given(st.lists(st.sampled_from([*"%_.:\\a", "25", "2E", "3A", "5F"])).map("".join))
def test_file_name_escaping_round_trips(name):
    assert unescape_file_name(stored_name(name)) == name


def test_reports_every_manifest_entry_and_continues_after_failure(
    spark, tmp_path, caplog
):
    publisher = make_publisher(
        spark, {"a.csv": ["h", "1"], "b.csv": ["h"], "../escape.csv": ["h"]}
    )
    manifest_rows = [
        ("u", "gone.csv"),
        ("u", "a.csv"),
        ("u", "a.csv"),
        ("", "b.csv"),
        (None, None),
        ("u", "../escape.csv"),
    ]
    entries = [
        Entry(i, None, url, name, None) for i, (url, name) in enumerate(manifest_rows)
    ]
    expected = [
        (0, "gone.csv", "failed", None, None),
        (1, "a.csv", "landed", 2, 4),
        (2, "a.csv", "landed", 2, 4),
        (3, "b.csv", "no_url", None, None),
        (4, None, "no_file_name", None, None),
        (5, "../escape.csv", "failed", None, None),
    ]
    assert_same_rows(
        land_listed_files(publisher, entries, str(tmp_path / "raw")), expected
    )
    assert [path.name for path in tmp_path.rglob("*.csv")] == ["a.csv"]
    assert "gone.csv" in caplog.text
