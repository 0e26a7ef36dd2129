"""Test stored tables: upserts, idempotency, out-of-order batches and failure recovery."""

import datetime as dt
from itertools import permutations

import pytest

from ratewatch.operators.grouping import KeySet
from ratewatch.plans import incremental, stores
from ratewatch.sources import stored_table
from ratewatch.sources.filesystem import MissingInputError
from ratewatch.sources.stored_table import BatchTable, VersionedTable, MergeTable
from ratewatch.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    column,
    drug_row,
    make_input_df,
    month,
    make_series_df,
    size_row,
    write_tables,
)

SCHEMA = "key string, part int, value int"


def at(month_no, day=10):
    return dt.datetime(2024, month_no, day)


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    assert table.read().collect() == []
    table.upsert(
        create_local_df(spark, [("a", 1, 1), ("b", 1, 1), (None, 2, 1)], SCHEMA),
        ["key"],
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    original_files = list_parquet_files(tmp_path / "current" / "part=1")
    table.upsert(create_local_df(spark, [(None, 2, 5), ("c", 3, 5)], SCHEMA), ["key"])
    table.upsert(create_local_df(spark, [], SCHEMA), ["key"])
    assert_same_rows(
        table.read(), [("a", 1, 1), ("b", 1, 1), (None, 2, 5), ("c", 3, 5)]
    )
    assert list_parquet_files(tmp_path / "current" / "part=1") == original_files


def test_upsert_recovers_partition_corrupted_by_failed_write(
    spark, table, tmp_path, monkeypatch
):
    def corrupt_partition_and_fail(*args):
        for file in list_parquet_files(tmp_path / "current" / "part=1"):
            file.write_bytes(b"")
        raise RuntimeError("stopped")

    changes = create_local_df(spark, [("a", 1, 7)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(stored_table, "_overwrite", corrupt_partition_and_fail)
        table.upsert(changes, ["key"])
    with pytest.raises(MissingInputError, match="half-written"):
        table.read()

    reopened_table = MergeTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    reopened_table.upsert(changes, ["key"])
    assert_same_rows(reopened_table.read(), [("a", 1, 7), ("b", 1, 1), (None, 2, 1)])


def test_uncommitted_files_from_failed_initial_write_are_ignored(spark, tmp_path):
    uncommitted_df = create_local_df(spark, [("x", 9, 9)], SCHEMA)
    uncommitted_df.write.partitionBy("part").parquet(f"{tmp_path}/current")
    table = MergeTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    table.upsert(create_local_df(spark, [("a", 1, 1)], SCHEMA), ["key"])
    assert_same_rows(table.read(), [("a", 1, 1)])


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    for batch_no, rows in [
        (0, []),
        (1, [("a", 1, 1)]),
        (2, [("b", 1, 1)]),
        (2, [("c", 2, 1)]),
    ]:
        table.write(create_local_df(spark, rows, SCHEMA), batch_no)
    assert_same_rows(table.read(), [("a", 1, 1), ("c", 2, 1)])
    assert_same_rows(table.read(before=2), [("a", 1, 1)])


def test_revisions_write_only_changed_keys_until_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_after=3)

    def revise(keys, rows):
        changed_keys = KeySet(create_local_df(spark, zip(keys), "key string"), "key")
        table.revise(changed_keys, create_local_df(spark, rows, SCHEMA))

    revise("abc", [("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("c", 1, 1)])
    create_local_df(spark, [("left by a stop",)], "key string").write.parquet(
        f"{tmp_path}/revisions/batch_no=1"
    )
    assert table.read().count() == 4
    revise("a", [("a", 3, 3)])
    revise("b", [])
    revise("d", [("d", 4, 4)])
    assert_same_rows(table.read(), [("a", 3, 3), ("c", 1, 1), ("d", 4, 4)])
    batch_counts = (
        spark.read.parquet(f"{tmp_path}/revisions").groupBy("batch_no").count()
    )
    assert column(batch_counts, "count", "batch_no") == [3, 1, 1, 4]


def test_merge_actions_are_tracked_per_batch_without_explicit_ids(spark, tmp_path):
    def refresh_and_get_actions(*lines):
        data_dir = write_tables(
            tmp_path / "tables",
            manifest=[(1, "2024-01", None, "f.csv", "prescribing")],
            raw_files=[("f.csv", "Practice,Items", at(3))],
            raw_lines=[(i, "f.csv", line) for i, line in enumerate(lines)],
        )
        merged = incremental.refresh_from_files(
            spark, data_dir, str(tmp_path / "output")
        )
        return column(merged, "action", "practice_code")

    assert refresh_and_get_actions("A,1", "B,1") == ["inserted", "inserted"]
    for _ in range(2):
        assert refresh_and_get_actions("A,2", "C,1") == ["updated", "kept", "inserted"]


def test_batch_replaces_only_matching_practice_months(spark, tmp_path):
    store = stores.PracticeMonthStore(spark, str(tmp_path))
    store.apply(make_series_df(spark, A=[1, 2], B=[None, 3]), "history")
    expected = [
        ("A", month(1), 1.0, "kept"),
        ("A", month(2), 8.0, "updated"),
        ("A", month(3), 9.0, "inserted"),
        ("B", month(2), 3.0, "kept"),
    ]
    for _ in range(2):
        store.apply(make_series_df(spark, A=[None, 8, 9]), "spring")
        assert_same_rows(
            store.read_with_actions("spring").drop("list_size", "items"), expected
        )


@pytest.mark.parametrize("order", list(permutations(range(3))), ids=str)
def test_keeps_latest_list_size_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        [size_row("A", "2024-01", "999", at(1)), size_row("A", "2024-02", "0", at(2))],
        [size_row("A", "202401", "800", at(3)), size_row("A", "2024-02", "-5", at(9))],
        [size_row("A", "2024-1", "700", at(3)), size_row("A", "2024-01", "bad", at(9))],
    ]
    store = stores.ListSizeStore(spark, str(tmp_path))
    for i in (*order, order[0]):
        store.apply(make_input_df(spark, "list_sizes", batches[i]))
    assert_same_rows(
        store.table.read(), [("A", month(1), 800.0, at(3)), ("A", month(2), 0.0, at(2))]
    )


def test_late_arriving_changes_split_and_merge_validity_periods(spark, tmp_path):
    store = stores.MembershipStore(spark, str(tmp_path))

    def apply_and_get_periods(*changes):
        moves = [
            (seq, "A", month(start), None, icb, at(seq)) for seq, start, icb in changes
        ]
        store.apply(make_input_df(spark, "practice_moves", moves))
        return store.read().select("valid_from", "valid_to", "icb_code")

    single_period = [(month(1), None, "north")]
    split_periods = [
        (month(1), month(3), "north"),
        (month(3), month(6), "south"),
        (month(6), None, "north"),
    ]
    assert_same_rows(
        apply_and_get_periods((1, 1, "north"), (2, 6, "north")), single_period
    )
    assert_same_rows(apply_and_get_periods((3, 3, "south")), split_periods)
    assert_same_rows(apply_and_get_periods((4, 3, "north")), single_period)
    assert_same_rows(apply_and_get_periods((3, 3, "south")), single_period)


def test_snapshots_are_point_in_time_and_immutable(spark, tmp_path):
    drugs = [
        drug_row("A", "2024-01", "10", received=at(3)),
        drug_row("A", "2024-01", "1", code="0201", received=at(5, day=1)),
        drug_row("A", "2024-01", "30", received=at(6)),
    ]
    sizes = [
        size_row("A", "2024-01", "1000", at(4)),
        size_row("A", "2024-01", "2000", at(6)),
    ]
    tables = make_input_df(spark, "prescribing", drugs), make_input_df(
        spark, "list_sizes", sizes
    )
    store = stores.MetricsHistoryStore(spark, str(tmp_path))

    assert store.load(*tables, before=month(5)) == [month(3)]
    original_files = list_parquet_files(tmp_path / "snapshots")
    assert store.load(*tables) == [month(5), month(6)]
    assert store.load(*tables) == []
    assert original_files < list_parquet_files(tmp_path / "snapshots")
    totals = store.table.read().select("load_month", "total_items", "total_list_size")
    expected = [
        (month(3), 10.0, 0.0),
        (month(5), 10.0, 1000.0),
        (month(6), 40.0, 2000.0),
    ]
    assert_same_rows(totals, expected)


def test_rows_arriving_after_mid_month_load_appear_in_next_snapshot(spark, tmp_path):
    drugs = [
        drug_row("A", "2024-01", "10", received=day)
        for day in (at(3), at(3, day=25), at(4))
    ]
    store = stores.MetricsHistoryStore(spark, str(tmp_path))
    sizes = make_input_df(spark, "list_sizes", [])
    store.load(make_input_df(spark, "prescribing", drugs[:1]), sizes)
    store.load(make_input_df(spark, "prescribing", drugs), sizes)
    assert column(store.table.read(), "total_items", order_by="load_month") == [10, 30]
