import datetime as dt
from random import Random

from ratewatch.operators import organisations
from tests.support import (
    RECEIVED_AT,
    assert_same_rows,
    column,
    make_input_df,
    month,
    make_series_df,
)


def resolve(spark, successors):
    rows = [
        (code, None, None, None, None, None, successor)
        for code, successor in successors.items()
    ]
    return organisations.resolve_successors(make_input_df(spark, "practices", rows))


def follow_successors(successors, start_code):
    code, n_hops = start_code, 0
    while successors.get(code) is not None:
        code, n_hops = successors[code], n_hops + 1
        if n_hops > len(successors):
            return start_code, None, None, "cycle"
    status = (
        "unregistered" if code not in successors else "merged" if n_hops else "unmerged"
    )
    return start_code, code, n_hops, status


def test_resolve_successors_assigns_each_status(spark):
    successors = {
        "A": "B",
        "B": "C",
        "C": None,
        "D": "gone",
        "E": "E",
        "F": "G",
        "G": "H",
        "H": "G",
    }
    expected = [
        ("A", "C", 2, "merged"),
        ("B", "C", 1, "merged"),
        ("C", "C", 0, "unmerged"),
        ("D", "gone", 1, "unregistered"),
        *((code, None, None, "cycle") for code in "EFGH"),
    ]
    assert_same_rows(resolve(spark, successors), expected)


def test_resolves_long_chains_large_cycles_and_shared_successors(spark):
    rng = Random(1)
    successors = {f"chain{i}": f"chain{i + 1}" for i in range(600)}
    successors |= {f"circle{i}": f"circle{(i + 1) % 64}" for i in range(64)}
    targets = [None, "chain7", "chain7", "circle3", *(f"other{i}" for i in range(20))]
    successors |= {f"other{i}": rng.choice(targets) for i in range(500)}
    assert_same_rows(
        resolve(spark, successors),
        [follow_successors(successors, code) for code in successors],
    )


def test_area_change_applies_from_first_month_starting_on_or_after_effective_date(
    spark,
):
    changes = [
        (month(2), "north"),
        (dt.date(2024, 3, 2), "south"),
        (month(5), None),
        (None, "never"),
    ]
    moves = [
        (i, "A", date, "N1", icb, RECEIVED_AT) for i, (date, icb) in enumerate(changes)
    ]
    result_df = organisations.with_areas_as_of(
        make_series_df(spark, A=[1] * 5), make_input_df(spark, "practice_moves", moves)
    )
    assert column(result_df, "icb_code") == [None, "north", "north", "south", None]
