from ratewatch.operators.drugs import filter_measure_rows
from ratewatch.operators.tidy import (
    filter_antibacterial_rows,
    join_practice_totals,
    build_tidy_rows,
)
from ratewatch.operators.totals import practice_totals
from tests.support import assert_same_rows, drug_row, make_input_df, size_row


def make_tidy_df(spark, drugs, sizes=(), quintiles=()):
    tables = {"prescribing": drugs, "list_sizes": sizes, "imd_lookup": quintiles}
    return build_tidy_rows(
        *(make_input_df(spark, name, rows) for name, rows in tables.items())
    )


def test_antibacterial_filter_matches_bnf_code_prefix(spark):
    codes = ["0501011", "0501", "020501", " 0501011", "501011", None]
    df = make_input_df(
        spark, "prescribing", [drug_row("A", "2024-01", "1", c) for c in codes]
    )
    assert_same_rows(
        filter_antibacterial_rows(df).select("bnf_code"), [("0501011",), ("0501",)]
    )


def test_oral_measure_excludes_two_classes_and_non_oral_routes(spark):
    routes = {
        "0501011": "oral",
        "0501012": "injection",
        "0501090": "oral",
        "0501100": "oral",
    }
    drugs = [drug_row("A", "2024-01", "1", code) for code in [*routes, "0501013"]]
    prescribing_df = make_input_df(spark, "prescribing", drugs)
    codes_df = make_input_df(
        spark, "drug_codes", [(c, None, "x", r, None) for c, r in routes.items()]
    )
    assert [
        row.bnf_code for row in filter_measure_rows(prescribing_df, codes_df).collect()
    ] == ["0501011"]
    assert filter_measure_rows(prescribing_df).count() == 3


def test_duplicate_lookup_keys_fan_out_rows(spark):
    sizes = [size_row("A", "2024-01", "900"), size_row("A", "2024-01", "950")]
    tidy_df = make_tidy_df(
        spark, [drug_row("A", "2024-01", "5")], sizes, [("A", 1), ("A", 2)]
    )
    expected = [("900", 1), ("900", 2), ("950", 1), ("950", 2)]
    assert_same_rows(tidy_df.select("list_size", "imd_quintile"), expected)


def test_join_keys_match_exactly_and_unmatched_rows_are_kept(spark):
    drugs = [drug_row("A", "202401", "1"), drug_row("a", "2024-01", "2")]
    tidy_df = make_tidy_df(spark, drugs, [size_row("A", "2024-01", "900")], [("A", 3)])
    expected = [("1", None, 3), ("2", None, None)]
    assert_same_rows(tidy_df.select("items", "list_size", "imd_quintile"), expected)


def test_join_is_null_safe_and_treats_null_markers_as_null(spark):
    tidy_df = make_tidy_df(
        spark, [drug_row("NA", None, "1")], [size_row(None, "", "900")], [("NULL", 4)]
    )
    columns = "practice_code", "month", "list_size", "imd_quintile"
    assert_same_rows(tidy_df.select(*columns), [(None, None, "900", 4)])


def test_missing_lookups_produce_null_columns(spark):
    drugs = [drug_row("A", "2024-01", "5")]
    no_lookups_df = build_tidy_rows(make_input_df(spark, "prescribing", drugs))
    assert no_lookups_df.dtypes == make_tidy_df(spark, drugs).dtypes
    assert_same_rows(no_lookups_df, make_tidy_df(spark, drugs))


def test_practice_totals_join_does_not_drop_or_duplicate_rows(spark):
    drugs = [
        ("A", "2024-01", "1"),
        ("A", "2024-01", None),
        ("B", "2024-01", None),
        (None, None, "3"),
    ]
    tidy_df = make_tidy_df(
        spark, [drug_row(*row) for row in drugs], [size_row("A", "2024-01", "900")]
    )
    joined_df = join_practice_totals(tidy_df, practice_totals(tidy_df))
    expected = [("A", 900.0), ("A", 900.0), ("B", None), (None, None)]
    assert_same_rows(joined_df.select("practice_code", "total_list_size"), expected)
