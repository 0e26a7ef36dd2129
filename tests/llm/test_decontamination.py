import random
from collections import Counter

import duckdb
import pytest

from ratewatch.llm.decontamination import contamination, drop_contaminated
from ratewatch.llm.definitions import CONTAMINATION_REPORT_SQL
from ratewatch.llm.jobs import contamination_report
from ratewatch.llm.positional_index import build_index, find_passages
from ratewatch.sources.tables import table_path
from tests.llm.corpus import (
    ENGLISH,
    LONG_TEXT,
    to_multiset,
    make_documents_df,
    generate_text,
    make_input_df,
)


def brute_force_passages(doc_words, item_words, window, slop):
    length = min(window, len(item_words))
    matches = []
    for offset in range(len(item_words) - length + 1 if item_words else 0):
        phrase = item_words[offset : offset + length]
        for start in (
            position for position, word in enumerate(doc_words) if word == phrase[0]
        ):
            remaining = list(phrase)
            for end, word in enumerate(
                doc_words[start : start + length + slop], start + 1
            ):
                remaining = remaining[word == remaining[0] :]
                if not remaining:
                    matches.append((start, end, end - start == length))
                    break
    merged = []
    for start, end, is_exact in sorted(matches):
        if merged and start < merged[-1][1]:
            previous = merged.pop()
            start = previous[0]
            end = max(end, previous[1])
            is_exact = is_exact or previous[2]
        merged.append((start, end, is_exact))
    return merged


def test_report_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    expected = Counter(connection.sql(CONTAMINATION_REPORT_SQL).fetchall())
    assert any(row[-1] for row in expected)
    assert to_multiset(contamination_report(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "window, slop, block_bytes", [(4, 0, 150), (4, 2, 999), (13, 1, 999)]
)
def test_passages_match_brute_force_scan(spark, window, slop, block_bytes):
    rng = random.Random(window + slop)
    texts = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(60)]
    items = [rng.choices("abcde", k=rng.randrange(8)) for _ in range(15)] + [
        texts[0],
        ["a"] * 6,
    ]
    index = build_index(
        make_documents_df(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    )
    benchmark_df = make_input_df(
        spark, "benchmark", [(i, ", ".join(item)) for i, item in enumerate(items)]
    )
    passages_df = find_passages(index, benchmark_df, window, slop, block_bytes)
    assert to_multiset(
        passages_df, "key.doc_id", "item_id", "start", "end", "is_exact"
    ) == Counter(
        (doc_id, item_id, *passage)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for passage in brute_force_passages(words, item, window, slop)
    )


def test_threshold_is_five_percent_and_phrases_do_not_span_documents(spark):
    texts = [
        "red fox " + generate_text(38, 1),
        "red fox " + generate_text(39, 1),
        "ends in red",
        "fox starts",
    ]
    index = build_index(make_documents_df(spark, enumerate(texts)).coalesce(1))
    report_df = contamination(
        index, make_input_df(spark, "benchmark", [(1, "Red-fox!")])
    )
    assert set(to_multiset(report_df, "doc_id", "n_hit", "contaminated")) == {
        (0, 2, True),
        (1, 2, False),
        (2, 0, False),
        (3, 0, False),
    }


def test_handles_edge_case_rows(spark, awkward):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, ENGLISH),
        (1, ENGLISH),
        (2, None),
        (3, "?!"),
        (10, suffix),
        (None, "no id"),
    ]
    benchmark_df = make_input_df(spark, "benchmark", items)
    report_df = contamination(build_index(awkward), benchmark_df)
    assert to_multiset(report_df, "doc_id") == to_multiset(awkward, "doc_id")
    hits = Counter(
        (r.doc_id, r.n_hit, *r.item_ids)
        for r in report_df.filter("n_hit > 0").collect()
    )
    assert hits == {(4, 14, 1): 2, (5, 14, 1): 1, (7, 20, 10): 1, (None, 2): 1}

    removed = to_multiset(awkward) - to_multiset(
        drop_contaminated(awkward, benchmark_df)
    )
    assert Counter(row[0] for row in removed.elements()) == {4: 2, 5: 1, None: 1}


def test_handles_empty_inputs(spark, awkward, no_documents):
    assert to_multiset(
        drop_contaminated(awkward, make_input_df(spark, "benchmark", []))
    ) == to_multiset(awkward)
    assert (
        drop_contaminated(
            no_documents, make_input_df(spark, "benchmark", [(1, "a")])
        ).collect()
        == []
    )
