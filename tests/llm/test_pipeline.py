from itertools import accumulate

import corpus_pipeline
from ratewatch.llm.frames import stored
from ratewatch.llm.tables import read_corpus_table
from ratewatch.llm.token_files import read_token_files
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def collect_stage_results(spark, df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        df = stored(stage(spark, df, data_dir))
        results.append(df)
    return results


def test_each_stage_drops_expected_injected_rows(spark, sample_dir):
    passage = max(
        (row["text"] for row in read_sample_rows(sample_dir, "benchmark")), key=len
    )
    injected_rows = [
        (-1, "404 500 ...", "en", "src1"),
        (-3, generate_text(4000, 1), "en", "src1"),
        (-2, generate_text(4000, 1) + " more", "en", "src1"),
        (-4, f"{passage} and a little more", "en", "src1"),
    ]
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    documents_df = documents_df.union(make_documents_df(spark, injected_rows))
    lang_filtered_df, deduplicated_df, decontaminated_df, mixed_df, tokens_df = (
        collect_stage_results(spark, documents_df, sample_dir)
    )

    stage_outputs = (lang_filtered_df, deduplicated_df, decontaminated_df)
    remaining_ids = [
        {row.doc_id for row in df.filter("doc_id < 0").collect()}
        for df in stage_outputs
    ]
    assert remaining_ids == [{-2, -3, -4}, {-3, -4}, {-3}]
    assert lang_filtered_df.count() > 0.98 * documents_df.count()
    assert deduplicated_df.count() == deduplicated_df.select("text").distinct().count()
    assert (
        set(to_multiset(mixed_df))
        < set(to_multiset(decontaminated_df))
        <= set(to_multiset(documents_df))
    )
    assert max(to_multiset(mixed_df).values()) > 1
    assert to_multiset(tokens_df, "doc_id") == to_multiset(mixed_df, "doc_id")


def test_run_assigns_contiguous_token_offsets_in_document_order(
    spark, sample_dir, tmp_path
):
    rows = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).orderBy("start").collect()
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == len(rows) > 0
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_handles_edge_case_rows_and_preserves_columns(spark, awkward, sample_dir):
    *stage_outputs, tokens_df = collect_stage_results(spark, awkward, sample_dir)
    assert all(df.columns == awkward.columns for df in stage_outputs)
    assert (
        to_multiset(tokens_df, "doc_id")
        == to_multiset(stage_outputs[-1], "doc_id")
        != {}
    )


def test_handles_empty_input(spark, no_documents, sample_dir):
    assert all(
        df.isEmpty() for df in collect_stage_results(spark, no_documents, sample_dir)
    )
