"""Corpus pipeline: language ID, deduplication, decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last pass through the ``documents`` columns and any extra columns unchanged.
Every stage processes full texts, treats duplicate rows identically unless documented otherwise,
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratewatch.llm import mixing
from ratewatch.llm.decontamination import drop_contaminated
from ratewatch.llm.frames import stored
from ratewatch.llm.jobs import round_robin_mix_plan, write_and_verify_tokens
from ratewatch.llm.language_id import fit_language_model, drop_ambiguous_language
from ratewatch.llm.simhash import drop_near_duplicates
from ratewatch.llm.tables import read_corpus_table
from ratewatch.session import build_session
from ratewatch.workspace import resolve_output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    If no document has a language label, all documents are considered ambiguous.
    """
    return drop_ambiguous_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep blank texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target size.

    Upsampled rows keep their original ``doc_id``.
    """
    return mixing.mix(
        docs, round_robin_mix_plan(mixing.document_sizes(docs, mixing.word_count()))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return per-row read-back results."""
    return write_and_verify_tokens(docs, token_dir)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet for the next to read.

    Output goes to a new directory, with one subdirectory per stage and token files in ``tokens``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    stage_kwargs = {write_tokens: {"token_dir": f"{output_root}/tokens"}}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(
            stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})),
            f"{output_root}/{name}",
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder of the documents and benchmark tables")
    parser.add_argument(
        "output_dir", help="new folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
