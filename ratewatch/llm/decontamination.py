"""Detect and remove training documents that overlap with benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from ratewatch.llm.frames import document_key, scratch_dir, unique_column_name, stored
from ratewatch.llm.positional_index import build_index, find_passages, indexed_documents
from ratewatch.operators.grouping import broadcast_if_small


def contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: float = 5,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark.

    Returns ``doc_id``, ``key``, ``n_words``, ``n_hit`` (words covered by any match, counted once),
    the sorted matching ``item_ids``, and ``contaminated``, which is true when ``n_hit`` is positive
    and at least ``min_percent`` of the words. See :func:`find_passages` for ``window`` and ``slop``.

    The output has one row per indexed row, so empty input gives empty output. Texts are not
    truncated, and other columns are ignored. Rows with duplicate or null ids are evaluated
    independently. A null or empty text has no words and is never flagged, and an empty benchmark
    flags nothing. Benchmark rows with the same id count as one item; those with a null id still
    match but are omitted from ``item_ids``.
    """
    passages = find_passages(index, benchmark, window, slop).drop("is_exact").distinct()
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        passages.withColumn("n_new", n_new)
        .groupBy("key")
        .agg(F.sum("n_new").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        indexed_documents(index)
        .join(hits, "key", "left")
        .select(
            "key.doc_id",
            "key",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that :func:`contamination` flags with ``options``; keep the rest unchanged."""
    key_col = unique_column_name(documents, "key")
    with scratch_dir(documents.sparkSession) as tmp_dir:
        report = contamination(
            build_index(documents, f"{tmp_dir}/index"), benchmark, **options
        )
        flagged_keys = stored(
            report.filter("contaminated").select(col("key").alias(key_col)).distinct()
        )
    return documents.join(
        broadcast_if_small(flagged_keys), document_key() == col(key_col), "left_anti"
    )
