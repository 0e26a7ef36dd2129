"""Score document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewatch.llm.frames import stored
from ratewatch.llm.kneser_ney import KneserNeyModel, compute_perplexities
from ratewatch.operators.grouping import broadcast_if_small, join_null_safe
from ratewatch.operators.ordering import exact_percentiles


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` has a label with ``quality`` 1 that is not flagged ``toxic``."""
    trusted_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return documents.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def evaluate_quality(
    documents: DataFrame, model: KneserNeyModel, keep_percent: int = 90, **options
) -> DataFrame:
    """Flag documents at or below the ``keep_percent`` perplexity percentile for their language.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the exact percentile as
    ``threshold``, and the ``keep`` flag. Thresholds are per language because some languages have
    far more trusted text than others.

    The output has one row per input row, so empty input returns no rows. Long texts are not
    truncated. A null language forms its own group, and the threshold is inclusive. Texts without
    tokens are never kept and are excluded from the percentiles. Rows with the same id (including
    null) are scored together. Other columns are ignored.
    """
    scores = compute_perplexities(documents, model, **options)
    scored = stored(
        join_null_safe(documents.select("doc_id", "lang"), scores, ["doc_id"])
    )
    has_tokens = col("n_tokens") > 0
    non_empty = scored.filter(has_tokens)
    thresholds = exact_percentiles(
        non_empty, "perplexity", "doc_id", [keep_percent], ["lang"]
    )
    thresholds = stored(thresholds.select("lang", col("perplexity").alias("threshold")))
    joined = join_null_safe(scored, broadcast_if_small(thresholds), ["lang"])
    return joined.withColumn(
        "keep", has_tokens & (col("perplexity") <= col("threshold"))
    )
