"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, and each source's target size determines its sampling rate. A document
is then emitted ``floor(rate)`` times, plus once more with probability equal to the fractional part
of the rate. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from ratewatch.functions.values import null_to_zero
from ratewatch.llm.frames import (
    null_to_empty,
    unique_column_name,
    stored,
    with_exclusive_prefix_sum,
)
from ratewatch.operators.grouping import broadcast_if_small, join_null_safe


def word_count(name: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null or empty text counts as 0."""
    return regexp_count(null_to_empty(name), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size``, materialized to avoid recomputation."""
    return stored(
        documents.select(
            "doc_id", "source", null_to_zero(size).cast("long").alias("size")
        )
    )


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Compute and materialize the total ``source_size`` per ``source``, including a null source."""
    return stored(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))


def assign_round_robin_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    order = [col("source").asc_nulls_last()]
    numbered = with_exclusive_prefix_sum(sizes.select("source"), order, lit(1), "place")
    weight = lit(list(cycle))[(col("place") % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each source's size, ``weight``, ``target`` size, sampling ``rate`` and ``seed``.

    A budget of ``total_share`` times the corpus size is allocated by weight. Each target is capped
    at ``max_repeats`` times the source size, and the excess is redistributed to the other sources
    by weight. Duplicate weight rows for a source are summed. A source with no positive weight, or
    with size 0, gets a target and rate of 0.
    """
    if total_share < 0 or max_repeats <= 0:
        raise ValueError(
            "total_share must not be negative, and max_repeats must be positive."
        )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(
        sizes.select("source", "source_size"), source_weights, ["source"]
    )
    sources = stored(sources.withColumn("weight", greatest("weight", lit(0.0))))

    cap = col("source_size") * float(max_repeats)
    target = least(
        col("weight") * _solve_target_per_weight(sources, cap, total_share), cap
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    rate = least(rate, lit(float(max_repeats)))
    return sources.withColumns({"target": target, "rate": rate, "seed": lit(seed)})


def with_best_seeds(
    plan: DataFrame, doc_sizes: DataFrame, n_seeds: int = 32
) -> DataFrame:
    """Try ``n_seeds`` consecutive seeds per source and pick the one that best meets its target.

    Any seed meets the target in expectation, but variance is high for sources with few documents.
    Ties go to the first seed. ``doc_sizes`` is the output of :func:`document_sizes` for the
    documents to be mixed.
    """
    joined = join_null_safe(doc_sizes, broadcast_if_small(plan), ["source"])
    sampled_sizes = (
        _n_copies(col("rate"), col("seed") + i) * col("size") for i in range(n_seeds)
    )
    errors = array([F.abs(F.sum(size) - F.max("target")) for size in sampled_sizes])
    seed_offset = (array_position(errors, array_min(errors)) - 1).alias("step")
    with_offsets = join_null_safe(
        plan, joined.groupBy("source").agg(seed_offset), ["source"]
    )
    return stored(
        with_offsets.withColumn("seed", col("seed") + null_to_zero("step")).drop("step")
    )


def mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample rows at the planned rate for their ``source``, leaving all columns unchanged.

    The extra copy is sampled from a hash of ``doc_id`` and the seed, so the result is deterministic
    across reruns and task retries, and rows with the same id (including null) share the same draw.
    The text is not used. Rows whose source is missing from the plan are dropped, and empty input
    returns no rows. Other columns may have any name.
    """
    temp_cols = [
        unique_column_name(documents, name)
        for name in ("origin", "rate", "seed", "copy")
    ]
    source_col, rate_col, seed_col, copy_col = temp_cols
    rates = (
        broadcast_if_small(plan)
        .select("source", "rate", "seed")
        .toDF(source_col, rate_col, seed_col)
    )
    joined = documents.join(rates, col("source").eqNullSafe(col(source_col)))
    copies = array_repeat(lit(0), _n_copies(col(rate_col), col(seed_col)))
    return joined.withColumn(copy_col, explode(copies)).drop(*temp_cols)


def _n_copies(rate: Column, seed: Column) -> Column:
    draw = shiftrightunsigned(xxhash64(seed.cast("long"), "doc_id"), 11) / float(
        1 << 53
    )
    return (floor(rate) + (draw < rate - floor(rate)).cast("int")).cast("int")


def _solve_target_per_weight(
    sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Solve for the target size per unit of weight of the sources below their cap.

    Uses water-filling: each iteration redistributes the excess from capped sources to the rest.
    """
    estimate = 0.0
    while True:
        is_capped = col("weight") * estimate >= cap
        remaining = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources.agg(try_divide(remaining, uncapped_weight)).first()[0]
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate
