"""Track practices across area reassignments and mergers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from ratewatch.operators.totals import total_sum_exprs, with_rate
from ratewatch.workspace import materialize

AREA_CODES = ("pcn_code", "icb_code")


def deduplicate_moves(moves: DataFrame) -> DataFrame:
    """Return the latest recorded move for each practice and effective date.

    Spark keeps only each task's top-ranked row per key before the shuffle, so duplicates are cheap.
    """
    key_window = Window.partitionBy("practice_code", "effective_on")
    row_number = F.row_number().over(
        key_window.orderBy(desc("recorded_at"), desc("change_id"))
    )
    ranked = moves.filter(col("effective_on").isNotNull()).withColumn(
        "place", row_number
    )
    return ranked.filter(col("place") == 1).drop("place")


def membership_periods(deduplicated_moves: DataFrame) -> DataFrame:
    """Collapse the output of :func:`deduplicate_moves` into validity periods.

    ``valid_to`` is exclusive, and null for an open-ended period.
    """
    practice_window = Window.partitionBy("practice_code").orderBy("effective_on")
    area_codes = struct(*AREA_CODES)
    flagged = deduplicated_moves.withColumn(
        "is_move", ~area_codes.eqNullSafe(lag(area_codes).over(practice_window))
    )
    return flagged.filter("is_move").select(
        "practice_code",
        col("effective_on").alias("valid_from"),
        lead("effective_on").over(practice_window).alias("valid_to"),
        *AREA_CODES,
    )


def with_areas_as_of(months: DataFrame, moves: DataFrame) -> DataFrame:
    """Add the network and region that each practice belonged to on the first day of the month.

    This as-of join avoids a range join: months and moves are unioned and sorted per practice, and
    the latest move is forward-filled.
    """
    changes = deduplicate_moves(moves).select(
        "practice_code",
        col("effective_on").alias("month"),
        struct(*AREA_CODES).alias("move"),
    )
    is_month_row = col("move").isNull()
    practice_window = Window.partitionBy("practice_code").orderBy("month", is_month_row)
    events = months.unionByName(changes, allowMissingColumns=True)
    events = events.withColumn(
        "areas", last("move", ignorenulls=True).over(practice_window)
    )
    return events.filter(is_month_row).select(*months.columns, "areas.*")


def resolve_successors(practices: DataFrame) -> DataFrame:
    """Resolve each practice's successor chain to its ``final_code``, ``n_links`` and ``status``.

    The status is 'unmerged', 'merged', 'unregistered' if the final code is not in the register, or
    'cycle' if the chain never terminates. Pointer jumping resolves n links in about log2(n) joins.
    If an iteration resolves no further chains, all remaining chains lead into a cycle.
    """
    links = practices.filter(col("successor_code").isNotNull())
    chains = links.select(
        "practice_code",
        col("successor_code").alias("final_code"),
        lit(1).cast("long").alias("n_links"),
        lit(True).alias("is_open"),
    )
    n_unresolved = None
    while n_unresolved != 0:
        chains = materialize(_extend_successor_chains(chains))
        n_unresolved, previous_n_unresolved = (
            chains.filter("is_open").count(),
            n_unresolved,
        )
        if n_unresolved == previous_n_unresolved:
            break

    registered_codes = practices.select(
        col("practice_code").alias("final_code"), lit(True).alias("is_known")
    )
    is_resolved = ~col("is_open")
    merged = chains.join(registered_codes, "final_code", "left").select(
        "practice_code",
        when(is_resolved, col("final_code")).alias("final_code"),
        when(is_resolved, col("n_links").cast("int")).alias("n_links"),
        when(~is_resolved, "cycle")
        .when(col("is_known"), "merged")
        .otherwise("unregistered")
        .alias("status"),
    )
    unmerged = practices.filter(col("successor_code").isNull())
    return merged.union(
        unmerged.select("practice_code", "practice_code", lit(0), lit("unmerged"))
    )


def totals_by_successor(totals: DataFrame, successors: DataFrame) -> DataFrame:
    """Aggregate practice totals by ``final_code``, falling back to the practice's own code."""
    joined = totals.join(successors, "practice_code", "left")
    final_code = coalesce("final_code", "practice_code").alias("final_code")
    return with_rate(joined.groupBy(final_code).agg(*total_sum_exprs()))


def _extend_successor_chains(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain by its target's chain, or mark it resolved if there is none."""
    target_chains = chains.select(
        col("practice_code").alias("final_code"),
        struct("final_code", "n_links", "is_open").alias("onward"),
    )
    extended = chains.filter("is_open").join(target_chains, "final_code", "left")
    return extended.select(
        "practice_code",
        coalesce("onward.final_code", "final_code").alias("final_code"),
        (col("n_links") + coalesce("onward.n_links", lit(0))).alias("n_links"),
        coalesce("onward.is_open", lit(False)).alias("is_open"),
    ).union(chains.filter(~col("is_open")))
