"""Filter URLs by rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on URLs that the rules allow, and another on those they
block. Each predicts a character from the longest observed context, interpolated with shorter
contexts by Witten-Bell smoothing. A URL's score is its mean log-likelihood ratio per character,
calibrated to a probability by Platt scaling on held-out URLs. Only built-in DataFrame functions
are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    tanh,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from ratewatch.llm.frames import null_to_empty, unique_column_name, stored
from ratewatch.operators.grouping import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_SCORE_DECIMALS = 2


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both models, and the coefficients that map a score to block log-odds.

    ``grams`` holds per-class counts of each ``gram``. ``contexts`` holds per-class total and
    distinct counts of the characters following each ``context``.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first "://" and is lowercased (ASCII only); the path ends at "?" or "#".
    Both are empty if the URL is null or has no "://". Block rules take precedence among rules of
    equal length. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    host = regexp_extract(null_to_empty("url"), pattern, 1)
    pages = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(null_to_empty("url"), pattern, 2),
        }
    )
    name = verdict = when(lit(False), lit(""))
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r), reverse=True
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}: {rule}")
        in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        matches = in_domain & col("path").startswith(rule.path)
        name = name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return pages.withColumns({"rule": name, "verdict": verdict})


def fit_url_model(examples: DataFrame, order: int = 5) -> UrlModel:
    """Train on each distinct ``url`` with a ``verdict``, using n-grams up to length ``order``.

    One fifth of the URLs, selected by hash, is held out from the counts for score calibration.
    """
    labelled = examples.filter(col("verdict").isin(ALLOW, BLOCK))
    labelled = stored(
        labelled.select(null_to_empty("url").alias("url"), "verdict").distinct()
    )
    is_held_out = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0

    longest = (
        labelled.filter(~is_held_out)
        .select("verdict", _char_ngrams(order))
        .groupBy("gram")
    )
    longest = longest.agg(
        *(count_if(col("verdict") == v).alias(v) for v in (ALLOW, BLOCK))
    )
    suffixes = array(*(right("gram", lit(length)) for length in range(1, order + 1)))
    ngrams = longest.withColumn("gram", explode(suffixes)).groupBy("gram")
    ngrams = stored(ngrams.agg(*(F.sum(v).alias(f"{v}_count") for v in (ALLOW, BLOCK))))
    contexts = ngrams.groupBy(_ngram_context(col("gram")).alias("context")).agg(
        *(F.sum(f"{v}_count").alias(f"{v}_total") for v in (ALLOW, BLOCK)),
        *(count_if(col(f"{v}_count") > 0).alias(f"{v}_kinds") for v in (ALLOW, BLOCK)),
    )
    model = UrlModel(order, ngrams, stored(contexts))

    held_out = labelled.filter(is_held_out)
    scored = score_urls(held_out, model).join(held_out, "url")
    # Scores are means of log-probabilities, so a few thousand bins suffice for any input size.
    bins = scored.groupBy(
        F.round("score", _SCORE_DECIMALS), col("verdict") == BLOCK
    ).count()
    return UrlModel(
        order, model.grams, model.contexts, *_fit_platt_scaling(sorted(bins.collect()))
    )


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return each distinct ``url`` with its ``score``. Positive scores favour blocking."""
    urls = pages.select(null_to_empty("url").alias("url")).distinct()
    # Use a digest as the join key to avoid copying the full URL once per character.
    urls = urls.withColumn("digest", unhex(sha2("url", 256)))
    url_ngrams = urls.select("digest", _char_ngrams(model.order))

    # Compute both probabilities once per distinct n-gram, starting from the shortest context.
    ratios = url_ngrams.select(col("gram").alias("whole")).distinct()
    ratios = ratios.withColumns(
        {v: lit(_UNSEEN_CHAR_PROBABILITY) for v in (ALLOW, BLOCK)}
    )
    ngrams = broadcast_if_small(model.grams)
    contexts = broadcast_if_small(model.contexts)
    for length in range(1, model.order + 1):
        ngram = right("whole", lit(length))
        ratios = (
            ratios.withColumns({"gram": ngram, "context": _ngram_context(ngram)})
            .join(ngrams, "gram", "left")
            .join(contexts, "context", "left")
            .select(
                "whole",
                _witten_bell_probability(ALLOW),
                _witten_bell_probability(BLOCK),
            )
        )
    # Decimal addition is exact, so scores do not depend on aggregation order.
    log_ratio = log(col(BLOCK) / col(ALLOW)).cast("decimal(12, 8)").alias("log_ratio")
    ratios = stored(ratios.select(col("whole").alias("gram"), log_ratio))
    grouped = url_ngrams.join(broadcast_if_small(ratios), "gram").groupBy("digest")
    scores = grouped.agg(avg("log_ratio").cast("double").alias("score"))
    return urls.join(scores, "digest").drop("digest")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Apply :func:`with_rule` and set ``score``, ``block_probability`` and ``verdict`` on all rows.

    If no rule matches, a URL is blocked only if its probability is strictly above the threshold.
    If ``model`` is omitted, one is fitted on the pages that match a rule. With no calibration data,
    every probability is 0.5. Null URLs are scored as empty strings, and long URLs are not
    truncated. All rows are preserved, including duplicates, and existing columns with the output
    names are overwritten. Empty input returns no rows.
    """
    labelled = with_rule(pages, rules)
    model = model or fit_url_model(labelled)
    key = unique_column_name(labelled, "scored_url")
    scores = stored(score_urls(labelled, model).withColumnRenamed("url", key))
    scored = (
        labelled.drop("score")
        .join(scores, null_to_empty("url") == col(key), "left")
        .drop(key)
    )

    probability = (1 + tanh((model.slope * col("score") + model.intercept) / 2)) / 2
    model_verdict = when(probability > max_block_probability, BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", model_verdict)
    return scored.withColumns({"block_probability": probability, "verdict": verdict})


def _char_ngrams(order: int) -> Column:
    """Explode ``url`` into padded n-grams, one ending at each character and at the end marker."""
    padded = concat(lit(_START * (order - 1)), "url", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."))).alias(
        "gram"
    )


def _ngram_context(ngram: Column) -> Column:
    return left(ngram, F.length(ngram) - 1)


def _witten_bell_probability(verdict: str) -> Column:
    """Interpolate with the lower-order estimate, weighted by the distinct next-character count."""
    count = coalesce(f"{verdict}_count", lit(0))
    total = col(f"{verdict}_total")
    n_types = col(f"{verdict}_kinds")
    prior = col(verdict)
    return coalesce(try_divide(count + n_types * prior, total + n_types), prior).alias(
        verdict
    )


def _fit_platt_scaling(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds of blocking from counts by score and class.

    Platt's smoothed targets keep the coefficients finite even if the classes are perfectly
    separable. Uses Newton's method, halving each step until the loss decreases.
    """
    n_blocked = sum(n for _, is_blocked, n in bins if is_blocked)
    n_allowed = sum(n for _, is_blocked, n in bins if not is_blocked)
    targets = {True: (n_blocked + 1) / (n_blocked + 2), False: 1 / (n_allowed + 2)}

    def loss(slope: float, intercept: float) -> float:
        terms = (
            (slope * score + intercept, targets[blocked], n)
            for score, blocked, n in bins
        )
        return sum(
            n * (max(z, 0) + math.log1p(math.exp(-abs(z))) - t * z) for z, t, n in terms
        )

    slope = intercept = 0.0
    while True:
        gradient, hessian = [0.0, 0.0], [1e-6, 0.0, 1e-6]
        for score, is_blocked, n in bins:
            probability = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            for power in range(2):
                gradient[power] += (
                    n * (probability - targets[is_blocked]) * score**power
                )
            for power in range(3):
                hessian[power] += n * probability * (1 - probability) * score**power
        determinant = hessian[0] * hessian[2] - hessian[1] ** 2
        slope_step = (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant
        intercept_step = (
            hessian[2] * gradient[0] - hessian[1] * gradient[1]
        ) / determinant
        loss_threshold = loss(slope, intercept) * (1 - 1e-10)
        trials = (
            (slope - slope_step / 2**k, intercept - intercept_step / 2**k)
            for k in range(30)
        )
        next_params = next(
            (params for params in trials if loss(*params) < loss_threshold), None
        )
        if next_params is None:
            return slope, intercept
        slope, intercept = next_params
