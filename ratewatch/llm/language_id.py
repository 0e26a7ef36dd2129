"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. One logistic classifier per bit predicts that bit
from a text's hashed character n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010)
then finds the nearest codeword, so a few bit errors do not change the prediction.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from ratewatch.llm.arrays import find_runs, to_struct_array
from ratewatch.llm.frames import with_struct_fields
from ratewatch.llm.tasks import map_texts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
N_FEATURES = 1 << 16

_PREDICTION_SCHEMA = "lang_pred string, score double, is_ambiguous boolean"

# Augment each training example with excerpts of these lengths, so that short texts are recognised.
_EXCERPT_CHARS = (8, 16, 40, 160)
_N_EPOCHS = 2
_LEARNING_RATE = 0.5

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` and ``bit_weights`` have one row per language; ``coefficients`` has one per feature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    coefficients: np.ndarray
    bit_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert one text's classifier margins to per-language probabilities."""
        losses = (self.bit_weights * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in about half their bits, so the log-odds is twice the loss difference.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def predict(self, text: str, min_score_gap: float) -> tuple[str, float, bool]:
        """Return the top language, its probability, and whether it leads by under ``min_score_gap``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        buckets, values = ngram_features(text)
        probs = self.decode(values @ self.coefficients.take(buckets, axis=0))
        runner_up, best = sorted([0.0, *probs.tolist()])[-2:]
        return self.languages[probs.argmax()], best, best - runner_up < min_score_gap


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 8000,
    max_example_chars: int = 1000,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a language classifier on the rows that have both ``text`` and ``lang``.

    Training uses a stratified sample of at most ``max_examples`` distinct texts, with equal quotas
    for the ``max_languages`` most frequent labels. A text longer than ``max_example_chars`` is
    cropped to an excerpt of that length. Both the sample and the excerpts are selected by hash, so
    the result is independent of row order.
    """
    labelled = documents.select("lang", "text").filter(col("lang").isNotNull())
    sample = _sample_training_examples(
        labelled, max_examples, max_example_chars, max_languages
    )
    languages = tuple(sorted({language for language, _ in sample}))
    codewords = make_codewords(len(languages))

    rng = np.random.default_rng(0)
    examples, labels = [], []
    for language, text in sample:
        for length in (len(text), *_EXCERPT_CHARS):
            start = rng.integers(max(len(text) - length, 0) + 1)
            examples.append(ngram_features(text[start : start + length]))
            labels.append(languages.index(language))
    bits = codewords[np.array(labels, int)]
    coefficients = _fit_bit_classifiers(examples, bits, rng)

    # For each language, weight each bit by its classifier's training accuracy on that language.
    n_correct = np.ones(codewords.shape)
    for (buckets, values), label in zip(examples, labels):
        n_correct[label] += values @ coefficients[buckets] * codewords[label] > 0
    bit_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, coefficients, bit_weights)


def with_language(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``is_ambiguous``, predicted from ``text``.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``; exact
    ties go to the language that sorts first. If the text is null, empty or has no letters, or the
    model had no training examples, the result is "und" with score 0 and is marked ambiguous. Texts
    are not truncated. All rows are kept, including duplicates, and existing columns with these
    three names are replaced. No other column is read, and empty input gives empty output.
    """
    return with_struct_fields(
        documents, _predict_language(documents, model, min_score_gap)
    )


def drop_ambiguous_language(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop the rows that :func:`with_language` marks as ambiguous; keep the rest unchanged."""
    return documents.filter(
        ~_predict_language(documents, model, min_score_gap)["is_ambiguous"]
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language; any two differ in at least half of their bits.

    Up to five languages use an exhaustive code, with one bit per binary split. Beyond that, the
    bits are the columns of a Hadamard matrix.
    """
    rows = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        is_set = (np.arange(1, 1 << max(n_languages - 1, 1)) >> rows) & 1
    else:
        is_set = (
            np.bitwise_count(rows & np.arange(1, 1 << (n_languages - 1).bit_length()))
            & 1
        )
    return np.where(is_set, 1.0, -1.0)


def ngram_features(text: str) -> Features:
    """Hash a text's letter n-grams; return the buckets and their square-root relative frequencies."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        f"{padding}{text.lower()} ".encode("utf-32-le"), np.uint32
    )
    letters = _letter_codes().take(code_points)
    n_positions = len(letters) - len(padding)

    hashes = np.zeros(n_positions, np.uint32)
    buckets = np.empty((MAX_NGRAM_LENGTH, n_positions), np.uint16)
    for row, offset in enumerate(reversed(range(MAX_NGRAM_LENGTH))):
        hashes += letters[offset : offset + n_positions]
        hashes *= np.uint32(0x9E3779B1)
        buckets[row] = hashes >> 16
    # N-grams with no letters hash to bucket 0, which is dropped.
    buckets = np.sort(buckets[buckets != 0], kind="stable")
    starts, counts = find_runs(buckets)
    return buckets[starts], np.sqrt(counts / max(len(buckets), 1), dtype=np.float32)


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that keeps letters and combining marks and maps the rest to 0."""
    code_points = range(sys.maxunicode + 1)
    codes = (
        cp if unicodedata.category(chr(cp))[0] in "LM" else 0 for cp in code_points
    )
    return np.fromiter(codes, np.uint32)


def _sample_training_examples(
    labelled: DataFrame, max_examples: int, max_chars: int, max_languages: int
) -> list[tuple[str, str]]:
    counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    class_sizes = dict(counts.take(min(max_languages, max_examples)))
    if not class_sizes:
        return []
    quota = max_examples // len(class_sizes)

    # Downsample each language to about twice its quota to limit the rows shuffled and ranked.
    fractions = map_from_arrays(
        lit(list(class_sizes)), lit([2 * quota / n for n in class_sizes.values()])
    )
    text_hash = pmod(xxhash64("text"), lit(1 << 53))
    start = text_hash % greatest(F.length("text") - max_chars + 1, lit(1)) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), max_chars))
    downsampled = labelled.filter(
        (col("text") != "") & (text_hash / (1 << 53) < fractions[col("lang")])
    )
    candidates = downsampled.select(
        "lang", text_hash.alias("draw"), excerpt.alias("text")
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = candidates.withColumn("place", row_number).filter(col("place") <= quota)
    return sorted(map(tuple, sample.select("lang", "text").collect()))


def _fit_bit_classifiers(
    examples: Sequence[Features], bits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit an independent logistic regression for each column of ``bits`` using AdaGrad."""
    coefficients = np.zeros((N_FEATURES, bits.shape[1]), np.float32)
    squared_gradients = np.full_like(coefficients, 1e-3)
    for _ in range(_N_EPOCHS):
        for i in rng.permutation(len(examples)):
            buckets, values = examples[i]
            weights = coefficients[buckets]
            errors = (np.tanh(values @ weights / 2) - bits[i]).astype(np.float32) / 2
            gradient = np.outer(values, errors)
            squared_gradients[buckets] = sum_squares = (
                squared_gradients[buckets] + gradient**2
            )
            coefficients[buckets] = weights - _LEARNING_RATE * gradient / np.sqrt(
                sum_squares
            )
    return coefficients


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_score_gap: float
) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        languages, scores, is_ambiguous = zip(
            *(broadcast_model.value.predict(text, min_score_gap) for text in decoded)
        )
        return to_struct_array(
            lang_pred=languages, score=scores, is_ambiguous=is_ambiguous
        )

    return map_texts(spark, predict_batch, _PREDICTION_SCHEMA, "text")
