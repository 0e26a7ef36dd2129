import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratewatch.llm.jobs import predicted_languages
from ratewatch.llm.language_id import (
    LanguageModel,
    fit_language_model,
    drop_ambiguous_language,
    make_codewords,
    with_language,
)
from tests.llm.corpus import (
    ENGLISH,
    GERMAN,
    to_multiset,
    make_documents_df,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, ENGLISH[i:], "en") for i in range(30)]
    rows += [(i, GERMAN[i:], "de") for i in range(30)]
    return fit_language_model(make_documents_df(spark, rows))


def make_decoder_model(n_languages):
    codewords = make_codewords(n_languages)
    uniform_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    return LanguageModel(
        tuple(map(str, range(n_languages))), codewords, None, uniform_weights
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert np.mean([row.is_ambiguous for row in rows]) <= 0.01


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 8, 9, 40])
def test_hamming_distance_is_at_least_half_the_codeword_length(n_languages):
    codewords = make_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)
    assert distances[~np.eye(n_languages, dtype=bool)].min() * 2 >= codewords.shape[1]


def test_decoding_corrects_bit_errors():
    model = make_decoder_model(12)
    for language, codeword in enumerate(model.codewords):
        margins = 3 * codeword
        margins[random.Random(language).sample(range(15), 3)] *= -1
        assert model.decode(margins).argmax() == language


def test_decoding_weights_bits_by_confidence():
    model = make_decoder_model(4)
    differing_bits = np.flatnonzero(model.codewords[0] != model.codewords[1])
    margins = 5 * model.codewords[0]
    margins[differing_bits[1:]] *= -0.02
    assert model.decode(margins).argmax() == 0


def test_learns_many_languages_from_bounded_sample(spark):
    def make_text(language, seed):
        alphabet = random.Random(language).sample("abcdefghijklmnopqrstuvwxyzäßжя語", 8)
        return "".join(random.Random(seed).choices([*alphabet, " "], k=120))

    rows = [(i, make_text(i % 11, i), f"l{i % 11}") for i in range(1100)]
    model = fit_language_model(make_documents_df(spark, rows[:900]), max_examples=220)
    assert all(
        model.predict(text, 0.1)[0] == language for _, text, language in rows[900:]
    )


def test_prediction_uses_full_text(model):
    assert model.predict(ENGLISH * 200 + GERMAN * 5000, 0.1)[0] == "de"


def test_text_without_known_features_is_ambiguous(model):
    assert model.predict("語", 0.1) == ("de", 0.5, True)
    assert not model.predict(ENGLISH, 0.1)[2]


def test_handles_edge_case_rows(awkward, model):
    predictions_df = with_language(awkward, model)
    assert predictions_df.columns == [*awkward.columns, "lang_pred", "is_ambiguous"]
    undetermined = to_multiset(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert set(undetermined) == {(doc_id, 0.0) for doc_id in (1, 2, 3, 6, None)}
    assert to_multiset(predictions_df.filter("doc_id = 4"), "lang_pred") == {
        ("en",): 2,
        ("de",): 1,
    }

    filtered_df = drop_ambiguous_language(awkward, model)
    assert not to_multiset(filtered_df) - to_multiset(awkward)
    unambiguous_df = predictions_df.filter(~col("is_ambiguous"))
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        unambiguous_df, "doc_id", "text"
    )


def test_fit_is_order_independent_and_handles_edge_case_rows(awkward):
    baseline_model = fit_language_model(awkward)
    shuffled_model = fit_language_model(awkward.repartition(3))
    assert baseline_model.languages == ("de", "en")
    assert np.array_equal(baseline_model.coefficients, shuffled_model.coefficients)


def test_handles_empty_and_single_language_inputs(spark, no_documents, model):
    assert with_language(no_documents, model).collect() == []
    assert fit_language_model(no_documents).predict(ENGLISH, 0.1) == ("und", 0.0, True)
    english_model = fit_language_model(make_documents_df(spark, [(1, ENGLISH, "en")]))
    assert english_model.predict(GERMAN, 0.1) == ("en", 1.0, False)
