import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from ratewatch.llm.encoding import resolve_tokenizer_path
from ratewatch.llm.jobs import PIECE_MODEL, token_counts
from ratewatch.llm.token_counts import (
    UnigramVocabulary,
    best_segmentations,
    pre_tokenize,
    read_pieces,
    with_token_counts,
)
from tests.llm.corpus import read_sample_rows


def split(text):
    return re.findall(r"\n| [^ \n]*|[^ \n]+", f" {text}") if text else []


def reference_viterbi(pieces):
    scores = {
        bytes([byte]): min(pieces.values(), default=0) - 10 for byte in range(256)
    }
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    max_piece_len = max(map(len, scores))

    @cache
    def segment(word):
        word, best = word.encode(), [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                i
                for i in range(max(end - max_piece_len, 0), end)
                if word[i:end] in scores
            ]
            candidates = [
                (best[i][0] + scores[word[i:end]], best[i][1] + 1) for i in starts
            ]
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    return segment


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(resolve_tokenizer_path(PIECE_MODEL))


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1).map(float)
    ),
    st.lists(st.text("abéc", max_size=12)),
)
def test_shared_prefix_segmentation_matches_per_word_viterbi(pieces, words):
    vocabulary = UnigramVocabulary.of(pieces)
    n_tokens, scores = best_segmentations(pa.array(words, pa.string()), vocabulary)
    assert list(zip(scores, n_tokens)) == list(map(reference_viterbi(pieces), words))


def test_scores_match_tokenizers_unigram_model(pieces, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    words = sorted({word for text in texts for word in split(text)} - {"\n"})
    model = Unigram([("<unk>", -100.0), *pieces.items()], unk_id=0)
    expected = [
        sum(pieces[token.value] for token in model.tokenize(word)) for word in words
    ]
    _, scores = best_segmentations(pa.array(words), UnigramVocabulary.of(pieces))
    assert scores.tolist() == pytest.approx(expected)


def test_pre_tokenize_splits_long_words_losslessly_at_character_boundaries():
    texts = ["a" * 8191, "日😀" * 300_000 + " end", "", "b" * 8192]
    words = pre_tokenize(pa.array(texts))
    pre_tokens = [
        token.decode() for token in words.distinct.take(words.codes).to_pylist()
    ]
    assert words.counts.tolist() == [1, 258, 0, 2]
    assert "".join(pre_tokens) == "".join(f" {text}" for text in texts if text)


def test_sample_token_counts_match_reference(spark, sample_dir, pieces):
    segment = reference_viterbi(pieces)
    assert {
        row.doc_id: row.n_tokens for row in token_counts(spark, sample_dir).collect()
    } == {
        row["doc_id"]: sum(segment(word)[1] for word in split(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    }


def test_handles_edge_case_rows_and_empty_table(awkward, no_documents, pieces):
    vocabulary = UnigramVocabulary.of(pieces)
    segment = reference_viterbi(pieces)
    rows = with_token_counts(awkward, vocabulary).collect()
    assert len(rows) == awkward.count()
    for row in rows:
        expected = [segment(word) for word in split(row.text)]
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(expected),
            sum(n for _, n in expected),
        )
        assert row.log_probability == pytest.approx(sum(score for score, _ in expected))
        assert row.Result == "mine"
    assert with_token_counts(no_documents, vocabulary).collect() == []
