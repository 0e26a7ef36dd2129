"""Count unigram-model tokens using Viterbi segmentation over a prefix trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of the distinct pre-tokens in a block of texts and computes the forward score once per node,
vectorised by level. A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ratewatch.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from ratewatch.llm.frames import with_struct_fields
from ratewatch.llm.tasks import map_texts
from ratewatch.llm.words import Words

# Byte-fallback tokens get the log-probability of the rarest piece minus this penalty.
BYTE_PENALTY = 10.0

# Longer runs without whitespace, such as encoded images, are split into multiple pre-tokens.
MAX_PRE_TOKEN_BYTES = 8192

_SPACE, _LINE_FEED = b" \n"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces as a byte-level automaton with start state 1 and dead state 0.

    ``edges`` holds the sorted transition keys ``state << 8 | byte``, and ``targets`` their next
    states. ``scores`` holds the log-probability of the piece ending in each state, or ``-inf``.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> UnigramVocabulary:
        fallback_score = min(log_probabilities.values(), default=0.0) - BYTE_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        transitions, score_by_state = {}, {}
        for piece, score in pieces.items():
            state = 1
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 2)
            score_by_state[state] = score
        scores = [
            score_by_state.get(state, -np.inf) for state in range(len(transitions) + 2)
        ]
        return cls(*map(np.array, zip(*sorted(transitions.items()))), np.array(scores))


def read_pieces(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    Unigram models store log-probabilities directly. BPE models store only merge ranks, which are
    converted using Zipf's law, so the resulting token counts only approximate those of BPE.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    pieces = [
        model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for i in ids
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.floor(scores)).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(pieces, scores.tolist()))


def with_token_counts(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_pre_tokens``, and the ``n_tokens`` and ``log_probability`` of the best segmentation.

    The full ``text`` is tokenized with a space prepended. Each space starts a pre-token, each line
    feed is its own pre-token, and runs over ``MAX_PRE_TOKEN_BYTES`` bytes are split. Null or empty
    text gives zero in all three columns. Ties between segmentations go to the longest final piece.
    All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. Empty input returns no rows.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def count_tokens(texts: pa.Array) -> pa.Array:
        words = pre_tokenize(texts)
        n_tokens, scores = best_segmentations(words.distinct, broadcast_vocab.value)
        totals = np.bincount(
            words.text_numbers, scores[words.codes], len(texts)
        ).astype(float)
        return to_struct_array(
            n_pre_tokens=words.counts,
            n_tokens=words.sum_by_text(n_tokens),
            log_probability=totals,
        )

    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return with_struct_fields(documents, map_texts(spark, count_tokens, schema, "text"))


def pre_tokenize(texts: pa.Array) -> Words:
    data, offsets = strings_to_buffers(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], _SPACE)
    is_newline = data == _LINE_FEED
    starts = np.flatnonzero((data == _SPACE) | is_newline | np.roll(is_newline, 1))
    starts = _split_long_runs(data, starts)
    pre_tokens = buffers_to_strings(data, np.append(starts, len(data)))
    return Words.of(
        pre_tokens, np.searchsorted(starts, offsets + lengths_to_offsets(has_text))
    )


def _split_long_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Insert a start offset every ``MAX_PRE_TOKEN_BYTES`` within a run to bound the trie depth."""
    n_splits = (np.diff(starts, append=len(data)) - 1) // MAX_PRE_TOKEN_BYTES
    run_idx = parent_indices(n_splits)
    split_offsets = starts[run_idx] + concat_ranges(1, n_splits) * MAX_PRE_TOKEN_BYTES
    # Step back over UTF-8 continuation bytes so that splits land on character boundaries.
    for _ in range(3):
        split_offsets -= data[split_offsets] >> 6 == 0b10
    return np.insert(starts, run_idx + 1, split_offsets)


def best_segmentations(
    words: pa.Array, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each word's most likely segmentation."""
    data, offsets = strings_to_buffers(words)
    n_tokens = np.zeros(len(words), np.int64)
    scores = np.zeros(len(words))
    active = np.flatnonzero(np.diff(offsets))
    node = np.zeros(len(active), np.int64)
    pos = offsets[active]
    level = _TrieLevel.root()
    while len(active):
        edges, node = np.unique(node << 8 | data[pos], return_inverse=True)
        level = level.children(edges >> 8, edges & 0xFF, vocabulary)
        done = pos + 1 == offsets[active + 1]
        terminal = level.offsets[node[done] + 1] - 1
        n_tokens[active[done]], scores[active[done]] = (
            level.n_tokens[terminal],
            level.score[terminal],
        )
        active = active[~done]
        node = node[~done]
        pos = pos[~done] + 1
    return n_tokens, scores


@dataclass(frozen=True)
class _TrieLevel:
    """Partial piece matches at one trie depth, grouped by node through ``offsets``.

    Each match has its automaton ``state``, and the ``score`` and ``n_tokens`` of the preceding
    prefix. A node's last match starts at that node, so it holds the node's own result.
    """

    offsets: np.ndarray
    state: np.ndarray
    score: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def root(cls) -> _TrieLevel:
        return cls(np.array([0, 1]), np.array([1]), np.array([0.0]), np.array([0]))

    def children(
        self, parent: np.ndarray, byte: np.ndarray, vocab: UnigramVocabulary
    ) -> _TrieLevel:
        n_matches = np.diff(self.offsets)[parent]
        node = parent_indices(n_matches)
        source = concat_ranges(self.offsets[parent], n_matches)
        state = lookup_sorted(
            vocab.edges, vocab.targets, self.state[source] << 8 | byte[node]
        )
        node = node[state > 0]
        source = source[state > 0]
        state = state[state > 0]

        # Every single byte is a piece, so each node has at least one complete match.
        starts, lengths = find_runs(node)
        candidate_scores = self.score[source] + vocab.scores[state]
        best_scores = np.maximum.reduceat(candidate_scores, starts)
        best_indices = np.flatnonzero(candidate_scores == best_scores[node])
        best_source = source[best_indices[find_runs(node[best_indices])[0]]]
        ends = starts + lengths
        return _TrieLevel(
            lengths_to_offsets(lengths + 1),
            np.insert(state, ends, 1),
            np.insert(self.score[source], ends, best_scores),
            np.insert(self.n_tokens[source], ends, self.n_tokens[best_source] + 1),
        )
