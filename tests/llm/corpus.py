"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from ratewatch.llm.tables import SCHEMAS
from ratewatch.sources.tables import create_local_df, table_path


def generate_text(n_words, seed, n_kinds=5000):
    """Generate Zipf-distributed text from a vocabulary of `n_kinds` words.

    The most frequent words are real English stop words.
    """
    vocabulary = ["the", "of", "and", "is", *(f"word{i}" for i in range(n_kinds - 4))]
    weights = [1 / rank for rank in range(1, n_kinds + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


LONG_TEXT = generate_text(140_000, seed=0)
ENGLISH = (
    "The weather was fine, and they walked through the quiet town with their children."
)
GERMAN = (
    "Das Wetter war schön, und sie gingen mit ihren Kindern durch die ruhige Stadt."
)

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\v\f", "de", None),
    (4, ENGLISH, "en", "a"),
    (4, ENGLISH, "en", "a"),
    (4, GERMAN, "de", "b"),
    (5, ENGLISH.upper(), "en", "B"),
    (6, "12 + 34 = 46!", None, "é"),
    (7, LONG_TEXT, "en", "b"),
    (8, "ΟΔΟΣ 日本語\u00a0😀 e\u0301 \x00nul\x1f <|endoftext|> it's", None, "b"),
    (9, "x" * 3000, None, "b"),
    (-(2**62), "two words", "en", ""),
    (2**62 + 1, "Wort", "de", ""),
    (None, "a text that has no id at all", "en", "a"),
    (None, None, None, None),
]

CONFLICTING_COLUMN_NAMES = [
    "key",
    "Result",
    "place",
    "rate",
    "origin",
    "seed",
    "copy",
    "size",
    "count",
    "score",
    "weight",
    "fingerprint",
    "n_tokens",
    "root",
    "start",
    "part",
    "gram",
    "scored_url",
    "a.b",
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    return create_local_df(spark, padded, SCHEMAS["documents"])


def make_input_df(spark, table_name, rows):
    return create_local_df(spark, rows, SCHEMAS[table_name])


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def to_multiset(df, *columns):
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
