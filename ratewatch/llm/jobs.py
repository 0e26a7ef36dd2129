"""Jobs that run each corpus operator on a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from ratewatch.llm import mixing
from ratewatch.llm.chat import ChatTemplate, format_conversations
from ratewatch.llm.decontamination import contamination
from ratewatch.llm.encoding import resolve_tokenizer_path
from ratewatch.llm.kneser_ney import fit_kneser_ney
from ratewatch.llm.language_id import fit_language_model, with_language
from ratewatch.llm.positional_index import build_index
from ratewatch.llm.quality import evaluate_quality, trusted_documents
from ratewatch.llm.simhash import near_duplicate_groups
from ratewatch.llm.spot_signatures import similarity_clusters
from ratewatch.llm.tables import read_corpus_table
from ratewatch.llm.token_counts import UnigramVocabulary, read_pieces, with_token_counts
from ratewatch.llm.token_files import read_token_files, write_token_files
from ratewatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ratewatch.operators.grouping import broadcast_if_small, join_null_safe
from ratewatch.workspace import resolve_output_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def is_held_out() -> Column:
    """Return a predicate for the 25% test split excluded from language model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    texts = documents.select("doc_id", is_held_out().alias("held_out"), "text")
    return with_language(texts, model).drop("text")


def words_taken_by_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix weighted 1, 2, 3, including repeats."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = mixing.document_sizes(documents, mixing.word_count())
    plan = round_robin_mix_plan(doc_sizes)
    copy_counts = (
        mixing.mix(doc_sizes.distinct(), plan).groupBy(*doc_sizes.columns).count()
    )

    report = join_null_safe(doc_sizes, copy_counts, doc_sizes.columns)
    n_copies = coalesce("count", lit(0))
    return join_null_safe(report, broadcast_if_small(plan), ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * n_copies).alias("taken"),
        "source",
        "rate",
        n_copies.alias("n_copies"),
    )


def round_robin_mix_plan(doc_sizes: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights 1, 2, 3 and at most 3x upsampling."""
    source_sizes = mixing.source_sizes(doc_sizes)
    return mixing.with_best_seeds(
        mixing.plan_mix(source_sizes, mixing.assign_round_robin_weights(source_sizes)),
        doc_sizes,
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-gram matches with the benchmark."""
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    report = contamination(index, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and filter decision, from a model of trusted documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    trusted = trusted_documents(documents, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, fit_kneser_ney(trusted))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to features of its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model."""
    vocabulary = UnigramVocabulary.of(
        read_pieces(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(texts, vocabulary).drop("text")


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spot-signature fingerprint and its cluster at similarity >= 0.8."""
    return similarity_clusters(read_corpus_table(spark, data_dir, "documents"))


def packed_token_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and report each document's offset and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_and_verify_tokens(documents, output_dir, tokenizer_dir)


def write_and_verify_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files; read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, output_dir)
    write_token_files(
        documents, folder, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    written_tokens = read_token_files(spark, folder, as_bytes=True)
    return written_tokens.withColumn("ids_crc32", crc32("ids")).drop("ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training example with a loss mask and any turn-order error."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), ChatTemplate()
    )
