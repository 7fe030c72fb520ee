"""Predefined corpus queries. Each takes a SparkSession and a directory with one ``NAME.parquet`` per table."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from quotemill.llm.chat import rotate_perspectives, with_token_masks
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.embedding_dedup import link_near_duplicates
from quotemill.llm.jaccard_join import find_jaccard_clusters
from quotemill.llm.language_id import identify_languages, train_language_model
from quotemill.llm.line_dedup import deduplicate_lines
from quotemill.llm.lm_scoring import score_texts, train_ngram_model
from quotemill.llm.mixing import assign_cyclic_weights, mix_sources
from quotemill.llm.pseudonyms import pseudonymize
from quotemill.llm.quality import score_quality, train_quality_model
from quotemill.sources.tables import table_path

# Default source mix: weights assigned round-robin, output size relative to the corpus, and maximum number of epochs.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

GOOD_SCORE = 0.7

PSEUDONYM_KEY_SETTING = "spark.quotemill.pseudonym.secret"
TRIAL_KEY = "a public key for trial runs"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    clusters = find_jaccard_clusters(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.9, shingle_words=3
    )
    return clusters.select(
        "doc_id", "n_shingles", "component_id", "component_size", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(documents, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier corpus lines from each document and report the removed line numbers."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "lines.*", size("lines.removed").alias("n_removed")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixed = mix_sources(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        MAX_EPOCHS,
    )
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.taken",
        "mix.copies",
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    predicted_lang = col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "language.score"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.quotemill.pseudonym.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"Anybody can undo these pseudonyms. Set {PSEUDONYM_KEY_SETTING} to a secret key.",
            stacklevel=2,
        )
    masked = pseudonymize(read_corpus_table(spark, data_dir, "documents"), key)
    return masked.select(
        "doc_id",
        "text",
        size("pii").alias("n_replaced"),
        col("pii").alias("replacements"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label. A quarter of the labels are held out for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    scored = score_quality(
        documents, train_quality_model(documents, labels.filter(~held_out))
    )
    predicted_label = (
        (col("quality.score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "quality.score", predicted_label
    )


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every speaker's perspective as text and token ids, with masks for both."""
    samples = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return with_token_masks(samples).select(*samples.columns, "tokens.*")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity of at least 0.95."""
    linked = link_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return linked.select("vec_id", "duplicates.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a bigram model and unigram baseline trained on 80% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = train_ngram_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lm.n_tokens",
        "lm.n_known",
        lit(model.estimator.n_tokens).cast("long").alias("train_tokens"),
        "lm.base_score",
        "lm.score",
        "lm.perplexity",
    )
