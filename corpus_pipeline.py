"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the full output of the previous stage and checkpoints its result as Parquet in the shared directory,
so losing an executor only requires rerunning that executor's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.frames import Scratch, store, temp_column_name
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.language_id import filter_by_language, train_language_model
from quotemill.llm.line_dedup import deduplicate_lines
from quotemill.llm.mixing import assign_cyclic_weights, mix_sources, repeat_documents
from quotemill.llm.queries import (
    BUDGET_RATIO,
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from quotemill.llm.words import WORD_PATTERN
from quotemill.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep documents classified with probability above 0.5.

    Texts that are null, empty or have no letters are dropped. Unlabeled documents are classified like any other, but
    if no document has a ``lang`` label, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and recompute ``n_chars``. Drop documents that lose all their words as a result.

    Texts that were already null or empty pass through unchanged, and duplicate rows are rewritten identically.
    """
    report_col = temp_column_name()
    deduped_df = deduplicate_lines(docs, output=report_col)
    filtered_df = deduped_df.filter(
        (size(f"{report_col}.removed") == 0) | col("text").rlike(WORD_PATTERN)
    ).drop(report_col)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Texts without words never match another text, so they are all kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the default source weights, with one row per sampled copy, numbered in a new ``epoch`` column.

    Null is treated as its own source. Texts without words use none of the budget and are sampled like any other.
    """
    sampling_col = temp_column_name()
    mixed_df = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        MAX_EPOCHS,
        output=sampling_col,
    )
    return repeat_documents(mixed_df, sampling_col)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through, and empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
