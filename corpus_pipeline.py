"""Five-stage pipeline that turns raw documents into a training mix. Part of `libgauge.llm`.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes the full output of
the previous stage. All stages accept empty tables, nulls in any column and texts of any length, and pass extra columns
through. Rows that share a `doc_id` count as one document; a row with a null `doc_id` is never treated as a duplicate.

    python corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from libgauge.llm.decontamination import decontaminate
from libgauge.llm.jaccard_join import drop_near_duplicates
from libgauge.llm.language_id import (
    UNDETERMINED,
    train_language_classifier,
    with_language,
)
from libgauge.llm.line_dedup import drop_repeated_lines
from libgauge.llm.mixing import mix_sources
from libgauge.llm.queries import LINE_DEDUP_RULE, read_table, plan_default_mixture
from libgauge.llm.text import WORD_PATTERN
from libgauge.session import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    build_session,
    materialize,
)

# Naive Bayes scores approach 1 after a few words, so a lower score means the text has almost no language signal.
MIN_LANGUAGE_SCORE = 0.9

PipelineStage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: PipelineStage) -> PipelineStage:
    """Limit the size of batches sent to Python workers, unless the session already sets a limit. Results are unchanged.

    An executor holds several off-heap copies of each batch, which adds up to hundreds of megabytes at Spark's default
    size. The setting is not restored, because the stage is evaluated lazily when the caller writes its output.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no confidently identified language.

    The classifier is trained on documents labeled with `lang`. If there are none, every text with a letter is kept.
    """
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = with_language(
        docs.select("text", struct("*").alias("document")), classifier
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_identified).select("document.*")


@in_small_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines and update `n_chars`. Drop modified documents that have no words left."""
    passthrough_struct = struct("*").withField("text", lit("")).alias("others")
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct), LINE_DEDUP_RULE
    )
    is_unchanged = col("n_dropped") == 0
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    document = (
        col("others").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(document.alias("document")).select("document.*")


@in_small_batches
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked at 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 40% of the five-word shingles of any item in the `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents to match the source weights. The `copy` column holds each row's copy number."""
    _, plan = plan_default_mixture(docs)
    return mix_sources(docs, plan)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_source_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a dataset into a training mix."
    )
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset).write.parquet(arguments.output)
