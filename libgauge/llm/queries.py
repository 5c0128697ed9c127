"""Report queries that apply each operator to a full dataset table and return one compact row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from libgauge.llm.chat_format import (
    format_conversations,
    compute_round_trip_digests,
    text_parts,
)
from libgauge.llm.decontamination import with_benchmark_matches
from libgauge.llm.jaccard_join import SimilarityRule, cluster_near_duplicates
from libgauge.llm.language_id import train_language_classifier, with_language
from libgauge.llm.language_model import score_texts, train_language_model
from libgauge.llm.line_dedup import LineDedupRule, drop_repeated_lines
from libgauge.llm.mixing import (
    plan_mixture,
    compute_source_sizes,
    with_best_seeds,
    with_copy_counts,
    assign_weights_round_robin,
    word_count,
)
from libgauge.llm.neighbours import find_nearest_neighbours
from libgauge.llm.secret_scan import DETECTORS, with_secrets
from libgauge.llm.url_filter import UrlRule, classify_urls, train_url_classifier
from libgauge.session import materialize

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
LINE_DEDUP_RULE = LineDedupRule(min_chars=20, min_documents=3, keep="last")
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document hashes to the one fold out of `n_folds` that is held out from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 2


def compute_url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a classifier trained on the labelled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"), train_url_classifier(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with plain-text turns and compute digests of the content parsed back from the output."""
    return compute_round_trip_digests(
        format_conversations(conversations.withColumn("parts", text_parts("text")))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 85% Jaccard similarity on four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityRule(shingle_words=4, percent=85),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark match count, maximum containment and item ids for each contaminated document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_matches = with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return (
        docs_with_matches.select("doc_id", inline("matches"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            array_join(
                sort_array(collect_set("item_id")).cast("array<string>"), ","
            ).alias("items"),
        )
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        LINE_DEDUP_RULE,
    )
    kept_sha256 = sha2(coalesce("text", lit("")), 256)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", kept_sha256.alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out(4).alias("held_out")
    )
    predictions = with_language(
        docs, train_language_classifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secret spans, plus all spans, including encoded ones.

    A span covers the full pattern match, so an assignment's span runs from its keyword to the end of its value.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_secrets(docs, whole_matches=True).select(
        "doc_id",
        *map(count_secrets, DETECTORS),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def plan_default_mixture(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return document word counts and a plan for a mixture of the same total size, weighted by `SOURCE_WEIGHTS`."""
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_mixture(
        assign_weights_round_robin(
            compute_source_sizes(sizes, col("size")), SOURCE_WEIGHTS
        )
    )
    return sizes, with_best_seeds(plan, sizes)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mixture, with at most three copies each."""
    copy_counts = with_copy_counts(
        *plan_default_mixture(read_table(spark, data_dir, "documents"))
    )
    sampled_words = col("size") * col("copies")
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out(7)))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
