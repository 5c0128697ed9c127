"""Mix data sources to target weights by upsampling and downsampling whole documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from libgauge.llm.text import WORD_PATTERN
from libgauge.operators.ordered import Ordering, position, add_window_columns
from libgauge.operators.skew import look_up
from libgauge.session import materialize

UNIFORM_BITS = 53


def word_count(text: str = "text") -> Column:
    """Return the number of whitespace-separated words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum document sizes into `source_size` for each `source`, including the null source."""
    return materialize(
        docs.groupBy("source").agg(coalesce(F.sum(size), lit(0)).alias("source_size"))
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a `weight` column by cycling through `weights`, with sources sorted by code point and nulls last."""
    ordering = Ordering(keys=[], order=["is_null", "source"])
    numbered = add_window_columns(
        sources.withColumn("is_null", isnull("source")), ordering, weight=position()
    )
    weight_index = ((col("weight") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("is_null")


def plan_mixture(
    sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 0
) -> DataFrame:
    """Return the `target` size, sampling `rate` and `seed` for each row `(source, source_size, weight)`.

    A budget of `share` times the total size is allocated by weight. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed by weight until no cap is exceeded. Empty sources and those with a
    null or non-positive weight get a target of 0. Sources are never collected to the driver, so this scales to
    millions of them.
    """
    sources = materialize(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)

    # Water-filling: raise the target size per unit of weight until no more sources reach their cap.
    unit_target, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * unit_target
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        unit_target = max(
            unit_target,
            (share * total_size - max_epochs * (capped_size or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped

    target = least(cap, weight * unit_target)
    rate = least(coalesce(try_divide(target, size), lit(0.0)), lit(float(max_epochs)))
    plan = sources.withColumns({"target": target, "rate": rate, "seed": lit(seed)})
    return plan.select("source", "source_size", "target", "rate", "seed")


def with_best_seeds(
    plan: DataFrame, doc_sizes: DataFrame, num_seeds: int = 32
) -> DataFrame:
    """For each source, pick the seed whose sample of rows `(doc_id, source, size)` is closest to the target size.

    A single sample can be far off target when a source has few documents or highly skewed document sizes. All
    `num_seeds` candidates are evaluated in one pass.
    """
    sampled_sizes = (
        F.sum(col("size") * _sample_copy_count(col("doc_id"), col("seed") + offset))
        for offset in range(num_seeds)
    )
    by_source = look_up(
        doc_sizes.select("doc_id", "source", "size"), plan, ["source"]
    ).groupBy(*plan.columns)
    errors = transform(
        "taken",
        lambda size, offset: struct(F.abs(size - col("target")), offset.alias("step")),
    )
    best_seed = col("seed") + array_min(errors)["step"]
    return materialize(
        by_source.agg(array(*sampled_sizes).alias("taken"))
        .withColumn("seed", best_seed)
        .drop("taken")
    )


def _sample_copy_count(doc_id: Column, seed: Column) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64(seed, doc_id), 64 - UNIFORM_BITS)
        / 2.0**UNIFORM_BITS
    )
    return floor("rate") + (uniform_draw < col("rate") - floor("rate")).cast("bigint")


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's number of `copies` in the mixture, and the `source_size` and `target` of its source.

    Each document gets `floor(rate)` copies, plus one with probability equal to the fractional part of `rate`. Sampling
    uses a hash of the seed and `doc_id`, so it is deterministic across reruns and task retries, and rows with the same
    id (including null) are sampled alike. Sources missing from the plan get no copies. Existing columns with the same
    names are overwritten.
    """
    joined = look_up(
        docs.select("source", struct("*").alias("row")), plan, ["source"], "left"
    )
    enriched_row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
        .withField(
            "copies",
            coalesce(_sample_copy_count(col("row.doc_id"), col("seed")), lit(0)),
        )
    )
    return joined.select(enriched_row.alias("row")).select("row.*")


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to `with_copy_counts`, adding a 1-based `copy` index.

    Other columns pass through, but an existing `copy` column is overwritten. Documents are shuffled only if the plan
    is too large to broadcast, and even then a skewed source stays spread across partitions.
    """
    docs_with_counts = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("document")), plan
    )
    copies = docs_with_counts.filter("copies > 0").select(
        "document", explode(sequence(lit(1), "copies")).alias("copy")
    )
    return copies.select(
        col("document").withField("copy", col("copy")).alias("row")
    ).select("row.*")
