"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from libgauge.llm.text import ascii_lower, char_ngrams, sanitize_utf8

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

ORDERS = range(3, 6)
# Host and path features are hashed into separate spaces of 2**HASH_BITS buckets each.
HASH_BITS = 17
DESCENT_STEPS = 200
MOMENTUM = 0.95


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    weights: np.ndarray
    bias: float

    def block_chances(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        margins = np.full(len(hosts), self.bias)
        for rows, buckets, values in _extract_features(hosts, paths):
            margins += np.bincount(rows, self.weights[buckets] * values, len(hosts))
        return _sigmoid(margins)


def extract_host(url: str | Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(sanitize_utf8(url), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the text after the host up to `?` or `#`."""
    return regexp_extract(sanitize_utf8(url), HOST_AND_PATH_PATTERN, 2)


def train_url_classifier(
    labeled_urls: DataFrame, max_per_class: int = 5_000, l2_penalty: float = 1e-5
) -> UrlClassifier:
    """Train on `(url, blocked)` rows, sampling up to `max_per_class` distinct examples per class by hash.

    Class weights are balanced, and rows with a null URL or label are dropped. With no training examples, every URL
    gets a block probability of exactly 0.5 and is allowed at the default threshold.
    """
    examples = labeled_urls.dropna(subset=["url", "blocked"]).select(
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        col("blocked").cast("boolean"),
    )
    class_samples = [
        examples.filter(col("blocked") == blocked)
        .distinct()
        .orderBy(xxhash64("host", "path"))
        .limit(max_per_class)
        for blocked in (False, True)
    ]
    sample = pa.concat_tables(df.toArrow() for df in class_samples).to_pydict()
    return _fit_logistic_regression(
        sample["host"],
        sample["path"],
        np.array(sample["blocked"], np.int64),
        l2_penalty,
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, the matched `rule`, the predicted `block_chance` and `verdict`.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, a URL is blocked
    when its probability exceeds `threshold`. Null URLs and URLs without `://` are scored with an empty host and path.
    All rows are returned, without a shuffle. Existing columns with the same names are overwritten.
    """
    broadcast_classifier = pages.sparkSession.sparkContext.broadcast(classifier)

    @arrow_udf("double")
    def block_chance(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_classifier.value.block_chances(
                hosts.to_pylist(), paths.to_pylist()
            )
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    matches = [(rule.fits(col("host"), col("path")), rule) for rule in sorted_rules]
    no_rule = lit(None).cast("string")
    predicted = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn(
            "rule",
            coalesce(
                *(when(is_match, str(rule)) for is_match, rule in matches), no_rule
            ),
        )
        .withColumn("block_chance", block_chance("host", "path"))
        .withColumn(
            "verdict",
            coalesce(
                *(when(is_match, rule.verdict) for is_match, rule in matches), predicted
            ),
        )
    )


def _extract_features(
    hosts: Sequence[str], paths: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse feature chunks as `(rows, buckets, values)`. Host and path vectors each have roughly unit norm."""
    for field_idx, texts in enumerate((hosts, paths)):
        ngram_counts = len(ORDERS) * (
            np.fromiter(map(len, texts), np.int64, len(texts)) + ORDERS[-1] - 1
        )
        for buckets, offsets in char_ngrams(texts, ORDERS, HASH_BITS):
            rows = np.tile(
                np.repeat(np.arange(len(texts)), np.diff(offsets)), len(ORDERS)
            )
            yield rows, buckets.ravel() + (field_idx << HASH_BITS), (
                ngram_counts**-0.5
            )[rows]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_logistic_regression(
    hosts: Sequence[str], paths: Sequence[str], labels: np.ndarray, l2_penalty: float
) -> UrlClassifier:
    """Minimize L2-regularized log loss using gradient descent with momentum. The last model parameter is the bias."""
    parameters = np.zeros((2 << HASH_BITS) + 1)
    if len(labels):
        bias_feature = (
            np.arange(len(labels)),
            np.full(len(labels), 2 << HASH_BITS),
            np.ones(len(labels)),
        )
        rows, buckets, values = map(
            np.concatenate, zip(*_extract_features(hosts, paths), bias_feature)
        )
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        sample_weights = 0.5 / np.bincount(labels)[labels]
        weights = np.zeros(len(active_buckets))
        velocity = np.zeros(len(active_buckets))
        for _ in range(DESCENT_STEPS):
            errors = sample_weights * (
                _sigmoid(np.bincount(rows, weights[columns] * values)) - labels
            )
            velocity = (
                MOMENTUM * velocity
                - np.bincount(columns, errors[rows] * values)
                - l2_penalty * weights
            )
            weights += velocity
        parameters[active_buckets] = weights
    return UrlClassifier(parameters[:-1], parameters[-1])
