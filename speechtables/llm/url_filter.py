"""Allow or block URLs by rules, falling back to logistic regression on hashed character n-grams.

Features, gradients and scores are all built-in column expressions. Classification needs no shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.workspace import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
LEARNING_RATE = 0.5
MOMENTUM = 0.7


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` with its ``verdict``.

    Host and path are empty for a URL that is null or has no ``://``. Rule and verdict are null if no rule matches.
    Ties between rules of equal length are broken by longer host, then by block over allow.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    dotted_host = F.concat(F.lit("."), "host")
    conditions = [
        dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        for rule in sorted_rules
    ]

    def get_first_match(values: list[str]) -> Column:
        return F.coalesce(*map(F.when, conditions, values), F.lit(None).cast("string"))

    return parsed.withColumns(
        {
            "rule": get_first_match([rule.name for rule in sorted_rules]),
            "verdict": get_first_match([rule.verdict for rule in sorted_rules]),
        }
    )


def fit_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 2000,
    n_features: int = 8192,
    steps: int = 24,
    l2_penalty: float = 1e-5,
) -> list[float]:
    """Learn the weight of each hashed n-gram from a table of ``url`` and ``verdict``.

    At most ``max_examples`` distinct rows are used, sampled by hash; verdicts other than allow and block are
    ignored. Each step is one aggregation of the log-loss gradient, followed by an AdaGrad update with momentum.
    """
    valid = labelled.select(
        "url", (F.col("verdict") == BLOCK).cast("double").alias("target")
    )
    valid = valid.filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct()
    sample = valid.orderBy(F.xxhash64("url"), "url", "target").limit(max_examples)
    # The sample is bounded, so coalesce it to one partition to avoid a shuffle at each step.
    examples = materialize(
        apply_rules(sample, []).select(
            _hashed_ngram_features(n_features).alias("grams"), "target"
        )
    ).coalesce(1)
    n_examples = examples.count()

    weights = [0.0] * n_features
    velocities = [0.0] * n_features
    squared_grad_sums = [1e-6] * n_features
    for _ in range(steps if n_examples else 0):
        error = (
            _block_probability(F.col("grams"), weights) - F.col("target")
        ) * _ngram_feature_value(F.col("grams"))
        errors = examples.select("grams", error.alias("error")).select(
            F.explode("grams").alias("gram"), "error"
        )
        for index, error_sum in errors.groupBy("gram").sum("error").collect():
            gradient = error_sum / n_examples + l2_penalty * weights[index]
            squared_grad_sums[index] += gradient * gradient
            velocities[index] = MOMENTUM * velocities[
                index
            ] - LEARNING_RATE * gradient / math.sqrt(squared_grad_sums[index])
            weights[index] += velocities[index]
    return weights


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    weights: list[float],
    threshold: float = 0.5,
) -> DataFrame:
    """Run :func:`apply_rules` and add the model's ``block_chance``, which sets the verdict where no rule matches.

    The model blocks a URL if that probability exceeds ``threshold``, so by default a model fitted on no examples
    allows every URL. Rows are classified independently of other rows and columns.
    """
    featurized = apply_rules(pages, rules).withColumn(
        "block_chance", _hashed_ngram_features(len(weights))
    )
    scored = featurized.withColumn(
        "block_chance", _block_probability(F.col("block_chance"), weights)
    )
    model_verdict = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _hashed_ngram_features(n_features: int) -> Column:
    """Return the feature indices of the ``host`` and ``path`` n-grams, preceded by the bias feature 0."""

    def hash_ngrams(col_name: str, length: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), col_name, F.lit("$")),
            F.lit(f"(?s)(?=(.{{{length}}}))."),
        )
        return F.transform(
            ngrams,
            lambda ngram: 1
            + F.pmod(F.hash(F.lit(col_name), ngram), F.lit(n_features - 1)),
        )

    return F.concat(
        F.array(F.lit(0)),
        *(
            hash_ngrams(col_name, n)
            for col_name in ("host", "path")
            for n in NGRAM_LENGTHS
        ),
    )


def _ngram_feature_value(feature_indices: Column) -> Column:
    """Return the value of one n-gram, scaled so that long and short URLs have feature vectors of similar norm."""
    return 1 / F.sqrt(F.size(feature_indices))


def _block_probability(feature_indices: Column, weights: list[float]) -> Column:
    weight_array = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    margin = F.aggregate(
        feature_indices, F.lit(0.0), lambda acc, index: acc + weight_array[index]
    ) * _ngram_feature_value(feature_indices)
    return 1 / (1 + F.exp(-margin))
