"""Hold-out split, cross-validation folds, design vectors, standardisation and
class weights for labelled customer tables.

Splits and folds are decided by a seeded hash of the customer id, ranked within
each class with `hash_rank` (bucketed, so no class is ranked in one task). The
per-class quotas come from two class counts, so a rerun, or the other feature
table over the same customers, gets the same split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.ranking import hash_rank

LABEL = "repurchase"
FOLD_SALT = 7919


def class_counts(df: DataFrame, label: str = LABEL, max_classes: int = 1000) -> dict:
    rows = df.groupBy(label).count().limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError("too many classes for a stratified split")
    return {r[label]: r["count"] for r in rows}


def test_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) in total, shared by largest remainder."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    exact = {c: n_test * k / n for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def _lookup(mapping: dict, key: F.Column, default=None) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stratified_split(features: DataFrame, test_size: float = 0.25, seed: int = 42, label: str = LABEL) -> DataFrame:
    """`customer_id, <label>, is_test`: a class-proportional hold-out of exactly
    ceil(test_size * n) customers, chosen by a seeded hash of the customer id."""
    base = features.select("customer_id", label)
    quotas = test_quotas(class_counts(base, label), test_size)
    ranked = hash_rank(base, [label], "customer_id", seed)
    return ranked.select("customer_id", F.col(label).cast("int").alias(label),
                         (F.col("hash_pos") < _lookup(quotas, F.col(label), 0)).alias("is_test"))


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL) -> DataFrame:
    """`customer_id, <label>, fold`: fold 0..k-1, class-balanced (sizes within a class
    differ by at most one), fixed by the seed and customer id."""
    ranked = hash_rank(train.select("customer_id", label), [label], "customer_id", seed * FOLD_SALT + k)
    return ranked.select("customer_id", F.col(label).cast("int").alias(label),
                         F.pmod(F.col("hash_pos"), F.lit(k)).cast("int").alias("fold"))


def feature_vectors(features: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    """`customer_id, features array<double>, <label>` in the given column order."""
    return features.select("customer_id", F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
                           F.col(label).cast("int").alias(label))


def standardize(features: DataFrame, split: DataFrame, columns: list[str]) -> DataFrame:
    """Z-scores with mean and population std from training rows only
    (x - mean when the std is 0); all rows are transformed."""
    joined = features.join(split.select("customer_id", "is_test"), on="customer_id", how="inner")
    stats = joined.where(~F.col("is_test")).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns])
    # One row of statistics.
    with_stats = joined.crossJoin(F.broadcast(stats))
    scaled = [F.when(F.col(f"_s_{c}") == 0, F.col(c) - F.col(f"_m_{c}"))
              .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c) for c in columns]
    return with_stats.select("customer_id", "is_test", *scaled)


def class_weights(features: DataFrame, positive_weight: float, label: str = LABEL) -> DataFrame:
    """`customer_id, <label>, weight`: positive_weight for the positive class, else 1."""
    return features.select("customer_id", F.col(label).cast("int").alias(label),
                           F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
                           .alias("weight"))
