"""Split, folds and standardisation properties on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from rebuy.operators import sampling as S
from rebuy.operators.features import FEATURES_12
from rebuy.plans import lines


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return lines.customer_features_12(spark, small_dir).cache()


def test_quotas_largest_remainder():
    q = S.test_quotas({0: 77, 1: 73}, 0.25)
    assert sum(q.values()) == math.ceil(0.25 * 150)
    for c, n in {0: 77, 1: 73}.items():
        exact = 38 * n / 150
        assert math.floor(exact) <= q[c] <= math.ceil(exact)


def test_split_is_exact_and_repeatable(features):
    split = S.stratified_split(features)
    rows = split.collect()
    n = len(rows)
    assert n == features.count()
    assert sum(r["is_test"] for r in rows) == math.ceil(0.25 * n)
    again = {r["customer_id"]: r["is_test"] for r in S.stratified_split(features.repartition(3)).collect()}
    assert again == {r["customer_id"]: r["is_test"] for r in rows}


def test_folds_balanced_and_disjoint(features):
    train = S.stratified_split(features).where(~F.col("is_test"))
    folds = S.stratified_folds(train, k=5).collect()
    assert len({r["customer_id"] for r in folds}) == len(folds) == train.count()
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["repurchase"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_standardized_training_rows(features):
    split = S.stratified_split(features)
    scaled = S.standardize(features, split, FEATURES_12).where(~F.col("is_test"))
    stats = scaled.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES_12],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES_12]).collect()[0]
    for c in FEATURES_12:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0) or stats[f"s_{c}"] == pytest.approx(0.0)


def test_feature_vectors_order(features):
    row = S.feature_vectors(features, FEATURES_12).orderBy("customer_id").first()
    src = features.orderBy("customer_id").first()
    assert row["features"] == [float(src[c]) for c in FEATURES_12]
