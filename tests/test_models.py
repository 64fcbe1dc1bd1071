"""Models learn a planted signal: the label is made to depend on recency
through a seeded hash, so every learner should rank customers well."""

import pytest
from pyspark.sql import functions as F

from rebuy.operators import evaluate as E
from rebuy.operators import models as M
from rebuy.operators import sampling as S
from rebuy.operators.features import FEATURES_12
from rebuy.operators.ranking import hash_unit
from rebuy.plans import lines


@pytest.fixture(scope="module")
def planted(spark):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    features = lines.customer_features_12(spark, data_dir)
    u = hash_unit(11, "customer_id")
    label = (u < F.lit(1.0) / (F.lit(1.0) + F.exp((F.col("recency") - F.lit(180.0)) / F.lit(60.0)))).cast("int")
    return features.withColumn("repurchase", label).cache()


@pytest.mark.parametrize("family,settings", [
    ("logistic", {"C": "1.0", "max_iter": "200"}),
    ("random_forest", {"n_estimators": "40", "max_depth": "6"}),
    ("boosted", {"n_estimators": "15", "max_depth": "3", "learning_rate": "0.2"}),
])
def test_model_beats_chance(planted, family, settings):
    split = S.stratified_split(planted)
    data = planted.join(split.select("customer_id", "is_test"), "customer_id")
    model = M.fit(data.where(~F.col("is_test")), FEATURES_12, family, settings)
    auc = E.roc_auc(M.score(model, data.where(F.col("is_test")), FEATURES_12, family)).collect()[0]["auc"]
    assert auc > 0.7


def test_tree_importance_ranks_recency(planted):
    model = M.fit(planted, FEATURES_12, "random_forest", {"n_estimators": "40", "max_depth": "6"})
    ranked = sorted(M.importances(model, FEATURES_12), key=lambda kv: -kv[1])
    assert ranked[0][0] in ("recency", "buys_per_month", "tenure", "frequency")
    assert sum(v for _, v in ranked) == pytest.approx(1.0)


@pytest.mark.parametrize("name", ["tree_method", "min_samples_split", "max_features"])
def test_unsupported_setting_is_rejected(planted, name):
    with pytest.raises(ValueError, match=name):
        M.fit(planted, FEATURES_12, "boosted", {name: "1"})


def test_penalties_shrink_scores(planted):
    def spread(**settings):
        model = M.fit(planted, FEATURES_12, "boosted", {"n_estimators": "5", "max_depth": "3", **settings})
        return M.score(model, planted, FEATURES_12).agg(F.max("p") - F.min("p")).first()[0]
    free = spread()
    assert all(spread(**{name: "20"}) < free for name in ("reg_alpha", "reg_lambda", "gamma"))


def test_refit_repeats_under_other_partitioning(planted):
    # Several blocks exchange histograms once a second, hence the few trees.
    settings = {"n_estimators": "3", "max_depth": "2", "subsample": "0.7", "colsample_bytree": "0.5"}
    found = [{r["customer_id"]: r["p"] for r in M.score(M.fit(rows, FEATURES_12, "boosted", settings, rows_per_partition=n),
                                                        planted, FEATURES_12).collect()}
             for rows, n in ((planted, 10**6), (planted.repartition(7), 10**6), (planted.repartition(7), 200))]
    assert found[0] == found[1] == found[2]
