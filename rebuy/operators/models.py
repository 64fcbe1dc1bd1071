"""Classifiers on the labelled customer table: MLlib's logistic regression, and tree ensembles.

Each family is described by a name and a settings map (text values, as they are stored
with search trials). Settings that a family does not have are rejected rather than
silently ignored.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.trees import BLOCK_ROWS, Ensemble, Growth, fit_trees

LABEL = "repurchase"
VECTOR = "_features"

# The settings of the four baseline families and the tuned winner.
LOGISTIC = {"C": "1.0", "max_iter": "2000"}
RANDOM_FOREST = {"n_estimators": "400", "max_depth": "10", "max_features": "sqrt"}
BOOSTED = {"n_estimators": "600", "max_depth": "5", "learning_rate": "0.05", "subsample": "0.9",
           "colsample_bytree": "0.9"}
# The leaf-budgeted learner keeps its default minimum of 20 rows per leaf.
LEAF_BOOSTED = {"n_estimators": "600", "num_leaves": "63", "learning_rate": "0.05", "subsample": "0.9",
                "colsample_bytree": "0.9", "min_child_samples": "20"}
TUNED_BOOSTED = {"n_estimators": "607", "max_depth": "3", "learning_rate": "0.008987707278127354",
                 "subsample": "0.9661482947292881", "colsample_bytree": "0.4918544004808804",
                 "min_child_weight": "19", "scale_pos_weight": "1.220485824793041"}

# Settings that each family takes.
BOOSTED_SETTINGS = {"n_estimators", "num_leaves", "max_depth", "learning_rate", "subsample", "colsample_bytree",
                    "min_child_samples", "min_child_weight", "reg_alpha", "reg_lambda", "gamma", "scale_pos_weight"}
SETTINGS = {"logistic": {"C", "max_iter", "scale_pos_weight"},
            "random_forest": {"n_estimators", "max_depth", "max_features", "min_samples_leaf", "min_samples_split",
                              "scale_pos_weight"},
            "boosted": BOOSTED_SETTINGS, "leaf_boosted": BOOSTED_SETTINGS}
# What a family assumes where a setting is not given.
DEFAULTS = {"boosted": {"max_depth": "6", "min_child_weight": "1", "reg_lambda": "1"},
            "leaf_boosted": {"num_leaves": "31", "min_child_samples": "20", "min_child_weight": "0.001"},
            "random_forest": {"max_features": "sqrt"}}


def assemble(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add the design vector of the given feature columns, in order."""
    return VectorAssembler(inputCols=columns, outputCol=VECTOR, handleInvalid="error").transform(
        df.withColumns({c: F.col(c).cast("double") for c in columns}))


def checked_settings(family: str, settings: dict) -> dict:
    """The given settings and the family's defaults; rejects what the family does not have."""
    if family not in SETTINGS:
        raise ValueError(f"unknown model family {family!r}")
    given = {k: v for k, v in settings.items() if k != "model" and v is not None}
    if bad := set(given) - SETTINGS[family]:
        raise ValueError(f"{family} has no settings {sorted(bad)}")
    return {**DEFAULTS.get(family, {}), **given}


def growth(family: str, settings: dict, n_features: int, seed: int = 42) -> Growth:
    """How the trees of a family and its settings are grown."""
    s = checked_settings(family, settings)
    number = lambda name, default: float(s.get(name, default))
    depth = int(number("max_depth", 0))
    common = dict(trees=int(number("n_estimators", 100)), depth=depth if depth > 0 else 10_000, seed=seed,
                  positive_weight=number("scale_pos_weight", 1))
    if family == "random_forest":
        share = {"sqrt": math.sqrt(n_features) / n_features, "log2": math.log2(max(n_features, 2)) / n_features}
        return Growth(forest=True, columns=share.get(s["max_features"]) or float(s["max_features"]),
                      least_rows=number("min_samples_leaf", 1), least_split_rows=number("min_samples_split", 2), **common)
    return Growth(leaves=int(s["num_leaves"]) if "num_leaves" in s else None, rate=number("learning_rate", 0.1),
                  rows=number("subsample", 1), columns=number("colsample_bytree", 1),
                  least_rows=number("min_child_samples", 1), least_weight=number("min_child_weight", 0),
                  l1=number("reg_alpha", 0), l2=number("reg_lambda", 0), least_gain=number("gamma", 0), **common)


def _fit_logistic(train: DataFrame, columns: list[str], settings: dict, rows_per_partition: int):
    data = assemble(train, columns)
    weight = {}
    if "scale_pos_weight" in settings:
        positive = F.lit(float(settings["scale_pos_weight"]))
        data, weight = data.withColumn("_weight", F.when(F.col(LABEL) == 1, positive).otherwise(F.lit(1.0))), {"weightCol": "_weight"}
    n_train = data.count()
    estimator = LogisticRegression(
        featuresCol=VECTOR, labelCol=LABEL, regParam=1.0 / (float(settings.get("C", 1.0)) * max(n_train, 1)),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=int(settings.get("max_iter", 2000)),
        tol=1e-7, **weight)
    # Hash-partitioning and sorting by customer makes every partition's rows and their order
    # a function of the data alone, so the fitted model repeats exactly on every run.
    data = (data.select(VECTOR, LABEL, "customer_id", *weight.values())
            .repartition(max(1, math.ceil(n_train / rows_per_partition)), "customer_id")
            .sortWithinPartitions("customer_id").cache())
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit(train: DataFrame, columns: list[str], family: str, settings: dict, seed: int = 42,
        rows_per_partition: int | None = None, directions: dict[str, int] | None = None, n_rows: int | None = None):
    """Fit a family on training rows (`columns` + label).

    `directions` names features by which the score of boosted trees may only rise (1) or fall (-1).
    A task holds up to `rows_per_partition` rows, by default 200,000 for a logistic model and more
    for trees. `n_rows` is the number of rows, or somewhat more, if the caller knows it."""
    settings = checked_settings(family, settings)
    if family == "logistic":
        return _fit_logistic(train, columns, settings, rows_per_partition or 200_000)
    how = growth(family, settings, len(columns), seed)
    how.directions = {columns.index(name): direction for name, direction in (directions or {}).items()}
    return fit_trees(train, columns, LABEL, "customer_id", how, rows_per_partition or BLOCK_ROWS, n_rows)


def score(model, df: DataFrame, columns: list[str], name: str | None = None) -> DataFrame:
    """`[model,] customer_id, p, y`: the positive-class probability of each row."""
    if isinstance(model, Ensemble):
        scored, p = df, model.probability([F.col(c) for c in columns])
    else:
        scored, p = model.transform(assemble(df, columns)), vector_to_array("probability")[1]
    out = scored.select("customer_id", p.alias("p"), F.col(LABEL).cast("int").alias("y"))
    if name is not None:
        out = out.select(F.lit(name).alias("model"), "customer_id", "p", "y")
    return out


def importances(model: Ensemble, columns: list[str]) -> list[tuple[str, float]]:
    """Split importances per feature, which add up to 1."""
    return [(c, float(v)) for c, v in zip(columns, model.importances())]
