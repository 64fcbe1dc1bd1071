"""Modeling jobs: split, folds, design vectors, baselines, the tuned model,
stacking, search and the final report.

The labelled customer table (one row per customer) is checkpointed to the
shared checkpoint folder before iterative fitting, so lost executors never
replay the line-level pipeline and fits read a short lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators import clean as C
from rebuy.operators import evaluate as E
from rebuy.operators import features as FT
from rebuy.operators import models as M
from rebuy.operators import sampling as S
from rebuy.operators import trials as TR
from rebuy.operators import tuning as TU
from rebuy.session import checkpoint_root, shared_dir
from rebuy.sources.reports import run_id, write_report
from rebuy.sources.tables import read_lines, read_trials

POSITIVE_WEIGHT = 1.220485824793041
BASELINES = [("logistic", M.LOGISTIC), ("random_forest", M.RANDOM_FOREST),
             ("boosted", M.BOOSTED), ("leaf_boosted", M.LEAF_BOOSTED)]


def labelled_customers(spark: SparkSession, data_dir: str, enrich: bool) -> DataFrame:
    """The 12- or 30-feature labelled table, checkpointed."""
    checkpoint_root(spark)
    return FT.customer_features(C.clean_lines(read_lines(spark, data_dir)), enrich=enrich).checkpoint()


def _split_of(features: DataFrame) -> DataFrame:
    return S.stratified_split(features).checkpoint()


def _with_split(features: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    joined = features.join(split.select("customer_id", "is_test"), on="customer_id", how="inner")
    return joined.where(~F.col("is_test")), joined.where(F.col("is_test"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled customer's 30 features as one array in canonical order, with the label."""
    return S.feature_vectors(labelled_customers(spark, data_dir, True), FT.FEATURES_30)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-proportional 25 % hold-out of labelled customers."""
    return _split_of(labelled_customers(spark, data_dir, False))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 features z-scored with training-row statistics."""
    features = labelled_customers(spark, data_dir, False)
    return S.standardize(features, _split_of(features), FT.FEATURES_12)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight per labelled customer, positives up-weighted."""
    return S.class_weights(labelled_customers(spark, data_dir, True), POSITIVE_WEIGHT)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the training customers."""
    features = labelled_customers(spark, data_dir, False)
    split = _split_of(features)
    return S.stratified_folds(split.where(~F.col("is_test")))


def _fit_and_score(train, test, columns, family, settings, name):
    model = M.fit(train, columns, family, settings)
    return model, M.score(model, test, columns, name)


def _baseline(spark, data_dir, family, settings, name, prepared=None) -> DataFrame:
    features, split = prepared or _prepared_12(spark, data_dir)
    if family == "logistic":
        scaled = S.standardize(features, split, FT.FEATURES_12).join(
            features.select("customer_id", "repurchase"), on="customer_id")
        train, test = scaled.where(~F.col("is_test")), scaled.where(F.col("is_test"))
    else:
        train, test = _with_split(features, split)
    return _fit_and_score(train, test, FT.FEATURES_12, family, settings, name)[1]


def _prepared_12(spark, data_dir):
    features = labelled_customers(spark, data_dir, False)
    return features, _split_of(features)


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on standardised features; hold-out scores."""
    return _baseline(spark, data_dir, "logistic", M.LOGISTIC, "logistic")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """400 trees of depth at most 10; hold-out scores."""
    return _baseline(spark, data_dir, "random_forest", M.RANDOM_FOREST, "random_forest")


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """600 rounds of depth-5 boosting at rate 0.05 with 0.9 sampling; hold-out scores."""
    return _baseline(spark, data_dir, "boosted", M.BOOSTED, "boosted")


def leaf_budget_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """600 rounds of boosting with at most 63 leaves per tree; hold-out scores."""
    return _baseline(spark, data_dir, "leaf_boosted", M.LEAF_BOOSTED, "leaf_boosted")


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of the four baselines, fitted concurrently."""
    prepared = _prepared_12(spark, data_dir)
    jobs = [(family, settings, family) for family, settings in BASELINES]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        parts = list(pool.map(lambda j: _baseline(spark, data_dir, *j, prepared=prepared).checkpoint(), jobs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_model_comparison(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """AUC, AP and Brier of the four baselines on the hold-out; also a JSON report."""
    metrics = E.compare_models(baseline_scores(spark, data_dir)).select("model", "auc", "ap", "brier").cache()
    write_report(metrics, report_dir or shared_dir(spark, "reports/baseline_models"))
    return metrics


def saved_settings(trials: DataFrame) -> tuple[str, dict, list[str]]:
    """Family and settings of the best stored trial of all studies, and the names of its
    settings that the learner lacks. Without a completed trial: the tuned winner's."""
    best = TR.best_trials(trials).orderBy(F.col("value").desc(), F.col("study")).limit(1).collect()
    if not best:
        return "boosted", dict(M.TUNED_BOOSTED), []
    return TU.settings_from_trial(best[0]["family"], best[0]["params"])


def refit_best_model(spark: SparkSession, data_dir: str, from_trials: bool = False):
    """(model, train, test) of the winning family refitted on all training rows
    of the 30-feature table. By default the saved winner's settings."""
    features = labelled_customers(spark, data_dir, True)
    train, test = _with_split(features, _split_of(features))
    family, settings = "boosted", dict(M.TUNED_BOOSTED)
    if from_trials:
        family, settings, _ = saved_settings(read_trials(spark, data_dir))
    return M.fit(train, FT.FEATURES_30, family, settings), train, test


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of the refitted winner ('tuned_boosted')."""
    model, _, test = refit_best_model(spark, data_dir)
    return M.score(model, test, FT.FEATURES_30, "tuned_boosted")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repurchase probability of every labelled customer from the refitted winner."""
    model, train, test = refit_best_model(spark, data_dir)
    return M.score(model, train.unionByName(test), FT.FEATURES_30)


# A longer absence never raises a score, and more purchases never lower it.
DIRECTIONS = {"recency": -1, "frequency": 1}


def monotonic_model(spark: SparkSession, data_dir: str, settings: dict = M.TUNED_BOOSTED) -> DataFrame:
    """Hold-out scores of the tuned model when it must follow DIRECTIONS, also for the same
    customers after 90 more days of absence and after five more purchases."""
    features = labelled_customers(spark, data_dir, True)
    train, test = _with_split(features, _split_of(features))
    model = M.fit(train, FT.FEATURES_30, "boosted", settings, directions=DIRECTIONS)

    def p(**more: int):
        return model.probability([F.col(c) + more.get(c, 0) for c in FT.FEATURES_30])

    return test.select(F.lit("monotonic").alias("model"), "customer_id", p().alias("p"), p(recency=90).alias("p_absent"),
                       p(frequency=5).alias("p_frequent"), F.col("repurchase").cast("int").alias("y"))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the log odds of every customer's score, largest first."""
    model, train, test = refit_best_model(spark, data_dir)
    columns = [F.col(c) for c in FT.FEATURES_30]
    base, parts = model.contributions(columns)
    scored = train.unionByName(test).select(
        "customer_id", F.array(*[c.cast("double") for c in columns]).alias("given"), parts.alias("parts"),
        model.probability(columns).alias("p"))
    ranked = F.array_sort(F.transform("parts", lambda c, i: F.struct((-F.abs(c)).alias("size"), i.alias("at"), c.alias("part"))))
    names = F.array(*[F.lit(c) for c in FT.FEATURES_30])
    return scored.select("customer_id", "given", "p", F.posexplode(ranked).alias("nth", "x")).select(
        "customer_id", names[F.col("x.at")].alias("feature"), F.col("given")[F.col("x.at")].alias("value"),
        F.col("x.part").alias("contribution"), (F.col("nth") + 1).cast("int").alias("rank"), F.lit(base).alias("base"), "p")


def importance_table(spark: SparkSession, model, columns: list[str], k: int = 15) -> DataFrame:
    rows = M.importances(model, columns)
    df = spark.createDataFrame([(i, c, v) for i, (c, v) in enumerate(rows)], "ord int, feature string, importance double")
    ranked = df.select("ord", "feature", F.bround("importance", 3).alias("importance")).orderBy(
        F.col("importance").desc(), F.col("ord").asc()).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("ord")))
                         .cast("int").alias("rank"), "feature", "importance")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refitted winner's 15 most important features."""
    model, _, _ = refit_best_model(spark, data_dir)
    return importance_table(spark, model, FT.FEATURES_30)


def _training_folds(spark, data_dir, enrich: bool, k: int = 5):
    features = labelled_customers(spark, data_dir, enrich)
    split = _split_of(features)
    folds = S.stratified_folds(split.where(~F.col("is_test")), k=k)
    train = features.join(folds.select("customer_id", "fold"), on="customer_id", how="inner").checkpoint()
    test = features.join(split.where(F.col("is_test")).select("customer_id"), on="customer_id", how="inner")
    return train, test


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean AUC of the saved winner's settings over five folds."""
    train, _ = _training_folds(spark, data_dir, True)
    folds = TU.cross_validated_auc(train, FT.FEATURES_30, "boosted", M.TUNED_BOOSTED)
    mean = TU.mean_auc(folds)
    return spark.createDataFrame([(f, a, mean) for f, a in folds], "fold int, auc double, mean_auc double")


# Fixed grid of the random search over leaf-budgeted boosting.
RANDOM_GRID = {
    "n_estimators": ["300", "500", "800"],
    "num_leaves": ["31", "63", "127"],
    "learning_rate": ["0.02", "0.05", "0.1"],
    "subsample": ["0.7", "0.85", "1"],
    "colsample_bytree": ["0.7", "0.85", "1"],
    "min_child_samples": ["10", "20", "50"],
    "reg_alpha": ["0", "0.1", "1"],
    "reg_lambda": ["0", "0.1", "1"],
}


def random_search_trials(train: DataFrame, columns, n: int = 12, k: int = 3, seed: int = 42, parallelism: int = 12):
    rnd = random.Random(seed)
    seen, settings = set(), []
    while len(settings) < n:
        draw = {name: rnd.choice(values) for name, values in RANDOM_GRID.items()}
        key = tuple(sorted(draw.items()))
        if key not in seen:
            seen.add(key)
            settings.append(draw)
    n_rows = train.count()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        aucs = list(pool.map(lambda s: TU.mean_auc(TU.cross_validated_auc(train, columns, "leaf_boosted", s, k, seed,
                                                                           k, n_rows)), settings))
    return settings, aucs


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve grid settings of leaf-budgeted boosting by three-fold AUC; the best is refitted."""
    train, _ = _training_folds(spark, data_dir, False, k=3)
    settings, aucs = random_search_trials(train, FT.FEATURES_12)
    best = min(range(len(aucs)), key=lambda i: (-(aucs[i] if aucs[i] is not None else -1), i))
    M.fit(train, FT.FEATURES_12, "leaf_boosted", settings[best])
    rows = [(i, settings[i], aucs[i], i == best) for i in range(len(settings))]
    return spark.createDataFrame(rows, "trial int, params map<string,string>, cv_auc double, is_best boolean")


def stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of three tree ensembles stacked by a logistic meta model."""
    train, test = _training_folds(spark, data_dir, True)
    scored = TU.stacked_scores(train, test, FT.FEATURES_30)
    return scored.select(F.lit("stacked").alias("model"), "customer_id", "p", "y")


TRIAL_SCHEMA = T.StructType([
    T.StructField("study", T.StringType()), T.StructField("number", T.IntegerType()),
    T.StructField("state", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("family", T.StringType()),
    T.StructField("params", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                       T.StructField("value", T.StringType())]))),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("finished_at", T.TimestampNTZType()),
])


def _trial_row(study, t: TU.Trial):
    params = [{"name": "model", "value": t.family}] + [{"name": k, "value": v} for k, v in t.settings.items()]
    return (study, t.number, t.state, t.value, t.family, params, dt.datetime.fromtimestamp(t.started),
            dt.datetime.fromtimestamp(t.finished) if t.finished else None)


def _load_history(spark, path: str) -> list:
    try:
        rows = spark.read.schema(TRIAL_SCHEMA).parquet(path).collect()
    except AnalysisException as error:
        # No trial was stored yet. Anything else must not restart the search.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    out = []
    for r in sorted(rows, key=lambda r: r["number"]):
        settings = {p["name"]: p["value"] for p in r["params"] if p["name"] != "model"}
        out.append(TU.Trial(r["number"], r["family"], settings, r["value"], r["state"],
                            r["started_at"].timestamp(), r["finished_at"].timestamp() if r["finished_at"] else None))
    return out


def _study_dir(spark: SparkSession, data_dir: str, study: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, f"search/{study}/{key}")


def run_search(spark: SparkSession, data_dir: str, study: str = "repurchase", n_trials: int = 100, k: int = 5,
               trials_dir: str | None = None) -> DataFrame:
    """Adaptive cross-family search; every finished trial is appended to the
    study's trial table, and a rerun resumes from it."""
    path = trials_dir or _study_dir(spark, data_dir, study)
    train, _ = _training_folds(spark, data_dir, True, k=k)
    history = _load_history(spark, path)

    def append(t: TU.Trial):
        spark.createDataFrame([_trial_row(study, t)], TRIAL_SCHEMA).write.mode("append").parquet(path)

    TU.adaptive_search(train, FT.FEATURES_30, n_trials=n_trials, k=k, history=history, on_trial=append,
                       n_rows=train.count())
    return spark.read.schema(TRIAL_SCHEMA).parquet(path)


def adaptive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100-trial, five-fold adaptive search; returns the study's trials.

    A stopped search resumes from its stored trials on the next call."""
    return run_search(spark, data_dir)


def repurchase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tuning job: search, refit of the best trial, stacking, saved results.

    Returns one row per model with its hold-out AUC, and writes the search
    results as a JSON report."""
    trials = run_search(spark, data_dir)
    best = TU.best_trial(_load_history(spark, _study_dir(spark, data_dir, "repurchase")))
    features = labelled_customers(spark, data_dir, True)
    train, test = _with_split(features, _split_of(features))
    family, settings = ("boosted", dict(M.TUNED_BOOSTED)) if best is None else (best.family, best.settings)
    tuned = M.score(M.fit(train, FT.FEATURES_30, family, settings), test, FT.FEATURES_30, "tuned")
    fold_train, fold_test = _training_folds(spark, data_dir, True)
    stacked = TU.stacked_scores(fold_train, fold_test, FT.FEATURES_30).select(
        F.lit("stacked").alias("model"), "customer_id", "p", "y")
    aucs = E.roc_auc(tuned.unionByName(stacked)).cache()
    summary = aucs.crossJoin(F.broadcast(trials.agg(F.count(F.lit(1)).alias("trials"),
                                                    F.max("value").alias("best_cv_auc"))))
    write_report(summary, shared_dir(spark, "reports/search"))
    return summary


def _all_holdout_scores(spark: SparkSession, data_dir: str, from_trials: bool = False) -> tuple[DataFrame, M.Ensemble]:
    """Scores of the baselines and the refitted winner, all fitted side by side, and the winner."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        baselines = pool.submit(baseline_scores, spark, data_dir)
        model, _, test = refit_best_model(spark, data_dir, from_trials)
        tuned = M.score(model, test, FT.FEATURES_30, "tuned_boosted")
        return baselines.result().unionByName(tuned).checkpoint(), model


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of the four baselines (12 features) and the refitted
    winner (30 features) on the shared hold-out: model, customer_id, p, y."""
    return _all_holdout_scores(spark, data_dir)[0]


def final_model_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Baselines and the winner of the stored searches on one hold-out: metrics, ROC points,
    calibration, importances, deciles and data quality, written as one JSON report.
    Returns the metrics table."""
    from rebuy.plans.profiles import quality_record

    scored, model = _all_holdout_scores(spark, data_dir, from_trials=True)
    metrics = E.compare_models(scored).cache()
    deciles = E.score_deciles(scored)
    sections = {
        "metrics": metrics,
        "roc_curve": E.roc_curve(scored),
        "calibration": E.calibration_curve(scored),
        "importance": importance_table(spark, model, FT.FEATURES_30),
        "decile_gains": E.decile_gains(deciles),
        "decile_extremes": E.decile_extremes(deciles),
        "data_quality": quality_record(spark, data_dir),
    }
    # One JSON table per section under a new run folder, written by the executors.
    path = f"{(report_dir or shared_dir(spark, 'reports/final')).rstrip('/')}/run={run_id()}"
    for name, df in sections.items():
        df.write.json(f"{path}/{name}")
    return metrics


# Cutoffs at which the tuned model is tested.
TEST_CUTOFFS = (dt.datetime(2010, 12, 11), dt.datetime(2011, 3, 11), dt.datetime(2011, 6, 9))


def rolling_cutoff_validation(spark: SparkSession, data_dir: str, cutoffs=TEST_CUTOFFS,
                              settings: dict = M.TUNED_BOOSTED) -> DataFrame:
    """Metrics of the tuned model at several cutoffs, each time trained on the customers
    labelled one label window earlier."""
    checkpoint_root(spark)
    clean = C.clean_lines(read_lines(spark, data_dir))
    bought = FT.purchases(clean)

    def evaluate(cutoff: dt.datetime) -> tuple[DataFrame, tuple]:
        test_window = C.Horizon(cutoff)
        train_window = C.Horizon(cutoff - dt.timedelta(days=test_window.horizon_days))
        train = FT.customer_features(clean, train_window, bought=bought).checkpoint()
        test = FT.customer_features(clean, test_window, bought=bought).checkpoint()
        model = M.fit(train, FT.FEATURES_30, "boosted", settings)
        name = cutoff.isoformat()
        scores = M.score(model, test, FT.FEATURES_30, name).checkpoint()
        return scores, (name, cutoff, train_window.cutoff, train.count())

    with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
        parts = list(pool.map(evaluate, cutoffs))
    scored = reduce(DataFrame.unionByName, [scores for scores, _ in parts])
    tests = spark.createDataFrame([row for _, row in parts], "model string, cutoff timestamp_ntz, "
                                  "train_cutoff timestamp_ntz, train_customers bigint")
    return tests.join(E.compare_models(scored), on="model").select(
        "cutoff", "train_cutoff", "train_customers", "customers",
        (F.col("positives") / F.col("customers")).alias("repurchase_rate"),
        "auc", F.col("ap").alias("average_precision"), "brier")
