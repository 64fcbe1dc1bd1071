"""Evaluation of scored customers: ranking metrics, calibration, quantile bins,
decile gains and campaign segments.

Input is a scored table `(model, customer_id, p, y)`. Ranking metrics collapse
rows to one row per model and distinct score (partial aggregation), then take
running counts in descending score order with `running_totals`, so ties form
one step and no model is processed in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.quantiles import exact_quantiles
from rebuy.operators.ranking import running_totals

MODEL = "model"


def score_steps(scored: DataFrame, by: str = MODEL, peek: Sequence[str] = ()) -> DataFrame:
    """One row per model and distinct score, in descending score order:
    pos/neg rows at the score, tp/fp rows with a score at or above it,
    `position` (0-based step index) and the model's totals n_pos and n_neg.
    Columns named in `peek` also come from the next step, as `next_<col>`."""
    per_score = scored.groupBy(by, "p").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("y") == 0, 1)).alias("neg"))
    totals = per_score.groupBy(by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                       F.count(F.lit(1)).alias("steps"))
    steps = running_totals(per_score, [by], ["p"], ["pos", "neg"], descending=True, peek=peek)
    return (steps.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .join(totals, on=by, how="inner"))


def roc_auc(scored: DataFrame, by: str = MODEL) -> DataFrame:
    """Exact ROC AUC per model (Mann-Whitney, ties count one half); null without
    positives or negatives. The pair count is summed as an exact integer."""
    steps = score_steps(scored, by)
    # negatives at t times (positives strictly above t + half the positives at t), doubled
    pairs2 = F.col("neg").cast("decimal(38,0)") * (F.lit(2) * (F.col("tp") - F.col("pos")) + F.col("pos")).cast("decimal(38,0)")
    agg = steps.groupBy(by).agg(F.sum(pairs2).alias("_u2"), F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
    denom = F.lit(2).cast("decimal(38,0)") * F.col("n_pos").cast("decimal(38,0)") * F.col("n_neg").cast("decimal(38,0)")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u2").cast("double") / denom.cast("double"))
    return agg.select(by, auc.alias("auc"))


def average_precision(scored: DataFrame, by: str = MODEL) -> DataFrame:
    """Stepwise average precision: sum over distinct scores of recall gain times
    precision at that score; null without positives."""
    steps = score_steps(scored, by)
    term = (F.col("pos") / F.col("n_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = steps.groupBy(by).agg(F.sum(F.when(F.col("n_pos") > 0, term)).alias("ap"), F.first("n_pos").alias("n_pos"))
    return agg.select(by, F.when(F.col("n_pos") > 0, F.col("ap")).alias("ap"))


def brier_score(scored: DataFrame, by: str = MODEL) -> DataFrame:
    """Mean squared difference between probability and outcome, per model."""
    return scored.groupBy(by).agg(F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"))


def compare_models(scored: DataFrame, by: str = MODEL) -> DataFrame:
    """Rows, positives, AUC, AP and Brier per model on one hold-out."""
    counts = scored.groupBy(by).agg(F.count(F.lit(1)).alias("customers"),
                                    F.count(F.when(F.col("y") == 1, 1)).alias("positives"),
                                    F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"))
    steps = score_steps(scored, by)
    pairs2 = F.col("neg").cast("decimal(38,0)") * (F.lit(2) * (F.col("tp") - F.col("pos")) + F.col("pos")).cast("decimal(38,0)")
    term = (F.col("pos") / F.col("n_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    metrics = steps.groupBy(by).agg(F.sum(pairs2).alias("_u2"), F.sum(F.when(F.col("n_pos") > 0, term)).alias("_ap"),
                                    F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
    denom = F.lit(2).cast("decimal(38,0)") * F.col("n_pos").cast("decimal(38,0)") * F.col("n_neg").cast("decimal(38,0)")
    metrics = metrics.select(
        by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u2").cast("double") / denom.cast("double")).alias("auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap")).alias("ap"))
    return counts.join(metrics, on=by, how="inner").select(
        by, F.col("customers").cast("bigint"), F.col("positives").cast("bigint"), "auc", "ap", "brier")


def roc_curve(scored: DataFrame, by: str = MODEL) -> DataFrame:
    """ROC points per model from the origin, dropping inner points that lie on a
    straight line with both neighbours (zero second difference in fps and tps)."""
    steps = score_steps(scored, by, peek=["pos", "neg"]).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    # The line bends where the next step does not add the same numbers as this one.
    bends = (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
    keep = (F.col("position") == 0) | (F.col("position") == F.col("steps") - 1) | bends
    kept = steps.where(keep).select(by, "p", "tp", "fp", "n_pos", "n_neg", F.lit(1).alias("_one"))
    numbered = running_totals(kept, [by], ["p"], ["_one"], descending=True)
    points = numbered.select(
        by, F.col("cum__one").cast("int").alias("point"),
        (F.col("fp") / F.col("n_neg")).alias("fpr"), (F.col("tp") / F.col("n_pos")).alias("tpr"),
        F.col("p").alias("threshold"))
    origin = steps.select(by).distinct().select(
        by, F.lit(0).alias("point"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
        F.lit(float("inf")).alias("threshold"))
    return origin.unionByName(points)


def calibration_curve(scored: DataFrame, bins: int = 10, by: str = MODEL) -> DataFrame:
    """Mean score and observed rate per model in uniform right-closed bins on [0, 1];
    bin = number of inner edges k/bins strictly below p. Empty bins are omitted."""
    edges = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    b = F.size(F.filter(edges, lambda e: e < F.col("p"))).cast("int")
    return (scored.withColumn("bin", b).groupBy(by, "bin")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("p").alias("mean_p"),
                 F.avg(F.col("y").cast("double")).alias("frac_pos")))


def _assign_deciles(scored: DataFrame, edges: DataFrame, by: str) -> DataFrame:
    edge_sets = edges.groupBy(by).agg(F.array_sort(F.collect_set("quantile")).alias("_edges"))
    below = F.size(F.filter(F.col("_edges"), lambda e: e < F.col("p")))
    decile = F.when(F.size("_edges") > 1, F.greatest(below - 1, F.lit(0))).cast("int")
    return (scored.join(edge_sets, on=by, how="left")
            .withColumn("decile", decile).drop("_edges"))


def score_deciles(scored: DataFrame, q: int = 10, by: str = MODEL) -> DataFrame:
    """Quantile bin of each score within its model, 0 lowest: edges are the exact
    interpolated quantiles at 0, 1/q, ..., 1, de-duplicated; bins are right-closed
    with the minimum in bin 0; null when all scores are equal."""
    fractions = [i / q for i in range(q + 1)]
    edges = exact_quantiles(scored, "p", fractions, by=[by])
    return _assign_deciles(scored, edges, by).select(by, "customer_id", "p", "y", "decile")


def approx_score_deciles(scored: DataFrame, q: int = 10, relative_error: float = 0.001, by: str = MODEL) -> DataFrame:
    """As `score_deciles`, with edges from one mergeable quantile sketch per model.

    Each edge is interpolated between the scores at two neighbouring ranks, as the exact one is.
    The sketch finds these within `relative_error` of the model's rows; models with fewer rows
    than twice its inverse get exact edges.
    """
    # Half of the error is the sketch's own, and a quarter comes from reading it at even steps.
    steps = math.ceil(2 / relative_error)
    last = F.col("_rows") - 1
    at_rank = lambda rank: F.get("_values", F.round((rank + 0.5) / F.col("_rows") * steps).cast("int"))
    between = lambda low, high, share: F.when(low == high, low).otherwise(low + share * (high - low))
    edges = (scored.where(F.col("p").isNotNull()).groupBy(by)
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.percentile_approx("p", [i / steps for i in range(steps + 1)], steps).alias("_values"))
             .select(by, F.explode(F.array(*[
                 between(at_rank(F.floor(last * j / q)), at_rank(F.ceil(last * j / q)), last * j % q / q)
                 for j in range(q + 1)])).alias("quantile")))
    return _assign_deciles(scored, edges, by).select(by, "customer_id", "decile")


def decile_gains(deciles: DataFrame, by: str = MODEL) -> DataFrame:
    """Rows and observed repurchase percentage per model and occurring decile."""
    return (deciles.where(F.col("decile").isNotNull()).groupBy(by, "decile")
            .agg(F.count(F.lit(1)).alias("customers"),
                 (F.lit(100.0) * F.avg(F.col("y").cast("double"))).alias("repurchase_pct")))


def decile_extremes(deciles: DataFrame, by: str = MODEL) -> DataFrame:
    """Top and bottom decile repurchase percentage per model, with the base rate."""
    gains = decile_gains(deciles, by).groupBy(by).agg(
        F.max_by("repurchase_pct", "decile").alias("top_decile_pct"),
        F.max(F.when(F.col("decile") == 0, F.col("repurchase_pct"))).alias("bottom_decile_pct"))
    base = deciles.groupBy(by).agg((F.lit(100.0) * F.avg(F.col("y").cast("double"))).alias("base_pct"))
    return base.join(gains, on=by, how="left").select(by, "top_decile_pct", "bottom_decile_pct", "base_pct")


def campaign_segments(deciles: DataFrame, bands: DataFrame, max_bands: int = 1000, by: str = MODEL,
                      details: tuple[str, ...] = ()) -> DataFrame:
    """Segment of each scored customer: the band whose inclusive decile range holds its decile.
    `details` names further columns to take from the band."""
    n_bands = bands.limit(max_bands + 1).count()
    if n_bands > max_bands:
        raise ValueError(f"more than {max_bands} campaign bands")
    b = F.broadcast(bands.select("segment", "low_decile", "high_decile", *details))
    cond = (deciles["decile"] >= b["low_decile"]) & (deciles["decile"] <= b["high_decile"])
    return deciles.join(b, on=cond, how="left").select(by, "customer_id", "p", "y", "decile", "segment",
                                                     *details)


def campaign_thresholds(scored: DataFrame, values: DataFrame, contact_cost: float, recovery_rate: float,
                        by: str = MODEL) -> DataFrame:
    """What a win-back campaign earns if it contacts every customer up to a score, per model and score.

    `values` holds each customer's past spending (`customer_id`, `value`); customers without a row
    spent nothing. A share `recovery_rate` of it comes back from customers who would be lost (y = 0).
    `is_best` marks each model's most profitable score, the lowest of equals, if it earns anything.
    """
    # Decimals add up alike in any order, so that totals never fall from one score to the next.
    value = F.coalesce(F.col("value"), F.lit(0.0)).cast("decimal(28,10)")
    steps = scored.join(values, on="customer_id", how="left").groupBy(by, "p").agg(
        F.count(F.lit(1)).alias("contacted"), F.count(F.when(F.col("y") == 0, 1)).alias("lost"),
        F.sum(F.when(F.col("y") == 0, value).otherwise(0)).alias("value"))
    totals = running_totals(steps, [by], ["p"], ["contacted", "lost", "value"]).select(
        by, F.col("p").alias("threshold"), F.col("cum_contacted").alias("contacted"), F.col("cum_lost").alias("lost"),
        (F.lit(recovery_rate) * F.col("cum_value").cast("double")).alias("recovered"),
        (F.lit(contact_cost) * F.col("cum_contacted")).cast("double").alias("cost"))
    totals = totals.withColumn("profit", F.col("recovered") - F.col("cost"))
    best = totals.where(F.col("profit") > 0).groupBy(by).agg(
        F.max_by("threshold", F.struct("profit", -F.col("threshold"))).alias("_best"))
    return totals.join(best, on=by, how="left").withColumn(
        "is_best", F.coalesce(F.col("threshold") == F.col("_best"), F.lit(False))).drop("_best")


def segment_summary(segments: DataFrame, by: str = MODEL) -> DataFrame:
    """Size, mean score and repurchase percentage per model and segment."""
    return (segments.where(F.col("segment").isNotNull()).groupBy(by, "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("p").alias("mean_p"),
                 (F.lit(100.0) * F.avg(F.col("y").cast("double"))).alias("repurchase_pct")))


def select_model(scored: DataFrame, baseline_auc: float = 0.803, by: str = MODEL) -> DataFrame:
    """The model with the highest AUC (ties to the smallest name) and its gain over a baseline."""
    auc = roc_auc(scored, by).where(F.col("auc").isNotNull())
    best = auc.orderBy(F.col("auc").desc(), F.col(by).asc()).limit(1)
    return best.select(by, "auc", (F.col("auc") - F.lit(baseline_auc)).alias("gain"))


def fixed_scores(features: DataFrame) -> DataFrame:
    """Two model-free scores per labelled customer: a recency score and a frequency score."""
    recency = features.select(F.lit("recency_score").alias(MODEL), "customer_id",
                              (F.lit(1.0) / (F.lit(1.0) + F.col("recency") / F.lit(180.0))).alias("p"),
                              F.col("repurchase").cast("int").alias("y"))
    frequency = features.select(F.lit("frequency_score").alias(MODEL), "customer_id",
                                (F.col("frequency") / (F.col("frequency") + F.lit(10.0))).alias("p"),
                                F.col("repurchase").cast("int").alias("y"))
    return recency.unionByName(frequency)


def fixed_score_evaluation(features: DataFrame) -> DataFrame:
    """AUC, AP, Brier and row count of the fixed scores over all labelled customers."""
    return compare_models(fixed_scores(features)).select(MODEL, "customers", "auc", "ap", "brier")
