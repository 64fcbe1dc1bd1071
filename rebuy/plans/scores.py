"""Jobs over stored hold-out scores and search trials: metrics, curves, deciles,
campaign segments and search summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.operators import calibrate
from rebuy.operators import evaluate as E
from rebuy.operators import trials as TR
from rebuy.operators.features import FEATURES_30
from rebuy.session import shared_dir
from rebuy.sources.reports import write_report
from rebuy.sources.tables import read_bands, read_scores, read_trials

BASELINE_AUC = 0.803


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model."""
    return E.roc_auc(read_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise average precision per model."""
    return E.average_precision(read_scores(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score per model."""
    return E.brier_score(read_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Rows, positives, AUC, AP and Brier per model; also written as a JSON report."""
    table = E.compare_models(read_scores(spark, data_dir)).cache()
    write_report(table, report_dir or shared_dir(spark, "reports/compare_models"))
    return table


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model with collinear points dropped."""
    return E.roc_curve(read_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin calibration table per model."""
    return E.calibration_curve(read_scores(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantile bin of every score within its model."""
    return E.score_deciles(read_scores(spark, data_dir))


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bins from sketch-based edges with 0.1 % rank error."""
    return E.approx_score_deciles(read_scores(spark, data_dir))


def decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repurchase percentage per model and decile."""
    return E.decile_gains(E.score_deciles(read_scores(spark, data_dir)))


def decile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom decile rates against the base rate, per model."""
    return E.decile_extremes(E.score_deciles(read_scores(spark, data_dir)))


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign segment of every scored customer."""
    segments = E.campaign_segments(E.score_deciles(read_scores(spark, data_dir)), read_bands(spark, data_dir))
    return segments.select("model", "customer_id", "decile", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean score and repurchase rate per model and segment."""
    segments = E.campaign_segments(E.score_deciles(read_scores(spark, data_dir)), read_bands(spark, data_dir))
    return E.segment_summary(segments)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model with the best AUC and its gain over the earlier baseline."""
    return E.select_model(read_scores(spark, data_dir), BASELINE_AUC)


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best completed trials per study."""
    return TR.top_trials(read_trials(spark, data_dir))


def best_params_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best family and settings per study."""
    return TR.best_trials(read_trials(spark, data_dir))


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running best value, trial and family after each trial."""
    return TR.search_progress(read_trials(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated repurchase probability of every score, per model."""
    return calibrate.isotonic_calibration(read_scores(spark, data_dir))


def search_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Result report of each search, written as JSON and read back."""
    report = TR.search_report(read_trials(spark, data_dir), FEATURES_30, BASELINE_AUC)
    run = write_report(report, report_dir or shared_dir(spark, "reports/searches"))
    return spark.read.schema(TR.REPORT_SCHEMA).json(run)
