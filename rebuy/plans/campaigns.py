"""Campaign jobs: who is in each campaign, what to offer them, and the next campaign list."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.expressions import ntz
from rebuy.operators import clean as C
from rebuy.operators import evaluate as E
from rebuy.operators import features as FT
from rebuy.operators import forecast
from rebuy.operators import models as M
from rebuy.operators import offers
from rebuy.plans.modeling import saved_settings
from rebuy.session import checkpoint_root, shared_dir
from rebuy.sources.reports import write_report
from rebuy.sources.tables import read_bands, read_lines, read_scores, read_trials

LOG = logging.getLogger(__name__)
CAMPAIGN_MODEL = "tuned_boosted"


def campaign_customers(spark: SparkSession, data_dir: str, model: str = CAMPAIGN_MODEL) -> DataFrame:
    """Customers whose score by `model` falls into a campaign's band, with the segment."""
    scores = read_scores(spark, data_dir).where(F.col("model") == model)
    segments = E.campaign_segments(E.score_deciles(scores), read_bands(spark, data_dir))
    return segments.where(F.col("segment").isNotNull()).select("customer_id", "segment")


def customer_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each campaign segment of the tuned model."""
    features = FT.customer_features(C.clean_lines(read_lines(spark, data_dir))).withColumn("_known", F.lit(1))
    return campaign_customers(spark, data_dir).join(features, on="customer_id", how="left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_known").alias("described"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in FT.FEATURES_30])


def campaign_threshold(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2011, 6, 9),
                       days: int = 180, contact_cost: float = 10.0, recovery_rate: float = 0.1) -> DataFrame:
    """Profit of a win-back campaign at every score it may reach up to, per model.

    Customers are worth what they spent in the `days` before the cutoff."""
    checkpoint_root(spark)
    ts = F.col("invoice_ts")
    recent = C.clean_lines(read_lines(spark, data_dir)).where((ts >= ntz(cutoff - dt.timedelta(days))) & (ts < ntz(cutoff)))
    values = recent.groupBy("customer_id").agg(F.sum("revenue").alias("value"))
    return E.campaign_thresholds(read_scores(spark, data_dir), values, contact_cost, recovery_rate)


def cross_sell_offers(spark: SparkSession, data_dir: str, segment: str = "cross_sell") -> DataFrame:
    """Ten products to offer each customer of the cross-sell campaign."""
    customers = campaign_customers(spark, data_dir).where(F.col("segment") == segment)
    history = C.history(C.clean_lines(read_lines(spark, data_dir))).select("customer_id", "invoice", "stock_code")
    return offers.cross_sell_offers(history, customers)


def customer_value_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2011, 12, 10),
                            ahead: int = 180) -> DataFrame:
    """What each customer will buy and spend in the `ahead` days from `as_of`, by one model of all customers."""
    checkpoint_root(spark)
    lines = C.clean_lines(read_lines(spark, data_dir)).where(F.col("invoice_ts") < ntz(as_of))
    histories = forecast.purchase_histories(lines, as_of).checkpoint()
    model = forecast.fit_purchases(histories)
    # Without a model there are no customers to apply it to.
    expected = forecast.forecast_purchases(histories, model or forecast.PurchaseModel(1.0, 1.0, 2.0, 1.0), ahead)
    return expected.withColumn("mean_value", F.col("revenue") / (F.col("repeat_purchases") + 1)).select(
        "customer_id", "repeat_purchases", "p_active", "expected_purchases", "mean_value",
        (F.col("expected_purchases") * F.col("mean_value")).alias("expected_revenue"))


def next_campaign_list(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2011, 12, 10),
                       report_dir: str | None = None) -> DataFrame:
    """Every customer's repurchase probability at `as_of` and the campaign it puts them in.

    The best saved search settings are fitted on the half-year before the last cutoff.
    Settings that the learner lacks are logged and written as a JSON report."""
    checkpoint_root(spark)
    family, settings, unused = saved_settings(read_trials(spark, data_dir))
    if unused:
        LOG.warning("saved settings that %s cannot apply: %s", family, ", ".join(unused))
    write_report(spark.createDataFrame([(family, settings, unused)],
                                       "family string, applied map<string,string>, not_applied array<string>"),
                 report_dir or shared_dir(spark, "reports/next_campaign"))
    clean = C.clean_lines(read_lines(spark, data_dir))
    bought = FT.purchases(clean)
    model = M.fit(FT.customer_features(clean, bought=bought).checkpoint(), FT.FEATURES_30, family, settings)
    today = FT.customer_features(clean, C.Horizon(as_of), bought=bought).checkpoint()
    scores = M.score(model, today, FT.FEATURES_30, CAMPAIGN_MODEL).checkpoint()
    listed = E.campaign_segments(E.score_deciles(scores), read_bands(spark, data_dir), details=("action",))
    return today.select("customer_id", "recency", "frequency", "monetary").join(
        listed.select("customer_id", "p", "decile", "segment", "action"), on="customer_id")
