"""rebuy: retail repurchase analytics on Spark.

Invoice lines go in; clean lines, customer features, repurchase labels,
classifier scores, evaluation tables and campaign segments come out, each
step a DataFrame-to-DataFrame function that runs on a Spark cluster.
"""

from rebuy.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
