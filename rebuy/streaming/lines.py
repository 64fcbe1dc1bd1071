"""Streaming validation and monthly revenue of arriving invoice lines.

Lines arrive as Parquet files in a landing folder, in any time order. Both
jobs write through `foreachBatch` into `batch=<id>/attempt=<run>` folders and
never overwrite or delete: a batch replayed after a restart writes a second
attempt, and readers keep exactly one complete attempt per batch. Together with
the query's checkpoint, which records the consumed files, a restart neither
loses nor repeats lines.

Monthly revenue keeps its state as per-batch partial sums per (month, invoice)
in a table. Late lines simply add to their month's partials, whatever their
delay, and the current monthly table is one aggregation over the partials,
which are far smaller than the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.expressions import is_cancel, is_service
from rebuy.sources.reports import run_id
from rebuy.sources.tables import LINE_COLUMNS, LINE_NAMES

LINE_SCHEMA = ", ".join(f"{n} {t}" for n, t in LINE_COLUMNS)


def line_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                files_per_batch: int = 16) -> DataFrame:
    """Invoice lines from the Parquet files arriving in `landing_dir`."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", file_glob).parquet(landing_dir))


def reject_reason() -> F.Column:
    """The first rule a line breaks, or null for a valid line."""
    qty, price = F.col("quantity"), F.col("price")
    return (F.when(is_cancel(F.col("invoice")), F.lit("cancelled"))
            .when(is_service(F.col("stock_code")), F.lit("service_code"))
            .when(~F.coalesce(qty > 0, F.lit(False)), F.lit("quantity"))
            .when(~F.coalesce((price > 0) & ~F.isnan(price), F.lit(False)), F.lit("price"))
            .when(F.col("customer_id").isNull(), F.lit("no_customer")))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}/attempt={run_id()}"


def _complete_attempts(spark: SparkSession, root: str) -> DataFrame:
    """One complete attempt (the earliest with a success marker) per batch."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    base = Path(root)
    fs = base.getFileSystem(conf)
    chosen = []
    if fs.exists(base):
        for batch in fs.listStatus(base):
            bname = batch.getPath().getName()
            if not bname.startswith("batch="):
                continue
            attempts = sorted(a.getPath().getName() for a in fs.listStatus(batch.getPath())
                              if a.getPath().getName().startswith("attempt=")
                              and fs.exists(Path(a.getPath(), "_SUCCESS")))
            if attempts:
                chosen.append((int(bname.split("=", 1)[1]), attempts[0].split("=", 1)[1]))
    return spark.createDataFrame(chosen, "batch bigint, attempt string")


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    chosen = _complete_attempts(spark, root)
    data = spark.read.schema(schema + ", batch bigint, attempt string").parquet(root)
    return data.join(chosen, on=["batch", "attempt"], how="inner").drop("batch", "attempt")


def start_validation(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Split arriving lines into valid lines with revenue (`out_dir/valid`) and a
    quarantine with the reason (`out_dir/quarantine`)."""
    def write_batch(batch: DataFrame, batch_id: int):
        tagged = batch.withColumn("reason", reject_reason()).persist()
        tagged.where(F.col("reason").isNull()).select(
            *LINE_NAMES, (F.col("quantity").cast("double") * F.col("price")).alias("revenue")
        ).write.parquet(_batch_path(f"{out_dir}/valid", batch_id))
        tagged.where(F.col("reason").isNotNull()).select(*LINE_NAMES, "reason") \
            .write.parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        tagged.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def valid_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid lines with revenue written so far."""
    return _read_batches(spark, f"{out_dir}/valid", LINE_SCHEMA + ", revenue double")


def quarantine_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with their reason written so far."""
    return _read_batches(spark, f"{out_dir}/quarantine", LINE_SCHEMA + ", reason string")


def start_monthly_revenue(lines: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Fold arriving valid lines into per-(month, invoice) partial sums."""
    def write_batch(batch: DataFrame, batch_id: int):
        valid = batch.where(reject_reason().isNull())
        partial = valid.groupBy(F.last_day(F.to_date("invoice_ts")).alias("month_end"), "invoice").agg(
            F.sum(F.col("quantity").cast("double") * F.col("price")).alias("revenue"),
            F.count(F.lit(1)).alias("lines"))
        partial.write.parquet(_batch_path(state_dir, batch_id))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monthly_revenue_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current revenue (thousands), lines and distinct invoices per month with a valid line."""
    partials = _read_batches(spark, state_dir, "month_end date, invoice string, revenue double, lines bigint")
    per_invoice = partials.groupBy("month_end", "invoice").agg(F.sum("revenue").alias("revenue"),
                                                               F.sum("lines").alias("lines"))
    return per_invoice.groupBy("month_end").agg(
        (F.sum("revenue") / F.lit(1000.0)).alias("revenue_k"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("invoice").cast("bigint").alias("invoices"))
