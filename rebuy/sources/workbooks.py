"""Workbook ingest: sheet cells as text become typed invoice lines.

Row 1 of every (workbook, sheet) names the columns; fields are matched by
header name, so sheets with different column orders load alike. Each data row
either parses into a typed line or is quarantined with the first rule it
breaks. The stored lines table is Parquet partitioned by invoice month: every run
writes the rows of all pending workbooks under a new attempt folder and then
records the workbooks in a commit log; readers only see committed (workbook,
attempt) pairs, so a stopped run leaves nothing visible and a rerun ingests
exactly the workbooks that are not yet committed. Once enough attempts of similar
age have come together, they are merged into one, so that reads open few folders.
Workbooks are matched by joins, so their number is not limited by the Spark
driver's memory.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.sources.tables import LINE_COLUMNS, LINE_NAMES

# Header names of the eight invoice-line fields, and the column each becomes.
HEADER_FIELDS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
LETTERS = "abcdefghi"
EXCEL_EPOCH = "1899-12-30 00:00:00"
# Serial day number of 9999-12-31.
LAST_SERIAL = 2_958_465

INTEGER_TEXT = r"^[+-]?[0-9]+(\.0)?\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SERIAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
REASONS = ["bad_header", "missing_invoice", "bad_quantity", "bad_date", "bad_price"]


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def header_letters(sheet_rows: DataFrame) -> DataFrame:
    """One row per (workbook, sheet): the column letter of each field (null when
    its header is missing) and `header_ok`."""
    headers = sheet_rows.where(F.col("row_num") == 1)
    picks = {}
    for header, field in HEADER_FIELDS.items():
        picks[f"_at_{field}"] = F.coalesce(*[F.when(_strip(F.col(f"col_{x}")) == header, F.lit(x)) for x in LETTERS])
    out = headers.select("workbook", "sheet", *[v.alias(k) for k, v in picks.items()])
    ok = F.lit(True)
    for field in HEADER_FIELDS.values():
        ok = ok & F.col(f"_at_{field}").isNotNull()
    return out.withColumn("header_ok", ok)


def _cell(field: str) -> F.Column:
    at = F.col(f"_at_{field}")
    expr = None
    for x in LETTERS:
        expr = F.when(at == x, F.col(f"col_{x}")) if expr is None else expr.when(at == x, F.col(f"col_{x}"))
    return expr


def _serial_ts(text: F.Column) -> F.Column:
    # Null for days after 9999, which no workbook can hold.
    days = text.cast("double")
    seconds = F.when(days < LAST_SERIAL + 1, F.round(days * F.lit(86400.0)).cast("bigint"))
    return F.timestamp_add("SECOND", seconds, F.lit(EXCEL_EPOCH).cast("timestamp_ntz"))


def parse_rows(sheet_rows: DataFrame) -> DataFrame:
    """Every data row (row_num > 1) with its parsed fields and `reason`, the
    first rule it breaks (null when it parses)."""
    letters = header_letters(sheet_rows)
    # The cells are picked in a step of their own, as the rules below look at each several times.
    data = sheet_rows.where(F.col("row_num") > 1).join(letters, on=["workbook", "sheet"], how="left").select(
        "workbook", "sheet", "row_num", "header_ok", *[_cell(field).alias(field) for field in HEADER_FIELDS.values()])
    raw = {field: F.col(field) for field in HEADER_FIELDS.values()}
    invoice = raw["invoice"]
    quantity = raw["quantity"]
    date = raw["invoice_ts"]
    price = raw["price"]
    customer = raw["customer_id"]

    qty_ok = quantity.rlike(INTEGER_TEXT)
    qty = F.when(qty_ok, F.regexp_replace(quantity, r"\.0$", "").try_cast("bigint"))
    serial = F.when(date.rlike(SERIAL_TEXT), _serial_ts(date))
    text_ts = F.when(date.rlike(DATETIME_TEXT), date.try_cast("timestamp_ntz"))
    ts = F.coalesce(serial, text_ts)
    price_v = F.when(price.rlike(DECIMAL_TEXT), price.try_cast("double"))
    cust_text = _strip(customer)
    cust = F.when(cust_text.rlike(r"^[0-9]+(\.0)?\z"), F.regexp_replace(cust_text, r"\.0$", "").try_cast("bigint"))

    reason = (F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
              .when(invoice.isNull() | (_strip(invoice) == ""), F.lit("missing_invoice"))
              .when(qty.isNull(), F.lit("bad_quantity"))
              .when(ts.isNull(), F.lit("bad_date"))
              .when(price_v.isNull(), F.lit("bad_price")))
    return data.select(
        "workbook", "sheet", "row_num",
        F.regexp_replace(invoice, r"^([0-9]+)\.0\z", "$1").alias("invoice"),
        "stock_code",
        "description",
        qty.alias("quantity"),
        ts.alias("invoice_ts"),
        price_v.alias("price"),
        cust.alias("customer_id"),
        "country",
        reason.alias("reason"),
    )


LINE_KEYS = ["workbook", "sheet", "row_num"]


def typed_lines(sheet_rows: DataFrame) -> DataFrame:
    """The rows that parse, as typed invoice lines keyed by workbook, sheet and row."""
    return parse_rows(sheet_rows).where(F.col("reason").isNull()).select(*LINE_KEYS, *LINE_NAMES)


def sheet_rejects(sheet_rows: DataFrame) -> DataFrame:
    """The rows that do not parse, with the first rule each breaks."""
    return parse_rows(sheet_rows).where(F.col("reason").isNotNull()).select(*LINE_KEYS, "reason")


def merge_sheets(lines: DataFrame, n_rows: int | None = None, task_rows: int = 500_000) -> DataFrame:
    """Lines of workbooks whose sheets overlap in time, each counted once.

    Equal lines of a workbook stay as often as the sheet that has them most often holds them:
    repeats within a sheet are sales, copies in another sheet are not. A trailing '.0' of the
    invoice and white space around the country make no difference. A task counts about `task_rows`
    lines; `n_rows` is their number, or somewhat more, if the caller knows it.
    """
    same = ["workbook", *LINE_NAMES]
    plain = lines.withColumns({"invoice": F.regexp_replace("invoice", r"\.0\z", ""), "country": _strip(F.col("country"))})
    # Dealt before they are counted: most are unique, so counting first would only fill memory.
    tasks = max(1, math.ceil((lines.count() if n_rows is None else n_rows) / task_rows))
    dealt = plain.select(*same, "sheet").repartition(tasks, *same)
    most = dealt.groupBy(*same, "sheet").count().groupBy(*same).agg(F.max("count").alias("copies"))
    # Copies are made a block at a time, as one line may be repeated without limit.
    block = F.lit(4096).cast("long")
    return (most.withColumn("at", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"), block)))
            .withColumn("copy", F.explode(F.sequence("at", F.least(F.col("at") + block - 1, F.col("copies")))))
            .select(*same))


ROWS_SCHEMA = ("workbook string, sheet string, row_num bigint, "
               + ", ".join(f"{name} {kind}" for name, kind in LINE_COLUMNS)
               + ", reason string, attempt string, invoice_month string")
COMMITS_SCHEMA = "workbook string, attempt string, committed_at timestamp_ntz, generation bigint, level int"
# Stands for the month of rows that did not parse.
REJECTED = "rejected"


class LineStore:
    """The stored lines table under `root`: lines/ with the rows of each attempt, and a commit log.

    `merge_at` attempts of one level become one of the next level, so a row is written again
    only as often as the number of attempts has grown by that factor. Merged attempts stay on
    disk, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, root: str, merge_at: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_at = merge_at

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame:
        """Latest committed attempt per workbook."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.commits_path)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        log = self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits_path).fillna(0, "level")
        # A merged attempt keeps the generation of what it merges, so a newer ingest still wins.
        latest = Window.partitionBy("workbook").orderBy(
            F.col("generation").desc(), F.col("level").desc(), F.col("committed_at").desc())
        return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")

    def missing(self, sheet_rows: DataFrame) -> DataFrame:
        """The workbooks that are not stored yet, one row each."""
        return sheet_rows.select("workbook").distinct().join(self.commits(), on="workbook", how="left_anti")

    def _write(self, rows: DataFrame) -> str:
        """Stores rows with their reasons as a new attempt."""
        attempt = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        month = F.when(F.col("reason").isNull(), F.date_format("invoice_ts", "yyyy-MM")).otherwise(REJECTED)
        # Rows are brought together by month, and large months split, so that a month gets
        # a few full files and not one from every task.
        (rows.select(*LINE_KEYS, *LINE_NAMES, "reason", month.alias("invoice_month")).hint("rebalance", "invoice_month")
         .write.partitionBy("invoice_month").parquet(f"{self.lines_path}/attempt={attempt}"))
        return attempt

    def _commit(self, workbooks: DataFrame, attempt: str, level: int) -> None:
        """Records where workbooks (with their generation) are stored from now on."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (workbooks.select("workbook", F.lit(attempt).alias("attempt"),
                          F.lit(now.isoformat(" ")).cast("timestamp_ntz").alias("committed_at"),
                          F.col("generation").cast("bigint"), F.lit(level).alias("level"))
         .coalesce(1).write.mode("append").parquet(self.commits_path))

    def ingest(self, sheet_rows: DataFrame, refresh: bool = False) -> DataFrame:
        """Ingest every workbook not yet committed (all of them when `refresh`);
        returns the workbooks ingested by this call."""
        pending = (sheet_rows.select("workbook").distinct() if refresh else self.missing(sheet_rows)).checkpoint()
        if pending.isEmpty():
            return pending
        attempt = self._write(parse_rows(sheet_rows.join(pending, on="workbook", how="left_semi")))
        generation = (self.commits().agg(F.max("generation")).first()[0] or 0) + 1
        self._commit(pending.withColumn("generation", F.lit(generation)), attempt, 0)
        self._merge()
        return pending

    def _merge(self) -> None:
        """Merges attempts as long as some level has `merge_at` of them."""
        while True:
            live = self.commits()
            full = (live.groupBy("level").agg(F.count_distinct("attempt").alias("attempts"))
                    .where(F.col("attempts") >= self.merge_at).orderBy("level").first())
            if full is None:
                return
            old = live.where(F.col("level") == full["level"])
            self._commit(old, self._write(self._rows(old)), full["level"] + 1)

    def _rows(self, commits: DataFrame) -> DataFrame:
        """The stored rows of committed workbooks. Merging keeps the number of their folders small."""
        attempts = [r["attempt"] for r in commits.select("attempt").distinct().collect()]
        if not attempts:
            return self.spark.createDataFrame([], ROWS_SCHEMA)
        stored = (self.spark.read.schema(ROWS_SCHEMA).option("basePath", self.lines_path)
                  .parquet(*[f"{self.lines_path}/attempt={a}" for a in attempts]))
        return stored.join(commits.select("workbook", "attempt"), on=["workbook", "attempt"], how="left_semi")

    def lines(self) -> DataFrame:
        """Committed typed lines, keyed by workbook, sheet and row."""
        return self._rows(self.commits()).where(F.col("invoice_month") != REJECTED).select(*LINE_KEYS, *LINE_NAMES)

    def rejects(self) -> DataFrame:
        """Rows of committed workbooks that did not parse, with their reason."""
        return self._rows(self.commits()).where(F.col("invoice_month") == REJECTED).select(*LINE_KEYS, "reason")

    def is_complete(self, sheet_rows: DataFrame) -> bool:
        """Whether every workbook is stored."""
        return self.missing(sheet_rows).isEmpty()


def line_cache(spark: SparkSession, sheet_rows: DataFrame, store_root: str, refresh: bool = False) -> DataFrame:
    """Invoice lines from the stored table when it is complete and `refresh` is
    false; otherwise (re)build it from the workbooks first."""
    store = LineStore(spark, store_root)
    if refresh or not store.is_complete(sheet_rows):
        store.ingest(sheet_rows, refresh=refresh)
    return store.lines().select(*LINE_NAMES)
