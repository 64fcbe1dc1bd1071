"""JSON reports: small result tables (metrics, quality records, search results)
saved as JSON and read back with a declared schema.

Each write goes to a new `run=<time>-<id>` folder under the report folder, so a
report is never overwritten or deleted; readers take the latest complete run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def run_id() -> str:
    """A sortable, unique folder suffix for one write."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_report(report: DataFrame, path: str, max_rows: int = 100_000) -> str:
    """Write a small report table as JSON lines in one file under a new run folder
    of `path`; returns the run folder.

    Reports are aggregates; the row bound is checked before the table is
    gathered into one output file.
    """
    n = report.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"report has more than {max_rows} rows; write it as a table instead")
    target = f"{path.rstrip('/')}/run={run_id()}"
    report.coalesce(1).write.json(target)
    return target


def _complete_runs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("run=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            runs.append(name)
    return sorted(runs)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the latest complete run of a report written by `write_report`."""
    runs = _complete_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no complete report under {path}")
    return spark.read.schema(schema).json(f"{path.rstrip('/')}/{runs[-1]}")
