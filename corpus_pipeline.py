"""Prepares a text corpus for training, stage by stage.

Every stage reads what the one before it wrote, so a failed run can go on from the last
complete stage, and each can be looked at alone. `run` applies all of them to the
`documents` table of a folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.decontaminate import remove_passages
from rebuy.llm.langid import fit_languages, keep_identified, read_pieces
from rebuy.llm.mixing import emit_copies, mix_sources, word_count
from rebuy.llm.secrets import read_ranks, redact_secrets
from rebuy.llm.simhash import drop_near_copies
from rebuy.session import shared_dir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in the letters of the languages that the labelled documents teach."""
    return keep_identified(docs, fit_languages(docs, read_pieces()))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts."""
    return remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length="n_chars")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    return redact_secrets(docs, read_ranks(), length="n_chars")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target shares of words."""
    return emit_copies(mix_sources(docs, word_count(F.col("text"))))


STAGES = [
    ("language ID", language_id),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
]


def _finished(spark: SparkSession, folder: str) -> str | None:
    """Where an earlier attempt at a stage stored its whole result, if one did."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """The mixed corpus. Each stage's result is stored under `folder`, by default a new one in
    the shared checkpoint folder. Given the folder of a run that stopped, it goes on from there.

    Documents without a text go in the first stage. Repeated rows are near copies of each other,
    so one stays. An empty table gives an empty corpus, and other columns are kept.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = folder or shared_dir(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = _finished(spark, f"{root}/stage={number}")
        if path is None:
            path = f"{root}/stage={number}/attempt={uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
