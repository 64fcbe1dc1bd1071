"""Columns of the input pass through operators that use the same names themselves."""

import pytest
from pyspark.sql import functions as F

from rebuy.llm.decontaminate import remove_passages
from rebuy.llm.licenses import scan_licenses
from rebuy.llm.mixing import mix_sources
from rebuy.llm.secrets import read_ranks, redact_secrets
from rebuy.llm.simhash import drop_near_copies
from rebuy.llm.urls import filter_urls

NAMES = ["rate", "nth", "slice", "stratum", "begin", "other_key", "lead_key", "rejected", "shape", "says", "found",
         "found_0", "secret_spans", "words", "hits", "clash"]


@pytest.mark.parametrize("operator", [
    lambda docs: mix_sources(docs, F.col("rate")),
    drop_near_copies,
    lambda docs: filter_urls(docs, [("a.com/", "block")], url="text"),
    lambda docs: remove_passages(docs, docs.select(F.lit("i").alias("item_id"), F.lit("no such words here").alias("text")).limit(1)),
    lambda docs: redact_secrets(docs, read_ranks()),
    scan_licenses,
], ids=["mix", "copies", "urls", "passages", "secrets", "licenses"])
def test_clashing_names_pass_through(spark, operator):
    rows = [(i, text, "s", *range(i, i + len(NAMES))) for i, text in enumerate(["one text", "quite another one", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in NAMES))
    found = operator(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    assert sorted(r[:len(docs.columns)] for r in map(tuple, found.collect())) == sorted(rows)
