"""Token counts per document in flat token files that have no index.

Such a file holds the token numbers of many documents in a row, each document ended by a
separator. Blocks of the file are searched for separators independently. Running sums over
the blocks then give each block its place and the separator before it, which joins up
documents that span blocks.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Bytes of token files that one task reads, about.
TASK_BYTES = 128 << 20


def _opened(file: str):
    """A file of a shared folder or store, open for reading at any place."""
    if file.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + file.removeprefix("file:").lstrip("/"))
    store, place = fs.FileSystem.from_uri(file)
    return store.open_input_file(place)


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """Blocks (file, block, content) of flat token files of any size. Each task reads only its
    own blocks, so all executors must reach the files. `block_bytes` must be a multiple of a
    token's bytes."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    cuts = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("length") / block_bytes) - 1, F.lit(0)).cast("long"))
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-total // TASK_BYTES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _opened(row["file"]) as source:
                    source.seek(row["block"] * block_bytes)
                    content = source.read(block_bytes)
                yield pa.RecordBatch.from_pylist([row | {"content": content}])

    return (files.select("file", F.explode(cuts).alias("block")).repartition(tasks, "file", "block")
            .mapInArrow(read, "file string, block long, content binary"))


def count_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """One row for each document in flat token files.

    `blocks` has file, block (in order within the file) and content, whose bytes are whole
    tokens of the numpy type `dtype`. Returns file, block and nth (which separator in that
    block ends the document, from 0), start (its first token in the file), n_tokens (without
    the separator) and closed: false for tokens after a file's last separator. Null contents
    are empty; a block given twice counts once; other columns are ignored.
    """

    @arrow_udf("struct<n:bigint,ends:array<bigint>>")
    def scan(contents: pa.Array) -> pa.Array:
        found = []
        for content in contents:
            tokens = np.frombuffer(memoryview(content.as_buffer()) if content.is_valid else b"", dtype)
            found.append({"n": len(tokens), "ends": np.flatnonzero(tokens == separator)})
        return pa.array(found, pa.struct([("n", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    scanned = (blocks.select("file", "block", scan("content").alias("found"))
               .select("file", "block", "found.n", "found.ends").dropDuplicates(["file", "block"]).checkpoint())
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    places = (scanned.select("file", "block", "n", F.try_element_at("ends", F.lit(-1)).alias("last"))
              .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("carried", F.coalesce(F.max(F.col("offset") + F.col("last")).over(before), F.lit(-1)))
              .withColumn("final", F.lead("n").over(in_file).isNull())
              .select(F.col("file").alias("in_file"), F.col("block").alias("in_block"), "offset", "carried", "final"))
    same = F.col("file").eqNullSafe(F.col("in_file")) & F.col("block").eqNullSafe(F.col("in_block"))
    ends = F.transform("ends", lambda e: e + F.col("offset"))
    rest = F.col("final") & (F.coalesce(F.try_element_at("ends", F.lit(-1)) + F.col("offset"), "carried")
                             < F.col("offset") + F.col("n") - 1)
    return (scanned.join(places, same)
            .withColumn("stops", F.when(rest, F.concat(ends, F.array(F.col("offset") + F.col("n")))).otherwise(ends))
            .withColumn("starts", F.concat(F.array(F.col("carried")), "stops"))
            .select("file", "block", "starts", F.size("ends").alias("closed"), F.posexplode("stops").alias("nth", "stop"))
            .withColumn("start", F.get("starts", F.col("nth")) + 1)
            .select("file", "block", "nth", "start", (F.col("stop") - F.col("start")).alias("n_tokens"),
                    (F.col("nth") < F.col("closed")).alias("closed")))
