"""Mixing sources to target weights by systematic sampling.

Each document expects some number of copies. Adding these up within its source, plus one
random offset, it is emitted once for every whole number that the running sum passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.columns import own_names

# Most sources for which the table of targets is broadcast (a few kB each).
BROADCAST_SOURCES = 5_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    spaces = " \t\n\x0b\x0c\r"
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(spaces))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{spaces}]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3) -> DataFrame:
    """Words that each source gives to the mix.

    `sizes` has source and source_size. Sources in code point order, null last, take the
    weights in turn and share the sum of all sizes by them. No target exceeds `cap` times
    the source's size; what is above goes to the other sources by weight. One row a source,
    so the running sums over them are small.
    """
    n = len(weights)
    ranked = (sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.col("nth") % n + 1).cast("int"))))
    # Sources reach their caps in order of size per weight. Given that order, a source is
    # capped if the share left for it and all later ones would still exceed its cap.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "nth")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = (ranked
              .withColumn("left", F.sum("source_size").over(everything)
                          - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(onward)))
    full = F.col("level") * F.col("weight") > cap * F.col("source_size")
    level = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), "nth", "level")))
    return (shared.withColumn("common", level.over(everything)["level"])
            .select("source", "source_size",
                    F.when(full | F.col("common").isNull(), cap * F.col("source_size").cast("double"))
                    .otherwise(F.col("common") * F.col("weight")).alias("target")))


def _large_copies(target: Column, larges: Column, cap: float) -> Column:
    """Whole numbers of copies for a source's large documents, from the largest size down:
    each size takes what brings the sum nearest to its due, so errors cancel out.
    `larges` is an array of (size, n), `n` documents having that size."""
    zero = F.struct(F.lit(0.0).alias("due"), F.lit(0.0).alias("taken"),
                    F.array().cast("array<struct<size:bigint,rate:double>>").alias("rates"))

    def step(state: Column, x: Column) -> Column:
        due = state["due"] + target * x["size"] * x["n"]
        copies = F.least(F.greatest(F.round((due - state["taken"]) / x["size"]), F.lit(0.0)), cap * x["n"])
        return F.struct(due.alias("due"), (state["taken"] + copies * x["size"]).alias("taken"),
                        F.concat(state["rates"], F.array(F.struct(
                            x["size"].alias("size"), (copies / x["n"]).alias("rate")))).alias("rates"))

    return F.aggregate(larges, zero, step)


def mix_sources(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), cap: int = 3, seed: int = 42,
                large_share: float = 0.01) -> DataFrame:
    """Adds size, source_size, target and copies to each document; reruns agree.

    `size` gives a document's words. A source's copies add up to its target, but for less
    than the share that one small document has. No document gets more than `cap` copies.
    A null source is a source; repeated rows count as documents; empty documents are drawn
    at their source's rate. A document with more than `large_share` of its source's words is not
    drawn, as it would move the total too far: it gets a fixed number of copies, so what it
    expects is kept only over all such documents. Columns named size, source_size, target or copies are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    return _mixed(docs.withColumn("size", F.coalesce(size, F.lit(0)).cast("long")), key, source, weights, cap, seed, large_share)


@own_names("plan_source|rates?|stratum|slice|nth|begin|start_(plan_source|stratum|slice)")
def _mixed(sized: DataFrame, key: str, source: str, weights: tuple[float, ...], cap: int, seed: int,
           large_share: float) -> DataFrame:
    narrow = sized.select(F.col(source).alias("source"), "size",
                          F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("hash")).checkpoint()
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    targets = source_targets(totals, weights, cap)
    small = totals.count() <= BROADCAST_SOURCES
    hint = F.broadcast if small else (lambda df: df)
    # At most 1 / large_share documents a source are large.
    limit = F.col("source_size") * large_share
    larges = (narrow.alias("d").join(hint(totals).alias("t"), F.expr("d.source <=> t.source"))
              .where(F.col("size") > limit).groupBy("t.source", "size").agg(F.count("*").alias("n"))
              .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("larges"))
              .withColumnRenamed("source", "large_source"))
    none = F.array().cast("array<struct<size:bigint,n:bigint>>")
    plan = (targets.join(larges, F.col("source").eqNullSafe(F.col("large_source")), "left")
            .withColumn("larges", F.coalesce("larges", none))
            .withColumn("even", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
            .withColumn("drawn", _large_copies(F.col("even"), F.col("larges"), float(cap)))
            .withColumn("large_size", F.aggregate("larges", F.lit(0).cast("long"), lambda a, x: a + x["size"] * x["n"]))
            .withColumn("rate", F.least(F.lit(float(cap)), F.greatest(F.lit(0.0), F.coalesce(
                F.try_divide(F.col("target") - F.col("drawn.taken"), F.col("source_size") - F.col("large_size")),
                F.col("even")))))
            .select(F.col("source").alias("plan_source"), "source_size", "target", "rate",
                    F.map_from_entries("drawn.rates").alias("rates"))
            .checkpoint())
    # Running sums go by strata of like size, so each stretch of the sum holds its share of
    # words, and by slices within them, so no task holds a source.
    slices = max(1, round((narrow.count() / 256) ** 0.5))

    def placed(df: DataFrame, hashed: Column, name: str) -> DataFrame:
        own = F.try_element_at("rates", F.col("size"))
        return (df.join(hint(plan), F.col(name).eqNullSafe(F.col("plan_source")))
                .withColumn("rate", F.coalesce(own, "rate"))
                .withColumn("stratum", F.when(own.isNotNull(), -F.col("size"))
                            .otherwise(F.floor(4 * F.log2(F.col("size") + 1.0))))
                .withColumn("slice", F.pmod(hashed, F.lit(slices))))

    groups = ["plan_source", "stratum", "slice"]
    starts = (placed(narrow, F.col("hash"), "source").groupBy(*groups)
              .agg((F.count("*") * F.first("rate")).alias("due"))
              .withColumn("begin", F.sum("due").over(Window.partitionBy("plan_source").orderBy("stratum", "slice"))
                          - F.col("due"))
              .select(*[F.col(g).alias(f"start_{g}") for g in groups], "begin"))
    hashed = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    nth = F.row_number().over(Window.partitionBy(*groups).orderBy(hashed, "size"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"start_{g}")) for g in groups])
    offset = F.pmod(F.xxhash64("plan_source", F.lit(seed + 1)), F.lit(1_000_003)) / 1_000_003.0
    passed = lambda n: F.floor(F.col("begin") + offset + n * F.col("rate"))
    ranked = placed(sized, hashed, source).withColumn("nth", nth).join(starts, same)
    copies = F.least(F.lit(cap), passed(F.col("nth")) - passed(F.col("nth") - 1)).cast("int")
    return ranked.select(*[sized[c] for c in sized.columns], "source_size", "target", copies.alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, numbered from 1 in `copy`."""
    return (mixed.where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
