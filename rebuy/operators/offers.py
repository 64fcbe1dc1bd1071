"""Products to offer a customer, from what is bought together with their purchases."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import shared_dir

# Products are dealt into this many parts, and a task counts the pairs of two parts. A basket is
# sent once for each part, instead of a row for each of its pairs.
PARTS = 5
# Rows that one task holds to score offers: pairs of products, and products of customers.
BLOCK_ROWS = 2_000_000


def _part(item: F.Column, parts: int) -> F.Column:
    return F.pmod(F.hash(item), F.lit(parts))


def invoices_of_pairs(baskets: DataFrame) -> DataFrame:
    """`bought, item, invoices`: how many invoices hold both, for all pairs that occur, in both
    orders, and each item with itself. `baskets` has invoice and item (a number), repeats allowed."""
    dealt = (baskets.repartition("invoice").groupBy("invoice", "item").agg(F.lit(0))
             .groupBy("invoice").agg(F.collect_list("item").alias("items")))
    part = [F.filter("items", lambda x: _part(x, PARTS) == i) for i in range(PARTS)]
    shares = F.array(*[F.struct(F.lit(PARTS * i + j).alias("pair"), part[i].alias("some"),
                                (part[j] if i < j else F.lit(None).cast("array<bigint>")).alias("others"))
                       for i in range(PARTS) for j in range(i, PARTS)])
    sent = (dealt.select(F.explode(shares).alias("s")).select("s.*")
            .where((F.size("some") > 0) & (F.col("others").isNull() | (F.size("others") > 0)))
            .repartition(8 * PARTS**2, "pair"))
    # Grouping by `pair` as well keeps the rows where they are.
    counted = (sent.select("pair", F.explode("some").alias("bought"), F.coalesce("others", "some").alias("with"))
               .select("pair", "bought", F.explode("with").alias("item"))
               .where((F.col("pair") % (PARTS + 1) != 0) | (F.col("bought") <= F.col("item")))
               .groupBy("pair", "bought", "item").agg(F.count(F.lit(1)).alias("invoices")))
    both = F.when(F.col("bought") == F.col("item"), F.array(F.struct("bought", "item"))).otherwise(
        F.array(F.struct("bought", "item"), F.struct(F.col("item").alias("bought"), F.col("bought").alias("item"))))
    return counted.select(F.explode(both).alias("p"), "invoices").select("p.bought", "p.item", "invoices")


def best_items(pairs: pa.Table, bought: pa.Table, k: int) -> pa.Table:
    """The k best new items of each customer among the items of `pairs`."""
    pairs = pairs.sort_by("bought")
    first, invoices = pairs.column("bought").to_numpy(), pairs.column("invoices").to_numpy().astype(float)
    names, item = np.unique(pairs.column("item").to_numpy(), return_inverse=True)
    support, alone = np.ones(len(names)), first == names[item]
    support[item[alone]] = invoices[alone]
    bought = bought.sort_by("customer_id")
    owner, had = bought.column("customer_id").to_numpy(), bought.column("item").to_numpy()
    starts, ends = np.searchsorted(first, had), np.searchsorted(first, had, "right")
    at = np.searchsorted(names, had).clip(0, max(len(names) - 1, 0))
    edges, out = np.flatnonzero(np.diff(owner, prepend=owner[:1] - 1, append=owner[-1:] + 1)), []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows = [slice(s, e) for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist()) if e > s]
        if not rows:
            continue
        together = np.bincount(np.concatenate([item[r] for r in rows]), np.concatenate([invoices[r] for r in rows]), len(names))
        known = at[a:b]
        together[known[names[known] == had[a:b]]] = 0
        affinity = together * together / support
        # Items are numbered in the order of their codes, which decides ties.
        best = np.argsort(-affinity, kind="stable")[:k]
        best = best[affinity[best] > 0]
        out.append((np.full(len(best), owner[a]), names[best], together[best].astype(np.int64), affinity[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
    kinds = {"customer_id": pa.int64(), "item": pa.int64(), "together": pa.int64(), "affinity": pa.float64()}
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})


def cross_sell_offers(history: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest affinity that each of `customers` never bought.

    `together` sums, over the customer's products, the invoices that hold both that product
    and the offered one; affinity is its square over the invoices with the offered product.
    Codes differing only in case are one product, and lines without an invoice number show
    what a customer bought but not what was bought together. Ties go to the smallest code.

    Invoices are counted per pair of products before customers come in. Then each task scores
    some of the products for some of the customers, so only the best of them are passed on."""
    spark, folder = history.sparkSession, shared_dir(history.sparkSession, "offers", unique=True)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    lines = history.withColumn("product", F.upper("stock_code")).where("product is not null")
    # Numbers take less room than codes. They grow with the code, so that ties are the same.
    catalogue = stored(lines.select("product").distinct().orderBy("product").withColumn(
        "item", F.monotonically_increasing_id()), "products")
    pairs = stored(invoices_of_pairs(lines.where("invoice is not null").join(catalogue, "product").select("invoice", "item")), "pairs")
    bought = stored(lines.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
                    .select("customer_id", "product").distinct().join(catalogue, "product").select("customer_id", "item"), "bought")
    some_items, some_customers = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (pairs, bought))
    some_items = max(some_items, spark.sparkContext.defaultParallelism)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    items = pairs.withColumn("items", _part(F.col("item"), some_items)).withColumn("group", each(some_customers))
    owners = bought.withColumn("group", _part(F.col("customer_id"), some_customers)).withColumn("items", each(some_items))
    best = items.groupBy("group", "items").cogroup(owners.groupBy("group", "items")).applyInArrow(
        lambda found, had: best_items(found, had, k), "customer_id long, item long, together long, affinity double")
    order = Window.partitionBy("customer_id").orderBy(F.col("affinity").desc(), "item")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(catalogue, "item").select(
        "customer_id", F.col("rank").cast("int"), "product", "together", "affinity")
