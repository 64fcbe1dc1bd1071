"""Prefix tree of conversations: what they share from their first turn on.

A node is a sequence of turns with which at least one conversation starts. Its key is the
exclusive or of one hash a turn, taken with the turn's place, so keys of all prefixes are
running values and a parent's key follows from its child's.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import shared_dir

# Turn numbers per block: running values add up within blocks, then over blocks, so a
# conversation that holds much of the table is spread over many tasks.
BLOCK_TURNS = 64


def placed_turns(turns: DataFrame) -> DataFrame:
    """Adds `place`, from 1, of each turn in its conversation: by turn number, nulls first,
    then role and text. Also adds `block`, by which the places can be summed up."""
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-2**60))
    rows = turns.where("conv_id is not null").withColumn("block", block)
    by_block = Window.partitionBy("conv_id").orderBy("block")
    before = (rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
              .select("conv_id", "block", (F.sum("n").over(by_block) - F.col("n")).alias("before")))
    nth = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))
    return rows.withColumn("nth", nth).join(before, ["conv_id", "block"]).withColumn(
        "place", F.col("before") + F.col("nth")).drop("nth", "before")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, depth, node and parent (keys of the prefixes with and
    without it), chars (of its text) and ends (whether it is the last)."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    narrow = placed_turns(turns.select("conv_id", "turn", *[s.alias(c) for s, c in zip(said, ("role", "text"))])).select(
        "conv_id", "block", F.col("place").alias("depth"), F.length("text").cast("long").alias("chars"),
        *[F.xxhash64(F.lit(half), "place", "role", "text").alias(f"own{half}") for half in (0, 1)])
    by_block = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = narrow.groupBy("conv_id", "block").agg(
        F.max("depth").alias("last"), *[F.bit_xor(f"own{half}").alias(f"all{half}") for half in (0, 1)])
    blocks = blocks.select(
        "conv_id", "block", F.max("last").over(Window.partitionBy("conv_id")).alias("n_turns"),
        *[F.coalesce(F.bit_xor(f"all{half}").over(by_block), F.lit(0)).alias(f"before{half}") for half in (0, 1)])
    running = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = narrow.withColumns({f"run{half}": F.bit_xor(f"own{half}").over(running) for half in (0, 1)}).join(
        blocks, ["conv_id", "block"])
    here = [F.col(f"run{half}").bitwiseXOR(F.col(f"before{half}")) for half in (0, 1)]
    node = F.struct(*[h.alias(f"k{half}") for half, h in enumerate(here)])
    parent = F.struct(*[h.bitwiseXOR(F.col(f"own{half}")).alias(f"k{half}") for half, h in enumerate(here)])
    return keyed.select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "chars",
                        (F.col("depth") == F.col("n_turns")).alias("ends"))


def _coin(node: Column, turn: int) -> Column:
    return F.xxhash64(F.lit(turn), node) % 2 == 0


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """node and, for each of `values`, the sum over the node's subtree, itself included, in any tree.

    `tree` has node, parent (null: a root) and the values, as longs. Each round rakes all
    leaves into their parents and splices about a quarter of the nodes with a single child
    out of their chains; then the spliced nodes are filled in again, last round first. So
    rounds grow with the logarithm of the number of nodes, however deep the tree is. Each
    round is stored, so a lost executor costs one round.
    """
    spark, folder = tree.sparkSession, shared_dir(tree.sparkSession, "subtrees", unique=True)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # What a node's own values and those raked into it add up to, and what nodes spliced
    # out between it and its parent held.
    held, passed = [f"held_{v}" for v in values], [f"passed_{v}" for v in values]
    live = tree.select("node", "parent", *[F.col(v).cast("long").alias(h) for v, h in zip(values, held)],
                       *[F.lit(0).cast("long").alias(p) for p in passed])
    leaves, spliced, n = [], [], 0
    while True:
        below = live.where("parent is not null").groupBy(F.col("parent").alias("above")).agg(
            F.count("*").alias("n_below"), F.min("node").alias("only"))
        marked = live.join(below, F.col("node") == F.col("above"), "left").drop("above")
        raked = (marked.where("n_below is null and parent is not null").groupBy(F.col("parent").alias("into"))
                 .agg(*[F.sum(F.col(h) + F.col(p)).alias(f"raked_{h}") for h, p in zip(held, passed)]))
        # A single child that was not raked is still there. Of neighbours in a chain, at most one goes.
        goes = ((F.col("n_below") == 1) & F.col("into").isNull() & F.col("parent").isNotNull()
                & _coin(F.col("node"), n) & ~_coin(F.col("only"), n))
        rest = marked.join(raked, F.col("node") == F.col("into"), "left").select(
            "node", "parent", "only", F.col("n_below").isNull().alias("leaf"), F.coalesce(goes, F.lit(False)).alias("goes"),
            *[(F.col(h) + F.coalesce(f"raked_{h}", F.lit(0))).alias(h) for h in held], *passed)
        gone = rest.where("goes").select(
            F.col("only").alias("kept"), F.col("node").alias("gone"), F.col("parent").alias("next"),
            *[F.col(c).alias(f"gone_{c}") for c in held + passed])
        done = stored(rest.join(gone, F.col("node") == F.col("kept"), "left").select(
            "node", F.coalesce("next", "parent").alias("parent"), "leaf", "goes", "gone", *held,
            *[(F.col(p) + F.coalesce(F.col(f"gone_{h}") + F.col(f"gone_{p}"), F.lit(0))).alias(p)
              for h, p in zip(held, passed)],
            *[(F.col(f"gone_{h}") + F.col(p)).alias(f"between_{h}") for h, p in zip(held, passed)]), f"round={n}")
        leaves.append(done.where("leaf").select("node", *[F.col(h).alias(v) for h, v in zip(held, values)]))
        live = done.where("not leaf and not goes").select("node", "parent", *held, *passed)
        left, cut = done.agg(F.count_if(F.expr("not leaf and not goes")), F.count("gone")).first()
        if cut:
            spliced.append(done.where("gone is not null").select(
                "gone", F.col("node").alias("kept"), *[f"between_{h}" for h in held]))
        n += 1
        if not left:
            break
    known = leaves[0]
    for more in leaves[1:]:
        known = known.unionByName(more)
    for i, chain in enumerate(reversed(spliced)):
        filled = chain.join(known, F.col("kept") == F.col("node")).select(
            F.col("gone").alias("node"), *[(F.col(v) + F.col(f"between_{h}")).alias(v) for h, v in zip(held, values)])
        known = known.unionByName(stored(filled, f"filled={i}"))
    return known


def prefix_totals(prefixes: DataFrame, nodes: DataFrame, values: list[str]) -> DataFrame:
    """node and, for each of `values`, the sum over the node's subtree, itself included; roots are left out.

    `prefixes` has conv_id, depth and node of every turn; `nodes` has node, conv_id (smallest
    conversation that starts so) and the values. From the first node that counts as a conversation's
    own, all later ones are its own too. So each node adds to those that its conversation passes on
    the way there, and sums from a conversation's end on are all that has to be added up."""
    own = nodes.select("node", "conv_id", *values)
    rows = prefixes.select("conv_id", "depth", "node").join(own, ["node", "conv_id"], "left").select(
        "conv_id", "depth", "node", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"),
        *[F.coalesce(v, F.lit(0)).alias(v) for v in values])
    later = Window.partitionBy("conv_id").orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "block", *[F.coalesce(F.sum(v).over(later), F.lit(0)).alias(f"later_{v}") for v in values])
    onward = Window.partitionBy("conv_id", "block").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({v: F.sum(v).over(onward) for v in values}).join(blocks, ["conv_id", "block"])
    return summed.groupBy("node").agg(*[F.sum(F.col(v) + F.col(f"later_{v}")).alias(v) for v in values])


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree, and where each conversation ends.

    `turns` has conv_id, turn, role and text; other columns are ignored. Null roles and texts
    count as empty, repeated rows as turns, and turns without conv_id are left out. `members`
    may list more conversations by conv_id: those without turns end at the root. Without any
    conversation there is no node.

    Nodes: node, parent (keys), conv_id (smallest conversation that starts so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes of its subtree) and
    saved_chars: characters that storing each node once saves in its subtree.
    Ends: node and conv_id.
    """
    spark, folder = turns.sparkSession, shared_dir(turns.sparkSession, "prefixes", unique=True)
    turn_prefixes(turns).write.parquet(f"{folder}/turns")
    prefixes = spark.read.parquet(f"{folder}/turns")
    ids = prefixes.where("ends").select("conv_id")
    if members is not None:
        ids = ids.unionByName(members.where("conv_id is not null").select("conv_id")).distinct()
    root = F.struct(F.lit(0).cast("long").alias("k0"), F.lit(0).cast("long").alias("k1"))
    top = ids.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<k0:bigint,k1:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"))
    found = prefixes.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.min("chars").alias("chars")).unionByName(top)
    below = found.groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n_children"))
    found.join(below, F.col("node") == F.col("above"), "left").select(
        *found.columns, F.coalesce("n_children", F.lit(0)).alias("n_children")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    sizes = ["n_leaves", "saved_chars"]
    valued = nodes.select("node", "parent", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    whole = valued.groupBy().agg(*[F.sum(v).alias(v) for v in sizes]).where("n_leaves is not null")
    totals = prefix_totals(prefixes, valued.where("parent is not null"), sizes).unionByName(whole.select(root.alias("node"), *sizes))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tree = (nodes.join(totals, "node").join(parents, F.col("parent") == F.col("above"), "left")
            .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"))
    ends = prefixes.where("ends").select("node", "conv_id")
    if members is not None:
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select(root.alias("node"), "conv_id"))
    return tree, ends


def listed_digests(ends: DataFrame) -> DataFrame:
    """node and sha256: lower-case digest of the conv_ids that end there, ascending, joined by commas.

    Ids are sorted and joined piece by piece over the whole table, so a node where most
    conversations end costs its last task only the pieces."""

    def pieces(batches):
        for batch in batches:
            keys = batch.select(["k0", "k1"]).to_pandas().to_numpy()
            ids = batch.column("conv_id").to_numpy()
            starts = [0, *((keys[1:] != keys[:-1]).any(1).nonzero()[0] + 1)] if len(ids) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[starts, 0] if starts else [], pa.int64()), pa.array(keys[starts, 1] if starts else [], pa.int64()),
                 pa.array(ids[starts] if starts else [], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, [*starts[1:], len(ids)])], pa.string())],
                ["k0", "k1", "first", "piece"])

    def digests(batches):
        last, digest = None, None
        for batch in batches:
            out = []
            for k0, k1, _, piece in zip(*[c.to_pylist() for c in batch.columns]):
                if (k0, k1) == last:
                    digest.update(b"," + piece.encode())
                    continue
                if last:
                    out.append((*last, digest.hexdigest()))
                last, digest = (k0, k1), hashlib.sha256(piece.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("k0", "k1", "sha256"), row)) for row in out], kind)
        if last:
            yield pa.RecordBatch.from_pylist([{"k0": last[0], "k1": last[1], "sha256": digest.hexdigest()}], kind)

    kind = pa.schema([("k0", pa.int64()), ("k1", pa.int64()), ("sha256", pa.string())])
    flat = ends.select("node.k0", "node.k1", F.col("conv_id").cast("long").alias("conv_id"))
    joined = (flat.repartitionByRange("k0", "k1", "conv_id").sortWithinPartitions("k0", "k1", "conv_id")
              .mapInArrow(pieces, "k0 long, k1 long, first long, piece string"))
    return (joined.repartition("k0", "k1").sortWithinPartitions("k0", "k1", "first")
            .mapInArrow(digests, "k0 long, k1 long, sha256 string").select(F.struct("k0", "k1").alias("node"), "sha256"))
