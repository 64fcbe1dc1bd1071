"""Near-duplicate texts by SimHash fingerprints that differ in at most three bits.

Fingerprints are indexed by their bytes and the bytes' positions. Two that differ in at most
three bits share at least five of eight positional bytes. One byte is too common to look up,
so the index takes four at a time: of the 14 foursomes below, at least one misses any three
positions. Candidates are counted for shared bytes and then verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rebuy.llm.columns import own_names
from rebuy.llm.components import connected_components

MOST_BITS = 3
# Foursomes of the positions 0 to 7 whose numbers cancel out under exclusive or.
FOURSOMES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
# Fingerprints under one key beyond which a fifth byte is added to it.
CROWDED = 20_000
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint: a bit is 1 if more than half of the shingles' XXH64 hashes have it.

    Words lie between ASCII white space, A-Z in lower case. Fewer words than a shingle make
    one; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    # Hashes by value of each byte, then bits by byte value.
    spots = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(spots.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > n, bitorder="little").tobytes(), "little")


def linked(prints: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Links that join what is near among distinct fingerprints: as few as hold each
    connected set together, so a dense group costs little more than one look at each."""
    links, left = [], prints.astype(np.int64).view(np.uint64)
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            apart = left ^ at
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = shared >= 8 - most_bits
            near[near] = np.bitwise_count(apart[near]) <= most_bits
            found, left = left[near], left[~near]
            reached.extend(found)
            links.extend((int(at.view(np.int64)), int(x)) for x in found.view(np.int64))
    return links


def near_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `most_bits` bits of each other.
    `prints` has one row a distinct fingerprint, a long in column `fingerprint`."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))

    def key(k: int, places: tuple[int, ...]):
        whole = F.lit(k)
        for i in places:
            whole = F.shiftleft(whole.cast("long"), 8).bitwiseOR(byte(i))
        return whole

    fifth = lambda places: F.array(*[F.lit(256 * i) + byte(i) for i in range(8) if i not in places])
    keys = F.array(*[F.struct(key(k, p).alias("key"), fifth(p).alias("fifth")) for k, p in enumerate(FOURSOMES)])
    index = prints.select("fingerprint", F.explode(keys).alias("entry")).select("fingerprint", "entry.*")
    counts = index.groupBy("key").count().where("count > 1")
    entry = F.when(F.col("count") > CROWDED, F.col("fifth")).otherwise(F.array(F.lit(-1).cast("long")))

    @arrow_udf("array<struct<a:bigint,b:bigint>>")
    def join(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in linked(g.values.to_numpy(), most_bits)] for g in groups], kind)

    return (index.join(counts, "key").select("fingerprint", "key", F.explode(entry).alias("extra"))
            .groupBy("key", "extra").agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1)
            .select(F.explode(join("group")).alias("link")).select("link.*").distinct())


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of whole texts as a long."""

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprint(text)


def _led_groups(docs: DataFrame, key: str, text: str, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """The columns of `simhash_groups`, and leads: whether the row is the one that stands for
    its group, by the smallest key and then the smallest fingerprint. Repeated rows all lead."""
    marked = docs.select(key, fingerprint_of(F.col(text), shingle).alias("fingerprint")).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    groups = connected_components(near_fingerprints(nodes.select("fingerprint"), most_bits))
    rooted = (nodes.join(groups, nodes["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    head = F.min(F.struct(F.isnull("first"), "first", "fingerprint"))["fingerprint"]
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"), head.alias("head"))
    named = rooted.join(firsts, "root").select("fingerprint", "component_id", "head")
    leads = F.col(key).eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("head"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id", leads.alias("leads"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                   most_bits: int = MOST_BITS) -> DataFrame:
    """`key`, fingerprint (long) and component_id of each row: the smallest key among the
    texts that links of at most `most_bits` differing bits reach.

    Equal fingerprints are one node, so a large group of copies adds no links. Texts without
    words share fingerprint 0 and are linked like others. Repeated rows stay.
    """
    return _led_groups(docs, key, text, shingle, most_bits).select(key, "fingerprint", "component_id")


@own_names("other_key|lead_key|lead_print|own_print")
def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies: the one with the smallest key. Different texts
    may share a key; each counts in its own group."""
    groups = _led_groups(docs.select(key, text), key, text)
    # Keys of a single row that stays need no second look, and most keys are such.
    others = (groups.groupBy(F.col(key).alias("other_key"))
              .agg(F.count("*").alias("n"), F.count_if("leads").alias("n_leading"))
              .where("n > 1 or n_leading = 0").checkpoint())
    same = docs[key].eqNullSafe(F.col("other_key"))
    single = docs.join(others, same, "left_anti")
    shared = others.where("n_leading > 0")
    if shared.isEmpty():
        return single
    leading = groups.where("leads").select(F.col(key).alias("lead_key"), F.col("fingerprint").alias("lead_print")).distinct()
    again = docs.join(shared, same, "left_semi").withColumn("own_print", fingerprint_of(F.col(text)))
    is_leading = F.col(key).eqNullSafe(F.col("lead_key")) & (F.col("own_print") == F.col("lead_print"))
    again = again.join(leading, is_leading, "left_semi").dropDuplicates([key, "own_print"])
    return single.unionByName(again.drop("own_print"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                                       "component_id")
