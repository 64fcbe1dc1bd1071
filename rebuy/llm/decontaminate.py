"""Benchmark decontamination: finds and removes test passages from training texts.

Texts are indexed shard by shard, some thousand documents each, with an FM-index. The
windows of all test items are searched in it backwards, their places looked up, and
overlapping places merged into spans to remove. Words that no test item has cannot be in a
match: they only split the indexed sequence, and stretches too short for any window are left
out of it.
"""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rebuy.llm.columns import own_names
from rebuy.llm.textindex import TextIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Bytes of words in lower case; all others become spaces.
WORD_BYTES = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
# Most words of test items searched in one go. More items go through in several.
BLOCK_WORDS = 2_000_000
BREAK = 1
# Documents indexed together.
SHARD = 1_000
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: letters and digits, A-Z in lower case, all else between them being ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Windows:
    """Distinct windows of test items as word numbers, and the items that have them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in split_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + window]), set()).add(name)
        self.names = sorted({n for o in owners.values() for n in o})
        self.by_length = {}
        place = {n: i for i, n in enumerate(self.names)}
        for length in sorted({len(w) for w in owners}):
            same = [w for w in owners if len(w) == length]
            self.by_length[length] = np.array(same, np.int64), [[place[n] for n in owners[w]] for w in same]
        self.shortest = min(self.by_length, default=0)


def _stretches(words: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of known words in unbroken runs of at least `shortest`."""
    edges = np.diff(np.concatenate([[False], words != BREAK, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long]
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search_shard(texts: list[str | None], windows: Windows) -> list[dict]:
    """Word count, merged word spans (end exclusive) and names of items found in each text."""
    number, unknown = windows.numbers.get, [BREAK]
    parts, sizes = [], []
    for text in texts:
        words = split_words(text)
        sizes.append(len(words))
        # A break ends each text, so no match runs into the next.
        parts += [np.fromiter((number(w, BREAK) for w in words), np.int64, len(words)), unknown]
    found = [{"n_words": n, "spans": [], "items": []} for n in sizes]
    words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    kept = _stretches(words, windows.shortest) if windows.by_length else words[:0]
    if not kept.size:
        return found
    # Stretches follow each other with a break between them; 0 ends the sequence.
    gaps = np.cumsum(np.diff(kept, prepend=kept[0]) > 1)
    sequence = np.full(len(kept) + gaps[-1] + 2, BREAK, np.int64)
    at = np.arange(len(kept)) + gaps
    sequence[at], sequence[-1] = words[kept], 0
    origin = np.zeros(len(sequence), np.int64)
    origin[at] = kept
    index = TextIndex(sequence)
    covered = np.zeros(len(words) + 1, np.int64)
    begins = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
    held: dict[int, set[int]] = {}
    for length, (patterns, owners) in windows.by_length.items():
        low, high = index.search(patterns)
        which = np.repeat(np.arange(len(patterns)), high - low)
        rows = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange(len(which))
        places = origin[index.locate(rows)]
        np.add.at(covered, places, 1)
        np.add.at(covered, places + length, -1)
        docs = np.searchsorted(begins, places, "right") - 1
        for doc, window in set(zip(docs.tolist(), which.tolist())):
            held.setdefault(doc, set()).update(owners[window])
    inside = np.concatenate([[False], np.cumsum(covered) > 0]).astype(np.int8)
    edges = np.diff(inside)
    for start, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        doc = int(np.searchsorted(begins, start, "right")) - 1
        found[doc]["spans"].append({"start": start - int(begins[doc]), "end": end - int(begins[doc])})
    for doc, names in held.items():
        found[doc]["items"] = sorted(windows.names[i] for i in names)
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Adds `found` to each row: n_words, spans (words from 0, end exclusive) that belong to
    windows of test items, and the items' ids as sorted strings.

    An item's windows are its runs of `window` words; an item with fewer is one window.
    Null and empty texts have no words; items without words match nothing; items that
    repeat count once an id. A column named found is replaced. The test items reach the
    tasks in blocks of bounded size, each searched in all texts.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, round(size / 6 / BLOCK_WORDS + 0.5))
    sc = docs.sparkSession.sparkContext
    docs = docs.drop("found")
    columns = docs.columns
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        shared = sc.broadcast([(r["item"], r["text"]) for r in rows])

        @arrow_udf(FOUND)
        def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            windows = Windows(shared.value, window)
            kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                              ("items", pa.list_(pa.string()))])
            for batch in texts:
                starts = range(0, len(batch), SHARD)
                yield pa.array([x for i in starts for x in search_shard(batch.slice(i, SHARD).to_pylist(), windows)], kind)

        # Else a filter on what is found would search twice.
        docs = docs.withColumn(f"found_{block}", search.asNondeterministic()(F.col(text)))
    parts = [F.col(f"found_{b}") for b in range(blocks)]
    if blocks == 1:
        return docs.select(*columns, parts[0].alias("found"))
    spans = F.array_sort(F.flatten(F.array(*[p["spans"] for p in parts])))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    last = lambda done: F.try_element_at(done, F.lit(-1))
    merged = F.aggregate(spans, none, lambda done, s: F.when(
        last(done)["end"] >= s["start"],
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts]))))
    return docs.select(*columns, F.struct(parts[0]["n_words"].alias("n_words"), merged.alias("spans"),
                                          items.alias("items")).alias("found"))


def cut_words(text: Column, spans: Column) -> Column:
    """The text without the given spans of words, from the first character of a span's first
    word to the last of its last. Without spans it stays as it is."""

    @arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts.to_pylist(), spans.to_pylist()):
            if drop and text:
                places = [m.span() for m in WORD.finditer(text)]
                edges = [0, *(x for s in drop for x in (places[s["start"]][0], places[s["end"] - 1][1])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(text)
        return pa.array(out, pa.string())

    some = F.size(spans) > 0
    return F.when(some, cut(F.when(some, text), spans)).otherwise(text)


@own_names(r"found(_\d+)?")
def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                    length: str | None = None) -> DataFrame:
    """The documents without the passages of test items. Those that have nothing but such
    passages go; those without any stay as they are. `length` names a column that holds the
    number of characters, to be counted again where the text is cut."""
    found = find_passages(docs, benchmark, window, text)
    emptied = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]) >= F.col("found.n_words")
    kept = found.where((F.size("found.spans") == 0) | ~emptied)
    kept = kept.withColumn(text, cut_words(F.col(text), F.col("found.spans")))
    if length:
        kept = kept.withColumn(length, F.when(F.size("found.spans") > 0, F.length(text)).otherwise(F.col(length)))
    return kept.select(docs.columns)


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
