"""Secret scan: credentials by their form, and random strings by how badly they tokenise.

A byte-pair vocabulary covers words and names with few tokens. Random strings need one for
every two characters or less, so a low ratio of characters to tokens tells keys from prose.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from itertools import accumulate
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rebuy.llm.columns import own_names

# Kinds in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Strings long enough to be keys.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Case that goes up within a word, or digits beside letters: more than words joined by signs.
MIXED = re.compile(r"[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]")
# Digests (MD5, SHA-1, SHA-256, SHA-512) and UUIDs name things and open nothing.
KNOWN = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(sha\d+[-_=/])?([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{128})")
# Identifiers: words, capitalised or not, and numbers, joined by signs or case.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]{3,}|[A-Z]{3,}|[0-9]{1,4}|[-_/=+])+")
# Groups of letters long enough to tell words from random letters.
GROUP = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{3,}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARK = "[SECRET]"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A tiktoken vocabulary: tokens and their ranks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]):
    """The vocabulary's encoder."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def has_words(text: str, tokens, most_chars: float) -> bool:
    """Whether the groups of letters take few tokens, as words do in either case; true without any."""
    groups = GROUP.findall(text)
    used = sum(min(len(tokens(g)), len(tokens(" " + g.lower()))) for g in groups)
    return sum(map(len, groups)) >= most_chars * used


def find_spans(text: str, tokens, most_chars: float) -> list[tuple[int, int, str]]:
    """Start, order of kind and end of all secrets in a text, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = sorted((s, e) for s, _, e in found)
    reach = list(accumulate((e for _, e in taken), max))
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if KNOWN.fullmatch(word):
            continue
        earlier = bisect_left(taken, (m.end(), 0))
        if earlier and reach[earlier - 1] > m.start():
            continue
        named = not MIXED.search(word) or IDENTIFIER.fullmatch(word)
        if len(word) < most_chars * len(tokens(word)) and not (named and has_words(word, tokens, most_chars)):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def secret_spans(text: Column, ranks: dict[bytes, int], most_chars: float = 2.2) -> Column:
    """Array of kind, start and end (code points, end exclusive) of the secrets in whole texts.

    Kinds: `assign` (a value of 12 or more characters given to a name such as password),
    `access` (access key ids), `hex` (16 or more hexadecimal digits) and `random` (strings of
    16 or more characters with less than `most_chars` characters a token, apart from the
    others, digests, UUIDs, numbers and identifiers made of words). Null and empty texts have none.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = encoding(shared.value).encode_ordinary
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in texts:
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in
                             find_spans(t.as_py() or "", tokens, most_chars)] for t in batch], kind)

    return spans(text)


def without_spans(text: Column, spans: Column, mark: str = MARK) -> Column:
    """The text with a mark in place of each run of overlapping or touching spans."""

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts.to_pylist(), spans.to_pylist()):
            if drop and text:
                parts, at = [], 0
                for s in sorted(drop, key=lambda s: s["start"]):
                    if s["start"] > at or not parts:
                        parts += [text[at:s["start"]], mark]
                    at = max(at, s["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    some = F.size(spans) > 0
    return F.when(some, redact(F.when(some, text), spans)).otherwise(text)


@own_names("secret_spans")
def redact_secrets(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", length: str | None = None) -> DataFrame:
    """All documents, their secrets replaced by a mark. `length` names a column that holds the
    number of characters, to be counted again where the text is changed."""
    found = docs.withColumn("secret_spans", secret_spans(F.col(text), ranks))
    found = found.withColumn(text, without_spans(F.col(text), F.col("secret_spans")))
    if length:
        found = found.withColumn(length, F.when(F.size("secret_spans") > 0, F.length(text)).otherwise(F.col(length)))
    return found.select(docs.columns)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), read_ranks()).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                         s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("found").alias("spans"))
