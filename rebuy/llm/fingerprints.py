"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The hash picks one of 256 bins and, within it, a value of which
the smallest stays. Empty bins borrow from others by a fixed order of probes, the same for all
texts, and mix what they borrow with their own number. Of each bin four bits are stored, so two fingerprints agree in a sixteenth of their bins
by chance; `likeness` takes that out again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BINS, BITS = 256, 4
CHANCE = 2.0 ** -BITS
# Odd multipliers that spread word hashes by their place in the shingle, and mix the sum.
SPREAD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# Bins to look at, in turn, for each empty bin: every bin has the same number of tries at each.
PROBES = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """One 64-bit hash for each run of `shingle` words; fewer words make one run."""
    n = min(shingle, len(words))
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * SPREAD + each[i:len(words) - n + 1 + i]
    total = (total ^ (total >> np.uint64(30))) * MIX
    return total ^ (total >> np.uint64(27))


def fingerprint(text: str | None, shingle: int = 5) -> bytes:
    """Packed fingerprint of a text. Words lie between ASCII white space, A-Z in lower case.
    Null and texts without words have all bits 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return bytes(BINS * BITS // 8)
    hashes = np.sort(shingle_hashes(words, shingle))
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    least = np.zeros(BINS, np.uint64)
    full = np.zeros(BINS, bool)
    least[bins[first]] = hashes[first]
    full[bins[first]] = True
    empty = np.flatnonzero(~full)
    if empty.size:
        probes = PROBES[empty]
        lent = least[probes[np.arange(empty.size), full[probes].argmax(1)]]
        # Each borrower takes bits of its own, or texts with few shingles would differ in few bits.
        mixed = (lent ^ empty.astype(np.uint64) * SPREAD) * MIX
        least[empty] = (mixed ^ (mixed >> np.uint64(29))) * SPREAD >> np.uint64(60)
    low = (least & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes()


def fingerprint_of(text: Column, shingle: int = 5) -> Column:
    """Fingerprint of a text column as binary."""

    @arrow_udf("binary")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.binary())

    return prints(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1: the share of equal
    bins, less what is equal by chance. Null if either is null."""

    @arrow_udf("double")
    def shares(left: pa.Array, right: pa.Array) -> pa.Array:
        known = np.array(left.is_valid()) & np.array(right.is_valid())
        blank = bytes(BINS * BITS // 8)
        sides = [np.frombuffer(b"".join([x.as_py() or blank for x in side]), np.uint8).reshape(len(side), -1)
                 for side in (left, right)]
        apart = sides[0] ^ sides[1]
        same = ((apart >> BITS == 0).sum(1) + (apart & 2**BITS - 1 == 0).sum(1)) / BINS
        # An empty text is like another empty text only.
        one_blank = (sides[0].any(1) != sides[1].any(1))
        found = np.where(one_blank, 0.0, np.clip((same - CHANCE) / (1 - CHANCE), 0, 1))
        return pa.array(found, pa.float64(), mask=~known)

    return shares(a, b)


def add_fingerprints(docs: DataFrame, columns: dict[str, str], shingle: int = 5) -> DataFrame:
    """Adds a fingerprint for each text column named in `columns` (text column: new name).
    Works row by row, so repeated rows and extra columns stay as they are."""
    return docs.withColumns({new: fingerprint_of(F.col(text), shingle) for text, new in columns.items()})
