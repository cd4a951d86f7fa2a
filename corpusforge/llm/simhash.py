"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's 64-bit fingerprint takes, for each bit, the majority over the
XXH64 hashes of its word shingles. Documents link when their fingerprints
differ in few bits. Equal fingerprints are merged first; the distinct ones are
cut into tiles of equal population count, and only tiles whose counts differ
by no more than the radius are compared, since the distance is never below
that difference. Each comparison is one numpy exclusive-or and bit count, and
reports a spanning forest of its links, never all pairs of a group.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import map_rows, stored, texts, utf8, without
from corpusforge.llm.components import components

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes`` (none: 0)."""
    n = len(hashes)
    if not n:
        return 0
    # Eight bits, eight apart, are counted at once in the bytes of a 64-bit
    # sum; a byte holds up to 255.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    blocks = padded.reshape(-1, 255)
    value = 0
    for shift in range(8):
        lanes = ((blocks >> np.uint64(shift)) & _LANES).sum(axis=1)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            value |= 1 << (8 * int(byte) + shift)
    return value


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of a UTF-8 text: A-Z in lower case, ``words``-word shingles with repeats.

    Fewer words make one shingle of them all; no word gives 0.
    """
    from xxhash import xxh64_intdigest as digest
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return majority_bits(np.array([digest(joined, SEED)], np.uint64))
    ends = list(accumulate(map(len, found), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    return majority_bits(np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:])], np.uint64))


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) of every document; the long holds the 64 bits."""
    def rows(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, words) for t in utf8(batch.column(1))], np.uint64)
        return {"doc_id": batch.column(0), "fingerprint": pa.array(found.view(np.int64))}
    return map_rows(texts(docs), "doc_id long, fingerprint long", rows)


def _join_up(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Merge the sets of u[i] and v[i]; label[x] becomes the smallest member."""
    while len(u):
        a, b = label[u], label[v]
        apart = a != b
        if not apart.any():
            return
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label[:] = up


def near(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles of fingerprints."""
    n = len(a)
    label = np.arange(n + len(b))
    step = max(1, (1 << 18) // max(1, len(b)))
    for at in range(0, n, step):
        close = np.bitwise_count(a[at:at + step, None] ^ b[None]) <= radius
        if close.any():
            i, j = np.nonzero(close)
            _join_up(label, i + at, j + n)
    both = np.concatenate([a, b])
    linked = np.flatnonzero(label != np.arange(len(label)))
    u, v = both[linked], both[label[linked]]
    return u[u != v], v[u != v]


def link_fingerprints(distinct: DataFrame, radius: int = 4, tile: int = 8192) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints within ``radius`` bits.

    ``tile`` bounds the fingerprints compared at once. The work grows with the
    square of the number of distinct fingerprints, spread evenly over tasks.
    """
    prints = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    # One row per population count: 65 at most.
    parts = stored(prints.groupBy("ones").agg(
        F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts")), "tile-counts")
    tiles = stored(
        prints.join(F.broadcast(parts), "ones")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .groupBy("ones", "part").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    other = parts.select(F.col("ones").alias("ones2"), F.col("parts").alias("parts2"))
    left = (tiles.select(F.col("ones").alias("ones1"), F.col("part").alias("part1"),
                         F.col("prints").alias("prints1"))
            .join(F.broadcast(other), F.col("ones2").between(
                F.col("ones1"), F.col("ones1") + radius))
            .withColumn("part2", F.explode(F.sequence(F.lit(0), F.col("parts2") - 1)))
            .where((F.col("ones1") < F.col("ones2")) | (F.col("part1") <= F.col("part2"))))
    right = tiles.select(F.col("ones").alias("ones2"), F.col("part").alias("part2"), "prints")
    pairs = left.join(right, ["ones2", "part2"]).select("prints1", "prints")

    def rows(batch: pa.RecordBatch) -> dict:
        found = [near(*(c[i].values.to_numpy().view(np.uint64) for c in batch.columns), radius)
                 for i in range(len(batch))]
        u, v = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.uint64)])
                for k in (0, 1))
        return {"src": pa.array(u.view(np.int64)), "dst": pa.array(v.view(np.int64))}

    return map_rows(pairs, "src long, dst long", rows)


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the
    smallest doc_id that a chain of links reaches, the document's own
    included. A null or empty text has fingerprint 0 and links like any other;
    a repeated row is returned each time; no rows give no rows.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                      "distinct-fingerprints")
    labels = components(link_fingerprints(distinct, radius)) \
        .withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint"))
    firsts = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.join(firsts, "label").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Rows of ``docs`` without those whose group holds a smaller doc_id."""
    return without(docs, near_duplicates(docs, words, radius).where("component_id < doc_id"))
