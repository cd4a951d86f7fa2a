"""Document fingerprints by winnowing.

Every run of 16 characters has a rolling hash; of each 48 hashes in a row the
smallest is kept, the rightmost if several are equal, with its position. Any
stretch of 63 characters that two texts share is then found: both keep at
least one same hash from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import map_rows, texts

GRAM = 16
WINDOW = 48
_BASE = 0x9E3779B97F4A7C15


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all runs of GRAM code points, built by doubling."""
    h, step, power = points.astype(np.uint64), 1, _BASE
    while step < GRAM:
        h = h[:-step] * np.uint64(power) + h[step:]
        step, power = 2 * step, power * power % (1 << 64)
    h ^= h >> np.uint64(29)
    return h * np.uint64(0xBF58476D1CE4E5B9)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashes uint32, positions) kept of the whole text, by position.

    A text shorter than a run has one hash of it all; an empty one has none.
    """
    raw = text.encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(raw, np.uint32)
    if len(points) < GRAM:
        n = min(1, len(points))
        return np.array([crc32(raw)][:n], np.uint32), np.zeros(n, np.int64)
    h = gram_hashes(points)
    last = np.uint64(0xFFFFFFFF)
    # High half: the hash; low half: smaller for later positions.
    low = h & ~last | last - np.arange(len(h), dtype=np.uint64)
    width, step = min(WINDOW, len(low)), 1
    while 2 * step <= width:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    if step < width:
        low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
    low = low[np.concatenate([[True], low[1:] != low[:-1]])]
    return (low >> np.uint64(32)).astype(np.uint32), (last - (low & last)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two texts' distinct kept hashes, 0 to 1; two empty texts are alike."""
    x, y = set(a.tolist()), set(b.tolist())
    return len(x & y) / len(x | y) if x or y else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint array<struct<hash, position>>) of whole texts; null is empty."""
    def rows(batch: pa.RecordBatch) -> dict:
        found = [winnow(t.as_py()) for t in batch.column(1)]
        return {"doc_id": batch.column(0), "fingerprint": [
            [{"hash": h, "position": p} for h, p in zip(*map(np.ndarray.tolist, f))] for f in found]}
    return map_rows(texts(docs), "doc_id long, fingerprint array<struct<hash: long, position: long>>",
                    rows)


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, bucket, ahead), dealt so that a document and its successor share a partition.

    Buckets are ranges of doc_id cut at ids that exist. The first document of a
    range also goes to the range before it, marked ``ahead``; that of the first
    range goes to the last. Each partition is sorted by bucket, ahead, doc_id.
    """
    docs = texts(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.agg(F.percentile_approx(
        "doc_id", [i / parts for i in range(parts)])).first()[0] or []))
    if not cuts:
        return docs.select("*", F.lit(0).alias("bucket"), F.lit(False).alias("ahead"))
    bounds = F.array(*map(F.lit, cuts))
    own = F.size(F.filter(bounds, lambda cut: cut <= F.col("doc_id"))) - 1
    before = F.pmod(F.col("own") - 1, F.lit(len(cuts))).cast("int")
    place = lambda bucket, ahead: F.struct(bucket.alias("bucket"), F.lit(ahead).alias("ahead"))
    return (docs.withColumn("own", own)
            .withColumn("at", F.explode(F.when(
                F.array_contains(bounds, F.col("doc_id")),
                F.array(place(F.col("own"), False), place(before, True)))
                .otherwise(F.array(place(F.col("own"), False)))))
            .select("doc_id", "text", "at.bucket", "at.ahead")
            .repartition("bucket").sortWithinPartitions("bucket", "ahead", "doc_id", "text"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the copy, the last quarter of the characters is replaced by as many (or
    all) first ones of the next document by doc_id; the first document follows
    the last. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (kept hashes in text order, as hex), near_edited,
    near_next. A null text is empty; of repeated rows each has its own
    successor.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [f.split()[0] for f in schema.split(", ")]

    def pair(key: int, text: str, kept: np.ndarray, after: str, after_kept: np.ndarray) -> tuple:
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        edited_kept = winnow(edited)[0]
        return (key, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                kept.astype(">u4").tobytes().hex(), edited_kept.astype(">u4").tobytes().hex(),
                likeness(kept, edited_kept), likeness(kept, after_kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held = None
        for batch in batches:
            out = []
            for key, text, bucket, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                kept = winnow(text)[0]
                if held and held[3] == bucket:
                    out.append(pair(*held[:3], text, kept))
                held = None if ahead else (key, text, kept, bucket)
            yield dict(zip(names, map(list, zip(*out)))) if out else dict.fromkeys(names, [])

    return map_rows(with_next(docs), schema, run, whole=True)
