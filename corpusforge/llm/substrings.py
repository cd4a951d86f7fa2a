"""Passages that repeat across documents, found word by word with super-k-mers.

A window is 13 words in a row. Its minimiser is the pair of neighbouring words
that ranks highest; pairs of short words, which are common, rank last. Consecutive
windows with the same minimiser travel as one packed string to the
minimiser's bucket; equal windows always meet there. Each bucket sorts its
windows and learns which smallest document starts each of them.

Strings that repeat within a thousand documents of a task are settled on the spot
and only their first document travels, so a passage found in a third of all
documents reaches its bucket once per thousand. Strings bound for the same task travel as one
compressed parcel, sorted by bucket, which puts like strings side by side.

Where a common passage begins and ends, strings also hold words of their own
document and none repeats. Minimisers that a sample shows to be frequent
therefore have no bucket: each of their windows travels alone, to a bucket of
its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import map_rows, stored, texts, utf8

SPAN = "doc_id long, version long, start long, stop long"
#: Documents packed at a time, among which repeated strings are settled together.
_STEP = 1000
#: A minimiser with about so many strings is frequent; a bucket expands its strings in memory.
_FREQUENT = 50_000
#: Strings of a barely frequent minimiser that the sample is expected to hold.
_SAMPLED = 50


def pack_row(doc: int, version: int, start: int, data: bytes) -> bytes:
    """A packed string behind its origin, in as few bytes as the numbers need."""
    a = doc.to_bytes(doc.bit_length() // 8 + 1, "little", signed=True)
    b = start.to_bytes(start.bit_length() // 8 + 1, "little")
    return bytes([len(a) << 4 | len(b)]) + a + b + version.to_bytes(4, "little") + data


def unpack_row(row: bytes) -> tuple[int, int, int, bytes]:
    """(doc_id, version, start, data) of ``pack_row``."""
    a = 1 + (row[0] >> 4)
    b = a + (row[0] & 15)
    return (int.from_bytes(row[1:a], "little", signed=True), int.from_bytes(row[b:b + 4], "little"),
            int.from_bytes(row[a:b], "little"), row[b + 4:])


def minimisers(words: list[bytes], size: int) -> np.ndarray:
    """The highest-ranking word pair of each window of ``size`` words, by length up to 12, then hash."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    pairs = np.minimum(lengths[:-1] + lengths[1:], 12) << 32 \
        | (hashes[:-1] * 31 + hashes[1:]) & 0xFFFFFFFF
    width, step = size - 1, 1
    while 2 * step <= width:
        pairs, step = np.maximum(pairs[:-step], pairs[step:]), 2 * step
    if step < width:
        pairs = np.maximum(pairs[:len(pairs) - (width - step)], pairs[width - step:])
    return pairs


def super_kmers(text: bytes, size: int) -> Iterator[tuple[int, int, int, bytes]]:
    """(minimiser, first window, end window, words as one string) of a text, in order."""
    words = text.split()
    if len(words) < size:
        return
    found = minimisers(words, size)
    cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *cuts.tolist()]
    stops = [*cuts.tolist(), len(found)]
    for key, a, b in zip(found[starts].tolist(), starts, stops):
        yield key, a, b, joined[ends[a - 1] + 1 if a else 0:ends[b + size - 2]]


def windows_of(packed: bytes, size: int) -> list[bytes]:
    """Each run of ``size`` words of a packed string."""
    ends = [i for i, c in enumerate(packed) if c == 32]
    starts = [0, *(e + 1 for e in ends)]
    ends.append(len(packed))
    return [packed[a:b] for a, b in zip(starts, ends[size - 1:])]


def frequent_minimisers(docs: DataFrame, size: int) -> set[int]:
    """Minimisers with about ``_FREQUENT`` strings or more, judged by a sample of the documents."""
    rate = min(1.0, _SAMPLED / _FREQUENT)

    def keys(batch: pa.RecordBatch) -> dict:
        return {"key": [key for text in utf8(batch.column(1)) for key, *_ in super_kmers(text, size)]}

    counts = map_rows(docs.sample(rate, seed=1), "key long", keys).groupBy("key").count()
    # At most one key for every _FREQUENT strings of the corpus.
    return {r[0] for r in counts.where(F.col("count") >= rate * _FREQUENT).select("key").collect()}


def repeats(rows: list[tuple[int, int, int, bytes]], size: int) -> list[tuple[int, int, int, int]]:
    """Spans (doc_id, version, start, stop) of one bucket covered by windows of earlier documents.

    ``rows`` holds (doc_id, version, first window, string).
    """
    windows = []
    for doc, version, start, packed in rows:
        windows += [(window, doc, version, start + i) for i, window in enumerate(windows_of(packed, size))]
    windows.sort()
    later, text, first = [], None, 0
    for window, doc, version, at in windows:
        if window != text:
            text, first = window, doc
        elif doc > first:
            later.append((doc, version, at))
    out: list[tuple[int, int, int, int]] = []
    for doc, version, at in sorted(later):
        if out and out[-1][:2] == (doc, version) and at <= out[-1][3]:
            out[-1] = doc, version, out[-1][2], at + size
        else:
            out.append((doc, version, at, at + size))
    return out


def parcels(keys: list[int], packed: list[bytes], parts: int) -> dict:
    """Rows dealt to ``parts`` tasks by key: one compressed Arrow stream for each task that gets any."""
    part = np.array(keys, np.int64) % parts
    order = np.lexsort((keys, part))
    rows = pa.record_batch({"key": pa.array(keys, pa.int64()), "packed": pa.array(packed, pa.binary())}).take(
        pa.array(order))
    used, starts = np.unique(part[order], return_index=True)
    data = []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(rows.slice(a, b - a))
        data.append(sink.getvalue().to_pybytes())
    return {"part": used, "parcel": data}


def unpack_parcels(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of ``parcels``, one parcel at a time."""
    for parcel in batch.column(1):
        for rows in pa.ipc.open_stream(parcel.as_buffer()):
            yield {"key": rows.column(0), "packed": rows.column(1)}


def spans(rows: list[tuple[int, int, int, int]]) -> dict:
    """Columns of SPAN."""
    return dict(zip(("doc_id", "version", "start", "stop"), zip(*rows) if rows else [[]] * 4))


def repeated_spans(docs: DataFrame, size: int = 13) -> DataFrame:
    """(doc_id, version, start, stop): word ranges that also start in a smaller doc_id.

    Ranges may overlap. ``version`` is the text's CRC-32, which tells apart
    different texts under one doc_id.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = texts(docs)
    frequent = frequent_minimisers(docs, size)

    def split(string: tuple, doc: int, first: dict[bytes, int]) -> list[tuple[int, int, int, bytes]]:
        """The string itself, or its windows if its minimiser is frequent and no earlier document has it."""
        key, a, _, packed = string
        if key not in frequent or first.setdefault(packed, doc) < doc:
            return [string]
        return [(crc32(w), i, i + 1, w) for i, w in enumerate(windows_of(packed, size), a)]

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        found = sorted(zip(batch.column(0).to_pylist(), utf8(batch.column(1))))
        for at in range(0, len(found), _STEP):
            # Strings take several times the room of their text: none outlives its step.
            first: dict[bytes, int] = {}
            keys, out = [], []
            for doc, text in found[at:at + _STEP]:
                version = crc32(text)
                for string in super_kmers(text, size):
                    for key, a, b, packed in split(string, doc, first):
                        if first.setdefault(packed, doc) < doc:
                            # Settled here; spread by document, as no bucket needs it.
                            keys.append(-1 - (doc & 0xFFFFFF))
                            packed = (b + size - 1).to_bytes(4, "little")
                        else:
                            # Four billion buckets; one may serve several minimisers.
                            keys.append(key & 0xFFFFFFFF)
                        out.append(pack_row(doc, version, a, packed))
            yield parcels(keys, out, parts)

    # This shuffle carries about three times the text, hence the parcels.
    dealt = map_rows(docs, "part int, parcel binary", pack).repartitionById(parts, "part")
    dealt = map_rows(dealt, "key long, packed binary", unpack_parcels).sortWithinPartitions("key")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[bytes] = []
        held_key = None

        def close() -> list[tuple[int, int, int, int]]:
            if held_key is not None and held_key < 0:
                return [(doc, version, start, int.from_bytes(stop, "little"))
                        for doc, version, start, stop in map(unpack_row, held)]
            rows = list(map(unpack_row, held)) if len(held) > 1 else []
            # A bucket within one document repeats nothing across documents.
            return repeats(rows, size) if len({r[0] for r in rows}) > 1 else []

        for batch in batches:
            keys, packed = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            out = []
            for key, a, b in zip(keys[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if key != held_key:
                    out += close()
                    held, held_key = [], key
                held += packed[a:b]
            yield spans(out)
        yield spans(close())

    return map_rows(dealt, SPAN, settle, whole=True)


def drop_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document.

    ``kept`` is the text without each word that lies in a window of ``size``
    words which also starts in a document with a smaller doc_id, its words
    joined by single spaces. Windows are judged on the input. Null and short
    texts lose nothing; rows that share a doc_id never remove from each other.
    """
    found = stored(repeated_spans(docs, size), "repeated-spans").groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    whole = texts(docs).withColumn("version", F.crc32(F.col("text").cast("binary")))
    joined = whole.join(found, ["doc_id", "version"], "left").select("doc_id", "text", "starts", "stops")

    def rows(batch: pa.RecordBatch) -> dict:
        counts, removed, kept = [], [], []
        for text, starts, stops in zip(utf8(batch.column(1)), *(batch.column(i).to_pylist() for i in (2, 3))):
            words = text.split()
            counts.append(len(words))
            gone = np.zeros(len(words), bool)
            for a, b in zip(starts or (), stops or ()):
                gone[a:b] = True
            removed.append(int(gone.sum()))
            if starts:
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            kept.append(b" ".join(words).decode())
        return {"doc_id": batch.column(0), "n_words": counts, "n_removed": removed, "kept": kept}

    return map_rows(joined, "doc_id long, n_words long, n_removed long, kept string", rows)
