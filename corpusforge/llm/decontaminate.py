"""Benchmark passages inside documents, found with SimHash windows.

Each benchmark item has a 64-bit SimHash of its weighted word shingles (a
shingle weighs as often as it occurs). A window as long as the item slides
over every document word by word; a document shorter than the item is one
window, if it is long enough to reach the similarity. Fingerprints are looked up in a multi-index:
they are cut into four blocks of 16 bits, and two fingerprints within the
radius agree in some block but for radius // 4 bits. Each block has tables
that list items under every value close to theirs, and a window looks up every
value close to its own: together the two reach that far, so no item within the
radius is missed. Candidates are verified by exact weighted-shingle similarity.

Windows that hold too few words of any item's shingles to reach the similarity
are passed over before fingerprinting: the bound is exact and loses nothing.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import PLAIN, map_rows, texts, utf8, without

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = 4


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, without case and ASCII punctuation."""
    return text.translate(PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The XXH64 hash of each word."""
    from xxhash import xxh64_intdigest as digest
    return np.fromiter(map(digest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash per run of ``n`` words; fewer words make one run."""
    n = min(n, len(words))
    out = np.zeros(max(0, len(words) - n + 1) if n else 0, np.uint64)
    for i in range(n):
        out = (out ^ words[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def pack(totals: np.ndarray) -> np.ndarray:
    """Fingerprints from rows of 64 signed totals."""
    return np.packbits(totals > 0, axis=1, bitorder="little").view("<u8").ravel()


def most_shared(shingles: np.ndarray, starts: np.ndarray, size: int, item: Counter) -> tuple[int, int]:
    """(shared shingles, start) of the first of the best windows of ``size`` shingles.

    ``starts`` ascend. A window takes over what it has in common with the one
    before, so many windows of a long item cost one pass.
    """
    low = int(starts[0])
    values = shingles[low:int(starts[-1]) + size].tolist()
    free, shared, begin, end, best = Counter(item), 0, 0, 0, (0, 0)
    for start in (starts - low).tolist():
        for value in values[begin:min(start, end)]:
            if value in item:
                free[value] += 1
                shared -= free[value] > 0
        for value in values[max(start, end):start + size]:
            if value in item:
                shared += free[value] > 0
                free[value] -= 1
        begin, end = start, start + size
        best = max(best, (shared, -start))
    return best[0], low - best[1]


class Items:
    """A block of benchmark items, indexed by fingerprint blocks."""

    def __init__(self, rows: list[tuple[int, bytes]], words: int, radius: int) -> None:
        self.words, self.radius = words, radius
        found = [(i, w) for i, t in rows if len(w := word_hashes(words_of(t)))]
        self.ids = [i for i, _ in found]
        shingles = [shingle_hashes(w, words) for _, w in found]
        self.sizes = np.array([len(w) for _, w in found], np.int64)
        self.lengths = np.unique(self.sizes).tolist()
        self.counts = [Counter(s.tolist()) for s in shingles]
        self.prints = np.array([pack(signs(s).sum(axis=0)[None])[0] for s in shingles], np.uint64)
        self.known = np.unique(np.concatenate(shingles)) if found else np.zeros(0, np.uint64)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True
        values = np.arange(1 << 16, dtype=np.uint16)
        apart = radius // _BLOCKS
        self.flips = values[np.bitwise_count(values) <= apart // 4]
        flips = values[np.bitwise_count(values) <= apart - apart // 4]
        blocks = self.prints.astype("<u8").view("<u2").reshape(-1, _BLOCKS)
        # Per length and block: values in order, and the item that each is close to.
        self.tables: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for size in self.lengths:
            own = np.flatnonzero(self.sizes == size)
            self.tables[size] = []
            for block in blocks[own].T:
                near = (block[:, None] ^ flips).ravel()
                order = np.argsort(near, kind="stable")
                self.tables[size].append((near[order], own[order // len(flips)].astype(np.int32)))

    def candidates(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs within the radius, among items of ``size`` words."""
        pairs = []
        blocks = prints.astype("<u8").view("<u2").reshape(-1, _BLOCKS)
        for block, (values, listed) in zip(blocks.T, self.tables[size]):
            near = block[:, None] ^ self.flips
            first = np.searchsorted(values, near)
            n = np.searchsorted(values, near, "right") - first
            window, flip = np.nonzero(n)
            first, n = first[window, flip], n[window, flip]
            item = listed[np.arange(n.sum()) + np.repeat(first + n - np.cumsum(n), n)]
            pairs.append(np.repeat(window, n) * len(self.sizes) + item)
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.sizes))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
        return window[close], item[close]

    def search(self, text: bytes, least: float) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window of each item found."""
        found = words_of(text)
        hashes = word_hashes(found)
        best: dict[int, tuple[float, int, int]] = {}
        by_run: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in self.lengths:
            run = min(self.words, size)
            # Shingles of the item and of a window, which a short document fills alone.
            n, m = size - run + 1, min(size, len(found)) - run + 1
            if m < least * n or m < 1:
                break
            if run not in by_run:
                shingles = shingle_hashes(hashes, run)
                maybe = np.flatnonzero(self.filter[shingles >> np.uint64(44)])
                known = np.zeros(len(shingles) + 1, np.int32)
                place = np.searchsorted(self.known, shingles[maybe])
                place[place == len(self.known)] = 0
                known[1 + maybe[self.known[place] == shingles[maybe]]] = 1
                by_run[run] = shingles, np.cumsum(known)
            shingles, known = by_run[run]
            if not known[-1]:
                continue
            starts = np.flatnonzero(known[m:] - known[:-m] >= least * n)
            at = 0
            while at < len(starts):
                # Windows that start close together share one running total over their stretch.
                low = starts[at]
                part = starts[at:np.searchsorted(starts, low + max(m, 1024))]
                at += len(part)
                stretch = shingles[low:part[-1] + m]
                totals = np.zeros((len(stretch) + 1, 64), np.int32)
                np.cumsum(signs(stretch), axis=0, out=totals[1:])
                first = part - low
                window, item = self.candidates(pack(totals[first + m] - totals[first]), size)
                for i in np.unique(item).tolist():
                    shared, w = most_shared(stretch, first[window[item == i]], m, self.counts[i])
                    alike = shared / (m + n - shared)
                    if alike >= least and alike > best.get(i, (0,))[0]:
                        best[i] = alike, int(low) + w, min(size, len(found))
        return [(self.ids[i], *b) for i, b in sorted(best.items())]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8,
                       radius: int = 19, block: int = 5000) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): each item's best window per document.

    Items are sent to the tasks in blocks of ``block``, whole documents are
    searched once per block. ``radius`` covers nearly every window at
    similarity ``least``, and all exact copies. Items or documents without
    words match nothing; repeated rows of either table give the same rows once
    per row of ``docs``; without items the result is empty.
    """
    docs = texts(docs)
    items = texts(benchmark, "item_id").select(F.col("doc_id").alias("item_id"), "text").distinct()
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = None
    parts = -(-items.count() // block) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) if parts > 1 \
            else items
        held = [(r[0], r[1].encode()) for r in sorted(rows.collect())]

        def search(batch: pa.RecordBatch, held: list = held, index: list[Items] = []) -> dict:
            if not index:
                index.append(Items(held, words, radius))
            out = [(d, *hit) for d, t in zip(batch.column(0).to_pylist(), utf8(batch.column(1)))
                   for hit in index[0].search(t, least)]
            return dict(zip(("doc_id", "item_id", "similarity", "first_word", "n_words"),
                            map(list, zip(*out)) if out else [[]] * 5))

        hits = map_rows(docs, schema, search)
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark passage."""
    return without(docs, benchmark_passages(docs, benchmark))
