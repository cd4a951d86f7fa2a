"""Periodic runs of words: stretches that say the same thing over and over.

The words of many documents are compressed together by pair replacement: in
each pass, a pair of neighbouring symbols becomes one new symbol wherever it
is more frequent than the pairs that overlap it, until every document is a
single symbol. Each run lies in some symbol's text across the seam of its two
halves, so it is enough to look once at the seam of every distinct symbol,
however often that symbol occurs. The stretches found are then carried to all
places of the symbol, and those that are part of a longer one go.

Passes are whole-array operations over all documents of a block. Their number
grows with the logarithm of the longest document, and the work with its length
times that logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corpusforge.llm.common import map_rows, texts, utf8

#: Stretches of words are compared by their hashes modulo these two primes.
_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1664525329)
#: Words of the documents that are compressed together; a longer document goes alone.
_BLOCK = 200_000
#: Seams are looked at in portions of about this many possible periods.
_PORTION = 1_000_000


class _Stretches:
    """Hashes that tell how far two places of a word sequence agree."""

    def __init__(self, words: np.ndarray):
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(1, np.uint64)
            step = np.uint64(base)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * step % np.uint64(prime)])
                step = step * step % np.uint64(prime)
            mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) % np.uint64(prime)
            terms = mixed * powers[:len(words)] % np.uint64(prime)
            self.powers.append(powers)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))

    def equal(self, low: np.ndarray, gap: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``low`` equal those ``gap`` further on, for ``length`` words."""
        same = np.ones(len(low), bool)
        for prime, powers, sums in zip(_PRIMES, self.powers, self.sums):
            p = np.uint64(prime)
            here = (sums[low + length] - sums[low]) % p * powers[gap] % p
            same &= here == (sums[low + gap + length] - sums[low + gap]) % p
        return same

    def reach(self, at: np.ndarray, gap: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words in a row equal those ``gap`` further on, at most ``most``.

        They are counted from ``at`` onwards, or with ``back`` from before ``at`` backwards.
        """
        low, high = np.zeros(len(at), np.int64), most.astype(np.int64)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, gap, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low


def _joined(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a symbol and the next become one, and a number of each such pair.

    A pair wins over those it overlaps by its frequency, then by a hash. Pairs
    of one and the same symbol overlap each other; every other one is taken.
    """
    inside = owner[:-1] == owner[1:]
    codes = symbols[:-1] * (symbols.max() + 1) + symbols[1:]
    _, pair, counts = np.unique(np.where(inside, codes, -1), return_inverse=True, return_counts=True)
    shuffled = (np.arange(len(counts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(34)
    rank = np.where(inside, (counts[pair] << 30) + shuffled[pair].astype(np.int64), -1)
    place = np.arange(len(pair))
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | ~inside[1:]
    odd = (place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 1
    before, after = np.full(len(pair), -1), np.full(len(pair), -1)
    before[1:] = np.where(new[1:], rank[:-1], -1)
    after[:-1] = np.where(new[1:], rank[1:], -1)
    taken = np.flatnonzero(inside & ~odd & (rank > before) & (rank >= after))
    return taken, pair[taken]


def _at_seams(stretches: _Stretches, words: np.ndarray, start: np.ndarray, seam: np.ndarray,
              end: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """(which, low, high, period) of repetitions across each seam, kept within start..end."""
    found = []
    for right in (True, False):
        # A repetition has a whole period to the right of the seam, or to its left.
        most = end - seam if right else seam - start
        which = np.repeat(np.arange(len(seam)), most)
        period = np.arange(len(which)) - np.repeat(np.cumsum(most) - most, most) + 1
        middle = seam[which]
        same = words[middle - 1] == words[np.minimum(middle - 1 + period, len(words) - 1)] if right \
            else words[middle] == words[middle - period]
        which, period, middle = which[same], period[same], middle[same]
        # Words at ``origin`` and on are compared with those one period later.
        origin = middle if right else middle - period
        low = origin - stretches.reach(origin, period, origin - start[which], back=True)
        high = origin + period + stretches.reach(origin, period, end[which] - period - origin, back=False)
        keep = (high - low >= np.maximum(2 * period, shortest)) & (low < middle) & (high > middle)
        found.append((which[keep], low[keep], high[keep], period[keep]))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _smallest_periods(which: np.ndarray, low: np.ndarray, high: np.ndarray,
                      period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch once, with its smallest period."""
    order = np.lexsort((period, high, low, which))
    which, low, high, period = which[order], low[order], high[order], period[order]
    first = np.ones(len(order), bool)
    first[1:] = (which[1:] != which[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    return which[first], low[first], high[first], period[first]


def find_runs(words: np.ndarray, owner: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """(start, end, period) of all maximal runs, by start and then period.

    ``words`` are the word ids of several documents behind each other and
    ``owner`` their ascending document numbers; runs stay within a document.
    """
    stretches = _Stretches(words)
    symbols, owner = words.astype(np.int64), owner.astype(np.int64)
    place = np.arange(len(words))
    size = np.ones(len(words), np.int64)
    parts: list[tuple[np.ndarray, ...]] = []
    while len(symbols) > 1:
        taken, pair = _joined(symbols, owner)
        if not len(taken):
            break
        kinds, first, kind = np.unique(pair, return_index=True, return_inverse=True)
        at = place[taken[first]]
        seam = place[taken[first] + 1]
        end = seam + size[taken[first] + 1]
        long = np.flatnonzero(end - at >= shortest)
        edges = np.searchsorted(np.cumsum(end[long] - at[long]),
                                np.arange(0, (end[long] - at[long]).sum() + _PORTION, _PORTION))
        for a, b in zip(edges[:-1], np.append(edges[1:-1], len(long))):
            if a == b:
                continue
            own = long[a:b]
            which, low, high, period = _smallest_periods(
                *_at_seams(stretches, words, at[own], seam[own], end[own], shortest))
            if not len(which):
                continue
            # To every place of the symbol that the stretch was found in.
            order = np.argsort(kind, kind="stable")
            starts = np.searchsorted(kind[order], own[which])
            times = np.searchsorted(kind[order], own[which], side="right") - starts
            stretch = np.repeat(np.arange(len(which)), times)
            turn = np.arange(len(stretch)) - np.repeat(np.cumsum(times) - times, times)
            shift = place[taken[order[starts[stretch] + turn]]] - at[own[which[stretch]]]
            parts.append((low[stretch] + shift, high[stretch] + shift, period[stretch]))
        size[taken] += size[taken + 1]
        # New symbols are numbered after the old ones that stay.
        symbols[taken] = symbols.max() + 1 + kind
        keep = np.ones(len(symbols), bool)
        keep[taken + 1] = False
        symbols = np.unique(symbols[keep], return_inverse=True)[1]
        owner, place, size = owner[keep], place[keep], size[keep]
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    low, high, period = (np.concatenate(columns) for columns in zip(*parts))
    # A stretch within a longer one of the same period is a part of that run.
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + high)
    whole = np.ones(len(low), bool)
    whole[1:] = period[1:] * (len(words) + 1) + high[1:] > reach[:-1]
    _, low, high, period = _smallest_periods(np.zeros(whole.sum(), np.int64), low[whole], high[whole], period[whole])
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def _blocks(counts: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of documents that together hold few enough words."""
    first = total = 0
    for i, n in enumerate(counts):
        if total and total + n > _BLOCK:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(counts):
        yield first, len(counts)


def drop_periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc_id, runs, kept) of every document with a doc_id.

    Words lie between ASCII spaces and control characters. A run is a stretch
    of words with a smallest period, at least two periods and ``shortest``
    words long, which no neighbouring word continues. ``runs`` lists all as
    (start, length, period) in words, by start and then period; runs of
    different periods may overlap. ``kept`` is the text without the words that
    follow the first period of some run, joined by single spaces.

    A null text counts as empty: no runs, nothing kept. Repeated rows are
    returned each time; an empty table gives no rows.
    """
    def block(held: list[list[bytes]]) -> tuple[list, list]:
        counts = np.array([len(w) for w in held])
        flat = [w for own in held for w in own]
        known: dict[bytes, int] = {}
        ids = np.fromiter((known.setdefault(w, len(known)) for w in flat), np.int64, len(flat))
        low, high, period = find_runs(ids, np.repeat(np.arange(len(held)), counts), shortest)
        covered = np.zeros(len(flat) + 1, np.int64)
        np.add.at(covered, low + period, 1)
        np.subtract.at(covered, high, 1)
        dropped = np.cumsum(covered)[:-1] > 0
        ends = np.cumsum(counts)
        edges = np.searchsorted(low, np.concatenate([[0], ends]))
        runs, kept = [], []
        for i, own in enumerate(held):
            a, b, first = edges[i], edges[i + 1], ends[i] - counts[i]
            if a == b:
                runs.append([])
                kept.append(b" ".join(own))
                continue
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in
                         zip((low[a:b] - first).tolist(), (high - low)[a:b].tolist(), period[a:b].tolist())])
            kept.append(b" ".join([w for w, gone in zip(own, dropped[first:ends[i]].tolist()) if not gone]))
        return runs, kept

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        held = [t.split() for t in utf8(batch.column(1))]
        for a, b in _blocks([len(w) for w in held]):
            runs, kept = block(held[a:b])
            yield {"doc_id": batch.column(0)[a:b], "runs": runs, "kept": kept}

    return map_rows(texts(docs), "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                 "kept string", rows)
