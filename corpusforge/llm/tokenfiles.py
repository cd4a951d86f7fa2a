"""Token-id shards with constant-time access by document key.

Documents are encoded in ascending key order into shards, one Parquet row
each: the raw little-endian ids of its documents end to end, their ends, and a
minimal perfect hash from key to document. The hash maps the n keys of a shard
to n slots without storing them; a fingerprint per slot rejects foreign keys.
Parquet is the container because every store that Spark reaches can hold it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusforge.llm.common import map_rows, texts

SHARD = ("first_key long, last_key long, n_docs long, n_tokens long, width int, payload binary, "
         "ends binary, keys binary, seeds binary, places binary, prints binary")
_MASK = (1 << 64) - 1


def mix(key: int, seed: int) -> int:
    """A 64-bit hash of a key under a seed."""
    x = (key + (seed + 1) * 0x9E3779B97F4A7C15) & _MASK
    x = ((x ^ x >> 30) * 0xBF58476D1CE4E5B9) & _MASK
    x = ((x ^ x >> 27) * 0x94D049BB133111EB) & _MASK
    return x ^ x >> 31


def build_index(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, slot of each key) of a minimal perfect hash over distinct keys.

    Keys fall into small buckets. From the largest bucket down, a seed is
    sought that sends its keys to free slots; a bucket of one key names its
    slot instead, as a negative number.
    """
    n = len(keys)
    seeds, slots = np.zeros(n // 3 + 1, np.int32), np.zeros(n, np.uint32)
    buckets: dict[int, list[int]] = {}
    for i, key in enumerate(keys):
        buckets.setdefault(mix(key, 0) % len(seeds), []).append(i)
    taken = bytearray(n)
    free = None
    for b, own in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
        if len(own) == 1:
            free = free or (i for i in range(n) if not taken[i])
            slots[own[0]] = slot = next(free)
            seeds[b] = -1 - slot
            continue
        seed = 1
        while len(set(found := [mix(keys[i], seed) % n for i in own])) < len(own) \
                or any(taken[s] for s in found):
            seed += 1
        seeds[b] = seed
        for i, s in zip(own, found):
            slots[i], taken[s] = s, 1
    return seeds, slots


class Shard:
    """One shard as read; finds the ids of a key in constant time."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.seeds = np.frombuffer(row["seeds"], "<i4")
        self.places = np.frombuffer(row["places"], "<u4")
        self.prints = np.frombuffer(row["prints"], "<u4")

    def find(self, key: int) -> int:
        """Place of the key's first document in the shard, or -1."""
        seed = int(self.seeds[mix(key, 0) % len(self.seeds)])
        slot = -1 - seed if seed < 0 else mix(key, seed) % len(self.places)
        ours = int(self.prints[slot]) == mix(key, 0) >> 32
        return int(self.places[slot]) if ours else -1

    def document(self, place: int) -> np.ndarray:
        """Token ids of the document at a place, end id included."""
        return self.ids[self.ends[place - 1] if place else 0:self.ends[place]]


class Encoder:
    """Encodes texts as the tokenizer does, but each distinct word once.

    The tokenizer never joins characters across a space, so words are encoded
    alone and remembered. Words of Latin letters take a short way past its
    normalizer; all others go through the whole tokenizer.
    """

    _LETTERS = "a-zß-öø-ÿ"
    _PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
    _PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
    _KEPT = 800_000

    def __init__(self, source: str, width: int) -> None:
        from tokenizers import Tokenizer
        self.full = Tokenizer.from_str(source)
        self.type = f"<u{width}"
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        probe = "It's 12 naïve words, isn't it?!"
        self.short = self._short(probe) == self._whole([probe])[0]

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def _whole(self, found: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self.full.encode_batch_fast(found, add_special_tokens=False)]

    def _short(self, word: str) -> bytes:
        out = []
        for part in word.split(" "):
            for piece in self._PIECES.findall(part.lower()):
                if (ids := self.pieces.get(piece)) is None:
                    ids = self._pack([t.id for t in self.full.model.tokenize(piece)]) \
                        if piece.isascii() else self._whole([piece])[0]
                    self.pieces[piece] = ids
                out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, packed."""
        found = text.replace("\n", " ").split(" ")
        if new := set(found).difference(self.words):
            if len(self.words) > self._KEPT:
                self.words, self.pieces, new = {"": b""}, {}, set(found) - {""}
            plain = {w for w in new if self.short and "<|" not in w and self._PLAIN.fullmatch(w)}
            self.words.update((w, self._short(w)) for w in plain)
            rest = list(new - plain)
            self.words.update(zip(rest, self._whole(rest)))
        return b"".join(map(self.words.__getitem__, found))


def _encoder(source: str, width: int) -> Encoder:
    """The encoder of this Python worker, whose words stay known from task to task."""
    kept = sys.modules.setdefault("_corpusforge_encoders", ModuleType("_corpusforge_encoders"))
    key = f"{width}:{hash(source)}"
    if key not in vars(kept):
        vars(kept)[key] = Encoder(source, width)
    return vars(kept)[key]


def _pack_shard(keys: list[int], docs: list[bytes], width: int) -> dict:
    first = dict(zip(reversed(keys), range(len(keys) - 1, -1, -1)))
    distinct = sorted(first)
    seeds, slots = build_index(distinct)
    places, prints = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    places[slots] = [first[k] for k in distinct]
    prints[slots] = [mix(k, 0) >> 32 for k in distinct]
    ends = np.cumsum([len(d) // width for d in docs]).astype("<i8")
    return {"first_key": [keys[0]], "last_key": [keys[-1]], "n_docs": [len(keys)],
            "n_tokens": [int(ends[-1])], "width": [width], "payload": [b"".join(docs)],
            "ends": [ends.tobytes()], "keys": [np.array(keys, "<i8").tobytes()],
            "seeds": [seeds.astype("<i4").tobytes()], "places": [places.tobytes()],
            "prints": [prints.tobytes()]}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                 shard_tokens: int = 1 << 22) -> None:
    """Encode whole texts with the tokenizer file and write them as shards at ``path``.

    A null or empty text becomes the end id alone. Documents of one key lie
    side by side, in the order of their texts. No rows write no shard.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    from tokenizers import Tokenizer
    width = 2 if max(end_id + 1, Tokenizer.from_str(source).get_vocab_size()) <= 1 << 16 else 4
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _encoder(source, width)
        end = end_id.to_bytes(width, "little")
        keys: list[int] = []
        out: list[bytes] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if size >= shard_tokens * width and key != keys[-1]:
                    yield _pack_shard(keys, out, width)
                    keys, out, size = [], [], 0
                keys.append(key)
                out.append(encoder.encode(text.as_py()) + end)
                size += len(out[-1])
        if keys:
            yield _pack_shard(keys, out, width)

    map_rows(ordered, SHARD, run, whole=True).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, found through the index.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers
    its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per shard, some MB of ids each: the running sum is over a short table.
    starts = shards.select("first_key", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"))

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        from zlib import crc32
        for i in range(len(batch)):
            shard = Shard({f: batch.column(f)[i].as_py() for f in batch.schema.names})
            keys = shard.keys.tolist()
            places, last = [], None
            for key in keys:
                # Further documents of a key follow its first.
                places.append(places[-1] + 1 if key == last else shard.find(key))
                last = key
            found = [shard.document(p) for p in places]
            yield {"doc_id": keys, "first_key": [keys[0]] * len(keys),
                   "offset": [int(shard.ends[p]) - len(f) for p, f in zip(places, found)],
                   "n_tokens": [len(f) for f in found],
                   "ids_crc32": [crc32(f.astype("<u4").tobytes()) for f in found]}

    read = map_rows(shards, "doc_id long, first_key long, offset long, n_tokens long, ids_crc32 long",
                    rows)
    return read.join(starts, "first_key").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def fetch(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of the stored documents of some keys; unknown keys give no row.

    Only shards whose key range holds a requested key are read.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    inside = F.lit(False)
    for key in keys:
        inside = inside | ((F.col("first_key") <= key) & (F.col("last_key") >= key))

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for i in range(len(batch)):
            shard = Shard({f: batch.column(f)[i].as_py() for f in batch.schema.names})
            found = [(key, shard.document(p).tolist()) for key in sorted(set(keys))
                     if (at := shard.find(key)) >= 0
                     for p in range(at, int(np.searchsorted(shard.keys, key, "right")))]
            yield {"doc_id": [f[0] for f in found], "ids": [f[1] for f in found]}

    return map_rows(shards.where(inside), "doc_id long, ids array<int>", rows)
