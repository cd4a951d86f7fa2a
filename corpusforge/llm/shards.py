"""Division of documents into shards of near-equal bytes that keep equal texts together.

Partial divisions are merged by differencing: the two whose largest and
smallest shards differ most are joined in opposite order, largest to smallest,
until one is left. Groups of equal texts are first gathered into a fixed number
of bundles, each task differencing its own groups; groups as large as a bundle
stay by themselves. What is divided last has a bounded size, however many
documents there are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.functions.numbering import dense_number
from corpusforge.llm.common import map_rows, stored, texts

#: Bytes that a document takes beside its text.
OVERHEAD = 16
#: Bundles for each shard: one bundle is at most about this fraction of a shard.
_BUNDLES = 1000


def merge_divisions(divisions: np.ndarray) -> np.ndarray:
    """Shard of every entry of ``divisions``, after all are merged by differencing.

    Each row is a partial division: the sizes of its shards, largest first.
    """
    count, shards = divisions.shape
    sums = dict(enumerate(divisions))
    heap = [(int(row[-1] - row[0]), i) for i, row in enumerate(divisions)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-joined, kind="stable")
        new = count + len(merges)
        merges.append((a, b, order))
        sums[new] = joined[order]
        heapq.heappush(heap, (int(sums[new][-1] - sums[new][0]), new))
    places = np.empty((count, shards), np.int64)
    labels = {count + len(merges) - 1: np.arange(shards)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        own = np.empty(shards, np.int64)
        own[order] = labels.pop(count + i)
        labels[a], labels[b] = own, own[::-1]
    for i, label in labels.items():
        places[i] = label
    return places


def _gather(batches: Iterator[pa.RecordBatch], bundles: int) -> Iterator[dict]:
    """Deal the groups of a partition to ``bundles`` bundles of near-equal size."""
    totals = np.zeros(bundles, np.int64)
    for batch in batches:
        sizes = batch.column(2).to_numpy()
        order = np.argsort(-sizes, kind="stable")
        rows = -(-len(sizes) // bundles)
        held = np.zeros(rows * bundles, np.int64)
        held[:len(sizes)] = sizes[order]
        places = merge_divisions(held.reshape(rows, bundles))
        sums = np.bincount(places.ravel(), weights=held, minlength=bundles).astype(np.int64)
        # The largest of this batch go to the smallest bundles so far.
        to = np.empty(bundles, np.int64)
        to[np.argsort(-sums, kind="stable")] = np.argsort(totals, kind="stable")
        totals[to] += sums
        bundle = np.empty(len(sizes), np.int64)
        bundle[order] = to[places.ravel()[:len(sizes)]]
        part = batch.column(0).to_numpy().astype(np.int64)
        yield {"key": batch.column(1), "bundle": part * bundles + bundle, "bytes": batch.column(2)}


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document with a doc_id.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD``. Documents with equal
    texts share a shard, a null text being empty; apart from that the bytes of
    all shards are as near to each other as differencing gets them. One group
    may be larger than an even share: its shard then holds more than others.
    ``slot`` numbers the documents of a shard from 0 by doc_id. Repeated rows
    each take a slot; an empty table gives no rows.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(texts(docs).select(
        "doc_id", (F.octet_length("text") + OVERHEAD).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    bound = total // (_BUNDLES * shards)
    bundles = math.ceil(_BUNDLES * shards / tasks)
    small = (groups.where(F.col("bytes") <= bound)
             .select(F.pmod("key", F.lit(tasks)).cast("int").alias("part"), "key", "bytes")
             .repartitionById(tasks, "part").sortWithinPartitions("key"))
    bundled = stored(map_rows(small, "key long, bundle long, bytes long",
                              lambda batches: _gather(batches, bundles), whole=True), "bundles")
    # At most _BUNDLES x shards groups exceed the bound, and there are about as many bundles.
    items = (bundled.groupBy(F.col("bundle").alias("item")).agg(F.sum("bytes"), F.lit(False))
             .union(groups.where(F.col("bytes") > bound).select("key", "bytes", F.lit(True)))).toArrow()
    item, size, alone = (column.to_numpy() for column in items.columns)
    order = np.lexsort((item, alone, -size))
    divisions = np.zeros((len(order), shards), np.int64)
    divisions[:, 0] = size[order]
    placed = merge_divisions(divisions)[:, 0] if len(order) else np.zeros(0, np.int64)
    homes = spark.createDataFrame(pa.table({"item": item[order], "alone": alone[order],
                                            "shard": placed.astype(np.int32)}))
    large = homes.where("alone").select(F.col("item").alias("key"), "shard")
    dealt = homes.where("NOT alone").select(F.col("item").alias("bundle"), "shard")
    marked = rows.join(F.broadcast(large), "key", "left")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    assigned = stored(
        marked.where("shard IS NOT NULL").select(columns).union(
            # No group of these has more than a bundle's bytes, so no task gets many rows of one key.
            marked.where("shard IS NULL").drop("shard").join(bundled.select("key", "bundle"), "key")
            .join(F.broadcast(dealt), "bundle").select(columns)), "assigned")
    numbered = dense_number(assigned, ["shard", "doc_id", "text_crc32", "size"], name="_n")
    first = numbered.groupBy("shard").agg(F.min("_n").alias("_first"))
    return numbered.join(F.broadcast(first), "shard").select(
        *columns, (F.col("_n") - F.col("_first")).alias("slot"))
