"""The tree of shared conversation openings, with totals of every node.

A conversation is a path of turns, each turn a digest. Conversations are
sorted by path and dealt to tasks in ranges. All prefixes of the paths that
separate the ranges form a skeleton, known to every task: a node outside it
has all its conversations in one task, which finishes it alone. Of a skeleton
node each task finds a part; the parts are summed, and the skeleton is
completed from its leaves to the root. However many conversations share an
opening, or are the same from start to end, they are spread over tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import map_rows, stored

_TURN = 16
#: Sampled conversations for each range of paths.
_SAMPLE = 40
#: Ids of conversations that travel together to be hashed.
_IDS = 1000

_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, chars long, branch int, part int, piece int, ends string")


def shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // _TURN
    low, high = 0, most // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * _TURN] == b[:middle * _TURN] else (low, middle - 1)
    return low


@dataclass
class Skeleton:
    """Ascending (path, conv_id) keys at which ranges begin, and the nodes on their paths.

    ``branches[i][d]`` is the first key whose path agrees with that of key i
    for d turns: together with d it names a node.
    """

    keys: list[tuple[bytes, int]]
    branches: list[list[int]]

    @classmethod
    def of(cls, sample: list[tuple[bytes, int]], ranges: int) -> Skeleton:
        """Cut sorted keys into ``ranges`` of near-equal number.

        A path is kept only as far as it tells a key from the one before.
        """
        keys: list[tuple[bytes, int]] = []
        for i in sorted({len(sample) * r // ranges for r in range(1, ranges)} - {0}):
            (before, _), (path, conv) = sample[i - 1], sample[i]
            cut = (shared(before, path) + 1) * _TURN
            keys.append((path, conv) if cut >= len(path) else (path[:cut], -1 << 63))
        branches = [[0]]
        for i, (path, _) in enumerate(keys):
            known = branches[-1][:shared(keys[i - 1][0], path) + 1] if i else [0]
            branches.append(known + [i] * (len(path) // _TURN + 1 - len(known)))
        return cls(keys, branches[1:] or branches)

    def node(self, part: int, path: bytes, depth: int) -> int | None:
        """Branch of the skeleton node that holds ``depth`` turns of a path in range ``part``."""
        if depth == 0:
            return 0
        # A node that reaches beyond a range lies on the path of one of its ends.
        for i in (part - 1, part):
            if 0 <= i < len(self.keys) and len(self.keys[i][0]) >= depth * _TURN \
                    and self.keys[i][0][:depth * _TURN] == path[:depth * _TURN]:
                return self.branches[i][depth]
        return None


@dataclass
class _Node:
    chars: int
    branch: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    children: list[list] = field(default_factory=list)

    def add(self, child: _Node) -> None:
        """Take over the totals of a finished child."""
        self.conv_id = child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def finish(self) -> None:
        """Count the node itself, once all its children are in."""
        self.n_leaves += not self.n_children
        self.saved += (self.n_convs - 1) * self.chars


def _local_nodes(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[dict]:
    """Nodes of one range of sorted paths, and this range's part of skeleton nodes."""
    names = [column.split()[0] for column in _NODES.split(", ")]
    out: list[list] = []
    stack: list[_Node] = []
    before, part = b"", 0

    def close(depth: int) -> None:
        """Finish the open nodes deeper than ``depth``."""
        while len(stack) > depth + 1:
            node, at = stack.pop(), len(stack)
            if node.branch is not None:
                for piece in range(0, max(len(node.ends), 1), _IDS):
                    # Totals travel with the first piece.
                    totals = [0] * 4 if piece else [node.n_convs, node.n_children, node.n_leaves, node.saved]
                    out.append([node.conv_id, at, None, *totals, None, node.chars, node.branch, part, piece,
                                ",".join(node.ends[piece:piece + _IDS])])
                continue
            node.finish()
            up = stack[-1]
            row = [node.conv_id, at, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                   hashlib.sha256(",".join(node.ends).encode()).hexdigest(), None, up.branch, part, None, None]
            for child in node.children:
                child[2] = node.conv_id
            out.extend(node.children)
            up.add(node)
            if up.branch is None:
                up.children.append(row)
            else:
                out.append(row)

    def table() -> dict:
        columns = dict(zip(names, zip(*out)))
        out.clear()
        return columns

    for batch in batches:
        for part, conv, path, chars in zip(*(column.to_pylist() for column in batch.columns)):
            if not stack:
                stack.append(_Node(0, 0))
            else:
                close(shared(before, path))
            for depth in range(len(stack), len(path) // _TURN + 1):
                branch = skeleton.node(part, path, depth) if stack[-1].branch is not None else None
                stack.append(_Node(chars[depth - 1], branch))
            last, before = stack[-1], path
            last.n_convs += 1
            last.conv_id = conv if last.conv_id is None else min(last.conv_id, conv)
            last.ends.append(str(conv))
        if out:
            yield table()
    if stack:
        close(-1)
        yield table()


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """SHA-256 over the joined ids of each node, whose pieces come in order."""
    node, hashed = None, hashlib.sha256()
    for batch in batches:
        for depth, branch, _, _, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if node != (depth, branch):
                if node:
                    yield {"depth": [node[0]], "branch": [node[1]], "sha": [hashed.hexdigest()]}
                node, hashed = (depth, branch), hashlib.sha256()
            else:
                hashed.update(b",")
            hashed.update(ends.encode())
    if node:
        yield {"depth": [node[0]], "branch": [node[1]], "sha": [hashed.hexdigest()]}


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, chars): a digest of every turn in order, and the turns' lengths."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", digest.alias("digest"), F.char_length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    held = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return held.select("conv_id", F.unhex(F.array_join(F.col("t.digest"), "")).alias("path"),
                       F.col("t.chars").alias("chars"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of any conversation.

    ``turns`` has conv_id, turn, role and text; turns are taken in ascending
    order, null first, equal numbers in a fixed order. A null role or text is
    empty; rows without a conv_id are left out. ``conversations`` may name
    further conv_ids, which have no turns unless ``turns`` holds some. Repeated
    rows are turns of their own. Without any conversation there are no rows.

    The root, at depth 0, has every conversation. A node is named by conv_id,
    the smallest of its n_convs conversations, and its depth; parent_conv_id
    names its parent. n_leaves are the childless nodes of its subtree, itself
    included. saved_tokens sums, over the subtree, the characters of each
    node's last text that storing it once would save. ends_sha256 is the
    SHA-256 of the ids of those conversations that end here, ascending and
    joined by commas.

    A conversation is held as 20 bytes a turn. What reaches the driver is the
    paths that separate the ranges and one row for each of their nodes.
    """
    spark = turns.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = stored(paths(turns, conversations), "paths")
    every = max(1, held.count() // (_SAMPLE * ranges))
    sample = held.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id").collect()
    skeleton = Skeleton.of(sorted((bytes(path), conv) for path, conv in sample), ranges)

    def deal(batch: pa.RecordBatch) -> dict:
        keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
        return {"part": [bisect_right(skeleton.keys, (path, conv)) for path, conv in keys],
                "conv_id": batch.column(0), "path": batch.column(1), "chars": batch.column(2)}

    dealt = (map_rows(held, "part int, conv_id long, path binary, chars array<int>", deal)
             .repartitionById(ranges, "part").sortWithinPartitions("path", "conv_id"))
    nodes = stored(map_rows(dealt, _NODES, lambda batches: _local_nodes(batches, skeleton), whole=True), "nodes")
    partial = nodes.where("ends IS NOT NULL")
    ends = (partial.where("ends != ''").select("depth", "branch", "part", "piece", "ends")
            .repartition("depth", "branch").sortWithinPartitions("depth", "branch", "part", "piece"))
    hashes = {(r[0], r[1]): r[2] for r in
              map_rows(ends, "depth int, branch int, sha string", _hashed_ends, whole=True).collect()}
    totals = partial.groupBy("depth", "branch").agg(
        F.min("conv_id"), F.max("chars"), *(F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    tree = {(r[0], r[1]): _Node(r[3], r[1], r[2], *r[4:]) for r in totals.collect()}
    above = {}
    for (depth, branch), node in sorted(tree.items(), key=lambda item: -item[0][0]):
        node.finish()
        if depth:
            above[depth, branch] = tree[depth - 1, skeleton.branches[branch][depth - 1]]
            above[depth, branch].add(node)
    nothing = hashlib.sha256().hexdigest()
    rows = [(n.conv_id, d, above[d, b].conv_id if d else None, n.n_convs, n.n_children, n.n_leaves, n.saved,
             hashes.get((d, b), nothing), b) for (d, b), n in tree.items()]
    done = spark.createDataFrame(rows, "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
                                       "n_leaves long, saved_tokens long, ends_sha256 string, branch int")
    parents = done.select((F.col("depth") + 1).alias("depth"), "branch", F.col("conv_id").alias("_parent"))
    return (nodes.where("ends IS NULL").join(F.broadcast(parents), ["depth", "branch"], "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(_RESULT)
            .union(done.select(_RESULT)))
