"""Periodic runs, prefix trees and shard balance against plain versions; all rows are made up."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
from conftest import prose

from corpusforge.llm import periodic, prefixtree, shards


def plain_runs(words, shortest):
    """Every maximal run of one document: try each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        low = 0
        while low + period < len(words):
            high = low
            while high + period < len(words) and words[high] == words[high + period]:
                high += 1
            if high > low and high + period - low >= max(shortest, 2 * period):
                found.setdefault((low, high + period), period)
            low = high + 1
    return sorted(((low, high - low, period) for (low, high), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    pick = random.Random(3)
    for _ in range(150):
        docs = []
        for _ in range(pick.randint(1, 5)):
            words = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.choice([1, 2, 30, 90]))]
            period = pick.randint(1, 9)
            docs.append(words + words[-period:] * pick.randint(0, 5))
        sizes = [len(d) for d in docs]
        low, high, period = periodic.find_runs(np.array(sum(docs, [])), np.repeat(np.arange(len(docs)), sizes), 6)
        starts = np.cumsum([0] + sizes)
        want = [(s + first, n, q) for first, d in zip(starts, docs) for s, n, q in plain_runs(d, 6)]
        assert list(zip(low.tolist(), (high - low).tolist(), period.tolist())) == want


def test_runs_leave_their_first_period(spark, odd_docs, no_docs):
    looped = prose(4, 30) + " " + " ".join([prose(5, 7)] * 4) + " end"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(50, looped), (51, "a " * 5000)], "doc_id long, text string"))
    got = collections.Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["kept"])
                              for r in periodic.drop_periodic_runs(docs).collect())
    want = collections.Counter()
    for doc, text in docs.where("doc_id != 6").collect():
        words = (text or "").split()
        runs = [(0, 5000, 1)] if doc == 51 else plain_runs(words, 12)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        want[doc, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert {k: n for k, n in got.items() if k[0] != 6} == want
    assert sum(got.values()) == docs.count()
    assert periodic.drop_periodic_runs(no_docs).collect() == []


def plain_tree(turns, others):
    """Rows of the prefix tree from a dictionary of all prefixes."""
    held = collections.defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in turns:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv in sorted(held):
        path = tuple(t[2:] for t in sorted(held[conv]))
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    leaves, saved, children = (collections.Counter() for _ in range(3))
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return collections.Counter(
        (own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path],
         saved[path], hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, own in members.items())


def test_tree_of_shared_openings(spark):
    # Made-up chat turns: many conversations start alike, many are the same throughout.
    pick = random.Random(8)
    turns = [(1, None, None, "first"), (1, 0, "user", None), (None, 0, "user", "nobody's"), (2, 5, "user", "late")]
    for conv in range(10, 700):
        kind = conv % 3
        for turn in range(6 if kind == 0 else pick.randint(1, 7)):
            text = "hello" if turn == 0 or kind == 0 else f"answer {pick.randrange(3)} ✓"
            turns.append((conv, turn, "user" if turn % 2 == 0 else "assistant", text))
    pick.shuffle(turns)
    table = spark.createDataFrame([(*t, "x") for t in turns],
                                  "conv_id long, turn int, role string, text string, depth string")
    others = spark.createDataFrame([(7,), (10,), (9000,)], "conv_id long")
    got = collections.Counter(map(tuple, prefixtree.prefix_tree(table, others).collect()))
    assert got == plain_tree(turns, [7, 10, 9000])
    assert prefixtree.prefix_tree(table.limit(0)).collect() == []


def test_one_deep_conversation(spark):
    turns = spark.range(3000).selectExpr("id % 2 AS conv_id", "id AS turn", "'user' AS role", "'again' AS text")
    rows = prefixtree.prefix_tree(turns).collect()
    assert len(rows) == 1501 and {r["n_convs"] for r in rows} == {2}


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, no_docs):
    more = [(100 + i, prose(i, 5 + i % 90)) for i in range(800)] + [(2000 + i, "the same notice again") for i in range(60)]
    docs = odd_docs.where("doc_id != 6").select("doc_id", "text").union(
        spark.createDataFrame(more, "doc_id long, text string"))
    rows = shards.assign_shards(docs, 7).collect()
    text = dict(map(tuple, docs.collect()))
    homes, slots, size = (collections.defaultdict(x) for x in (set, list, int))
    for r in rows:
        assert r["size"] == len((text[r["doc_id"]] or "").encode()) + 16
        homes[text[r["doc_id"]] or ""].add(r["shard"])
        slots[r["shard"]].append((r["slot"], r["doc_id"]))
        size[r["shard"]] += r["size"]
    assert len(rows) == docs.count() and all(len(own) == 1 for own in homes.values())
    assert len(size) == 7 and max(size.values()) - min(size.values()) <= 64
    for own in slots.values():
        assert [slot for slot, _ in sorted(own)] == list(range(len(own)))
        assert [doc for _, doc in sorted(own)] == sorted(doc for _, doc in own)
    assert shards.assign_shards(no_docs, 7).collect() == []


def test_a_group_beyond_an_even_share_stays_whole(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id < 1000, 'copy of one text', concat('text ', id)) AS text")
    sizes = collections.Counter()
    for r in shards.assign_shards(docs, 10).collect():
        sizes[r["shard"]] += r["size"]
    large, *rest = sorted(sizes.values(), reverse=True)
    assert large == 1000 * 32 and max(rest) - min(rest) <= 40
