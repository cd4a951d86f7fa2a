"""Derived tables against plain-Python versions over the same collected rows."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import regex

from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.plans import queries
from corpusforge.plans.inputs import main_search

W = r"[\p{L}\p{M}\p{N}_]"


def test_authors_and_authorships(spark, sf_mid):
    recs = {(r.batch_id, r.position): r for r in queries.scan_article_records(spark, sf_mid).collect()}
    order = {k: (r.fetched_at, k[0], k[1]) for k, r in recs.items()}
    arts = queries.extract_articles(spark, sf_mid).collect()
    first = {}
    for a in sorted(arts, key=lambda a: order[(a.batch_id, a.position)]):
        first.setdefault(a.id, (a.batch_id, a.position))
    kept = set(first.values())
    mentions = []
    for a in queries.extract_authors(spark, sf_mid).collect():
        if (a.batch_id, a.position) in kept and a.fore_name not in (None, "", "0"):
            name = a.fore_name + " " + (a.last_name or "")
            mentions.append((order[(a.batch_id, a.position)], a.author_pos, name, a.affiliation, a.article_id))
    mentions.sort(key=lambda m: (m[0], m[1]))
    ids, aff = {}, {}
    for m in mentions:
        if m[2] not in ids:
            ids[m[2]] = len(ids) + 1
            aff[m[2]] = m[3]
    got = sorted(tuple(r) for r in queries.assign_author_ids(spark, sf_mid).collect())
    assert got == sorted((i, n, aff[n]) for n, i in ids.items())
    pairs = sorted(tuple(r) for r in queries.build_authorships(spark, sf_mid).collect())
    assert pairs == sorted((ids[m[2]], m[4]) for m in mentions)
    counts = collections.Counter(m[2] for m in mentions)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got_top = [(r.rank, r.name, r.publications) for r in queries.top_authors(spark, sf_mid).collect()]
    assert got_top == [(i + 1, n, c) for i, (n, c) in enumerate(top)]


def test_topic_trends(spark, sf_mid):
    search = main_search(spark.read.parquet(f"{sf_mid}/record_batches.parquet"))
    arts = queries.ingest_corpus(spark, sf_mid).collect()
    exclude = search.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    cf, df = collections.Counter(), collections.Counter()
    for a in arts:
        for c in regex.findall(W + r"+(?:-" + W + r"+)*", a.abstract):
            if regex.fullmatch("[a-z]{3,}", c) and c not in STOP_WORDS and c != exclude:
                cf[(a.year, c)] += 1
        for t in set(regex.findall(W + "+", a.abstract)):
            if regex.fullmatch("[a-z]{3,}", t) and t not in STOP_WORDS and t != exclude:
                df[(a.year, t)] += 1
    all_cf, all_df = collections.Counter(), collections.Counter()
    for (y, t), n in cf.items():
        all_cf[t] += n
    for (y, t), n in df.items():
        all_df[t] += n
    rarity = {t: all_cf[t] * 0.5 ** all_df[t] for t in all_cf}
    topics = sorted(rarity, key=lambda t: (-rarity[t], t))[:30]
    years = range(min(a.year for a in arts), max(a.year for a in arts) + 1)
    want = sorted((t, cf[(y, t)] * 0.5 ** df[(y, t)] if cf[(y, t)] else 0.0, y)
                  for t in topics for y in years)
    got = sorted(tuple(r) for r in queries.topic_trends(spark, sf_mid).collect())
    assert got == want


def test_link_index_lines(spark, sf_mid):
    rows = queries.read_link_sets(spark, sf_mid).collect()
    fetched = {r["response_id"]: r["fetched_at"] for r in
               pq.read_table(f"{sf_mid}/link_sets.parquet").to_pylist()}
    latest = {}
    for r in rows:
        key, seen = (r.link_name, r.from_id), (fetched[r.response_id], r.response_id)
        latest[key] = max(latest.get(key, seen), seen)
    # The newest response of a source counts, even where a self hit is all it holds.
    lists = collections.defaultdict(list)
    for r in rows:
        if latest[r.link_name, r.from_id][1] == r.response_id and not (r.from_db == r.to_db and r.pos == 0):
            lists[r.link_name, r.from_id].append((r.set_pos, r.pos, r.to_id, r.score))
    scored = {r.link_name for r in rows if r.score is not None}
    want = sorted((name, src, ",".join(str(i[2]) for i in items),
                   ",".join("" if i[3] is None else str(i[3]) for i in items) if name in scored else None)
                  for (name, src), items in ((key, sorted(own)) for key, own in lists.items()))
    got = sorted(tuple(r) for r in queries.link_index_build(spark, sf_mid).collect())
    assert got == want
