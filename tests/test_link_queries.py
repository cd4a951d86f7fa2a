"""Link queries against plain-Python versions over the flattened link rows."""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq
import pytest

from corpusforge.plans import queries
from corpusforge.sources.idlists import read_id_list


@pytest.fixture(scope="module")
def rows(spark, sf_mid):
    return queries.read_link_sets(spark, sf_mid).collect()


@pytest.fixture(scope="module")
def fetched(sf_mid):
    return {r["response_id"]: r["fetched_at"] for r in pq.read_table(f"{sf_mid}/link_sets.parquet").to_pylist()}


@pytest.fixture(scope="module")
def wanted(spark, sf_mid):
    ids = read_id_list(spark.read.parquet(f"{sf_mid}/id_lines.parquet")).collect()
    first = min(r.list_name for r in ids)
    return {r.id for r in ids if r.is_valid and r.list_name == first}


def no_self(rows):
    return [r for r in rows if not (r.from_db == r.to_db and r.pos == 0)]


def latest_lists(rows, fetched):
    best = {}
    for r in rows:
        key = (r.from_id, r.link_name)
        stamp = (fetched[r.response_id], r.response_id)
        if key not in best or stamp > best[key]:
            best[key] = stamp
    return [r for r in rows if (fetched[r.response_id], r.response_id) == best[(r.from_id, r.link_name)]]


def test_select_and_drop(spark, sf_mid, rows):
    got = sorted(tuple(r) for r in queries.select_links(spark, sf_mid).collect())
    want = sorted((r.response_id, r.set_pos, r.from_id, r.link_name, r.to_db, r.pos, r.to_id, r.score)
                  for r in rows if r.link_name == queries.SIMILAR_LINK)
    assert got == want
    got = sorted(tuple(r) for r in queries.drop_self_hits(spark, sf_mid).collect())
    want = sorted((r.response_id, r.set_pos, r.from_id, r.link_name, r.pos, r.to_id, r.score)
                  for r in no_self(rows))
    assert got == want


def test_links_by_id(spark, sf_mid, rows, fetched, wanted):
    kept = [r for r in latest_lists(no_self(rows), fetched) if r.from_id in wanted]
    lists = collections.defaultdict(list)
    for r in kept:
        lists[(r.from_id, r.link_name)].append(r)
    want = []
    for (src, name), items in lists.items():
        for i, r in enumerate(sorted(items, key=lambda r: (r.set_pos, r.pos))):
            want.append((src, name, r.to_db, i, r.to_id, r.score))
    assert sorted(tuple(r) for r in queries.links_by_id(spark, sf_mid).collect()) == sorted(want)


def test_linked_set_and_report(spark, sf_mid, rows, wanted):
    reached = {(r.link_name, r.to_db, r.to_id) for r in rows if r.from_id in wanted}
    assert sorted(tuple(r) for r in queries.linked_set(spark, sf_mid).collect()) == sorted(reached)
    sizes = collections.Counter(name for name, _, _ in reached)
    assert sorted(tuple(r) for r in queries.link_report(spark, sf_mid).collect()) == sorted(sizes.items())
    targets = {(r.to_db, r.to_id) for r in rows}
    assert sorted(tuple(r) for r in queries.union_link_targets(spark, sf_mid).collect()) == sorted(targets)


def test_filter_by_search(spark, sf_mid, rows, fetched):
    hits = {r.id for r in queries.search_articles(spark, sf_mid).collect()}
    kept = [r for r in latest_lists(no_self(rows), fetched) if r.link_name == queries.SIMILAR_LINK]
    lists = collections.defaultdict(list)
    for r in kept:
        lists[r.from_id].append(r)
    want = sorted((src, [r.to_id for r in sorted(items, key=lambda r: (r.set_pos, r.pos)) if r.to_id in hits])
                  for src, items in lists.items())
    got = sorted((r.from_id, list(r.to_ids)) for r in queries.filter_links_by_search(spark, sf_mid).collect())
    assert got == want


def test_closure(spark, sf_mid, rows, wanted):
    edges = collections.defaultdict(set)
    for r in no_self(rows):
        if r.link_name == queries.SIMILAR_LINK and r.from_db == r.to_db:
            edges[r.from_id].add(r.to_id)
    hops = {i: 0 for i in wanted}
    frontier = set(wanted)
    level = 0
    while frontier:
        level += 1
        nxt = {t for s in frontier for t in edges.get(s, ())} - set(hops)
        for t in nxt:
            hops[t] = level
        frontier = nxt
    assert sorted(tuple(r) for r in queries.link_closure(spark, sf_mid).collect()) == sorted(hops.items())


def test_link_names(spark, sf_mid, rows):
    catalog = pq.read_table(f"{sf_mid}/link_catalog.parquet").to_pylist()
    want = {}
    for c in catalog:
        if c["db_from"] == queries.LINK_NAME_DB and re.search(queries.LINK_NAME_PATTERN, c["link_name"]):
            want[c["link_name"]] = c["db_to"]
    for r in rows:
        if (r.from_db == queries.LINK_NAME_DB and re.search(queries.LINK_NAME_PATTERN, r.link_name)
                and r.link_name not in want):
            want[r.link_name] = r.to_db
    assert sorted(tuple(r) for r in queries.list_link_names(spark, sf_mid).collect()) == sorted(want.items())


def test_index_lines_keep_empty(spark, sf_mid, rows, fetched):
    from corpusforge.operators import links
    from corpusforge.plans.inputs import load_links
    all_links = load_links(spark, sf_mid)
    lines = {(r.link_name, r.from_id): r.line for r in links.index_lines(all_links, keep_empty=True).collect()}
    kept = latest_lists(no_self(rows), fetched)
    with_targets = {(r.link_name, r.from_id) for r in kept}
    sources = {(r.link_name, r.from_id) for r in rows}
    assert set(lines) == sources
    for key in sources - with_targets:
        assert lines[key] == f"{key[1]}:"
    assert all(lines[k] != f"{k[1]}:" for k in with_targets)
