"""Citations, coauthors, namesakes and similar articles against plain-Python versions."""

from __future__ import annotations

import collections
import itertools
import math

import numpy as np
import pytest

from corpusforge.operators import citations as cit
from corpusforge.operators import coauthors as coa
from corpusforge.operators import similar
from corpusforge.plans import queries
from corpusforge.plans.inputs import load_articles


@pytest.fixture(scope="module")
def cited_pairs(spark, sf_mid):
    found = set()
    for r in queries.read_link_sets(spark, sf_mid).collect():
        pair = {"articles_articles_refs": (r.from_id, r.to_id),
                "articles_articles_citedin": (r.to_id, r.from_id)}.get(r.link_name)
        if pair and None not in pair and pair[0] != pair[1]:
            found.add(pair)
    return found


def test_ranking_solves_the_citation_equations(spark, sf_mid, cited_pairs):
    ids = sorted({x for pair in cited_pairs for x in pair})
    place, n = {x: i for i, x in enumerate(ids)}, len(ids)
    cites = collections.Counter(a for a, _ in cited_pairs)
    cited = collections.Counter(b for _, b in cited_pairs)
    passed = np.zeros((n, n))
    for a, b in cited_pairs:
        passed[place[b], place[a]] = 1 / cites[a]
    passed[:, [place[x] for x in ids if not cites[x]]] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r["id"]: r for r in queries.citation_ranking(spark, sf_mid).collect()}
    assert len(got) == n and all(got[x]["cited_by"] == cited[x] for x in ids)
    assert max(abs(got[x]["score"] - want[place[x]]) for x in ids) < 1e-11


def test_articles_pass_their_score_on_in_equal_parts(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "id long, cited long")
    scores = spark.createDataFrame([(1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, None, 1.0)],
                                   "id long, cites long, score double")
    got = cit.passed_on(pairs.repartition(3, "id"), scores, 3)
    assert {r.id: r.got for r in got.collect()} == {1: 0.5, 2: 1.5, 3: 1.0}


def test_impact_of_journals_and_authors(spark, sf_mid, cited_pairs):
    articles = {r.id: r for r in load_articles(spark, sf_mid).collect()}
    years = [a.year for a in articles.values()]
    citable, counts = collections.Counter(), collections.Counter()
    for a in articles.values():
        if a.journal:
            citable.update([(a.journal, a.year + 1), (a.journal, a.year + 2)])
    for a, b in cited_pairs & set(itertools.product(articles, articles)):
        if articles[b].journal and articles[a].year - articles[b].year in (1, 2):
            counts[articles[b].journal, articles[a].year] += 1
    want = sorted((j, y, n, counts[j, y], counts[j, y] / n) for (j, y), n in citable.items()
                  if min(years) <= y <= max(years))
    assert sorted(map(tuple, queries.journal_impact(spark, sf_mid).collect())) == want

    cited = collections.Counter(b for _, b in cited_pairs)
    held = collections.defaultdict(set)
    for r in queries.author_articles(spark, sf_mid).collect():
        held[r.name].add(r.article_id)
    want = []
    for name, own in held.items():
        c = sorted((cited[x] for x in own), reverse=True)
        want.append((name, len(own), sum(c), max((h for h in range(1, len(c) + 1) if c[h - 1] >= h), default=0)))
    assert sorted(map(tuple, queries.author_impact(spark, sf_mid).collect())) == sorted(want)


def test_journal_with_missing_years(spark):
    articles = spark.createDataFrame([(1, 2000, "A"), (2, 2004, "A"), (3, 2001, ""), (4, 2006, "B"), (5, 2002, "B")],
                                     "id long, year int, journal string")
    pairs = spark.createDataFrame([(3, 1), (5, 1), (2, 1), (4, 2), (9, 1), (1, 9)], "citing long, cited long")
    assert sorted(map(tuple, cit.journal_impact(articles, pairs).collect())) == [
        ("A", 2001, 1, 1, 1.0), ("A", 2002, 1, 1, 1.0), ("A", 2005, 1, 0, 0.0), ("A", 2006, 1, 1, 1.0),
        ("B", 2003, 1, 0, 0.0), ("B", 2004, 1, 0, 0.0)]


def test_coauthors_of_a_very_long_author_list(spark):
    many = spark.range(3000).selectExpr("1L AS article_id", "format_string('n%04d', id) AS name")
    few = spark.createDataFrame([(2, "n0000"), (2, "n2999"), (2, "n0000"), (3, "alone"), (4, "n2999"), (4, "é")],
                                "article_id long, name string")
    network = coa.coauthor_network(many.union(few)).persist()
    assert network.count() == 3000 * 2999 // 2 + 1
    assert network.where("name_a >= name_b").isEmpty()
    assert sorted(map(tuple, network.where("articles > 1 OR name_b = 'é'").collect())) == [
        ("n0000", "n2999", 2), ("n2999", "é", 1)]
    network.unpersist()


def test_coauthors_and_persons_of_the_corpus(spark, sf_mid):
    names = collections.defaultdict(set)
    for r in queries.author_articles(spark, sf_mid).collect():
        names[r.article_id].add(r.name)
    pairs = collections.Counter(p for own in names.values() for p in itertools.combinations(sorted(own), 2))
    got = {tuple(r)[:2]: r[2] for r in queries.coauthor_network(spark, sf_mid).collect()}
    assert got == pairs


def test_namesakes_are_told_apart(spark):
    # Made-up authors: "Ann Lee" is one person on 1-5 by a chain of coauthors and places, another on 6 and 7.
    rows = [(1, "Ann Lee", ""), (1, "B", ""), (2, "Ann Lee", "X"), (2, "B", ""), (3, "Ann Lee", "X"), (3, "C", ""),
            (4, "C", "Y"), (4, "Ann Lee", ""), (5, "Ann Lee", "X"), (6, "Ann Lee", "Z"), (7, "Ann Lee", "Z"),
            (8, "Ann Lee", ""), (9, "C", "Y"), (9, "C", "Q"), (10, "C", "Q")]
    # A chain as long as it gets: each article shares a place with the next one only.
    chain = [(100 + i, "Long", f"place {i + k}") for i in range(60) for k in (0, 1)]
    mentions = spark.createDataFrame(rows + chain, "article_id long, name string, affiliation string")
    got = {(r["name"], r["article_id"]): r["person"] for r in coa.author_identities(mentions).collect()}
    assert [got["Ann Lee", i] for i in range(1, 9)] == [1, 1, 1, 1, 1, 6, 6, 8]
    assert [got["C", i] for i in (3, 4, 9, 10)] == [3, 3, 3, 3]
    assert {got["Long", 100 + i] for i in range(60)} == {100}


def test_similar_articles_match_all_pairs(spark, sf_small, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 7)
    words = collections.defaultdict(collections.Counter)
    for r in queries.filter_terms(spark, sf_small).collect():
        words[r.id][r.term] += 1
    idf = {r.term: r.idf for r in queries.inverse_document_frequency(spark, sf_small).collect()}
    vectors = {i: {t: n * idf[t] for t, n in own.items()} for i, own in words.items()}
    length = {i: math.sqrt(sum(w * w for w in v.values())) for i, v in vectors.items()}
    lines = queries.read_id_list(spark, sf_small).collect()
    first = min(r.list_name for r in lines)
    want = []
    for i in {r.id for r in lines if r.list_name == first and r.is_valid} & set(vectors):
        scores = [(round(sum(w * vectors[j].get(t, 0) for t, w in vectors[i].items()) / length[i] / length[j], 9), j)
                  for j in vectors if j != i and length[i] and length[j]]
        best = sorted((-s, j) for s, j in scores if s > 0)[:20]
        want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    got = sorted(map(tuple, queries.similar_articles(spark, sf_small).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert all(abs(a[3] - b[3]) < 2e-9 for a, b in zip(got, sorted(want)))
