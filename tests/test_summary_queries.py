"""Author, summary and check queries against plain-Python versions of the same rows."""

from __future__ import annotations

import collections

from corpusforge.plans import queries


def test_mentions_dedupe_and_counts(spark, sf_mid):
    mentions = queries.author_mentions(spark, sf_mid).collect()
    recs = {(r.batch_id, r.position): r.fetched_at for r in queries.scan_article_records(spark, sf_mid).collect()}
    first = {}
    for m in sorted(mentions, key=lambda m: (recs[(m.batch_id, m.position)], m.batch_id, m.position, m.author_pos)):
        first.setdefault(m.name, (m.affiliation, recs[(m.batch_id, m.position)], m.batch_id, m.position,
                                  m.author_pos))
    got = {r.name: (r.affiliation, r.first_fetched_at, r.first_batch_id, r.first_position,
                    r.first_author_pos) for r in queries.dedupe_authors(spark, sf_mid).collect()}
    assert got == first
    per_author = collections.Counter(m.name for m in mentions)
    got = {r.name: r.publications for r in queries.author_publication_counts(spark, sf_mid).collect()}
    assert got == dict(per_author)


def test_summaries_of_requested_and_related(spark, sf_mid):
    arts = {r.id: r for r in queries.ingest_corpus(spark, sf_mid).collect()}
    pairs = queries.author_articles(spark, sf_mid).collect()
    names = collections.defaultdict(list)
    for p in pairs:
        names[p.article_id].append(p.name)

    def summary(i):
        a = arts[i]
        ns = sorted(names[i], key=lambda n: n.encode("utf-8"))
        return (i, a.title, a.journal, a.year, ", ".join(ns), len(ns))

    requested = {r.id for r in queries.fetch_by_ids(spark, sf_mid).collect()}
    got = sorted(tuple(r) for r in queries.summarize_records(spark, sf_mid).collect())
    assert got == sorted(summary(i) for i in requested)
    targets = {r.to_id for r in queries.linked_set(spark, sf_mid).collect()
               if r.link_name == queries.SIMILAR_LINK}
    got = sorted(tuple(r) for r in queries.related_article_summaries(spark, sf_mid).collect())
    assert got == sorted(summary(i) for i in targets if i in arts)


def test_check_counts_repeats(spark, sf_mid):
    ids = [r.id for r in queries.extract_articles(spark, sf_mid).collect() if r.id is not None]
    repeated = sum(1 for c in collections.Counter(ids).values() if c > 1)
    rules = {(r.table_name, r.rule): r.violations for r in queries.check_corpus(spark, sf_mid).collect()}
    assert rules[("articles", "unique id")] == repeated
    assert rules[("authors", "unique author_id")] == 0
    names = [r.name for r in queries.assign_author_ids(spark, sf_mid).collect()]
    assert rules[("authors", "width name")] >= sum(1 for n in names if len(n) > 30)
