"""Joined download files, revisions, countries, phrases, bursts, search index and alerts."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re

import pytest
import regex
from fixtures import F1_BODY_1, F1_BODY_2

from corpusforge.operators import searchindex
from corpusforge.operators.search import record_fields, search_articles
from corpusforge.operators.stats import affiliation_country
from corpusforge.operators.terms import phrase_terms
from corpusforge.plans import queries
from corpusforge.plans.inputs import load_articles, load_searchable
from corpusforge.sources.records import read_download_files
from corpusforge.streaming.alerts import search_alerts
from pyspark.sql import functions as F

BATCHES = ("batch_id long, search_term string, db string, fetched_at timestamp, retstart int, retmax int, body string")
WORD = r"[\p{L}\p{M}\p{N}_]+"


def words(text):
    return regex.findall(WORD, text.lower())


def holds(text, phrase):
    own, part = words(text), words(phrase)
    return bool(part) and any(own[i:i + len(part)] == part for i in range(len(own) - len(part) + 1))


def test_records_do_not_depend_on_how_a_file_is_split(spark, out_dir, monkeypatch):
    # Made-up downloads: cut off in the middle of a record, other record types, carriage returns.
    record = '<PubmedArticle a="1">\r\n<PMID>{}</PMID> a<b>c</b>\r</PubmedArticle>'
    parts = []
    for i in range(400):
        inside = [record.format(i), "<PubmedBookArticle>book</PubmedBookArticle>\n", record.format(-i)]
        text = "<?xml version='1.0'?>\n<PubmedArticleSet>" + "".join(inside) + "</PubmedArticleSet>\n"
        parts.append(text[:60 + i % 90] if i % 7 == 0 else text)
    whole = "".join(parts)
    with open(f"{out_dir}/download.xml", "w", newline="") as file:
        file.write(whole)
    starts = [m.start() for m in re.finditer(r"<PubmedArticle[\s][^<>]*>", whole)]
    want = []
    for place, (a, b) in enumerate(zip(starts, starts[1:] + [len(whole)])):
        own = whole[a:b]
        end = own.find("</PubmedArticle>")
        want.append((place, end >= 0, own[:end + 16] if end >= 0 else own.split("<?xml")[0]))
    for size in ("137", "5000", "1000000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            rows = read_download_files(spark, f"{out_dir}/download.xml").drop("file")
            assert sorted(map(tuple, rows.collect())) == want
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
    assert not all(complete for _, complete, _ in want)


def test_download_files_hold_every_record(spark, sf_mid):
    got = queries.scan_download_files(spark, sf_mid)
    want = queries.scan_article_records(spark, sf_mid).where("complete").select("xml")
    assert sorted(got.where("complete").select("xml").collect()) == sorted(want.collect())


def test_revised_articles(spark, sf_mid):
    versions = collections.defaultdict(list)
    for r in queries.scan_article_records(spark, sf_mid).where("complete").collect():
        number = re.search(r'<PMID(?: Version="(\d+)")?>', r.xml)[1]
        versions[int(re.search(r"<PMID[^>]*>\s*(\d+)", r.xml)[1])].append(
            ((r.fetched_at, r.batch_id, r.position), int(number or 1)))
    rows = {(r.batch_id, r.position): r for r in queries.extract_articles(spark, sf_mid).collect()}
    want = []
    for doc, seen in versions.items():
        first, last = min(seen)[0], max((v, key) for key, v in seen)[1]
        for field in ("year", "title", "abstract", "journal"):
            a, b = (str(rows[key[1:]][field]) for key in (first, last))
            if a != b:
                want.append((doc, field, a, b))
    assert want and sorted(map(tuple, queries.revised_articles(spark, sf_mid).collect())) == sorted(want)


def test_countries(spark, sf_mid):
    places = ["A, B, Peru.", "A, Peru. Electronic address: x@y.z, w", "Peru", "A, ", "A, CÔTE D'IVOIRE ", "A, U.K..", ""]
    got = spark.createDataFrame([(p,) for p in places], "p string").select(affiliation_country(F.col("p"))).collect()
    assert [r[0] for r in got] == ["peru", "peru", "", "", "côte d'ivoire", "u.k.", ""]
    rows = queries.country_output(spark, sf_mid).collect()
    assert rows and all(0 <= r["international"] <= r["articles"] for r in rows)


def test_phrases(spark):
    stop = {"and", "are", "for", "from", "that", "the", "this", "was", "with"}
    text = ["big data big data, big Data", "big data and small data big-data data", "small data - big talk"] * 9
    articles = spark.createDataFrame([(i, t) for i, t in enumerate([*text, None])], "id long, abstract string")
    searches = spark.createDataFrame([("small data",)], "search string")
    pairs = collections.Counter()
    for t in text:
        found = list(regex.finditer(rf"{WORD}(?:-{WORD})*", t))
        for a, b in zip(found, found[1:]):
            if all(regex.fullmatch("[a-z]{3,}", m[0]) and m[0] not in stop for m in (a, b)) \
                    and t[a.end():b.start()].isspace():
                pairs[a[0], b[0]] += 1
    n = sum(pairs.values())
    want = {}
    for (x, y), a in pairs.items():
        b, c = (sum(k for p, k in pairs.items() if p[i] == w) for i, w in ((0, x), (1, y)))
        cells = [(a, b * c), (b - a, b * (n - c)), (c - a, (n - b) * c), (n - b - c + a, (n - b) * (n - c))]
        score = 2 * sum(o * math.log(o * n / e) for o, e in cells if o)
        if a * n > b * c and score >= 1 and (x, y) != ("small", "data"):
            want[f"{x} {y}"] = (a, pytest.approx(score))
    assert {r[0]: tuple(r)[1:] for r in phrase_terms(articles, searches, least=1).collect()} == want


def test_bursts_have_the_lowest_cost(spark, sf_mid):
    articles = load_articles(spark, sf_mid).collect()
    held = collections.Counter(a.year for a in articles)
    span = range(min(held), max(held) + 1)
    use = collections.defaultdict(collections.Counter)
    for r in queries.term_occurrences(spark, sf_mid).collect():
        use[r.term][r.year] += 1
    want = {}
    for term, own in use.items():
        share = sum(own.values()) / len(articles)
        if share >= 0.5:
            continue

        def cost(year, q, own=own):
            return -(own[year] * math.log(q) + (held[year] - own[year]) * math.log1p(-q)) if held[year] else 0.0

        best = {0: (0.0, 0, ())}
        for year in span:
            best = {s: min((c + (math.log(len(span)) if s > was else 0.0) + cost(year, q), n + s, path + (s,))
                           for was, (c, n, path) in best.items()) for s, q in ((0, share), (1, 2 * share))}
        path = min(best.values())[2]
        for on in re.finditer("1+", "".join(map(str, path))):
            years = span[on.start():on.end()]
            want[term, years[0]] = (years[-1], sum(own[y] for y in years),
                                    pytest.approx(sum(cost(y, share) - cost(y, 2 * share) for y in years)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in queries.topic_bursts(spark, sf_mid).collect()}
    assert got and got == want


def test_searches_from_the_index_alone(spark, sf_small, out_dir):
    downloads, articles, keywords = load_searchable(spark, sf_small)
    made = spark.createDataFrame([(1, "A b a b a", "", ["x y", "z", "x y"]), (2, "", "b, a. Ünï", ["y z"]), (3, "", "", [])],
                                 "id long, title string, abstract string, keywords array<string>")
    records = record_fields(downloads.kept, 2026).drop("collection").union(made)
    articles = articles.select("id", "title", "abstract").union(made.select("id", "title", "abstract"))
    keywords = keywords.union(made.select("id", F.explode("keywords")))
    index = searchindex.build_search_index(records, out_dir + "/index")
    assert {tuple(r)[2:4] for r in index.where("id = 1 AND token = 'x'").collect()} == {("keyword", 2)}
    title = next(r.title for r in articles.collect() if len(words(r.title)) > 3)
    two = " ".join(words(title)[1:3])
    for search in (dict(all_of=["a b a"]), dict(all_of=["y z"]), dict(all_of=["y x"]), dict(any_of=["ÜNÏ", two]),
                   dict(all_of=[two]), dict(none_of=[two, "a"]), dict(all_of=["?!"]), dict(all_of=["b"], none_of=["b a b"])):
        got = sorted(searchindex.search_index(spark, out_dir + "/index", **search).collect())
        assert got == sorted(search_articles(articles, keywords, **search).collect()), search


def test_ranked_search(spark):
    texts = {1: ("zinc zinc bone", "", []), 2: ("", "zinc and more words here", ["Bone"]), 3: ("bone", "x", ["zinc", "zinc"]),
             4: ("nothing", "", []), 5: ("bone", "x", ["zinc", "zinc"])}
    records = spark.createDataFrame([(i, *t) for i, t in texts.items()],
                                    "id long, title string, abstract string, keywords array<string>")
    searches = spark.createDataFrame([("zinc, bone zinc",), ("absent",), ("more",)], "search string")
    held = {i: collections.Counter(words(" ".join([a, b, *c]))) for i, (a, b, c) in texts.items()}
    mean = sum(sum(own.values()) for own in held.values()) / len(held)

    def score(own, search):
        total = 0.0
        for token in set(words(search)):
            d, f = sum(token in o for o in held.values()), own[token]
            if f:
                total += math.log(1 + (len(held) - d + 0.5) / (d + 0.5)) * 2.2 * f / (
                    f + 1.2 * (0.25 + 0.75 * sum(own.values()) / mean))
        return total

    want = []
    for search in ("zinc, bone zinc", "more"):
        best = sorted((-round(score(own, search), 9), i) for i, own in held.items() if score(own, search))[:3]
        want += [(search, rank + 1, i, pytest.approx(-s)) for rank, (s, i) in enumerate(best)]
    got = searchindex.ranked_search(records, searches, k=3).orderBy("search", "rank").collect()
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: r[:2])


def test_alerts_survive_stops_and_revisions(spark, out_dir):
    source, state = out_dir + "/in", out_dir + "/alerts"
    searches = spark.createDataFrame([("zinc",), ("revised",), ("of zinc",), ("?",)], "search string")

    def arrive(number, body):
        spark.createDataFrame([(number, "other", "articles", dt.datetime(2025, 1, 9 - number), 0, 9, body)], BATCHES) \
            .coalesce(1).write.parquet(f"{source}/{number}")
        return sorted(map(tuple, search_alerts(spark, source, searches, state).collect()))

    first = arrive(1, F1_BODY_1)
    assert ("of zinc", 30) in first and len(first) == len(set(first))
    # The revision no longer matches one search, and matches another for the first time.
    revised = F1_BODY_1.replace("Role of <i>zinc</i> in bone", "Revised")
    assert arrive(2, revised) == sorted([*first, ("revised", 30)])
    assert arrive(3, F1_BODY_1 + F1_BODY_2)[:1] == first[:1]
    assert sorted(map(tuple, search_alerts(spark, source, searches, state).collect())).count(("zinc", 30)) == 1
