"""End-to-end jobs on the smallest input folder: written files read back."""

from __future__ import annotations

import glob
import xml.etree.ElementTree as ET

from corpusforge.plans import jobs
from corpusforge.plans.inputs import load_corpus, load_downloads
from corpusforge.operators.trends import topic_trends, topic_trends_ranked


def parse_all(folder):
    files = [f for f in glob.glob(folder + "/**/part-*", recursive=True) if not f.endswith(".crc")]
    # MathML prefixes carry no namespace declaration inside a record.
    roots = [ET.fromstring(re_mml(open(f, encoding="utf-8").read())) for f in files]
    return files, roots


def test_export_documents_are_well_formed(spark, sf_small, out_dir):
    dl, corpus = load_corpus(spark, sf_small)
    placed = jobs.export_records(dl.kept.select("id", "xml"), out_dir + "/x", size=7, limit=20)
    rows = sorted((r.batch, r.place, r.id) for r in placed.collect())
    assert len(rows) == min(20, dl.kept.count())
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)
    files, roots = parse_all(out_dir + "/x")
    assert len(files) == len({r[0] for r in rows})
    assert all(root.tag == "PubmedArticleSet" for root in roots)
    assert sum(len(root) for root in roots) == len(rows)


def test_merge_drops_vernacular_titles(spark, sf_small, out_dir):
    merged, incomplete = jobs.merge_article_batches(load_downloads(spark, sf_small), out_dir + "/m")
    assert all("VernacularTitle" not in r.xml for r in merged.collect())
    files, roots = parse_all(out_dir + "/m/documents")
    assert sum(len(root) for root in roots) == merged.count()


def test_trends_csv_round_trip(spark, sf_small, out_dir):
    _, corpus = load_corpus(spark, sf_small)
    ranked = topic_trends_ranked(corpus.articles, "zzz", 30)
    back = jobs.write_trends_csv(ranked, out_dir + "/t")
    want = topic_trends(corpus.articles, "zzz", 30)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    text = open(glob.glob(out_dir + "/t/part-*.csv")[0], encoding="utf-8").read().splitlines()
    assert text[0] == "key,value,date"
    dates = [int(line.rsplit(",", 1)[1]) for line in text[1:]]
    assert dates == sorted(dates)


def test_reports_round_trip(spark, sf_small, out_dir):
    from corpusforge.sources.sinks import write_reports
    _, corpus = load_corpus(spark, sf_small)
    tables = jobs.report_tables(corpus)
    sizes = {r.report: r.rows for r in write_reports(tables, out_dir + "/r").collect()}
    assert set(sizes) == {"authors", "years", "tfidf", "rarity"}
    for name, df in tables.items():
        back = (spark.read.option("header", "true").option("sep", "\t").schema(df.schema)
                .csv(f"{out_dir}/r/{name}"))
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
        assert sizes[name] == df.count()


def test_command_line_runs_a_named_query(spark, sf_small, out_dir):
    from corpusforge.__main__ import main, query_names
    assert "full_analysis" in query_names() and "_articles" not in query_names()
    main(["year_span", sf_small, out_dir + "/span"])
    back = spark.read.parquet(out_dir + "/span").collect()
    assert len(back) == 1 and back[0].first_year <= back[0].last_year


def test_merged_documents_follow_corpus_order(spark, sf_small, out_dir):
    dl = load_downloads(spark, sf_small)
    merged, _ = jobs.merge_article_batches(dl, out_dir + "/m", size=3)
    order = [(r.batch_id, r.position) for r in
             dl.records.where("complete").orderBy("fetched_at", "batch_id", "position").collect()]
    files, roots = parse_all(out_dir + "/m/documents")
    by_batch = sorted(zip(files, roots), key=lambda fr: int(fr[0].split("batch=")[1].split("/")[0]))
    ids = [rec.findtext(".//PMID") for _, root in by_batch for rec in root]
    pos = {(r.batch_id, r.position): r.xml for r in merged.collect()}
    want = [ET.fromstring(re_mml(pos[k])).findtext(".//PMID") for k in order]
    assert ids == want


def re_mml(xml):
    import re
    return re.sub(r"<(/?)mml:", r"<\1mml_", xml)


def test_reports_keep_spaces_and_empty_text(spark, out_dir):
    from corpusforge.sources.sinks import read_delimited, write_reports
    # Made-up names: one ends in a space, one starts with one, one is empty.
    df = spark.createDataFrame([(1, "Mo ", 3), (2, " Al", 2), (3, "", 1), (4, None, 1)],
                               "rank int, name string, publications bigint")
    write_reports({"authors": df}, out_dir + "/r")
    back = read_delimited(spark, out_dir + "/r/authors", df.schema, sep="\t").orderBy("rank").collect()
    assert [r.name for r in back] == ["Mo ", " Al", "", None]
