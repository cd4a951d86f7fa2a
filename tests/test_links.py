"""Link responses, link indexes and external links on hand-written XML (made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corpusforge.operators import links
from corpusforge.sources.links import read_link_index, read_link_sets, read_linkouts
from corpusforge.sources.sinks import read_written_index, write_link_index

RESP_1 = """<?xml version="1.0"?><eLinkResult>
<LinkSet><DbFrom>articles</DbFrom><IdList><Id>1</Id></IdList>
 <LinkSetDb><DbTo>articles</DbTo><LinkName>articles_articles</LinkName>
  <Link><Id>1</Id><Score>900</Score></Link><Link><Id>5</Id><Score>80</Score></Link><Link><Id>1</Id><Score>70</Score></Link>
 </LinkSetDb>
 <LinkSetDb><DbTo>genes</DbTo><LinkName>articles_genes</LinkName><Link><Id>77</Id></Link></LinkSetDb>
</LinkSet>
<LinkSet><DbFrom>articles</DbFrom><IdList><Id>2</Id><Id>3</Id></IdList><ERROR>bad id</ERROR></LinkSet>
<LinkSet><DbFrom>articles</DbFrom><IdList><Id>4</Id></IdList></LinkSet>
</eLinkResult>"""

RESP_2 = """<eLinkResult><LinkSet><DbFrom>articles</DbFrom><IdList><Id>1</Id></IdList>
 <LinkSetDb><DbTo>articles</DbTo><LinkName>articles_articles</LinkName>
  <Link><Id>1</Id><Score>999</Score></Link><Link><Id>6</Id><Score>50</Score></Link></LinkSetDb>
</LinkSet></eLinkResult>"""


def link_rows(spark):
    df = spark.createDataFrame(
        [(10, dt.datetime(2025, 1, 1), "neighbor", RESP_1), (11, dt.datetime(2025, 2, 1), "neighbor", RESP_2)],
        "response_id long, fetched_at timestamp, mode string, body string")
    return read_link_sets(df)


def test_read_link_sets(spark):
    rows = sorted((r.response_id, r.set_pos, r.from_id, r.link_name, r.pos, r.to_id, r.score)
                  for r in link_rows(spark).collect())
    assert rows == [(10, 0, 1, "articles_articles", 0, 1, 900), (10, 0, 1, "articles_articles", 1, 5, 80),
                    (10, 0, 1, "articles_articles", 2, 1, 70), (10, 0, 1, "articles_genes", 0, 77, None),
                    (11, 0, 1, "articles_articles", 0, 1, 999), (11, 0, 1, "articles_articles", 1, 6, 50)]


def test_self_hits_go_by_position(spark):
    kept = sorted((r.response_id, r.pos, r.to_id) for r in links.drop_self_hits(link_rows(spark))
                  .where(F.col("link_name") == "articles_articles").collect())
    assert kept == [(10, 1, 5), (10, 2, 1), (11, 1, 6)]


def test_links_by_id_takes_latest_response(spark):
    ids = spark.createDataFrame([(1,), (1,), (9,)], "id long")
    got = sorted((r.link_name, r.pos, r.to_id, r.score) for r in links.links_by_id(link_rows(spark), ids).collect())
    assert got == [("articles_articles", 0, 6, 50), ("articles_genes", 0, 77, None)]
    reached = sorted((r.link_name, r.to_id) for r in links.linked_set(link_rows(spark), ids).collect())
    assert reached == [("articles_articles", 1), ("articles_articles", 5), ("articles_articles", 6),
                       ("articles_genes", 77)]


def test_index_round_trip(spark, out_dir):
    lines = links.index_lines(link_rows(spark))
    got = sorted((r.link_name, r.line, r.score_line) for r in lines.collect())
    assert got == [("articles_articles", "1:6", "1:50"), ("articles_genes", "1:77", None)]
    write_link_index(lines, out_dir + "/idx")
    back = read_link_index(read_written_index(spark, out_dir + "/idx"))
    assert sorted(tuple(r) for r in back.collect()) == [
        ("articles_articles", 1, 0, 6, 50), ("articles_genes", 1, 0, 77, None)]


def test_read_index_rules(spark):
    lines = spark.createDataFrame([
        ("rel-1.idx", 1, "5:7,8,9\r"), ("rel-1.idx", 2, "6:"), ("rel-1.idx", 3, ""),
        ("rel-2.idx", 1, "5:9,8"), ("rel-1.sco", 1, "5:1,2,3"), ("rel-2.sco", 1, "5:4")],
        "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in read_link_index(lines).collect())
    assert got == [("rel", 5, 0, 9, 4), ("rel", 5, 1, 8, None), ("rel", 6, None, None, None)]


def test_closure_levels(spark):
    edges = spark.createDataFrame(
        [(1, "a", 0, 1, "a", "r"), (1, "a", 1, 2, "a", "r"), (2, "a", 0, 2, "a", "r"),
         (2, "a", 1, 3, "a", "r"), (3, "a", 0, 3, "a", "r"), (3, "a", 1, 1, "a", "r")],
        "from_id long, from_db string, pos int, to_id long, to_db string, link_name string")
    seeds = spark.createDataFrame([(1,)], "id long")
    got = sorted(tuple(r) for r in links.link_closure(edges, seeds, "r").collect())
    assert got == [(1, 0), (2, 1), (3, 2)]
    assert sorted(tuple(r) for r in links.link_closure(edges, seeds, "r", max_hops=1).collect()) == [(1, 0), (2, 1)]


def test_linkouts(spark):
    body = ("<eLinkResult><LinkSet><IdUrlList><IdUrlSet><Id>5</Id>"
            "<ObjUrl><Url>/entrez/x?a=1&amp;b=2</Url><LinkName>full</LinkName>"
            "<Provider><Name>Pub A</Name></Provider></ObjUrl>"
            "<ObjUrl><Url>http://y</Url><IconUrl>http://i</IconUrl></ObjUrl></IdUrlSet>"
            "<IdUrlSet><Id>6</Id></IdUrlSet></IdUrlList></LinkSet></eLinkResult>")
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), body)],
                               "response_id long, fetched_at timestamp, body string")
    got = sorted(tuple(r) for r in read_linkouts(df, "http://host").collect())
    assert got == [(1, 0, 5, "Pub A", "full", "http://host/entrez/x?a=1&b=2", ""),
                   (1, 1, 5, "", "", "http://y", "http://i")]
