"""Readers on rows with missing values (made-up rows): no failure, no invented rows."""

from __future__ import annotations

import datetime as dt

from corpusforge.sources.idlists import read_id_list
from corpusforge.sources.links import read_link_index, read_link_sets, read_linkouts
from corpusforge.sources.records import batch_audit, scan_article_records
from fixtures import F1_BODY_2


def test_null_values(spark):
    batches = spark.createDataFrame(
        [(1, None, None, dt.datetime(2025, 1, 1), 0, 5, None),
         (2, None, "articles", None, None, None, F1_BODY_2)],
        "batch_id long, search_term string, db string, fetched_at timestamp, retstart int, "
        "retmax int, body string")
    assert scan_article_records(batches).count() == 2
    audit = {r.batch_id: r for r in batch_audit(batches).collect()}
    assert audit[2].records == 2 and audit[2].short is None
    lines = spark.createDataFrame([("l", 1, None), ("l", 2, "5")], "list_name string, line_no long, line string")
    assert [r.is_valid for r in read_id_list(lines).orderBy("line_no").collect()] == [False, True]
    links = spark.createDataFrame([(1, None, None, None)],
                                  "response_id long, fetched_at timestamp, mode string, body string")
    assert read_link_sets(links).count() == 0
    assert read_linkouts(links.select("response_id", "fetched_at", "body"), "http://h").count() == 0
    idx = spark.createDataFrame([("r-1.idx", 1, None)], "file_name string, line_no long, line string")
    assert read_link_index(idx).count() == 0
