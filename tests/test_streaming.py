"""Incremental ingestion and arrival counts over files that arrive one by one."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from corpusforge.streaming import incremental
from fixtures import F1_BODY_1, F1_BODY_2, f1_batches

SCHEMA = ("batch_id long, search_term string, db string, fetched_at timestamp, "
          "retstart int, retmax int, body string")


def drop_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_upserts_newest_version_and_resumes(spark, out_dir):
    src, state = out_dir + "/in", out_dir + "/state"
    rows = f1_batches(spark).collect()
    drop_file(spark, src, "a", [tuple(rows[0])])
    first = incremental.ingest_incremental(spark, src, state, 2026)
    assert sorted(r.id for r in first.articles.collect()) == [10, 30]
    ids_before = {r.name: r.author_id for r in first.corpus.authors.collect()}

    drop_file(spark, src, "b", [tuple(rows[1])])
    # A revised record (higher version) of article 30 arriving earlier in time.
    revised = F1_BODY_1.replace('<PMID Version="1">30', '<PMID Version="2">30').replace(
        "Role of <i>zinc</i> in bone", "Revised")
    drop_file(spark, src, "c", [(5, "bone", "articles", dt.datetime(2024, 12, 1), 0, 2, revised)])
    live = incremental.ingest_incremental(spark, src, state, 2026)
    titles = {r.id: r.title for r in live.articles.collect()}
    assert titles == {10: "Second", 20: "Third", 30: "Revised", 40: "No abstract, date or author"}
    ids_after = {r.name: r.author_id for r in live.corpus.authors.collect()}
    assert all(ids_after[n] == i for n, i in ids_before.items())
    assert sorted(ids_after.values()) == list(range(1, len(ids_after) + 1))

    again = incremental.ingest_incremental(spark, src, state, 2026)
    assert sorted(map(tuple, again.articles.collect())) == sorted(map(tuple, live.articles.collect()))
    keywords = sorted(r.keyword for r in again.corpus.keywords.collect())
    assert keywords == ["Ca2+ flux", "Zinc", "Zinc"]


def test_arrivals_by_day(spark, out_dir):
    src = out_dir + "/in"
    late_copy = F1_BODY_2.replace("<PMID>40</PMID>", "<PMID>41</PMID>")
    drop_file(spark, src, "a", [(1, "t", "articles", dt.datetime(2025, 1, 2, 10), 0, 2, F1_BODY_1)])
    drop_file(spark, src, "b", [(2, "t", "articles", dt.datetime(2025, 1, 1, 9), 0, 3, late_copy),
                                (3, "t", "articles", dt.datetime(2025, 1, 2, 11), 0, 3, F1_BODY_2)])
    got = sorted(tuple(r) for r in incremental.arrivals_by_day(spark, src, out_dir + "/s").collect())
    assert got == [(dt.date(2025, 1, 1), 1, 2, 0, 2), (dt.date(2025, 1, 2), 2, 4, 0, 3)]


def test_table_stored_as_a_folder_gives_the_same_rows(spark, sf_mid, out_dir):
    from corpusforge.plans import queries
    whole = f"{sf_mid}/record_batches.parquet"
    spark.read.parquet(whole).repartition(3).write.parquet(f"{out_dir}/record_batches.parquet")
    for query in (queries.ingest_corpus_incremental, queries.download_arrivals_by_day):
        one, parts = (sorted(map(tuple, query(spark, d).collect())) for d in (sf_mid, out_dir))
        assert one and one == parts


def test_a_repeated_append_changes_nothing(spark, out_dir):
    src, state = out_dir + "/in", out_dir + "/state"
    drop_file(spark, src, "a", [tuple(r) for r in f1_batches(spark).collect()])
    live = incremental.ingest_incremental(spark, src, state, 2026)
    before = [sorted(map(tuple, t.collect())) for t in live.corpus.tables().values()]
    # What a micro-batch does again when the job stopped before it was recorded.
    incremental._ingest_micro_batch(state, 2026)(spark.read.parquet(src + "/a"), 0)
    after = incremental.read_live_corpus(spark, state).corpus.tables().values()
    assert before == [sorted(map(tuple, t.collect())) for t in after]


def test_streams_read_exactly_the_given_files(spark, out_dir):
    row = (1, "t", "articles", dt.datetime(2025, 1, 2, 10), 0, 2, F1_BODY_1)
    copy = (2, "t", "articles", dt.datetime(2025, 1, 2, 10), 0, 2, F1_BODY_1)
    for name, held in (("table", row), ("table/below", copy)):
        drop_file(spark, out_dir, name + "-made", [held])
        part = next(Path(out_dir, name + "-made").glob("*.parquet"))
        Path(out_dir, name).mkdir(exist_ok=True)
        # A part file may have any name, and a folder below may hold another of the same name.
        Path(out_dir, name, "part [1]").write_bytes(part.read_bytes())

    def received(source, state):
        return [r.batches for r in incremental.arrivals_by_day(spark, source, f"{out_dir}/{state}").collect()]

    assert received(f"{out_dir}/table", "a") == [2]
    assert received(f"{out_dir}/table/part [1]", "b") == [1]
