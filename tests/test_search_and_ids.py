"""Search, id lists, batches and paging on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusforge.operators import batches, search
from corpusforge.sources.idlists import read_id_list


def small_corpus(spark):
    arts = spark.createDataFrame([
        (1, 2020, "Zinc uptake in BONE cells", "We saw T-cell growth.", "J"),
        (2, 2021, "Other", "Bone; zinc! mixed", "J"),
        (3, 2019, "Nothing", "", "K"),
    ], "id bigint, year int, title string, abstract string, journal string")
    kws = spark.createDataFrame([(3, "zinc uptake"), (3, "bone")], "article_id bigint, keyword string")
    return arts, kws


def ids(df):
    return sorted(r.id for r in df.collect())


def test_phrases_stay_within_one_field(spark):
    arts, kws = small_corpus(spark)
    assert ids(search.search_articles(arts, kws, all_of=["zinc uptake"])) == [1, 3]
    assert ids(search.search_articles(arts, kws, all_of=["bone zinc"])) == [2]
    assert ids(search.search_articles(arts, kws, all_of=["uptake bone"])) == []
    assert ids(search.search_articles(arts, kws, all_of=["T cell"])) == [1]
    assert ids(search.search_articles(arts, kws, any_of=["growth", "mixed"], none_of=["zinc"])) == []
    assert ids(search.search_articles(arts, kws, any_of=["growth", "nothing"])) == [1, 3]
    assert ids(search.search_articles(arts, kws, all_of=["--"])) == []


def test_search_tags_every_matching_term(spark):
    arts, kws = small_corpus(spark)
    got = sorted((r.id, r.search_term) for r in
                 search.articles_by_search(arts, kws, ["bone", "zinc uptake", "absent"]).collect())
    assert got == [(1, "bone"), (1, "zinc uptake"), (2, "bone"), (3, "bone"), (3, "zinc uptake")]


def test_paging(spark):
    arts, _ = small_corpus(spark)
    page = [(r.position, r.id) for r in search.page_results(arts, None, 1, 5).collect()]
    assert page == [(2, 1), (3, 3)]
    assert search.page_results(arts, None, 10, 5).count() == 0


def test_id_list_rules(spark):
    # Lines as a user might type them (made up).
    lines = spark.createDataFrame([
        ("l", 1, "123"), ("l", 2, "123\r"), ("l", 3, " 5"), ("l", 4, "A12"), ("l", 5, "1-2"),
        ("l", 6, ""), ("l", 7, "99999999999999999999"), ("l", 8, "7\r\r")],
        "list_name string, line_no long, line string")
    got = [(r.line_no, r.value, r.id, r.is_valid) for r in read_id_list(lines).orderBy("line_no").collect()]
    assert got == [(1, "123", 123, True), (2, "123", 123, True), (3, " 5", None, False),
                   (4, "A12", None, False), (5, "1-2", None, False), (6, "", None, False),
                   (7, "99999999999999999999", None, False), (8, "7\r", None, False)]


def test_batches_and_audit(spark):
    ids_df = spark.createDataFrame([(i,) for i in [9, 3, 3, 7, 1, 12]], "id long")
    got = [tuple(r) for r in batches.assign_batches(ids_df, 2).orderBy("n").collect()]
    assert got == [(1, 1, 0, 1, 3), (3, 2, 0, 1, 3), (7, 3, 1, 7, 9), (9, 4, 1, 7, 9), (12, 5, 2, 12, 12)]
    delivered = spark.createDataFrame([(1,), (3,), (9,)], "id long")
    audit = [tuple(r) for r in batches.audit_batches(batches.assign_batches(ids_df, 2), delivered)
             .orderBy("batch").collect()]
    assert audit == [(0, 2, 2, True), (1, 2, 1, False), (2, 1, 0, False)]


def test_summaries(spark):
    arts, _ = small_corpus(spark)
    pairs = spark.createDataFrame([(1, "b x", 1, 2020), (2, "a y", 1, 2020), (1, "b x", 1, 2020)],
                                  "author_id long, name string, article_id long, year int")
    want = spark.createDataFrame([(1,), (3,), (8,)], "id long")
    got = sorted(tuple(r) for r in search.summarize_records(arts, pairs, want).collect())
    assert got == [(1, "Zinc uptake in BONE cells", "J", 2020, "a y, b x, b x", 3),
                   (3, "Nothing", "K", 2019, "", 0)]
    stale = search.find_stale_ids(want.withColumn("list_name", F.lit("l")), arts)
    assert [tuple(r) for r in stale.collect()] == [("l", 8)]


def test_saving_a_set_again_supersedes_only_it(spark, out_dir):
    from corpusforge.sources.sinks import load_id_set, save_id_set
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "list_name string, id long")
    sizes = {r.set_name: r.size for r in save_id_set(first, out_dir + "/s").collect()}
    assert sizes == {"a": 2, "b": 1}
    save_id_set(spark.createDataFrame([("a", 9)], "list_name string, id long"), out_dir + "/s")
    got = sorted(tuple(r) for r in load_id_set(spark, out_dir + "/s").collect())
    assert got == [("a", "articles", 9), ("b", "articles", 5)]
    assert [r.id for r in load_id_set(spark, out_dir + "/s", "b").collect()] == [5]
