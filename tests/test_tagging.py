"""Part-of-speech tags learned from the lexicon, checked on held-out words."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusforge.operators import tagging


def test_held_out_accuracy(spark, sf_mid):
    lexicon = spark.read.parquet(f"{sf_mid}/term_lexicon.parquet").distinct()
    held = F.pmod(F.xxhash64("term"), F.lit(5)) == 0
    train, test = lexicon.where(~held), lexicon.where(held)
    words = test.select("term").distinct()
    predicted = tagging.predict_tags(words, tagging.suffix_model(train), tagging.majority_tag(train))
    right = (predicted.join(test, ["term", "tag"], "left_semi").count())
    assert right / words.count() >= 0.85


def test_lexicon_words_keep_their_tag(spark):
    lexicon = spark.createDataFrame([("bone", "NN"), ("bone", "NN"), ("rapid", "JJ"), ("run", "VB"),
                                     ("run", "NN")], "term string, tag string")
    terms = spark.createDataFrame([("bone",), ("rapid",), ("run",), ("zone",)], "term string")
    got = {r.term: r.tag for r in tagging.tag_terms(terms, lexicon).collect()}
    assert got["bone"] == "NN" and got["rapid"] == "JJ" and got["run"] in ("VB", "NN")
    assert set(got) == {"bone", "rapid", "run", "zone"}


def test_user_tagger_runs_on_distinct_terms(spark):
    import pandas as pd
    arts = spark.createDataFrame([(1, 2020, "fibrosis fibrosis rapid"), (2, 2020, "fibrosis cells"),
                                  (3, 2021, "nothing")], "id bigint, year int, abstract string")

    def nouns_by_ending(words: pd.Series) -> pd.Series:
        return words.map(lambda w: "NN" if w.endswith(("osis", "s")) else "JJ")

    got = tagging.noun_term_rankings(arts, tagger=nouns_by_ending, k=5)
    terms = {(r.list, r.term) for r in got.collect()}
    assert terms == {("tfidf", "fibrosis"), ("tfidf", "cells"), ("rarity", "fibrosis"),
                     ("rarity", "cells")}
