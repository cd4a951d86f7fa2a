"""Themes of articles on made-up subjects, and over a whole corpus."""

from __future__ import annotations

import random

from corpusforge.operators.themes import article_themes
from corpusforge.plans import queries

SUBJECTS = {"bone": "calcium bone fracture density skeleton mineral osteoblast marrow",
            "heart": "cardiac artery valve pressure rhythm ventricle stroke aorta",
            "plant": "leaf root photosynthesis seed pollen stem chlorophyll nectar"}


def test_subjects_become_themes(spark):
    rng = random.Random(2)
    rows, subject = [(900, None), (901, "the and 42")], {}
    for i in range(120):
        name = ("bone", "bone", "bone", "heart", "heart", "plant")[i % 6]
        subject[i] = name
        rows.append((i, " ".join(rng.choices(SUBJECTS[name].split(), k=12) + ["study", "results"])))
    got = {r["id"]: r for r in article_themes(spark.createDataFrame(rows, "id long, abstract string"), 3).collect()}
    assert len(got) == len(rows) and got[900]["theme"] is None is got[901]["theme_words"]
    assert {(subject[i], got[i]["theme"]) for i in subject} == {("bone", 1), ("heart", 2), ("plant", 3)}
    for i, name in subject.items():
        assert set(got[i]["theme_words"][:8]) == set(SUBJECTS[name].split())


def test_abstracts_without_words_have_no_theme(spark):
    rows = spark.createDataFrame([(1, ""), (2, None)], "id long, abstract string")
    assert sorted(map(tuple, article_themes(rows).collect())) == [(1, None, None), (2, None, None)]


def test_every_article_is_grouped(spark, sf_small):
    articles = {r["id"] for r in queries.extract_articles(spark, sf_small).select("id").collect()}
    rows = queries.article_themes(spark, sf_small).collect()
    assert {r["id"] for r in rows} == articles and len(rows) == len(articles)
    themes = {r["theme"] for r in rows} - {None}
    assert themes == set(range(1, len(themes) + 1)) and 1 < len(themes) <= 20
