"""Articles with similar abstracts, found without stored links.

An abstract is a vector of term weights: occurrences times inverse document
frequency. Requested articles are few, the corpus is not: requests are taken in
blocks, each an inverted index from terms to the requests that hold them, and
every task scores its own articles against the whole block. Only the best of
each batch of articles leave a task, so common terms cost no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.operators.terms import (
    corpus_terms, extract_terms, filter_terms, inverse_document_frequency,
)
from corpusforge.session import written

# Requests that are compared with the corpus at once.
BLOCK = 200


def term_vectors(articles: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """(id, terms, weights, length) of every article with a weight other than zero."""
    idf = inverse_document_frequency(corpus_terms(articles, stop_words), articles)
    counts = filter_terms(extract_terms(articles, stop_words)).groupBy("id", "term").agg(F.count(F.lit(1)).alias("n"))
    weights = counts.join(idf, "term").select("id", "term", (F.col("n") * F.col("idf")).alias("w")).where("w != 0")
    held = weights.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "w"))).alias("v"))
    return held.select("id", F.col("v.term").alias("terms"), F.col("v.w").alias("weights"),
                       F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, t: s + t["w"] * t["w"])).alias("length"))


def _best(vectors: DataFrame, requests: list, k: int) -> DataFrame:
    """(id, similar_id, score): at least the ``k`` articles most similar to each request."""
    index: dict[str, int] = {}
    for _, terms, _, _ in requests:
        for term in terms:
            index.setdefault(term, len(index))
    postings = np.zeros((len(index), len(requests)))
    for column, (_, terms, weights, length) in enumerate(requests):
        postings[[index[t] for t in terms], column] = np.array(weights) / length
    ids = np.array([r[0] for r in requests], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            scores = np.zeros((len(own), len(ids)))
            for row, (terms, weights, length) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                held = [(index[t], w) for t, w in zip(terms, weights) if t in index]
                if held:
                    at, w = zip(*held)
                    scores[row] = np.array(w) @ postings[list(at)] / length
            scores = np.round(scores, 9)
            scores[own[:, None] == ids] = 0
            # A score that k others exceed in this batch cannot be among the best.
            least = np.partition(scores, -k, axis=0)[-k] if len(own) > k else np.zeros(len(ids))
            row, column = np.nonzero((scores > 0) & (scores >= least))
            yield pa.RecordBatch.from_arrays([pa.array(ids[column]), pa.array(own[row]), pa.array(scores[row, column])],
                                             ["id", "similar_id", "score"])

    return vectors.mapInArrow(score, "id bigint, similar_id bigint, score double")


def similar_articles(articles: DataFrame, ids: DataFrame, k: int = 20, stop_words=STOP_WORDS) -> DataFrame:
    """(id, rank, similar_id, score): the ``k`` articles most similar to each of ``ids``.

    The score is the cosine of the term weights, rounded to nine decimals; only
    positive ones count, ties go to the smaller id. Requested ids that are no
    article or hold no weighted term give no rows.
    """
    vectors = written(term_vectors(articles, stop_words), "term-vectors")
    wanted = written(vectors.join(ids.select("id").distinct(), "id", "left_semi"), "requests")
    blocks = -(-wanted.count() // BLOCK)
    found = vectors.sparkSession.createDataFrame([], "id bigint, similar_id bigint, score double")
    for block in range(blocks):
        # A block holds about BLOCK requests, whatever the length of the list.
        requests = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if requests:
            found = found.union(_best(vectors, requests, k))
    best = Window.partitionBy("id").orderBy(F.desc("score"), "similar_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("id", "rank", "similar_id", "score"))
