"""Spans of years in which a term surged.

Each term is in one of two states a year: quiet, used at its overall rate, or
bursting, at twice that rate. The cheapest sequence of states, in terms of how
unlikely the year's counts are and how often a burst begins, tells its bursts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BURSTS = "term string, first_year int, last_year int, articles bigint, strength double"


def burst_years(quiet: np.ndarray, burst: np.ndarray, entry: float) -> np.ndarray:
    """Which years burst, from the costs of each term (row) and year (column) in both states.

    ``entry`` is the cost of beginning a burst. Of equally cheap sequences the
    one with the fewest burst years is taken.
    """
    terms, years = quiet.shape
    # Cost and number of burst years of the best sequence that ends in each state.
    cost = np.tile([0.0, np.inf], (terms, 1))
    count = np.zeros((terms, 2), np.int64)
    before = np.zeros((terms, years, 2), np.int8)
    for year in range(years):
        new_cost, new_count = np.empty_like(cost), np.empty_like(count)
        for state, own, change in ((0, quiet, 0.0), (1, burst, entry)):
            stay, come = cost[:, state], cost[:, 1 - state] + change
            moved = (come < stay) | ((come == stay) & (count[:, 1 - state] < count[:, state]))
            before[:, year, state] = np.where(moved, 1 - state, state)
            new_cost[:, state] = np.where(moved, come, stay) + own[:, year]
            new_count[:, state] = np.where(moved, count[:, 1 - state], count[:, state]) + state
        cost, count = new_cost, new_count
    state = ((cost[:, 1] < cost[:, 0]) | ((cost[:, 1] == cost[:, 0]) & (count[:, 1] < count[:, 0]))).astype(np.int8)
    found = np.zeros((terms, years), bool)
    for year in range(years - 1, -1, -1):
        found[:, year] = state == 1
        state = before[np.arange(terms), year, state]
    return found


def topic_bursts(year_stats: DataFrame, articles: DataFrame) -> DataFrame:
    """(term, first_year, last_year, articles, strength) of every burst of every term.

    ``year_stats`` are ``term_year_stats`` rows. ``articles`` sums the articles
    that hold the term over the burst, and ``strength`` is how much cheaper
    the burst is than quiet years. Terms that half of all articles hold cannot
    double, and have no bursts.
    """
    # One row per year of the corpus.
    per_year = dict(map(tuple, articles.groupBy("year").count().collect()))
    if not per_year:
        return articles.sparkSession.createDataFrame([], _BURSTS)
    first, years = min(per_year), max(per_year) - min(per_year) + 1
    held = np.array([per_year.get(first + i, 0) for i in range(years)], float)
    terms = (year_stats.where(F.col("term").isNotNull()).groupBy("term")
             .agg(F.sum("cf").alias("cf"), F.collect_list(F.when(F.col("df") > 0, F.struct("year", "df"))).alias("found"))
             .where(F.col("cf") > 0).select("term", "found.year", "found.df"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((len(batch), years))
            for row, (at, n) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                counts[row, np.array(at, int) - first] = n
            share = counts.sum(axis=1, keepdims=True) / held.sum()
            use = np.flatnonzero((share[:, 0] > 0) & (share[:, 0] < 0.5))
            counts, share = counts[use], share[use]
            quiet, burst = (-(counts * np.log(q) + (held - counts) * np.log1p(-q)) for q in (share, 2 * share))
            on = burst_years(quiet, burst, np.log(years))
            edge = np.diff(np.pad(on, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, begin = np.nonzero(edge == 1)
            end = np.nonzero(edge == -1)[1]
            gain = quiet - burst
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(use[row])), pa.array((begin + first).astype(np.int32)),
                 pa.array((end - 1 + first).astype(np.int32)),
                 pa.array([int(counts[r, a:b].sum()) for r, a, b in zip(row, begin, end)], pa.int64()),
                 pa.array([float(gain[r, a:b].sum()) for r, a, b in zip(row, begin, end)], pa.float64())],
                ["term", "first_year", "last_year", "articles", "strength"])

    return terms.mapInArrow(run, _BURSTS)
