"""Property tests: term statistics on generated abstracts, against plain Python."""

from __future__ import annotations

import collections

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.operators import terms

W = r"[\p{L}\p{M}\p{N}_]"
# Made-up vocabulary: plain words, capitals, accents, digits, stop words.
WORDS = ["bone", "cell", "Cell", "café", "caf", "p53", "the", "and", "zinc", "DNA", "gene", "genes", "ab"]
PIECES = st.lists(st.one_of(st.sampled_from(WORDS), st.sampled_from([" ", "-", ", ", ".", " ", "--", "_"])),
                  max_size=30).map("".join)


def brute(abstracts):
    cf, df = collections.Counter(), collections.Counter()
    for text in abstracts:
        for c in regex.findall(W + r"+(?:-" + W + r"+)*", text):
            if regex.fullmatch("[a-z]{3,}", c) and c not in STOP_WORDS:
                cf[c] += 1
    for text in abstracts:
        for t in set(regex.findall(W + "+", text)) & set(cf):
            df[t] += 1
    return cf, df


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PIECES, min_size=1, max_size=6))
def test_counts_match_python(spark, abstracts):
    arts = spark.createDataFrame([(i, 2000 + i % 3, a) for i, a in enumerate(abstracts)],
                                 "id bigint, year int, abstract string")
    cf, df = brute(abstracts)
    got = {r.term: (r.cf, r.df) for r in terms.corpus_terms(arts).collect()}
    assert got == {t: (cf[t], df[t]) for t in cf}
    rare = {r.term: r.rarity for r in terms.rarity_scores(terms.corpus_terms(arts)).collect()}
    for t in cf:
        x = float(cf[t])
        for _ in range(df[t]):
            x /= 2
        assert rare[t] == x


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from corpusforge.plans import queries
    seen = []
    for n in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            seen.append((sorted(map(tuple, queries.topic_trends(spark, sf_small).collect())),
                         sorted(map(tuple, queries.build_authorships(spark, sf_small).collect())),
                         sorted(map(tuple, queries.assign_batches(spark, sf_small).collect()))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1]
