"""Corpus term statistics: counts, document frequency, TF-IDF and rarity.

Definitions for a scope D (the corpus, or one year):

* ``cf(t)``: occurrences of candidate term t in D's abstracts, for kept
  terms (letters a-z only, at least 3, not a stop word);
* ``df(t)``: articles of D whose word tokens include t (a hyphenated
  candidate such as ``T-cell`` counts for ``cell`` here but not in cf);
* ``V``: number of kept terms, ``N``: number of articles (empty abstracts
  included);
* ``tf = cf / V``, ``idf = ln((N - 1) / (df + 1))``, ``rarity = cf * 0.5^df``.

``term_year_stats`` computes cf and df for every (year, term) in one pass:
each abstract is tokenized once, and one aggregation (combined map-side)
yields both counts. All scores derive from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.functions.tokens import (
    CANDIDATE_PATTERN, KEPT_TERM_PATTERN, STOP_WORDS, candidates, distinct_sorted, is_kept_term, word_tokens,
)
from corpusforge.operators.stats import top_k
from corpusforge.session import written


def extract_terms(articles: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Candidate term occurrences per article, minus stop words, case kept.

    ``seq`` numbers the remaining occurrences from 0 within the article.
    """
    stops = list(stop_words or ())
    terms = F.filter(candidates(F.col("abstract")), lambda c: ~c.isin(stops)) if stops \
        else candidates(F.col("abstract"))
    return (articles.select("id", "year", F.posexplode(terms).alias("seq", "term"))
            .select("id", "year", F.col("seq").cast("int"), "term"))


def filter_terms(terms: DataFrame, min_length: int = 3) -> DataFrame:
    """Keep terms made only of letters a-z, at least ``min_length`` long."""
    return terms.where(is_kept_term(F.col("term"), (), min_length))


def exclude_search_term(terms: DataFrame, search_term: str | Column) -> DataFrame:
    """Drop the term equal to the whole search string lower-cased in ASCII."""
    from corpusforge.functions.tokens import ascii_lower
    s = search_term if isinstance(search_term, Column) else F.lit(search_term)
    return terms.where(F.col("term") != ascii_lower(s))


def term_counts(kept_terms: DataFrame) -> DataFrame:
    """cf per distinct term."""
    return kept_terms.groupBy("term").agg(F.count(F.lit(1)).alias("cf"))


def term_occurrences(articles: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, year, term) where a counted term is one of the abstract's word tokens.

    An equi-join on the term instead of one regex per (abstract, term):
    linear in the number of tokens.
    """
    toks = (articles.select("id", "year", F.sort_array(word_tokens(F.col("abstract"))).alias("_words"))
            .select("id", "year", F.explode(distinct_sorted(F.col("_words"))).alias("term"))
            .where(F.col("term").rlike(KEPT_TERM_PATTERN)))
    return toks.join(counts.select("term"), "term", "left_semi").select("id", "year", "term")


def document_frequency(occurrences: DataFrame) -> DataFrame:
    """Articles containing each term."""
    return occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_year_stats(articles: DataFrame, stop_words=STOP_WORDS,
                    exclude: Column | None = None, by: tuple[str, ...] = (),
                    per_year: bool = True, mark_articles: bool = False, each: str | None = None) -> DataFrame:
    """(by..., year, term, cf, df) for every term token of every year.

    Rows with cf = 0 are kept (a term may be a word token of a year only
    inside hyphenated candidates) so that all-years df is the sum over years.
    ``exclude`` is a per-row term to drop (the lower-cased search string).
    With ``per_year`` false the year is left out of the grouping. With
    ``mark_articles`` every article also adds a row with a null term (cf and
    df 0), so the table shows every year that has articles, even those whose
    abstracts hold no kept term. ``each`` names a column of ``by`` that holds
    an array: the article counts for each of its elements.
    """
    year = ["year"] if per_year else []

    def unit(term: Column, c: int, d: int) -> Column:
        return F.struct(term.alias("term"), F.lit(c).alias("c"), F.lit(d).alias("d"))

    units = F.concat(F.transform(candidates(F.col("abstract")), lambda t: unit(t, 1, 0)),
                     F.transform(distinct_sorted(F.col("_words")), lambda t: unit(t, 0, 1)))
    if mark_articles:
        units = F.concat(units, F.array(unit(F.lit(None).cast("string"), 0, 0)))
    without = [] if exclude is None else [exclude.alias("_exclude")]
    # Terms are tested after they are rows, where the test is compiled.
    kept = is_kept_term(F.col("u.term"), stop_words, exclude=F.col("_exclude") if without else None)
    terms = (
        articles.select(*by, *year, *without, "abstract", F.sort_array(word_tokens(F.col("abstract"))).alias("_words"))
        .select(*by, *year, *[c for c in ("_exclude",) if without], F.explode(units).alias("u"))
        .where(F.col("u.term").isNull() | kept)
    )
    if each is not None:
        terms = terms.select(*[F.explode(c).alias(c) if c == each else c for c in by], *year, "u")
    return (
        terms.groupBy(*by, *year, F.col("u.term").alias("term"))
        .agg(F.sum("u.c").cast("bigint").alias("cf"), F.sum("u.d").cast("bigint").alias("df"))
    )


def corpus_terms(articles: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """(term, cf, df) over the whole corpus for every kept term (cf > 0).

    One tokenization and one aggregation on ``term``; partial aggregation
    runs before the shuffle, so a very common term costs one row per task.
    """
    return (term_year_stats(articles, stop_words, per_year=False)
            .where(F.col("cf") > 0))


def corpus_term_stats(year_stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., term, cf, df) over all years, for terms with cf > 0."""
    return (year_stats.groupBy(*by, "term")
            .agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))
            .where(F.col("cf") > 0))


def term_frequency(counts: DataFrame) -> DataFrame:
    """tf = cf / V with V the number of counted terms (a scalar subquery)."""
    v = counts.select(F.count(F.lit(1))).scalar()
    return counts.select("term", (F.col("cf") / v).alias("tf"))


def inverse_document_frequency(dfs: DataFrame, articles: DataFrame) -> DataFrame:
    """idf = ln((N - 1) / (df + 1)); null when N <= 1."""
    n = articles.select(F.count(F.lit(1))).scalar()
    idf = F.when(F.lit(n > 1), F.log((n - 1) / (F.col("df") + 1)))
    return dfs.select("term", idf.cast("double").alias("idf"))


def tfidf_scores(stats: DataFrame, articles: DataFrame) -> DataFrame:
    """(term, cf, df, tfidf) from corpus cf/df; tfidf is null when N <= 1."""
    v = stats.select(F.count(F.lit(1))).scalar()
    n = articles.select(F.count(F.lit(1))).scalar()
    tfidf = F.when(F.lit(n > 1), (F.col("cf") / v) * F.log((n - 1) / (F.col("df") + 1)))
    return stats.select("term", "cf", "df", tfidf.cast("double").alias("tfidf"))


def rarity(cf: Column, df: Column) -> Column:
    """cf halved once per containing article (underflows to 0 for huge df)."""
    return (cf * F.pow(F.lit(0.5), df)).cast("double")


def rarity_scores(stats: DataFrame) -> DataFrame:
    """(term, cf, df, rarity)."""
    return stats.select("term", "cf", "df", rarity(F.col("cf"), F.col("df")).alias("rarity"))


def top_tfidf_terms(scores: DataFrame, k: int = 25) -> DataFrame:
    """The k highest non-null TF-IDF scores, ties by term."""
    return (top_k(scores.where(F.col("tfidf").isNotNull()),
                  [F.desc("tfidf"), F.asc("term")], k).select("rank", "term", "tfidf"))


def top_rare_terms(scores: DataFrame, k: int = 25) -> DataFrame:
    """The k highest rarity scores, ties by term."""
    return top_k(scores, [F.desc("rarity"), F.asc("term")], k).select("rank", "term", "rarity")


def approx_document_frequency(articles: DataFrame, stop_words=STOP_WORDS, lg_config_k: int = 14) -> DataFrame:
    """Estimated df per term from mergeable HyperLogLog sketches of article ids.

    Each task builds one sketch per term and only sketches cross the
    shuffle. The sketches list exact hashes while a term is rare and switch
    to 2^lg_config_k registers (about 0.8% relative error at 14) when it is
    common, so small counts come out exact and large ones stay close.
    """
    units = F.concat(
        F.transform(candidates(F.col("abstract")),
                    lambda t: F.struct(t.alias("term"), F.lit(None).cast("bigint").alias("id"))),
        F.transform(word_tokens(F.col("abstract")), lambda t: F.struct(t.alias("term"), F.col("id").alias("id"))))
    # A term counts if it stands alone somewhere, and then wherever it is part of a hyphenated word too.
    return (articles.select(F.explode(units).alias("u")).where(is_kept_term(F.col("u.term"), stop_words))
            .groupBy("u.term").agg(F.max(F.col("u.id").isNull()).alias("_alone"),
                                   F.hll_sketch_agg("u.id", lg_config_k).alias("_s"))
            .where("_alone").select("term", F.hll_sketch_estimate("_s").cast("double").alias("df_estimate")))


#: A run of characters that are neither part of a term nor white space.
_BARRIER = r"[^\p{IsWhite_Space}\p{L}\p{M}\p{N}_]++"


def phrase_terms(articles: DataFrame, searches: DataFrame, stop_words=STOP_WORDS,
                 least: float = 10.83) -> DataFrame:
    """(phrase, occurrences, score): neighbouring terms that occur together more often than by chance.

    Two kept terms are neighbours with nothing but white space between them.
    The score is the log-likelihood ratio of the pair against independence; at
    10.83, chance explains one pair in a thousand. Pairs equal to a text of
    ``searches`` (search) count, but give no row.
    """
    pieces = F.regexp_extract_all(F.coalesce("abstract", F.lit("")), F.lit(f"{CANDIDATE_PATTERN}|{_BARRIER}"), 0)
    kept = F.transform(pieces, lambda t: F.when(is_kept_term(t, stop_words), t))
    neighbours = F.filter(F.arrays_zip(F.col("_t").alias("x"), F.slice("_t", 2, F.size("_t")).alias("y")),
                          lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    pairs = written(articles.select(kept.alias("_t")).where(F.size("_t") > 1).select(F.explode(neighbours).alias("p"))
                    .groupBy("p.x", "p.y").agg(F.count(F.lit(1)).alias("a")), "pairs")
    n = pairs.agg(F.sum("a")).first()[0] or 0
    table = (pairs.join(pairs.groupBy("x").agg(F.sum("a").alias("b")), "x")
             .join(pairs.groupBy("y").agg(F.sum("a").alias("c")), "y"))
    a, b, c = F.col("a"), F.col("b"), F.col("c")

    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / n
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (cell(a, b, c) + cell(b - a, b, n - c) + cell(c - a, n - b, c) + cell(n - b - c + a, n - b, n - c))
    exact = "decimal(38,0)"
    return (table.where(a.cast(exact) * F.lit(n) > b.cast(exact) * c)
            .select(F.concat_ws(" ", "x", "y").alias("phrase"), a.alias("occurrences"), score.alias("score"))
            .where(F.col("score") >= least)
            .join(searches.select(F.col("search").alias("phrase")).distinct(), "phrase", "left_anti"))
