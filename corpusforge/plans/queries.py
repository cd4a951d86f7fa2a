"""Named queries over a folder of input tables.

Every function here takes ``(spark, data_dir)`` and returns a DataFrame
with the documented columns. Each reads the raw input tables of
``data_dir`` (``record_batches``, ``link_sets``, ``index_lines``,
``linkout_sets``, ``id_lines``, ``link_catalog``, ``term_lexicon``) and
runs the library's operators over all of them. Parameters a caller would
normally pass are fixed at the documented defaults below; where a query
needs a search term or an ID list it takes the main search of the
downloads or the first uploaded list. Queries that write (reports, index
files, XML documents, corpus tables) write to a fresh folder under the
session's work folder (see ``corpusforge.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.functions.xmltext import ARTICLE_SCHEMA, SEARCH_SCHEMA
from corpusforge.operators import batches as bat
from corpusforge.operators import bursts as bst
from corpusforge.operators import citations as cit
from corpusforge.operators import coauthors as coa
from corpusforge.operators import corpus as cor
from corpusforge.operators import links as lnk
from corpusforge.operators import parse as prs
from corpusforge.operators import search as srch
from corpusforge.operators import searchindex as idx
from corpusforge.operators import similar as sim
from corpusforge.operators import stats as sta
from corpusforge.operators import tagging as tag
from corpusforge.operators import terms as trm
from corpusforge.operators import themes as thm
from corpusforge.operators import trends as trd
from corpusforge.plans import jobs
from corpusforge.plans.inputs import (
    DEFAULT_YEAR, load_articles, load_corpus, load_downloads, load_id_list, load_links,
    load_searchable, main_search,
    normalized_search, requested_ids,
)
from corpusforge.session import new_output_dir, settled, written
from corpusforge.sources import records as rec
from corpusforge.sources.links import read_link_index as parse_link_index
from corpusforge.sources.links import read_linkouts as parse_linkouts
from corpusforge.sources.sinks import load_id_set, save_id_set as store_id_set
from corpusforge.sources.sinks import has_partitions, write_download_files
from corpusforge.sources.tables import load_table, table_path
from corpusforge.streaming import alerts, incremental

# Documented defaults of the queries.
BATCH_SIZE = 500
TOP_AUTHORS = 10
TOP_TERMS = 25
TOP_TOPICS = 30
# Relation of similar articles: scored, within one database.
SIMILAR_LINK = "articles_articles"
# Host that relative ``/entrez`` links of the external-link service resolve against.
LINKOUT_BASE_URL = "http://www.ncbi.nlm.nih.gov"
# Date filter: publication history date and an inclusive range.
DATE_TYPE = "pubmed"
DATE_FROM, DATE_TO = "2015-01-01", "2020-12-31"
# Link names leaving the article database that mention genes.
LINK_NAME_DB, LINK_NAME_PATTERN = "articles", "genes"
PAGE_START, PAGE_SIZE = 0, 20


def _articles(spark, data_dir):
    return load_articles(spark, data_dir)


def _search(spark, data_dir):
    return main_search(load_table(spark, data_dir, "record_batches"))


def _hits(articles: DataFrame, keywords: DataFrame, term: str | None) -> DataFrame:
    return srch.search_articles(articles, keywords, all_of=[term] if term else [])


def _pairs(corpus: cor.Corpus) -> DataFrame:
    return sta.author_articles(corpus)


def _kept_terms(articles: DataFrame) -> DataFrame:
    return trm.filter_terms(trm.extract_terms(articles, STOP_WORDS))


def _term_counts(articles: DataFrame) -> DataFrame:
    return trm.term_counts(_kept_terms(articles))


def _occurrences(articles: DataFrame) -> DataFrame:
    return trm.term_occurrences(articles, _term_counts(articles))


# --- Sources -----------------------------------------------------------------

def scan_article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PubmedArticle of every body, complete or cut off."""
    return load_downloads(spark, data_dir).records.select(
        "batch_id", "position", "fetched_at", "complete", "xml")


def merge_article_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records without vernacular titles, written as merged documents."""
    merged, _ = jobs.merge_article_batches(load_downloads(spark, data_dir),
                                           new_output_dir(spark, "merged"), BATCH_SIZE)
    return merged


def read_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded ID line with its value, id and whether it is a valid article id."""
    return load_id_list(spark, data_dir)


def read_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link of every saved link response: source, relation, position, target, score."""
    return load_links(spark, data_dir).drop("fetched_at")


def read_link_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source and target position of the saved index files, scores paired by position."""
    return parse_link_index(load_table(spark, data_dir, "index_lines"))


def read_linkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per external resource of every external-link response, relative URLs made absolute."""
    return parse_linkouts(load_table(spark, data_dir, "linkout_sets"), LINKOUT_BASE_URL)


# --- Record fields -------------------------------------------------------------

def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, year, title, abstract and journal of every complete record."""
    return prs.extract_articles(load_downloads(spark, data_dir, ARTICLE_SCHEMA).parsed, DEFAULT_YEAR)


def resolve_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication year of every complete record, and whether the default year was used."""
    return prs.resolve_year(load_downloads(spark, data_dir, ARTICLE_SCHEMA).parsed, DEFAULT_YEAR)


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author keywords then subject headings of every complete record, in order."""
    return prs.extract_keywords(load_downloads(spark, data_dir, SEARCH_SCHEMA).parsed)


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author list of every complete record in order, affiliations joined."""
    return prs.extract_authors(load_downloads(spark, data_dir).parsed)


# --- Corpus tables -------------------------------------------------------------

def _mentions(spark, data_dir):
    dl = load_downloads(spark, data_dir)
    return cor.author_mentions(prs.extract_authors(dl.kept, keep=("fetched_at",)))


def author_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions that count as authors (a usable fore name), with the name they go by."""
    return _mentions(spark, data_dir).select(
        "batch_id", "position", "author_pos", "article_id", "name", "affiliation")


def dedupe_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact author name with the affiliation and place of its first mention."""
    return cor.dedupe_authors(_mentions(spark, data_dir))


def assign_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The authors table: dense ids from 1 in order of first mention."""
    return load_corpus(spark, data_dir)[1].authors


def build_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The authorships table: one (author_id, article_id) row per counted mention."""
    return load_corpus(spark, data_dir)[1].authorships


def build_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keywords table: keywords and subject headings of the kept records, repeats kept."""
    return load_searchable(spark, data_dir)[2]


def check_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules checked on tables built from all complete records, repeats included."""
    dl = load_downloads(spark, data_dir)
    return cor.check_corpus(cor.build_corpus(dl.parsed, DEFAULT_YEAR))


def write_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four corpus tables in a new folder; one row per table with its row count."""
    from corpusforge.sources.sinks import write_corpus as store
    return store(load_corpus(spark, data_dir)[1], new_output_dir(spark, "corpus"))


def ingest_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloads into stored corpus tables and return the stored articles."""
    result = jobs.ingest_corpus(load_downloads(spark, data_dir), new_output_dir(spark, "corpus"))
    return result.corpus.articles.select(*cor.ARTICLE_COLUMNS)


# --- Author and year statistics ------------------------------------------------

def author_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every authorship with the author's name and the article's year."""
    return _pairs(load_corpus(spark, data_dir)[1])


def author_publication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorship rows per author (a double listing counts twice)."""
    return sta.author_publication_counts(_pairs(load_corpus(spark, data_dir)[1]))


def publications_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per publication year; years without articles are absent."""
    return sta.publications_per_year(_articles(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most productive authors, ranked, ties by name."""
    pairs = _pairs(load_corpus(spark, data_dir)[1])
    return sta.top_authors(sta.author_publication_counts(pairs), TOP_AUTHORS)


def author_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the author ranking and yearly counts as reports; return the ranking."""
    ranking, _ = jobs.author_statistics(load_corpus(spark, data_dir)[1],
                                        new_output_dir(spark, "author-stats"), TOP_AUTHORS)
    return ranking


def approx_distinct_authors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per year from mergeable sketches."""
    return sta.approx_distinct_authors_per_year(_pairs(load_corpus(spark, data_dir)[1]))


# --- Terms ---------------------------------------------------------------------

def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate term occurrences of every abstract, minus stop words, numbered per article."""
    return trm.extract_terms(_articles(spark, data_dir), STOP_WORDS)


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate terms made only of at least three letters a-z."""
    return _kept_terms(_articles(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus frequency of every kept term."""
    return _term_counts(_articles(spark, data_dir))


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(article, term) pairs where the kept term is a word token of the abstract."""
    return _occurrences(_articles(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of abstracts holding each kept term as a whole word."""
    return trm.corpus_terms(_articles(spark, data_dir), STOP_WORDS).select("term", "df")


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated document frequency of every kept term from mergeable sketches."""
    return trm.approx_document_frequency(_articles(spark, data_dir), STOP_WORDS)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus count of every kept term divided by the vocabulary size."""
    return trm.term_frequency(_term_counts(_articles(spark, data_dir)))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln((N - 1) / (df + 1)) per kept term; null for a corpus of one article."""
    articles = _articles(spark, data_dir)
    return trm.inverse_document_frequency(
        trm.corpus_terms(articles, STOP_WORDS).select("term", "df"), articles)


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-level TF-IDF of every kept term, with its counts."""
    articles = _articles(spark, data_dir)
    return trm.tfidf_scores(settled(trm.corpus_terms(articles, STOP_WORDS)), articles)


def rarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity of every kept term: its count halved once per abstract holding it."""
    return trm.rarity_scores(trm.corpus_terms(_articles(spark, data_dir), STOP_WORDS))


def top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 terms with the highest TF-IDF."""
    return trm.top_tfidf_terms(tfidf_scores(spark, data_dir), TOP_TERMS)


def top_rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 terms with the highest rarity."""
    return trm.top_rare_terms(rarity_scores(spark, data_dir), TOP_TERMS)


def term_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both 25-term rankings as one report and return them."""
    return jobs.term_ranking_report(_articles(spark, data_dir),
                                    new_output_dir(spark, "term-rankings"), STOP_WORDS, TOP_TERMS)


def tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech tag of every kept term, learned from the lexicon."""
    lexicon = load_table(spark, data_dir, "term_lexicon")
    return tag.tag_terms(_term_counts(_articles(spark, data_dir)), lexicon)


def noun_term_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF and rarity rankings of the kept terms tagged as nouns."""
    lexicon = load_table(spark, data_dir, "term_lexicon")
    return tag.noun_term_rankings(_articles(spark, data_dir), lexicon, STOP_WORDS, TOP_TERMS)


# --- Topic trends --------------------------------------------------------------

def exclude_search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept term occurrences without the term equal to the main search."""
    return trm.exclude_search_term(_kept_terms(_articles(spark, data_dir)),
                                   _search(spark, data_dir) or "")


def yearly_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rarity of every kept term per year and over all years."""
    return trd.yearly_term_scores(_articles(spark, data_dir), _search(spark, data_dir), STOP_WORDS)


def year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last publication year of the corpus."""
    return trd.year_span(_articles(spark, data_dir))


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 terms with the highest all-years rarity, main search excluded."""
    scores = trd.yearly_term_scores(_articles(spark, data_dir), _search(spark, data_dir), STOP_WORDS)
    return trd.top_topics(scores, TOP_TOPICS)


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rarity of the top 30 topics over every year of the span, 0.0 when absent."""
    return trd.topic_trends(_articles(spark, data_dir), _search(spark, data_dir), TOP_TOPICS)


def write_trends_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic trends as a key,value,date CSV; return the rows with line numbers."""
    ranked = trd.topic_trends_ranked(_articles(spark, data_dir), _search(spark, data_dir), TOP_TOPICS)
    jobs.write_trends_csv(ranked, new_output_dir(spark, "trends") + "/trends")
    return jobs.trend_lines(ranked)


def topic_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic trend CSV and return its rows."""
    return jobs.topic_trends_report(_articles(spark, data_dir), _search(spark, data_dir),
                                    new_output_dir(spark, "trends"), TOP_TOPICS)


def search_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic trends of the sub-corpus of every stored search, each in turn."""
    batches = load_table(spark, data_dir, "record_batches")
    searches = batches.select(normalized_search(F.col("search_term")).alias("search_term")).distinct()
    _, articles, keywords = load_searchable(spark, data_dir)
    return trd.search_topic_trends(articles, keywords, searches, TOP_TOPICS)


def trends_by_download_search(spark: SparkSession, data_dir: str) -> DataFrame:
    dl = load_downloads(spark, data_dir, ARTICLE_SCHEMA)
    return trd.trends_by_download_search(dl.parsed, DEFAULT_YEAR, TOP_TOPICS)


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports as tab-separated datasets; one row per report with its size."""
    from corpusforge.sources.sinks import write_reports as store
    return store(jobs.report_tables(load_corpus(spark, data_dir)[1], STOP_WORDS),
                 new_output_dir(spark, "reports"))


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads to stored corpus, reports and trends; one row per output with its size."""
    dl = load_downloads(spark, data_dir)
    return jobs.full_analysis(dl, new_output_dir(spark, "analysis"), main_search(dl.batches))


# --- Search and selection --------------------------------------------------------

def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the articles matching the main search in title, abstract or a keyword."""
    _, articles, keywords = load_searchable(spark, data_dir)
    return _hits(articles, keywords, _search(spark, data_dir))


def hits_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles matching the main search in every collection downloaded from."""
    dl = load_downloads(spark, data_dir, SEARCH_SCHEMA)
    term = main_search(dl.batches)
    return srch.hits_per_collection(
        srch.record_fields(dl.parsed, DEFAULT_YEAR),
        dl.batches.select(F.col("db").alias("collection")),
        all_of=[term] if term else [])


def filter_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose pubmed history date lies in the documented date range."""
    dl = load_downloads(spark, data_dir, ARTICLE_SCHEMA)
    return srch.filter_by_date(prs.history_dates(dl.kept, DATE_TYPE), DATE_FROM, DATE_TO)


def summarize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, journal, year and sorted authors of every requested article."""
    _, corpus = load_corpus(spark, data_dir)
    ids = requested_ids(load_id_list(spark, data_dir))
    return srch.summarize_records(corpus.articles, _pairs(corpus), ids)


def fetch_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored record of every requested article id."""
    return _requested_records(spark, data_dir)


def _requested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, xml) of the requested ids; only their records are compared for repeats."""
    ids = requested_ids(load_id_list(spark, data_dir))
    parsed = load_downloads(spark, data_dir).parsed.join(ids, "id", "left_semi")
    return srch.fetch_by_ids(cor.keep_first_records(parsed), ids)


def find_stale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids that match no article."""
    ids = load_id_list(spark, data_dir).where(F.col("is_valid"))
    return srch.find_stale_ids(ids, _articles(spark, data_dir))


def page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of articles, newest year first, ties by id."""
    return srch.page_results(_articles(spark, data_dir), None, PAGE_START, PAGE_SIZE)


def save_id_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid ids of every list as a named set, report the sizes, read the sets back."""
    location = new_output_dir(spark, "id-sets")
    sizes = store_id_set(load_id_list(spark, data_dir).where(F.col("is_valid")), location)
    sizes.write.parquet(f"{location}/_sizes")
    return load_id_set(spark, location)


def id_list_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every uploaded line (ok, stale or invalid); saves the valid ids."""
    status, _ = jobs.id_list_upload(load_id_list(spark, data_dir), _articles(spark, data_dir),
                                    new_output_dir(spark, "id-sets"))
    return status


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested ids in batches of 500, in id order."""
    return bat.assign_batches(requested_ids(load_id_list(spark, data_dir)), BATCH_SIZE)


def audit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested against delivered records per batch of 500 ids."""
    assigned = bat.assign_batches(requested_ids(load_id_list(spark, data_dir)), BATCH_SIZE)
    return bat.audit_batches(assigned, _articles(spark, data_dir))


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested records as XML documents of 500; one row per exported record."""
    return jobs.export_records(_requested_records(spark, data_dir), new_output_dir(spark, "export"), BATCH_SIZE)


def search_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records matching the main search as XML documents of 500; one row per document."""
    dl, articles, keywords = load_searchable(spark, data_dir)
    term = main_search(dl.batches)
    return jobs.search_and_export(dl.parsed, articles, keywords, new_output_dir(spark, "export"),
                                  all_of=[term] if term else [], size=BATCH_SIZE)


# --- Links ---------------------------------------------------------------------

def select_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of the similar-articles relation."""
    return lnk.select_links(load_links(spark, data_dir), SIMILAR_LINK).select(
        "response_id", "set_pos", "from_id", "link_name", "to_db", "pos", "to_id", "score")


def drop_self_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links without the first target of each list within one database."""
    return lnk.drop_self_hits(load_links(spark, data_dir)).select(*lnk.LINK_COLUMNS)


def links_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hop from every requested id, latest response per source, renumbered."""
    ids = requested_ids(load_id_list(spark, data_dir))
    return lnk.links_by_id(load_links(spark, data_dir), ids)


def linked_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct targets reached in one hop from the requested ids, per relation."""
    ids = requested_ids(load_id_list(spark, data_dir))
    return lnk.linked_set(load_links(spark, data_dir), ids)


def filter_links_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-article targets of every source that match the main search, in order."""
    _, articles, keywords = load_searchable(spark, data_dir)
    hop = lnk.links_by_id(load_links(spark, data_dir), None, SIMILAR_LINK)
    return lnk.filter_links_by_search(hop, _hits(articles, keywords, _search(spark, data_dir)))


def linkouts_for_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """External resources of the requested ids."""
    ids = requested_ids(load_id_list(spark, data_dir))
    return lnk.linkouts_for_ids(read_linkouts(spark, data_dir), ids)


def linkout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """External resources of the requested ids, one row per resource."""
    ids = requested_ids(load_id_list(spark, data_dir))
    return jobs.linkout_report(read_linkouts(spark, data_dir), ids)


def union_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct targets over all link lists."""
    return lnk.union_link_targets(load_links(spark, data_dir))


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct targets per relation reached from the requested ids."""
    ids = requested_ids(load_id_list(spark, data_dir))
    return lnk.link_report(lnk.linked_set(load_links(spark, data_dir), ids))


def list_link_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations leaving the article database whose name mentions genes."""
    catalog = load_table(spark, data_dir, "link_catalog")
    return lnk.list_link_names(catalog, load_links(spark, data_dir), LINK_NAME_DB, LINK_NAME_PATTERN)


def write_link_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write id:targets and id:scores index lines per relation; return the lines."""
    from corpusforge.sources.sinks import write_link_index as store
    lines = lnk.index_lines(load_links(spark, data_dir))
    store(lines, new_output_dir(spark, "link-index"))
    return lines


def link_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index files and return the target and score lists per source."""
    return jobs.link_index_build(load_links(spark, data_dir), new_output_dir(spark, "link-index"))


def link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article reachable from the requested ids over similar-article links, with hops."""
    seeds = requested_ids(load_id_list(spark, data_dir))
    return lnk.link_closure(load_links(spark, data_dir), seeds, SIMILAR_LINK)


def related_article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the articles linked as similar to the requested ids."""
    _, corpus = load_corpus(spark, data_dir)
    ids = requested_ids(load_id_list(spark, data_dir))
    targets = (lnk.linked_set(load_links(spark, data_dir), ids, SIMILAR_LINK)
               .select(F.col("to_id").alias("id")))
    return srch.summarize_records(corpus.articles, _pairs(corpus), targets)


# --- Downloads as they arrive ----------------------------------------------------

def download_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received against requested, cut-off bodies and book records per batch."""
    return rec.batch_audit(load_table(spark, data_dir, "record_batches"))


def download_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches, records, cut-off records and new article ids per day of arrival."""
    return incremental.arrivals_by_day(spark, f"{data_dir.rstrip('/')}/record_batches.parquet",
                                       new_output_dir(spark, "arrivals"))


def ingest_corpus_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles after streaming every batch in, newest PMID version of each id."""
    out = incremental.ingest_incremental(spark, f"{data_dir.rstrip('/')}/record_batches.parquet",
                                         new_output_dir(spark, "live-corpus"), DEFAULT_YEAR)
    return out.articles.select(*cor.ARTICLE_COLUMNS)


# --- Reports by year, provider and date --------------------------------------------

def author_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications per year of each of the ten most productive authors, empty years included."""
    corpus = load_corpus(spark, data_dir)[1]
    return sta.author_year_series(settled(sta.author_articles(corpus)),
                                  trd.year_span(corpus.articles), 10)


def provider_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """External resources of every uploaded list, counted per provider and link name."""
    return lnk.provider_report(read_linkouts(spark, data_dir),
                               load_id_list(spark, data_dir).where(F.col("is_valid")))


def dated_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that match each stored search and whose pubmed date lies in 2010 to 2020."""
    dl, articles, keywords = load_searchable(spark, data_dir)
    searches = dl.batches.select(normalized_search(F.col("search_term")).alias("search")).distinct()
    dates = load_downloads(spark, data_dir, ARTICLE_SCHEMA).kept
    dated = srch.filter_by_date(prs.history_dates(dates, DATE_TYPE), "2010-01-01", "2020-12-31")
    return srch.dated_search(articles, keywords, searches.withColumnRenamed("search", "search_term"), dated)


# --- Raw downloads and revisions -----------------------------------------------

def scan_download_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article record of the downloads, joined into one file per search and collection."""
    path = new_output_dir(spark, "downloads")
    files = write_download_files(load_table(spark, data_dir, "record_batches"), path)
    if not has_partitions(spark, path, "download"):
        return spark.createDataFrame([], "search_term string, db string, position bigint, complete boolean, xml string")
    return (rec.read_download_files(spark, path, keys=("download",)).join(files, "download")
            .select("search_term", "db", "position", "complete", "xml"))


def revised_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in which the newest record of an article differs from its first one."""
    return cor.revised_articles(load_downloads(spark, data_dir, ARTICLE_SCHEMA).parsed, DEFAULT_YEAR)


# --- Citations -------------------------------------------------------------------

def citation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every article that cites or is cited."""
    return cit.citation_ranking(load_links(spark, data_dir))


def journal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year impact factor of every journal and year."""
    return cit.journal_impact(settled(_articles(spark, data_dir).select("id", "year", "journal")),
                              cit.citations(load_links(spark, data_dir)))


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, citations and h-index of every author."""
    return cit.author_impact(_mentions(spark, data_dir), cit.cited_by(cit.citations(load_links(spark, data_dir))))


# --- Authors together --------------------------------------------------------------

def coauthor_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two authors who share an article, with the number of articles they share."""
    return coa.coauthor_network(_mentions(spark, data_dir))


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles under each author name, grouped by the person who probably wrote them."""
    return coa.author_identities(written(_mentions(spark, data_dir).select("article_id", "name", "affiliation"),
                                         "mentions"))


def country_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per country and year, and how many of them name another country too."""
    return sta.country_output(load_downloads(spark, data_dir).kept, DEFAULT_YEAR)


# --- Words of the corpus -----------------------------------------------------------

def _searches(spark, data_dir):
    return load_table(spark, data_dir, "record_batches").select(
        normalized_search(F.col("search_term")).alias("search")).distinct()


def _searchable(spark, data_dir):
    return srch.record_fields(load_downloads(spark, data_dir, SEARCH_SCHEMA).kept, DEFAULT_YEAR).drop("collection")


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 articles with the most similar abstracts for each id of the first uploaded list."""
    return sim.similar_articles(settled(_articles(spark, data_dir).select("id", "year", "abstract")),
                                requested_ids(load_id_list(spark, data_dir)))


def article_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The theme of every article, one of 20 at most, with the theme's typical words."""
    return thm.article_themes(_articles(spark, data_dir))


def phrase_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word terms: neighbours that occur together more often than chance explains."""
    return trm.phrase_terms(_articles(spark, data_dir), _searches(spark, data_dir), STOP_WORDS)


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of years in which unusually many articles used a term."""
    articles = settled(_articles(spark, data_dir).select("id", "year", "abstract"))
    return bst.topic_bursts(trm.term_year_stats(articles, STOP_WORDS), articles)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the word index of the corpus; one row per word, article and field."""
    return idx.build_search_index(written(_searchable(spark, data_dir), "fields"),
                                  new_output_dir(spark, "search-index")).drop("places")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most relevant articles of every stored search, best first."""
    return idx.ranked_search(written(_searchable(spark, data_dir), "fields"), _searches(spark, data_dir))


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving article once for every stored search that it matches."""
    return alerts.search_alerts(spark, table_path(data_dir, "record_batches"), _searches(spark, data_dir),
                                new_output_dir(spark, "alerts"))
