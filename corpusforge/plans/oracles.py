"""DuckDB SQL that states what some queries return, over the raw input tables.

Each statement reads the input tables registered as views under their own
names (``record_batches``, ``id_lines``, ...) and returns the query's
columns. Tests run a statement and the Spark query on the same folder and
compare the rows. The statements restate the rules independently of the
Spark code: records are cut with string functions and fields read with
regular expressions rather than an XML parser, which holds for the record
layout of the downloads (plain ``<PubmedArticle>`` start tags, one pubmed
history date with its Year first, no self-closing text elements). They
take the same defaults as the queries: default year 2026, the stop words
below, batches of 500, the first ID list and the main search.
"""

DEFAULT_YEAR = 2026

_STOP = "('and', 'are', 'for', 'from', 'that', 'the', 'this', 'was', 'with')"
_CAND = r"'[\p{L}\p{M}\p{N}_]+(?:-[\p{L}\p{M}\p{N}_]+)*'"
_TOKEN = r"'[\p{L}\p{M}\p{N}_]+'"
# The search with the most batches, trimmed and lower-cased; ties by text.
_MAIN_SEARCH = """(SELECT s FROM (SELECT lower(trim(search_term)) AS s, count(*) AS c
                    FROM record_batches GROUP BY 1) ORDER BY c DESC, s LIMIT 1)"""
_FIRST_LIST = "(SELECT min(list_name) FROM id_lines)"


def _text(expr: str) -> str:
    """Inline tags dropped and the three entities of the downloads decoded."""
    return (r"replace(replace(replace(regexp_replace(" + expr +
            r", '</?(?:i|b|u|sup|sub|mml:[A-Za-z]+)(?:\s[^>]*)?/?>', '', 'g'), "
            r"'&lt;', '<'), '&gt;', '>'), '&amp;', '&')")


# Every PubmedArticle start of every body, complete records and the first per id.
_RECORDS = r"""
pieces AS (
  SELECT batch_id, fetched_at, unnest(parts) AS piece, generate_subscripts(parts, 1) - 2 AS position
  FROM (SELECT batch_id, fetched_at, string_split(body, '<PubmedArticle>') AS parts FROM record_batches)
),
recs AS (
  SELECT batch_id, fetched_at, position,
         split_part(piece, '</PubmedArticle>', 1) AS rec,
         TRY_CAST(regexp_extract(piece, '<PMID[^>]*>\s*([0-9]+)\s*</PMID>', 1) AS BIGINT) AS id,
         TRY_CAST(regexp_extract(split_part(piece, '</PubmedArticle>', 1),
                  '<PubMedPubDate PubStatus="pubmed">\s*<Year>([^<]*)</Year>', 1) AS INTEGER) AS pub_year
  FROM pieces
  WHERE position >= 0 AND strpos(piece, '</PubmedArticle>') > 0
),
fields AS (
  SELECT batch_id, fetched_at, position, id, rec,
         coalesce(pub_year, """ + str(DEFAULT_YEAR) + r""") AS year, pub_year IS NULL AS imputed,
         """ + _text(r"regexp_extract(rec, '(?s)<ArticleTitle[^>]*>(.*?)</ArticleTitle>', 1)") + r""" AS title,
         """ + _text(r"array_to_string(regexp_extract_all(rec, '(?s)<AbstractText[^>]*>(.*?)</AbstractText>', 1), '')") + r""" AS abstract,
         """ + _text(r"regexp_extract(rec, '(?s)<Journal>.*?<Title>(.*?)</Title>', 1)") + r""" AS journal
  FROM recs
),
kept AS (
  SELECT * FROM fields WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, batch_id, position) = 1
)"""

# Candidate terms, kept terms and word tokens of the kept abstracts.
_TERMS = _RECORDS + r""",
cand_list AS (
  SELECT id, year, unnest(l) AS term, generate_subscripts(l, 1) AS i
  FROM (SELECT id, year, regexp_extract_all(abstract, """ + _CAND + r""") AS l FROM kept)
),
extracted AS (
  SELECT id, year, (row_number() OVER (PARTITION BY id ORDER BY i) - 1)::INTEGER AS seq, term
  FROM cand_list WHERE term NOT IN """ + _STOP + r"""
),
kept_terms AS (SELECT * FROM extracted WHERE regexp_full_match(term, '[a-z]{3,}')),
counts AS (SELECT term, count(*) AS cf FROM kept_terms GROUP BY term),
tokens AS (
  SELECT DISTINCT id, year, unnest(regexp_extract_all(abstract, """ + _TOKEN + r""")) AS term FROM kept
),
stats AS (
  SELECT c.term, c.cf, count(t.id) AS df
  FROM counts c JOIN tokens t ON t.term = c.term
  GROUP BY c.term, c.cf
),
sizes AS (SELECT (SELECT count(*) FROM kept) AS n, (SELECT count(*) FROM counts) AS v)"""

# Per-year and all-years counts without the main search, and the top 30 topics.
_TRENDS = _TERMS + r""",
ycounts AS (
  SELECT year, term, count(*) AS cf FROM kept_terms WHERE term <> """ + _MAIN_SEARCH + r"""
  GROUP BY year, term
),
ydf AS (SELECT year, term, count(*) AS df FROM tokens GROUP BY year, term),
per_year AS (
  SELECT c.year, c.term, c.cf, d.df, c.cf * pow(0.5, d.df) AS rarity
  FROM ycounts c JOIN ydf d ON c.year = d.year AND c.term = d.term
),
all_years AS (
  SELECT NULL::INTEGER AS year, term, cf, df, cf * pow(0.5, df) AS rarity
  FROM stats WHERE term <> """ + _MAIN_SEARCH + r"""
),
topics AS (
  SELECT row_number() OVER (ORDER BY rarity DESC, term)::INTEGER AS rank, term, rarity
  FROM all_years ORDER BY rarity DESC, term LIMIT 30
),
span AS (SELECT unnest(generate_series(min(year), max(year))) AS date FROM kept)"""

# Author mentions of the kept records, in corpus order.
_AUTHORS = _RECORDS + r""",
author_lists AS (
  SELECT batch_id, fetched_at, position, id,
         regexp_extract_all(regexp_extract(rec, '(?s)<AuthorList[^>]*>(.*?)</AuthorList>', 1),
                            '(?s)<Author[\s>].*?</Author>') AS authors
  FROM kept
),
author_rows AS (
  SELECT batch_id, fetched_at, position, id, unnest(authors) AS a,
         (generate_subscripts(authors, 1) - 1)::INTEGER AS author_pos
  FROM author_lists
),
mentions AS (
  SELECT batch_id, position::INTEGER AS position, author_pos, id AS article_id, fetched_at,
         """ + _text(r"regexp_extract(a, '(?s)<ForeName>(.*?)</ForeName>', 1)") + r""" AS fore,
         CASE WHEN regexp_matches(a, '<LastName>')
              THEN """ + _text(r"regexp_extract(a, '(?s)<LastName>(.*?)</LastName>', 1)") + r""" ELSE '' END AS last,
         """ + _text(r"array_to_string(regexp_extract_all(a, '(?s)<Affiliation>(.*?)</Affiliation>', 1), '')") + r""" AS affiliation
  FROM author_rows WHERE regexp_matches(a, '<ForeName>')
),
named AS (
  SELECT *, fore || ' ' || last AS name FROM mentions WHERE fore NOT IN ('', '0')
),
first_mentions AS (
  SELECT name, affiliation, fetched_at AS first_fetched_at, batch_id AS first_batch_id,
         position AS first_position, author_pos AS first_author_pos
  FROM named
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at, batch_id, position, author_pos) = 1
),
firsts AS (
  SELECT *, row_number() OVER (ORDER BY first_fetched_at, first_batch_id, first_position,
                                        first_author_pos) AS author_id
  FROM first_mentions
),
pairs AS (
  SELECT f.author_id::BIGINT AS author_id, n.name, n.article_id, k.year
  FROM named n JOIN firsts f ON f.name = n.name JOIN kept k ON k.id = n.article_id
)"""

_VALID = r"""
lines AS (SELECT list_name, line_no, regexp_replace(line, '\r$', '') AS v FROM id_lines),
valid AS (
  SELECT list_name, line_no, TRY_CAST(v AS BIGINT) AS id FROM lines
  WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
),
wanted AS (SELECT DISTINCT id FROM valid WHERE list_name = """ + _FIRST_LIST + r"""),
assigned AS (
  SELECT id, n, ((n - 1) // 500)::INTEGER AS batch
  FROM (SELECT id, row_number() OVER (ORDER BY id) AS n FROM wanted)
)"""

_INDEX = r"""
lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(file_name, '^(.*)-[^-]*$', 1) AS link_name,
         lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS kind
  FROM index_lines
),
parsed AS (
  SELECT link_name, kind, file_name, line_no,
         TRY_CAST(trim(split_part(text, ':', 1)) AS BIGINT) AS from_id,
         trim(substr(text, strpos(text, ':') + 1)) AS list
  FROM lines WHERE text <> '' AND kind IN ('idx', 'sco') AND strpos(text, ':') > 0
),
cur AS (
  SELECT link_name, kind, from_id,
         CASE WHEN list = '' THEN []::VARCHAR[] ELSE string_split(list, ',') END AS items
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY link_name, kind, from_id
                             ORDER BY file_name DESC, line_no DESC) = 1
),
idx AS (SELECT link_name, from_id, items AS t FROM cur WHERE kind = 'idx'),
sco AS (SELECT link_name, from_id, items AS s FROM cur WHERE kind = 'sco'),
joined AS (
  SELECT i.link_name, i.from_id, i.t, s.s FROM idx i
  LEFT JOIN sco s ON i.link_name = s.link_name AND i.from_id IS NOT DISTINCT FROM s.from_id
)"""

ORACLE_SQL: dict[str, str] = {
    "read_id_list": r"""
SELECT list_name, line_no, value,
       CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS id,
       (regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_valid
FROM (SELECT list_name, line_no, regexp_replace(line, '\r$', '') AS value FROM id_lines)
""",
    "download_batch_audit": r"""
SELECT batch_id, search_term, retstart, retmax,
       len(regexp_extract_all(body, '</PubmedArticle>'))::BIGINT AS records,
       len(regexp_extract_all(body, '<PubmedBookArticle[\s>/]'))::BIGINT AS other_records,
       (NOT regexp_matches(body, '</PubmedArticleSet>\s*$')
        OR len(regexp_extract_all(body, '<PubmedArticle[\s>/]'))
           > len(regexp_extract_all(body, '</PubmedArticle>'))) AS truncated,
       len(regexp_extract_all(body, '</PubmedArticle>')) < retmax AS short
FROM record_batches
""",
    "scan_article_records": "WITH" + _RECORDS + """
SELECT batch_id, position::INTEGER, fetched_at, strpos(piece, '</PubmedArticle>') > 0 AS complete,
       CASE WHEN strpos(piece, '</PubmedArticle>') > 0
            THEN '<PubmedArticle>' || split_part(piece, '</PubmedArticle>', 1) || '</PubmedArticle>'
            ELSE '<PubmedArticle>' || piece END AS xml
FROM pieces WHERE position >= 0
""",
    "merge_article_batches": "WITH" + _RECORDS + r"""
SELECT batch_id, position::INTEGER,
       regexp_replace('<PubmedArticle>' || rec || '</PubmedArticle>',
                      '(?s)<VernacularTitle[^>]*>.*?</VernacularTitle>', '', 'g') AS xml
FROM recs
""",
    "resolve_year": "WITH" + _RECORDS + """
SELECT batch_id, position::INTEGER, id, year, imputed FROM fields
""",
    "extract_articles": "WITH" + _RECORDS + """
SELECT batch_id, position::INTEGER, id, year, title, abstract, journal FROM fields
""",
    "ingest_corpus": "WITH" + _RECORDS + """
SELECT id, year, title, abstract, journal FROM kept
""",
    "publications_per_year": "WITH" + _RECORDS + """
SELECT year, count(*)::BIGINT AS publications FROM kept GROUP BY year
""",
    "year_span": "WITH" + _RECORDS + """
SELECT min(year) AS first_year, max(year) AS last_year FROM kept HAVING count(*) > 0
""",
    "page_results": "WITH" + _RECORDS + """
SELECT row_number() OVER (ORDER BY year DESC, id)::BIGINT AS position, id, year, title, journal
FROM kept ORDER BY year DESC, id LIMIT 20
""",
    "find_stale_ids": "WITH" + _RECORDS + "," + _VALID + """
SELECT DISTINCT list_name, id FROM valid WHERE id NOT IN (SELECT id FROM kept)
""",
    "fetch_by_ids": "WITH" + _RECORDS + "," + _VALID + """
SELECT id, '<PubmedArticle>' || rec || '</PubmedArticle>' AS xml
FROM kept WHERE id IN (SELECT id FROM wanted)
""",
    "id_list_upload": "WITH" + _RECORDS + "," + _VALID + """
SELECT l.list_name, l.line_no, v.id,
       CASE WHEN v.id IS NULL THEN 'invalid'
            WHEN v.id IN (SELECT id FROM kept) THEN 'ok' ELSE 'stale' END AS status
FROM lines l LEFT JOIN valid v ON l.list_name = v.list_name AND l.line_no = v.line_no
""",
    "assign_batches": "WITH" + _VALID + """
SELECT id, n::BIGINT AS n, batch, min(id) OVER (PARTITION BY batch) AS first_id,
       max(id) OVER (PARTITION BY batch) AS last_id
FROM assigned
""",
    "audit_batches": "WITH" + _RECORDS + "," + _VALID + """
SELECT batch, count(*)::BIGINT AS expected,
       count(*) FILTER (WHERE id IN (SELECT id FROM kept))::BIGINT AS received,
       count(*) = count(*) FILTER (WHERE id IN (SELECT id FROM kept)) AS complete
FROM assigned GROUP BY batch
""",
    "download_arrivals_by_day": "WITH" + _RECORDS + r""",
days AS (
  SELECT CAST(fetched_at AS DATE) AS day, count(*)::BIGINT AS batches,
         sum(len(regexp_extract_all(body, '</PubmedArticle>')))::BIGINT AS records,
         sum(len(regexp_extract_all(body, '<PubmedArticle[\s>/]'))
             - len(regexp_extract_all(body, '</PubmedArticle>')))::BIGINT AS corrupt
  FROM record_batches GROUP BY 1
),
news AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS new_ids FROM kept GROUP BY 1)
SELECT d.day, d.batches, d.records, d.corrupt, coalesce(n.new_ids, 0)::BIGINT AS new_ids
FROM days d LEFT JOIN news n ON d.day = n.day
""",
    "extract_terms": "WITH" + _TERMS + """
SELECT id, year, seq, term FROM extracted
""",
    "filter_terms": "WITH" + _TERMS + """
SELECT id, year, seq, term FROM kept_terms
""",
    "exclude_search_term": "WITH" + _TERMS + """
SELECT id, year, seq, term FROM kept_terms WHERE term <> """ + _MAIN_SEARCH + """
""",
    "term_counts": "WITH" + _TERMS + """
SELECT term, cf::BIGINT AS cf FROM counts
""",
    "term_occurrences": "WITH" + _TERMS + """
SELECT t.id, t.year, t.term FROM tokens t WHERE t.term IN (SELECT term FROM counts)
""",
    "document_frequency": "WITH" + _TERMS + """
SELECT term, df::BIGINT AS df FROM stats
""",
    "term_frequency": "WITH" + _TERMS + """
SELECT term, cf / v AS tf FROM counts, sizes
""",
    "inverse_document_frequency": "WITH" + _TERMS + """
SELECT term, CASE WHEN n > 1 THEN ln((n - 1) / (df + 1)) END AS idf FROM stats, sizes
""",
    "tfidf_scores": "WITH" + _TERMS + """
SELECT term, cf::BIGINT AS cf, df::BIGINT AS df,
       CASE WHEN n > 1 THEN (cf / v) * ln((n - 1) / (df + 1)) END AS tfidf
FROM stats, sizes
""",
    "top_tfidf_terms": "WITH" + _TERMS + """,
scored AS (SELECT term, (cf / v) * ln((n - 1) / (df + 1)) AS tfidf FROM stats, sizes WHERE n > 1)
SELECT row_number() OVER (ORDER BY tfidf DESC, term)::INTEGER AS rank, term, tfidf
FROM scored ORDER BY tfidf DESC, term LIMIT 25
""",
    "rarity_scores": "WITH" + _TERMS + """
SELECT term, cf::BIGINT AS cf, df::BIGINT AS df, cf * pow(0.5, df) AS rarity FROM stats
""",
    "top_rare_terms": "WITH" + _TERMS + """
SELECT row_number() OVER (ORDER BY rarity DESC, term)::INTEGER AS rank, term, rarity
FROM (SELECT term, cf * pow(0.5, df) AS rarity FROM stats)
ORDER BY rarity DESC, term LIMIT 25
""",
    "yearly_term_scores": "WITH" + _TRENDS + """
SELECT year, term, cf::BIGINT AS cf, df::BIGINT AS df, rarity FROM per_year
UNION ALL
SELECT year, term, cf::BIGINT, df::BIGINT, rarity FROM all_years
""",
    "top_topics": "WITH" + _TRENDS + """
SELECT rank, term, rarity FROM topics
""",
    "topic_trends": "WITH" + _TRENDS + """
SELECT t.term AS key, coalesce(p.rarity, 0.0) AS value, s.date::INTEGER AS date
FROM topics t CROSS JOIN span s
LEFT JOIN per_year p ON p.term = t.term AND p.year = s.date
""",
    "read_link_index": "WITH" + _INDEX + """
SELECT link_name, from_id, (i - 1)::INTEGER AS pos, TRY_CAST(trim(to_text) AS BIGINT) AS to_id,
       TRY_CAST(trim(list_extract(s, i)) AS BIGINT) AS score
FROM (SELECT link_name, from_id, s, unnest(t) AS to_text, generate_subscripts(t, 1) AS i
      FROM joined WHERE len(t) > 0)
UNION ALL
SELECT link_name, from_id, NULL, NULL, NULL FROM joined WHERE len(t) = 0
""",
    "author_mentions": "WITH" + _AUTHORS + """
SELECT batch_id, position, author_pos, article_id, name, affiliation FROM named
""",
    "dedupe_authors": "WITH" + _AUTHORS + """
SELECT name, affiliation, first_fetched_at, first_batch_id, first_position, first_author_pos FROM firsts
""",
    "assign_author_ids": "WITH" + _AUTHORS + """
SELECT author_id::BIGINT AS author_id, name, affiliation FROM firsts
""",
    "build_authorships": "WITH" + _AUTHORS + """
SELECT author_id, article_id FROM pairs
""",
    "author_articles": "WITH" + _AUTHORS + """
SELECT author_id, name, article_id, year FROM pairs
""",
    "author_publication_counts": "WITH" + _AUTHORS + """
SELECT author_id, name, count(*)::BIGINT AS publications FROM pairs GROUP BY author_id, name
""",
    "top_authors": "WITH" + _AUTHORS + """
SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INTEGER AS rank, name,
       count(*)::BIGINT AS publications
FROM pairs GROUP BY name ORDER BY publications DESC, name LIMIT 10
""",
    "summarize_records": "WITH" + _AUTHORS + "," + _VALID + """
SELECT k.id, k.title, k.journal, k.year,
       coalesce(string_agg(p.name, ', ' ORDER BY p.name), '') AS authors,
       count(p.name)::BIGINT AS author_count
FROM kept k LEFT JOIN pairs p ON p.article_id = k.id
WHERE k.id IN (SELECT id FROM wanted)
GROUP BY k.id, k.title, k.journal, k.year
""",
}
