"""XML text helpers: inline markup removal and the record parse schema.

Titles, abstracts and keywords carry inline formatting (``<i>``, ``<sup>``)
and MathML (``mml:`` elements). Their text is the concatenated character
data, so these tags are removed before ``from_xml`` sees the record; the
parser then decodes entities once and keeps white space as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formatting elements whose tags are dropped (content kept): italic, bold,
# underline, superscript, subscript, and every MathML element.
INLINE_TAG_PATTERN = r"</?(?:i|b|u|sup|sub|mml:[A-Za-z]+)(?:\s[^>]*)?/?>"

# One article record as parsed by from_xml. Only the fields the corpus uses
# are listed, so the parser skips everything else.
RECORD_SCHEMA = """
MedlineCitation struct<
  PMID: struct<_VALUE: string, _Version: string>,
  Article: struct<
    Journal: struct<Title: string>,
    ArticleTitle: string,
    Abstract: struct<AbstractText: array<string>>,
    AuthorList: struct<Author: array<struct<
      ForeName: string, LastName: string, CollectiveName: string,
      AffiliationInfo: array<struct<Affiliation: string>>>>>>,
  OtherAbstract: array<struct<AbstractText: array<string>>>,
  MeshHeadingList: struct<MeshHeading: array<struct<DescriptorName: string>>>,
  KeywordList: array<struct<Keyword: array<string>>>>,
PubmedData struct<History: struct<PubMedPubDate: array<struct<
  _PubStatus: string, Year: string, Month: string, Day: string>>>>
""".strip()

# The same record with only the fields of the articles table: parsing for
# term statistics skips the author lists, which are most of a record.
ARTICLE_SCHEMA = """
MedlineCitation struct<
  Article: struct<
    Journal: struct<Title: string>,
    ArticleTitle: string,
    Abstract: struct<AbstractText: array<string>>>,
  OtherAbstract: array<struct<AbstractText: array<string>>>>,
PubmedData struct<History: struct<PubMedPubDate: array<struct<
  _PubStatus: string, Year: string, Month: string, Day: string>>>>
""".strip()

# Article fields plus keywords and subject headings: enough to search.
SEARCH_SCHEMA = """
MedlineCitation struct<
  Article: struct<
    Journal: struct<Title: string>,
    ArticleTitle: string,
    Abstract: struct<AbstractText: array<string>>>,
  OtherAbstract: array<struct<AbstractText: array<string>>>,
  MeshHeadingList: struct<MeshHeading: array<struct<DescriptorName: string>>>,
  KeywordList: array<struct<Keyword: array<string>>>>,
PubmedData struct<History: struct<PubMedPubDate: array<struct<
  _PubStatus: string, Year: string, Month: string, Day: string>>>>
""".strip()

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def strip_inline_markup(xml: Column) -> Column:
    """Remove inline formatting and MathML tags, keeping their text."""
    return F.regexp_replace(xml, INLINE_TAG_PATTERN, "")


def parse_record(xml: Column, schema: str = RECORD_SCHEMA) -> Column:
    """Parse one ``PubmedArticle`` element into the record struct."""
    return F.from_xml(strip_inline_markup(xml), schema, XML_OPTIONS)


def element_pieces(body: Column, tag: str) -> Column:
    """Array of the complete ``<tag>`` elements of a document, in order.

    The body is cut before every start tag of ``tag``; each piece is kept up
    to its first end tag. A piece without an end tag (cut-off text) is
    dropped. Elements of ``tag`` must not nest.
    """
    start = f"<{tag}[\\s>/]"
    end = f"</{tag}>"
    pieces = F.filter(F.split(body, f"(?={start})"),
                      lambda p: p.rlike(f"^{start}") & (F.instr(p, end) > 0))
    return F.transform(pieces, lambda p: F.concat(F.substring_index(p, end, 1), F.lit(end)))
