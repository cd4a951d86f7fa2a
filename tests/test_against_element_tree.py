"""Record and link parsing against Python's ElementTree on the real input tables.

The Spark readers cut and parse with regular expressions and ``from_xml``;
here every record is parsed on the test machine with ElementTree and the
fields are read by their paths, as an independent statement of the rules.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from corpusforge.plans import queries

END = "</PubmedArticle>"


def text(el):
    return "".join(el.itertext()) if el is not None else None


def strip_ns(xml):
    # MathML elements carry a prefix without a declaration inside one record.
    return re.sub(r"<(/?)mml:", r"<\1mml_", xml)


def records(data_dir):
    table = pq.read_table(f"{data_dir}/record_batches.parquet").to_pylist()
    out = []
    for b in table:
        pieces = re.split(r"(?=<PubmedArticle[\s>/])", b["body"])[1:]
        for pos, piece in enumerate(pieces):
            if END in piece:
                out.append((b["batch_id"], pos, piece[:piece.index(END) + len(END)]))
    return out


@pytest.fixture(scope="module")
def parsed(sf_mid):
    return [(b, p, ET.fromstring(strip_ns(x))) for b, p, x in records(sf_mid)]


def test_articles(spark, sf_mid, parsed):
    got = {(r.batch_id, r.position): tuple(r)[2:] for r in queries.extract_articles(spark, sf_mid).collect()}
    want = {}
    for b, p, rec in parsed:
        pid = int(rec.find(".//PMID").text.strip())
        dates = [d for d in rec.iter("PubMedPubDate") if d.get("PubStatus") == "pubmed"]
        year_text = dates[0].findtext("Year") if dates else None
        year = int(year_text) if year_text and year_text.strip().isdigit() else 2026
        abstract = "".join(text(a) for a in rec.iter("AbstractText"))
        want[(b, p)] = (pid, year, text(rec.find(".//ArticleTitle")) or "", abstract,
                        text(rec.find(".//Journal/Title")) or "")
    assert got == want


def test_authors(spark, sf_mid, parsed):
    got = sorted(tuple(r) for r in queries.extract_authors(spark, sf_mid).collect())
    want = []
    for b, p, rec in parsed:
        pid = int(rec.find(".//PMID").text.strip())
        for i, a in enumerate(rec.findall("./MedlineCitation/Article/AuthorList/Author")):
            want.append((b, p, i, pid, text(a.find("ForeName")), text(a.find("LastName")),
                         "".join(text(x) for x in a.findall(".//AffiliationInfo/Affiliation"))))
    assert got == sorted(want)


def test_keywords(spark, sf_mid, parsed):
    got = sorted(tuple(r) for r in queries.extract_keywords(spark, sf_mid).collect())
    want = []
    for b, p, rec in parsed:
        pid = int(rec.find(".//PMID").text.strip())
        kws = [("keyword", text(k)) for k in rec.findall(".//KeywordList/Keyword")]
        kws += [("mesh", text(k)) for k in rec.iter("DescriptorName")]
        want += [(b, p, i, pid, kind, kw) for i, (kind, kw) in enumerate(kws)]
    assert got == sorted(want)


def test_link_sets(spark, sf_mid):
    got = sorted(tuple(r) for r in queries.read_link_sets(spark, sf_mid)
                 .drop("from_ids").collect())
    want = []
    for resp in pq.read_table(f"{sf_mid}/link_sets.parquet").to_pylist():
        root = ET.fromstring(resp["body"].encode())
        for sp, ls in enumerate(root.findall("LinkSet")):
            if ls.find("ERROR") is not None:
                continue
            ids = [int(i.text) for i in ls.findall("IdList/Id")]
            for db in ls.findall("LinkSetDb"):
                for pos, link in enumerate(db.findall("Link")):
                    score = link.findtext("Score")
                    want.append((resp["response_id"], sp, ls.findtext("DbFrom").strip(), ids[0],
                                 db.findtext("LinkName").strip(), db.findtext("DbTo").strip(), pos,
                                 int(link.findtext("Id")), int(score) if score else None))
    assert got == sorted(want)


def test_linkouts(spark, sf_mid):
    got = sorted(tuple(r) for r in queries.read_linkouts(spark, sf_mid).collect())
    want = []
    for resp in pq.read_table(f"{sf_mid}/linkout_sets.parquet").to_pylist():
        root = ET.fromstring(resp["body"].encode())
        pos = 0
        for s in root.iter("IdUrlSet"):
            for o in s.findall("ObjUrl"):
                url = o.findtext("Url") or ""
                if url.startswith("/entrez"):
                    url = queries.LINKOUT_BASE_URL + url
                want.append((resp["response_id"], pos, int(s.findtext("Id")),
                             o.findtext("Provider/Name") or "", o.findtext("LinkName") or "",
                             url, o.findtext("IconUrl") or ""))
                pos += 1
    assert got == sorted(want)
