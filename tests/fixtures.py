"""Small hand-written inputs shared by the tests (all values made up)."""

F1_BODY_1 = """<?xml version="1.0"?>
<!DOCTYPE PubmedArticleSet SYSTEM "articles.dtd">
<PubmedArticleSet>
<PubmedArticle><MedlineCitation><PMID Version="1">30</PMID>
 <Article><Journal><Title>Bone &amp; Cell</Title></Journal><ArticleTitle>Role of <i>zinc</i> in bone</ArticleTitle>
  <Abstract><AbstractText Label="AIM">bone bone and <i>zinc</i> uptake.</AbstractText><AbstractText Label="END">Bone density</AbstractText></Abstract>
  <AuthorList><Author><LastName>Ruiz</LastName><ForeName>Zoë</ForeName><AffiliationInfo><Affiliation>Lab A.</Affiliation></AffiliationInfo><AffiliationInfo><Affiliation>Lab B.</Affiliation></AffiliationInfo></Author>
   <Author><LastName>Kim</LastName><ForeName>Al</ForeName></Author><Author><CollectiveName>Study Group</CollectiveName></Author></AuthorList>
  <VernacularTitle>Zinc y hueso</VernacularTitle>
 </Article>
 <CommentsCorrectionsList><CommentsCorrections><PMID>999</PMID></CommentsCorrections></CommentsCorrectionsList>
 <MeshHeadingList><MeshHeading><DescriptorName UI="D1">Zinc</DescriptorName></MeshHeading></MeshHeadingList>
 <KeywordList><Keyword>Zinc</Keyword><Keyword>Ca<sup>2+</sup> flux</Keyword></KeywordList></MedlineCitation>
 <PubmedData><History><PubMedPubDate PubStatus="received"><Year>2011</Year></PubMedPubDate><PubMedPubDate PubStatus="pubmed"><Year>2012</Year></PubMedPubDate></History></PubmedData></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID>10</PMID>
 <Article><Journal><Title>J Two</Title></Journal><ArticleTitle>Second</ArticleTitle>
  <Abstract><AbstractText>calcium calcium calcium in the bone cell</AbstractText></Abstract>
  <AuthorList><Author><LastName>Kim</LastName><ForeName>Al</ForeName><AffiliationInfo><Affiliation>Lab C.</Affiliation></AffiliationInfo></Author>
   <Author><LastName>Kim</LastName><ForeName>Al</ForeName></Author></AuthorList></Article></MedlineCitation>
 <PubmedData><History><PubMedPubDate PubStatus="pubmed"><Year>2012</Year></PubMedPubDate></History></PubmedData></PubmedArticle>
</PubmedArticleSet>
"""

F1_BODY_2 = """<?xml version="1.0"?>
<!DOCTYPE PubmedArticleSet SYSTEM "articles.dtd">
<PubmedArticleSet>
<PubmedBookArticle><BookDocument><PMID>77</PMID></BookDocument></PubmedBookArticle>
<PubmedArticle><MedlineCitation><PMID>20</PMID>
 <Article><Journal><Title>J Two</Title></Journal><ArticleTitle>Third</ArticleTitle>
  <Abstract><AbstractText>T-cell gene gene p53 DNA café calcium</AbstractText></Abstract>
  <AuthorList><Author><LastName>Ruiz</LastName><ForeName>Zoë</ForeName></Author><Author><ForeName>Mo</ForeName></Author>
   <Author><LastName>Junk</LastName><ForeName>0</ForeName></Author></AuthorList></Article></MedlineCitation>
 <PubmedData><History><PubMedPubDate PubStatus="pubmed"><Year>2014</Year></PubMedPubDate></History></PubmedData></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID>40</PMID>
 <Article><Journal><Title>J Two</Title></Journal><ArticleTitle>No abstract, date or author</ArticleTitle></Article></MedlineCitation></PubmedArticle>
</PubmedArticleSet>
"""

TEST_STOP_WORDS = ("and", "are", "for", "from", "that", "the", "this", "was", "with")


def f1_batches(spark, extra=()):
    """The two F1 documents as record_batches rows (batch 1 arrives first)."""
    import datetime as dt
    rows = [
        (1, "  Bone ", "articles", dt.datetime(2025, 1, 1, 0, 0, 0), 0, 2, F1_BODY_1),
        (2, "bone", "articles", dt.datetime(2025, 1, 1, 0, 0, 5), 2, 3, F1_BODY_2),
        *extra,
    ]
    return spark.createDataFrame(
        rows, "batch_id long, search_term string, db string, fetched_at timestamp, "
              "retstart int, retmax int, body string")
