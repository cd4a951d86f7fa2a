"""corpusforge: Spark-native mining of scholarly article records.

The package turns downloaded article-record XML, link responses and uploaded
ID lists into relational corpus tables and then into author, year, term and
topic statistics. Every operator is a function from DataFrames to DataFrames
so Catalyst can plan, prune and push down across operator boundaries.

Subpackages:
    functions  column expressions (XML text, tokenization, dense numbering)
    sources    readers and writers (record batches, link files, ID lists, corpus)
    operators  corpus building, statistics, terms, trends, search and links
    streaming  incremental ingestion and arrival statistics
    plans      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
