"""Run one named query over a folder of input tables and store its result.

Usage::

    spark-submit --py-files corpusforge.zip corpusforge/__main__.py QUERY DATA_DIR OUTPUT [--format parquet|csv]
    python -m corpusforge QUERY DATA_DIR OUTPUT          # local master

QUERY is any function of ``corpusforge.plans.queries`` (``full_analysis``,
``top_authors``, ``topic_trends`` ...). Under spark-submit the session
comes from the launcher; run directly, a local session is started.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession


def query_names() -> list[str]:
    from corpusforge.plans import queries
    import inspect
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corpusforge", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=query_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    from corpusforge.plans import queries
    from corpusforge.session import build_session
    launched = "SPARK_ENV_LOADED" in os.environ or SparkSession.getActiveSession() is not None
    spark = build_session(None if launched else "local[*]")
    result = getattr(queries, args.query)(spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        from corpusforge.sources.sinks import DELIMITED_OPTIONS
        writer.options(**DELIMITED_OPTIONS).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
