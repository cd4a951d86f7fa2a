"""Physical plans of the queries: no Python on default paths, no pair products."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from corpusforge.plans import queries

NAMES = sorted(n for n, f in vars(queries).items()
               if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_and_pairs_nothing(spark, sf_small, name):
    plan = plan_text(getattr(queries, name)(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["top_authors", "top_rare_terms", "top_tfidf_terms", "top_topics",
                                  "page_results"])
def test_top_lists_select_before_the_final_merge(spark, sf_small, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(queries, name)(spark, sf_small))


def test_link_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_text(queries.read_link_sets(spark, sf_small).where("link_name = 'x'"))
    assert "ReadSchema: struct<response_id:bigint,body:string>" in plan
