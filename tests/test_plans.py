"""Physical plans stay inside the JVM and never pair every row with every row."""

import pytest

from crawlbase.functions.joins import left_join_optional
from crawlbase.plans import queries as Q
from crawlbase.operators.batches import batch_audit, refused_records, validate_records
from crawlbase.operators.graph import resolved_links
from crawlbase.operators.lookups import never_crawled_frontier
from crawlbase.plans import common as C
from tests.conftest import data_root

BANNED = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
          "MapInPandas"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["resolved_link_graph", "never_crawled_frontier",
                                  "state_constraint_violations", "dangling_reference_rows",
                                  "url_backlinks", "validate_crawl_records",
                                  "crawl_batch_audit", "link_target_discovery",
                                  ])
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(Q, name)(spark, f"{data_root()}/sf0.01"))
    for op in BANNED:
        assert op not in text, (name, op)


def test_frontier_filter_reaches_the_scan(spark):
    state = C.snapshot(spark, f"{data_root()}/sf0.01")
    text = never_crawled_frontier(state)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(last_crawled_at)]" in text


def test_link_resolution_reads_only_needed_columns(spark):
    state = C.snapshot(spark, f"{data_root()}/sf0.01")
    text = plan_text(resolved_links(state))
    assert "ReadSchema: struct<id:bigint,canonical_url_id:bigint>" in text
    assert "url:string" not in text


def shuffled(df):
    """The columns that enter each shuffle of a plan."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part.split("\n")[1] for part in text.split("\n\n") if ") Exchange\n" in part]


@pytest.mark.parametrize("check", [validate_records, batch_audit, refused_records])
def test_validation_shuffles_no_page_text(spark, check):
    exchanges = shuffled(check(C.records(spark, f"{data_root()}/sf0.001")))
    assert exchanges
    assert not any("content" in columns or "links" in columns for columns in exchanges)


def test_constraint_checks_share_scans(spark):
    text = plan_text(Q.state_constraint_violations(spark, f"{data_root()}/sf0.001"))
    # Five keys, four tables with references, each looked up in the URL ids, and three row-level scans.
    assert text.count("FileScan parquet") <= 16


def test_rows_without_a_key_are_spread_and_match_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, 1), (3, 9)], "id long, target long")
    names = spark.createDataFrame([(1, "one"), (None, "none"), (2, "two")], "target long, name string")
    joined = left_join_optional(rows, names, "target", dealt_by="id")
    assert sorted(map(tuple, joined.select("id", "target", "name").collect())) == \
        [(1, None, None), (2, 1, "one"), (3, 9, None)]
    plan = left_join_optional(rows, names.hint("merge"), "target", dealt_by="id")
    assert any("coalesce" in line or "_key" in line for line in plan_text(plan).split("\n")
               if "Exchange hashpartitioning" in line)
