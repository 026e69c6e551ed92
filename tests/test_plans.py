"""Plan checks: no Python on the row path, no nested-loop joins or cartesian products."""

import os
import re

import pytest

from ledgerflow.functions.normalize import parse_date
from ledgerflow.jobs import computed
from ledgerflow.operators.facts import line_keys, line_verdicts
from ledgerflow.operators.integrity import line_key_conflicts
from tests.builders import LINE_DDL, line

JOBS = ["validate_batch", "quarantined_statements", "headers_view", "details_view", "line_items_section",
        "render_documents", "balance_reconciliation", "lines_outside_period", "redelivery_audit",
        "delivery_outcomes"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize("job", JOBS)
def test_plan_stays_in_the_jvm(spark, data_dir, job):
    df = getattr(computed, job)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{job} plans {node}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = computed.orphan_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "counterparty" not in plan


@pytest.mark.parametrize("job", ["line_items_section", "render_documents", "balance_reconciliation"])
def test_lines_are_dealt_out_by_block_after_the_last_join_by_statement(spark, data_dir, job):
    """A statement's lines must not stay in the one task that joined them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(computed, job)(spark, os.path.join(data_dir, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    nodes = plan.splitlines()
    dealt = next(i for i, n in enumerate(nodes) if re.search(r"hashpartitioning\(statement_no#\d+, _(block|chunk)#", n))
    below = next(n for n in nodes[dealt:] if "SortMergeJoin" in n)
    assert "LeftSemi" in below and "[delivery_id#" in below


def test_a_date_takes_one_regular_expression(spark):
    days = spark.createDataFrame([("2023-01-02",)], "day string").select(parse_date("day").alias("parsed"))
    assert days._jdf.queryExecution().analyzed().toString().count("regexp_") == 1


def test_lines_are_summed_up_before_they_meet_headers(spark):
    lines = [(1, "W1", n, "2023-01-02", amount, "0", "", "") for n, amount in (("1", "2"), ("2", "-3"), ("2", "4"))]
    raw = spark.createDataFrame(lines, "delivery_id long, statement_no string, line_no string, op_date string, "
                                       "amount string, balance_after string, counterparty string, description string")
    rows = line_verdicts(line_keys(raw)).collect()
    assert [(r.l_rows, r.L1, r.debit_total, r.credit_total) for r in rows] == [(3, True, -3, 6)]


@pytest.mark.parametrize("count", [line_keys, line_key_conflicts])
def test_line_numbers_are_not_counted_where_lines_are_read(spark, count):
    """Nearly all differ, so a count before the shuffle would hold whole input files in memory."""
    rows = count(spark.createDataFrame([line(1, "W1"), line(1, "W1")], LINE_DDL))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange hashpartitioning"):]
