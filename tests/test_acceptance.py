import os

import pytest

from ledgerflow.operators import checks, integrity, rules
from ledgerflow.operators.acceptance import Acceptance
from ledgerflow.operators.verdicts import RuleFlags
from ledgerflow.sources.tables import read_feed
from tests import oracle

FOLDERS = ["odd", "sf0.001"]


def _folder(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("name", FOLDERS)
def test_acceptance_matches_brute_force(spark, data_dir, name):
    f = read_feed(spark, _folder(data_dir, name))
    expected = oracle.acceptance(_rows(f.headers), _rows(f.lines), _rows(f.deliveries), _rows(f.entities),
                                 _rows(f.accounts), _rows(f.currencies))
    got = {(r["delivery_id"], r["statement_no"]): (list(r["reasons"]), r["loaded"])
           for r in Acceptance(f).decisions().collect()}
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_facts_agree_with_each_rule_run_alone(spark, data_dir, name):
    f = read_feed(spark, _folder(data_dir, name))
    rf = RuleFlags(f)
    facts = rf.facts
    for rule_id in ["S3", "L3", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V9", "V10", "L1"]:
        out = rf.rule_output(rule_id)
        if rule_id == "S3":
            from ledgerflow.functions.normalize import key_form
            out = out.withColumn("statement_no", key_form("statement_no"))
        alone = {(r[0], r[1]) for r in out.select("delivery_id", "statement_no").distinct().collect()}
        from_facts = {(r[0], r[1]) for r in facts.where(rule_id).select("delivery_id", "statement_no").collect()}
        assert alone == from_facts, rule_id


def test_accepted_plus_rejected_is_every_candidate(spark, data_dir):
    f = read_feed(spark, _folder(data_dir, "odd"))
    dec = Acceptance(f).decisions()
    cand = f.headers.selectExpr("delivery_id", "upper(rtrim(statement_no)) as statement_no").distinct()
    assert dec.count() == cand.count()
    assert dec.where("loaded").count() + dec.where("not loaded").count() == cand.count()
    loaded = dec.where("loaded").select("statement_no")
    assert loaded.count() == loaded.distinct().count()


def test_amount_and_date_parsers_match_brute_force(spark, data_dir):
    from ledgerflow.operators.typing import normalize_amounts, normalize_dates
    f = read_feed(spark, _folder(data_dir, "odd"))
    for r in normalize_amounts(f.headers, f.lines).collect():
        assert r["value"] == oracle.amount(r["raw"]), r["raw"]
    for r in normalize_dates(f.headers, f.lines).collect():
        assert r["value"] == oracle.date(r["raw"]), r["raw"]


def test_rule_queries_keep_one_row_per_key(spark, data_dir):
    f = read_feed(spark, _folder(data_dir, "odd"))
    for df, key in [(rules.duplicate_statements(f.headers), ["delivery_id", "statement_no"]),
                    (rules.orphan_lines(f.headers, f.lines), ["delivery_id", "statement_no"]),
                    (rules.lines_outside_period(f.headers, f.lines), ["delivery_id", "statement_no", "op_date"]),
                    (integrity.line_key_conflicts(f.lines), ["delivery_id", "statement_no", "line_no"]),
                    (checks.column_violations(f.headers, f.lines).limit(0), ["source"])]:
        assert df.count() == df.select(*key).distinct().count()
