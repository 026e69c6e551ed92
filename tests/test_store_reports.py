"""Store-level reports against row-by-row versions over the loaded statements."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.operators import reports
from ledgerflow.operators.context import Reporting
from ledgerflow.plans.requests import serve_report_requests
from ledgerflow.sources.tables import read_feed


@pytest.fixture(scope="module")
def reporting(spark, data_dir):
    for path in (os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")):
        if os.path.isdir(path):
            return Reporting(read_feed(spark, path))
    pytest.skip("no odd tables")


def test_control_totals_and_reconciliation(reporting):
    lines = defaultdict(list)
    for r in reporting.reportable.collect():
        lines[r["statement_no"]].append(r)
    heads = {r["statement_no"]: r for r in reporting.enriched.collect()}
    totals = {r["statement_no"]: r for r in reporting.totals.collect()}
    rec = {r["statement_no"]: r for r in reports.balance_reconciliation(
        reporting.enriched.select("statement_no", "opening_balance", "closing_balance"), reporting.reportable).collect()}
    assert set(rec) == set(heads) and set(heads) <= set(totals)
    for s, h in heads.items():
        ls = sorted(lines[s], key=lambda r: r["line_no"])
        debit = sum((r["amount"] for r in ls if r["amount"] < 0), Decimal(0))
        credit = sum((r["amount"] for r in ls if r["amount"] > 0), Decimal(0))
        t = totals[s]
        assert (t["line_count"], t["debit_total"], t["credit_total"]) == (len(ls), debit, credit)
        running, bad = h["opening_balance"], []
        for r in ls:
            running += r["amount"]
            if r["balance_after"] != running:
                bad.append(r["line_no"])
        got = rec[s]
        assert got["bad_lines"] == len(bad) and got["first_bad_line"] == (min(bad) if bad else None)
        assert got["closing_gap"] == h["closing_balance"] - (h["opening_balance"] + debit + credit)


def test_report_requests(reporting):
    answers, _ = serve_report_requests(reporting.feed.requests, reporting)
    loaded = {r["statement_no"] for r in reporting.store.statements.collect()}
    counts = defaultdict(int)
    for r in reporting.reportable.collect():
        counts[r["statement_no"]] += 1
    raw = {r["request_id"]: r for r in reporting.feed.requests.collect()}
    got = answers.collect()
    assert len(got) == len(raw)
    for a in got:
        kind = (raw[a["request_id"]]["output_kind"] or "").rstrip(" ").lower()
        output = kind if kind in ("headers", "details") else "xml"
        found = a["statement_no"] in loaded
        rows = 0 if not found else (counts[a["statement_no"]] if output == "details" else 1)
        assert (a["output"], a["found"], a["rows"]) == (output, found, rows)
