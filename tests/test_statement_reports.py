"""Reports and error details of small statements, with results worked out by hand (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import evidence, reports
from ledgerflow.operators.context import Reporting
from ledgerflow.operators.verdicts import RuleFlags, all_violations
from ledgerflow.plans.requests import report
from tests.builders import ACCOUNT, feed, header, line, mill_feed

MILL = "WB2404/0000000042"


@pytest.fixture(scope="module")
def mill(spark):
    return Reporting(mill_feed(spark))


def test_headers_and_details_of_the_mill(mill):
    assert [tuple(r) for r in mill.headers_view().collect()] == [
        (MILL, ACCOUNT, "1000.00", "2000.00", "PLN", "2024-05-01", "2024-03-31", "2024-04-30", "-250.75", "1250.75", 5)]
    details = {r["line_no"]: tuple(r) for r in mill.details_view().collect()}
    assert len(details) == 5
    assert details[3] == (MILL, 3, "2024-04-11", "-75.25", "1744.25", "Warsztat Zięba", "Naprawa przesiewacza")


def test_chosen_output_of_chosen_statements(mill):
    rows = report(mill, [MILL.lower(), "unknown"], "details").collect()
    assert sorted(r["line_no"] for r in rows) == [1, 2, 3, 4, 5]
    assert all(r["output"] == "details" and r["fields"][0] == MILL and r["xml"] is None for r in rows)
    document, = report(mill, [MILL]).collect()
    assert document["xml"].startswith("<tns:JPK") and document["fields"] is None


def test_daily_balances_of_the_mill(mill):
    days = {r["day"]: r for r in reports.daily_balances(mill.enriched, mill.reportable).collect()}
    assert len(days) == 31
    at = lambda day, month=4: (days[dt.date(2024, month, day)]["lines"], days[dt.date(2024, month, day)]["balance"])
    assert at(31, 3) == (0, 1000) and at(2) == (1, Decimal("879.50")) and at(4) == (0, Decimal("879.50"))
    assert at(30) == (0, 2000)


def test_gaps_and_overlaps_between_statements(spark):
    day = lambda month, number: dt.date(2024, month, number)
    rows = [("A", "PLN", "1", day(1, 1), day(1, 31)), ("A", "PLN", "2", day(2, 1), day(2, 10)),
            ("A", "PLN", "3", day(2, 5), day(2, 7)), ("A", "PLN", "4", day(2, 15), day(2, 20)),
            ("A", "EUR", "5", day(6, 1), day(6, 30)), ("B", "PLN", "6", day(1, 1), day(1, 2))]
    found = reports.statement_gaps(spark.createDataFrame(
        rows, "account_no string, currency string, statement_no string, period_from date, period_to date"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", "PLN", "3", "2", "overlap", day(2, 5), day(2, 7), 3),
        ("A", "PLN", "4", "2", "gap", day(2, 11), day(2, 14), 4)]


@pytest.fixture(scope="module")
def faulty(spark):
    return RuleFlags(feed(
        spark,
        [header(1, "wb1", period_from="30.04.2024", period_to="01.04.2024"), header(1, "WB2"),
         header(2, "WB3", currency="xxx"), header(2, "WB4", account="PL1"), header(3, "WB2")],
        [line(1, "WB1"), line(1, "WB2", op_date="2024-06-01"), line(1, "WB2", line_no="02"), line(1, "WB2", line_no="2"),
         line(2, "WB3", amount="n/a"), line(2, "WB5 "), line(3, "WB2")]))


def test_values_behind_violations(faulty):
    found = evidence.violation_values(faulty).collect()
    got = {(r["delivery_id"], r["rule_id"], r["statement_no"], r["column"], r["value"]) for r in found}
    assert len(got) == len(found)
    assert got >= {(1, "V3", "WB1", "period_from", "30.04.2024"), (1, "V3", "WB1", "period_to", "01.04.2024"),
                   (1, "V10", "WB2", "op_date", "2024-06-01"), (1, "L1", "WB2", "line_no", "02"),
                   (1, "L1", "WB2", "line_no", "2"), (2, "V6", "WB3", "currency", "xxx"),
                   (2, "V7", "WB4", "account_no", "PL1"), (2, "V8", "WB4", "account_no", "PL1"),
                   (2, "L3", "WB3", "amount", "n/a"), (2, "V9", "WB5", "statement_no", "WB5 "),
                   (3, "L1", "WB2", "statement_no", "WB2")}
    flags = {tuple(r) for r in all_violations(faulty.feed, rule_flags=faulty).collect()}
    assert {g[:3] for g in got} == flags


def test_days_are_summed_after_they_are_dealt_out_by_statement(mill):
    """Each day is a row of its own, so sums before the shuffle would only take memory."""
    plan = reports.daily_balances(mill.enriched, mill.reportable)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("REPARTITION_BY_NUM", 1)
    assert "HashAggregate(keys=[statement_no" in above and below.split("\n", 2)[1].strip(" :+-").startswith("Union")
