import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import integrity, reports, verdicts
from ledgerflow.operators.context import Reporting
from ledgerflow.plans import loads
from tests.builders import ACCOUNT, ENTITY, feed, header, line
from tests.test_files_and_store import _small


@pytest.fixture(scope="module")
def small(spark):
    """S1 comes in deliveries 1 and 3, S2 has an unknown currency, S3 is clean and delivery 4 is empty."""
    headers, lines, deliveries = _small(spark)
    return feed(spark, headers, lines, deliveries=deliveries)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_violations_per_rule(spark, small):
    found = {r[0]: r[1:] for r in _rows(verdicts.rule_violation_summary(spark, small))}
    assert len(found) == 13 and {k: v for k, v in found.items() if v != (0, 0, 0)} == {"V1": (1, 0, 1), "V6": (1, 1, 1)}


def test_totals_per_entity_and_month(small):
    r = Reporting(small)
    assert _rows(reports.entity_period_totals(r.enriched, r.totals)) == [
        (ENTITY[0], "PLN", dt.date(2024, 3, 1), 2, 2, Decimal("0.0000"), Decimal("200.0000"))]


def test_references_that_point_nowhere(spark):
    accounts = [(ACCOUNT, ENTITY[0]), ("PL9", "E404")]
    f = feed(spark, [header(1, "S1"), header(1, "S9", account="PL8")], [line(1, "s1"), line(1, "X9"), line(1, "X9")], accounts=accounts)
    assert _rows(integrity.dangling_refs(f.entities, f.accounts, f.headers, f.lines)) == [
        ("account_entity", "PL9", "E404"), ("line_statement", "X9", "X9"), ("statement_account", "S9", "PL8")]


def test_dimensions_are_written_with_what_they_reject(spark, scratch):
    moved = lambda street: ("E2", *ENTITY[1:9], street, *ENTITY[10:])  # made up: one entity with two addresses
    nameless = ("E3", None, *ENTITY[2:])
    accounts = [(ACCOUNT, ENTITY[0]), (ACCOUNT.lower(), ENTITY[0]), ("PL2", "E2"), ("PL4", ENTITY[0]), ("PL4", "E3")]
    f = feed(spark, [header(1, "S1")], [], entities=[ENTITY, ENTITY, moved("Polna"), moved("Leśna"), nameless], accounts=accounts)
    assert _rows(loads.load_accounts(spark, f, scratch)) == [(ACCOUNT, ENTITY[0])]
    written = lambda name: _rows(spark.read.parquet(f"{scratch}/{name}"))
    assert written("entities") == [ENTITY] and written("accounts") == [(ACCOUNT, ENTITY[0])]
    assert written("entity_rejections") == [("E2", "key_conflict"), ("E3", "incomplete")]
    assert {r[::2] for r in written("account_rejections")} == {("PL2", "dangling_entity"), ("PL4", "key_conflict")}
