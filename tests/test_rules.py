"""One failing and one passing case per rule, on small feeds built here."""

from ledgerflow.operators import checks, dimensions, integrity, rules
from ledgerflow.operators.verdicts import RuleFlags, validate_batch, validate_headers
from tests.builders import ACCOUNT, feed, header, line


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_empty_batch(spark):
    f = feed(spark, [header(1, "A1")], [line(1, "A1")],
             deliveries=None)
    f2 = feed(spark, [header(1, "A1")], [line(1, "A1"), line(2, "B1")])
    assert rules.empty_batch(f.deliveries, f.headers).count() == 0
    assert keys(rules.empty_batch(f2.deliveries, f2.headers), "delivery_id", "rule_id") == [(2, "V1")]


def test_duplicate_statements_in_key_form(spark):
    f = feed(spark, [header(1, "A1"), header(1, "a1 "), header(1, " A1"), header(1, "A2"), header(2, "A2")], [])
    out = rules.duplicate_statements(f.headers)
    assert keys(out, "delivery_id", "statement_no", "rows") == [(1, "A1", 2)]


def test_reversed_period_compares_days(spark):
    f = feed(spark, [header(1, "R1", period_from="01.05.2024", period_to="30.04.2024"),
                     header(1, "OK1", period_from="30.04.2024", period_to="30.04.2024"),
                     header(1, "OK2", period_from="30.04.2024", period_to="01.05.2024"),
                     header(1, "OK3", period_from="2024-04-27", period_to="01.05.2024"),
                     header(1, "BAD", period_from="n/a", period_to="01.01.2020")], [])
    assert keys(rules.reversed_period(f.headers), "statement_no") == [("R1",)]


def test_created_before_period(spark):
    f = feed(spark, [header(1, "C1", created="30.03.2024", period_from="31.03.2024", period_to="30.04.2024"),
                     header(1, "C2", created="31.03.2024", period_from="31.03.2024", period_to="30.04.2024"),
                     header(1, "C3", created="15.04.2024", period_from="31.03.2024", period_to="30.04.2024")], [])
    assert keys(rules.created_before_period(f.headers), "statement_no") == [("C1",)]


def test_future_dates_include_the_run_day(spark):
    f = feed(spark, [header(1, "F1", created="2026-01-01"), header(1, "F2", created="2025-12-31",
                                                                     period_to="31.12.2025")], [])
    assert keys(rules.future_dates(f.headers, "2026-01-01"), "statement_no") == [("F1",)]


def test_unknown_currency_uses_key_form_and_trimmed_list(spark):
    f = feed(spark, [header(1, "P1", currency="pln"), header(1, "P2", currency="DOP"), header(1, "P3", currency="INR"),
                     header(1, "X1", currency="XXX"), header(1, "X2", currency=" PLN"), header(1, "X3", currency="")],
             [])
    out = rules.unknown_currency(f.headers, dimensions.load_currencies(f.currencies))
    assert keys(out, "statement_no", "currency") == [("X1", "XXX"), ("X2", " PLN"), ("X3", "")]


def test_unknown_account_flags_each_statement(spark):
    f = feed(spark, [header(1, "K1"), header(1, "U1", account="PL00"), header(1, "K2", account=ACCOUNT.lower()),
                     header(1, "U2", account="PL61 1090 1014 0000 0712 1981 2874")], [])
    out = rules.unknown_account(f.headers, dimensions.load_accounts(f.accounts, dimensions.load_entities(f.entities)))
    assert keys(out, "statement_no") == [("U1",), ("U2",)]


def test_headers_without_lines_and_orphans_are_per_delivery(spark):
    f = feed(spark, [header(1, "H1"), header(1, "H2"), header(2, "H3")],
             [line(1, "h1 "), line(2, "H2"), line(2, "H2", line_no="2"), line(1, "ZZ")])
    assert keys(rules.headers_without_lines(f.headers, f.lines), "delivery_id", "statement_no") == [
        (1, "H2"), (2, "H3")]
    assert keys(rules.orphan_lines(f.headers, f.lines), "delivery_id", "statement_no", "lines") == [
        (1, "ZZ", 1), (2, "H2", 2)]


def test_lines_outside_period_bounds(spark):
    f = feed(spark, [header(1, "B1", period_from="01.04.2024", period_to="30.04.2024"),
                     header(1, "B1", period_from="01.05.2024", period_to="31.05.2024")],
             [line(1, "B1", op_date="01.04.2024"), line(1, "B1", line_no="2", op_date="15.04.2024"),
              line(1, "B1", line_no="3", op_date="30.04.2024"), line(1, "B1", line_no="4", op_date="15.05.2024"),
              line(1, "B1", line_no="5", op_date="15.06.2024"), line(1, "B1", line_no="6", op_date="n/a"),
              line(1, "NOHDR", op_date="15.04.2024")])
    exclusive = keys(rules.lines_outside_period(f.headers, f.lines), "statement_no", "op_date")
    inclusive = keys(rules.lines_outside_period(f.headers, f.lines, "inclusive"), "statement_no", "op_date")
    days = [d for _, d in exclusive]
    assert len(exclusive) == 4 and {str(d) for d in days} == {"2024-04-01", "2024-04-30", "2024-06-15", "2024-04-15"}
    assert {(s, str(d)) for s, d in inclusive} == {("B1", "2024-06-15"), ("NOHDR", "2024-04-15")}
    assert set(inclusive) <= set(exclusive)


def test_line_key_conflicts(spark):
    f = feed(spark, [], [line(1, "S1"), line(1, "S1", line_no="01"), line(1, "S2"), line(1, "S1", line_no="2"),
                         line(1, "S1", line_no="x"), line(1, "S1", line_no="x")])
    assert keys(integrity.line_key_conflicts(f.lines), "statement_no", "line_no", "rows") == [("S1", 1, 2)]


def test_statement_key_conflicts_follow_arrival_order(spark):
    import datetime as dt
    deliveries = [(10, dt.datetime(2024, 6, 2), "B", "sftp", "UTF-16LE", "h", "l", None),
                  (20, dt.datetime(2024, 6, 1), "B", "sftp", "UTF-16LE", "h", "l", None)]
    f = feed(spark, [header(10, "S1"), header(20, "s1"), header(20, "S1"), header(10, "")], [], deliveries=deliveries)
    assert keys(integrity.statement_key_conflicts(f.headers, f.deliveries), "delivery_id", "statement_no",
                "first_delivery_id") == [(10, "S1", 20)]


def test_feed_checks(spark):
    f = feed(spark, [header(1, "A" * 21, currency="PLN ")],
             [line(1, "A1", description="x" * 257), line(1, "A1", amount="n/a", description=None),
              line(1, "A1", description='a "quoted" <&> text')])
    widths = keys(checks.check_feed_widths(f.headers, f.lines), "source", "column", "length")
    assert widths == [("headers", "currency", 4), ("headers", "statement_no", 21), ("lines", "description", 257)]
    conv = keys(checks.column_violations(f.headers, f.lines), "source", "column")
    assert conv == [("lines", "amount"), ("lines", "description")]


def test_first_failing_rule_per_delivery(spark):
    f = feed(spark, [header(1, "D1"), header(1, "D1"), header(1, "E1", currency="XXX"),
                     header(2, "G1", currency="XXX"), header(3, "OK"), header(4, "NL")],
             [line(1, "D1"), line(2, "G1"), line(3, "OK"), line(3, "ORPHAN")])
    vh = keys(validate_headers(f), "delivery_id", "rule_id", "statement_no")
    assert vh == [(1, "V2", "D1"), (2, "V6", "G1")]
    vb = keys(validate_batch(f), "delivery_id", "rule_id", "statement_no")
    assert vb == [(1, "V2", "D1"), (2, "V6", "G1"), (3, "V9", "ORPHAN"), (4, "V8", "NL")]


def test_a_day_between_two_periods_of_a_statement_is_outside(spark):
    """S1 and S2 are sent with two periods each; only S2 has a day between them."""
    headers = [header(1, s, period_from=first, period_to=last) for s in ("S1", "S2")
               for first, last in (("01.04.2024", "10.04.2024"), ("20.04.2024", "30.04.2024"))]
    lines = [line(1, "S1", "1", "05.04.2024"), line(1, "S1", "2", "25.04.2024"), line(1, "S2", "1", "05.04.2024"),
             line(1, "S2", "2", "15.04.2024"), line(1, "S2", "3", "25.04.2024")]
    facts = RuleFlags(feed(spark, headers, lines)).facts
    assert {r["statement_no"]: r["V10"] for r in facts.collect()} == {"S1": False, "S2": True}
