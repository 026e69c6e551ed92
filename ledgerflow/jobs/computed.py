"""Read-only jobs: rules, checks, acceptance and reports over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import acceptance, audits, checks, dimensions, evidence, integrity, reports, rules, sections
from ledgerflow.operators import typing as typed
from ledgerflow.operators import verdicts
from ledgerflow.operators.context import Reporting
from ledgerflow.sources.tables import read_feed


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return typed.normalize_amounts(f.headers, f.lines)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return typed.normalize_dates(f.headers, f.lines)


def type_headers(spark: SparkSession, folder: str) -> DataFrame:
    return typed.type_headers(read_feed(spark, folder).headers)


def type_lines(spark: SparkSession, folder: str) -> DataFrame:
    return typed.type_lines(read_feed(spark, folder).lines)


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return typed.format_amounts(f.headers, f.lines)


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return typed.format_dates(f.headers, f.lines)


def check_feed_widths(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return checks.check_feed_widths(f.headers, f.lines)


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return checks.column_violations(f.headers, f.lines)


def empty_batch(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.empty_batch(f.deliveries, f.headers)


def duplicate_statements(spark: SparkSession, folder: str) -> DataFrame:
    return rules.duplicate_statements(read_feed(spark, folder).headers)


def reversed_period(spark: SparkSession, folder: str) -> DataFrame:
    return rules.reversed_period(read_feed(spark, folder).headers)


def created_before_period(spark: SparkSession, folder: str) -> DataFrame:
    return rules.created_before_period(read_feed(spark, folder).headers)


def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return rules.future_dates(read_feed(spark, folder).headers)


def unknown_currency(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.unknown_currency(f.headers, dimensions.load_currencies(f.currencies))


def unknown_account(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.unknown_account(f.headers, dimensions.load_accounts(f.accounts, dimensions.load_entities(f.entities)))


def headers_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.headers_without_lines(f.headers, f.lines)


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.orphan_lines(f.headers, f.lines)


def lines_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.lines_outside_period(f.headers, f.lines, bounds="exclusive")


def lines_outside_period_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return rules.lines_outside_period(f.headers, f.lines, bounds="inclusive")


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    return verdicts.validate_headers(read_feed(spark, folder))


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    return verdicts.validate_batch(read_feed(spark, folder))


def rule_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return verdicts.rule_violation_summary(spark, read_feed(spark, folder))


def statement_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return integrity.statement_key_conflicts(f.headers, f.deliveries)


def line_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.line_key_conflicts(read_feed(spark, folder).lines)


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return integrity.dimension_key_conflicts(f.entities, f.accounts, f.currencies)


def dangling_refs(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return integrity.dangling_refs(f.entities, f.accounts, f.headers, f.lines)


def quarantined_statements(spark: SparkSession, folder: str) -> DataFrame:
    return acceptance.quarantined_statements(read_feed(spark, folder))


def statements_with_entity(spark: SparkSession, folder: str) -> DataFrame:
    r = Reporting(read_feed(spark, folder))
    return r.enriched.select("statement_no", "account_no", "entity_id", "name", "tax_office", "tax_id",
                             "registry_id")


def reportable_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Reporting(read_feed(spark, folder)).reportable


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    r = Reporting(read_feed(spark, folder))
    return r.totals.join(r.enriched.select("statement_no"), "statement_no", "left_semi")


def headers_view(spark: SparkSession, folder: str) -> DataFrame:
    return Reporting(read_feed(spark, folder)).headers_view()


def details_view(spark: SparkSession, folder: str) -> DataFrame:
    return Reporting(read_feed(spark, folder)).details_view()


def filing_header_section(spark: SparkSession, folder: str) -> DataFrame:
    r = Reporting(read_feed(spark, folder))
    return sections.filing_header_section(r.enriched, r.generated_at)


def entity_identity_section(spark: SparkSession, folder: str) -> DataFrame:
    return sections.entity_identity_section(Reporting(read_feed(spark, folder)).enriched)


def entity_address_section(spark: SparkSession, folder: str) -> DataFrame:
    return sections.entity_address_section(Reporting(read_feed(spark, folder)).enriched)


def account_section(spark: SparkSession, folder: str) -> DataFrame:
    return sections.account_section(Reporting(read_feed(spark, folder)).enriched)


def balances_section(spark: SparkSession, folder: str) -> DataFrame:
    return sections.balances_section(Reporting(read_feed(spark, folder)).enriched)


def line_items_section(spark: SparkSession, folder: str) -> DataFrame:
    return Reporting(read_feed(spark, folder)).line_items()


def control_block_section(spark: SparkSession, folder: str) -> DataFrame:
    return Reporting(read_feed(spark, folder)).control_block()


def render_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Reporting(read_feed(spark, folder)).documents()


def account_year_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One audit document per account, currency and year, covering all its loaded statements."""
    return Reporting(read_feed(spark, folder)).account_year_documents()


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    r = Reporting(read_feed(spark, folder))
    return reports.balance_reconciliation(r.enriched.select("statement_no", "opening_balance", "closing_balance"),
                                          r.reportable)


def entity_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    r = Reporting(read_feed(spark, folder))
    return reports.entity_period_totals(r.enriched, r.totals)


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feed(spark, folder)
    return audits.redelivery_audit(f.headers, f.lines, f.deliveries)


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delivery_outcomes(read_feed(spark, folder))


def late_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements created more than a week before their delivery arrived."""
    f = read_feed(spark, folder)
    return audits.late_statement_rows(f.headers, f.deliveries)


def counterparty_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit totals of loaded lines per counterparty, currency and month."""
    r = Reporting(read_feed(spark, folder))
    return reports.counterparty_totals(reports.reportable_lines(r.lines, r.enriched, "currency"))


def statement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days that consecutive loaded statements of an account leave uncovered or cover twice."""
    return reports.statement_gaps(Reporting(read_feed(spark, folder)).enriched)


def daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance of each loaded statement at the end of every day of its period."""
    r = Reporting(read_feed(spark, folder))
    return reports.daily_balances(r.enriched, r.reportable)


def violation_values(spark: SparkSession, folder: str) -> DataFrame:
    """The raw values behind every violation, for the sender to correct."""
    return evidence.violation_values(verdicts.RuleFlags(read_feed(spark, folder)))
