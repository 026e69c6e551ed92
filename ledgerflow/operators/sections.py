"""The sections of the JPK_WB audit document, one DataFrame per section.

Each section is a projection of the enriched statements (one row per
statement) except the line items, which are one row per line with their
position in the document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.format import format_amount, format_date, format_instant, format_midnight
from ledgerflow.operators.sequence import ordered_prefix
from ledgerflow.schemas import (
    COUNTRY_CODE, DEFAULT_GENERATED_AT, FILING_PURPOSE, FORM_CODE, FORM_VARIANT, SCHEMA_VERSION, SYSTEM_CODE,
)

STMT = "statement_no"
ADDRESS_FIELDS = ["province", "county", "municipality", "street", "building_no", "unit_no", "city",
                  "postal_code", "post_office"]


def generated_at_column(generated_at: str | dt.datetime = DEFAULT_GENERATED_AT):
    return F.lit(str(generated_at)).cast("timestamp_ntz")


def filing_header_columns(generated_at: str | dt.datetime = DEFAULT_GENERATED_AT,
                          purpose: str = FILING_PURPOSE) -> dict[str, Column]:
    """``Naglowek``: form constants, filing purpose, generation time, period, currency, tax office."""
    return {
        "form_code": F.lit(FORM_CODE),
        "schema_version": F.lit(SCHEMA_VERSION),
        "system_code": F.lit(SYSTEM_CODE),
        "form_variant": F.lit(FORM_VARIANT),
        "filing_purpose": F.lit(purpose),
        "generated_at": format_instant(generated_at_column(generated_at)),
        "date_from": format_midnight("period_from"),
        "date_to": format_midnight("period_to"),
        "currency": F.col("currency"),
        "tax_office": F.col("tax_office"),
    }


def entity_identity_columns() -> dict[str, Column]:
    """``IdentyfikatorPodmiotu``: tax id, full name, registry id, unchanged."""
    return {"tax_id": F.col("tax_id"), "full_name": F.col("name"), "registry_id": F.col("registry_id")}


def entity_address_columns() -> dict[str, Column]:
    """``AdresPodmiotu``: country code always PL, the rest of the address unchanged."""
    return {"country_code": F.lit(COUNTRY_CODE), **{c: F.col(c) for c in ADDRESS_FIELDS}}


def account_columns() -> dict[str, Column]:
    """``NumerRachunku``: the account number in key form."""
    return {"account_no": F.col("account_no")}


def balances_columns() -> dict[str, Column]:
    """``Salda``: balances as declared by the bank, as report text."""
    return {"opening_balance": format_amount("opening_balance"),
            "closing_balance": format_amount("closing_balance")}


def _section(enriched: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return enriched.select(STMT, *[c.alias(n) for n, c in columns.items()])


def filing_header_section(enriched: DataFrame, generated_at: str | dt.datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    return _section(enriched, filing_header_columns(generated_at))


def entity_identity_section(enriched: DataFrame) -> DataFrame:
    return _section(enriched, entity_identity_columns())


def entity_address_section(enriched: DataFrame) -> DataFrame:
    return _section(enriched, entity_address_columns())


def account_section(enriched: DataFrame) -> DataFrame:
    return _section(enriched, account_columns())


def balances_section(enriched: DataFrame) -> DataFrame:
    return _section(enriched, balances_columns())


def line_item_rows(reportable: DataFrame) -> DataFrame:
    """The values of each line's ``WyciagWiersz``, formatted for the document (no rank)."""
    return reportable.select(
        STMT, "line_no",
        format_date("op_date").alias("op_date"),
        "counterparty", "description",
        format_amount("amount").alias("amount"),
        format_amount("balance_after").alias("balance_after"),
    )


def line_items_section(reportable: DataFrame) -> DataFrame:
    """``WyciagWiersz``: one item per line, ``position`` by numeric line number."""
    ranked = ordered_prefix(line_item_rows(reportable), STMT, "line_no")
    return ranked.select(STMT, "position", "line_no", "op_date", "counterparty", "description", "amount",
                         "balance_after")


def control_block_section(enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """``WyciagCtrl``: line count, debit and credit totals."""
    return enriched.select(STMT).join(totals, STMT, "left").select(
        STMT, F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"),
        format_amount(F.coalesce("debit_total", F.lit(0))).alias("debit_total"),
        format_amount(F.coalesce("credit_total", F.lit(0))).alias("credit_total"),
    )
