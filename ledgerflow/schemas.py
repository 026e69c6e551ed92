"""Declared layouts, widths, rule order and document constants."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw header file columns, in file order, with their declared widths (characters).
HEADER_WIDTHS: dict[str, int] = {
    "statement_no": 20,
    "created_date": 10,
    "account_no": 28,
    "currency": 3,
    "period_from": 10,
    "period_to": 10,
    "opening_balance": 20,
    "closing_balance": 20,
}

# Raw line file columns, in file order, with their declared widths (characters).
LINE_WIDTHS: dict[str, int] = {
    "statement_no": 20,
    "line_no": 20,
    "op_date": 10,
    "amount": 20,
    "balance_after": 20,
    "counterparty": 256,
    "description": 256,
}

HEADER_COLUMNS = list(HEADER_WIDTHS)
LINE_COLUMNS = list(LINE_WIDTHS)

ENTITY_COLUMNS = [
    "entity_id", "name", "tax_office", "tax_id", "registry_id", "country", "province",
    "county", "municipality", "street", "building_no", "unit_no", "city", "postal_code",
    "post_office",
]

RAW_HEADER_FILE = T.StructType([T.StructField(c, T.StringType()) for c in HEADER_COLUMNS])
RAW_LINE_FILE = T.StructType([T.StructField(c, T.StringType()) for c in LINE_COLUMNS])

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(29, 4)

# Blocking order of the import: feed checks, then the header rules, then the
# line rules, then duplicate line numbers.  A delivery fails on the first rule
# of this list that flags it.
BLOCKING_ORDER = ["S3", "L3", "V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V9", "V10", "L1"]
HEADER_RULES = ["V1", "V2", "V3", "V4", "V5", "V6", "V7"]
BATCH_RULES = HEADER_RULES + ["V8", "V9", "V10"]

# Log messages, one per rule.
RULE_MESSAGES: dict[str, str] = {
    "S3": "A field is wider than its declared width or a row has the wrong number of fields",
    "L3": "A field cannot be converted to its typed value",
    "V1": "The delivery brought no statement headers",
    "V2": "The delivery repeats a statement number",
    "V3": "A statement's period ends before it starts",
    "V4": "A statement was created before its period",
    "V5": "A statement carries a date that has not come yet",
    "V6": "The statement's currency is not accepted",
    "V7": "Nobody known owns the statement's account",
    "V8": "A statement came without lines",
    "V9": "Lines came without their statement",
    "V10": "A line's day lies outside the statement's period",
    "L1": "A key is used more than once",
}

# Default run day of the future-date rule and default document generation time.
DEFAULT_AS_OF = "2026-01-01"
DEFAULT_GENERATED_AT = "2024-04-12 17:36:16.487"

# Namespace URIs of the JPK_WB document: tns is the form, etd the shared
# definitions (the tns URI ends in a double slash, as the filed samples do).
TNS_URI = "http://jpk.mf.gov.pl/wzor/2016/03/09/03092//"
ETD_URI = "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2016/01/25/eD/DefinicjeTypy/"

# Constant header fields of the JPK_WB form: form code, its system code and
# schema version attributes, form variant and filing purpose (1 = first filing).
FORM_CODE = "JPK_WB"
SYSTEM_CODE = "JPK_WB (1)"
SCHEMA_VERSION = "1-0"
FORM_VARIANT = "1"
FILING_PURPOSE = "1"
CORRECTION_PURPOSE = "2"  # corrects an earlier filing
COUNTRY_CODE = "PL"
