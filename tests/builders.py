"""Small feeds built inside tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerflow.schemas import ENTITY_COLUMNS, HEADER_COLUMNS, LINE_COLUMNS
from ledgerflow.sources.tables import Feed

HEADER_DDL = "delivery_id bigint, " + ", ".join(f"{c} string" for c in HEADER_COLUMNS)
LINE_DDL = "delivery_id bigint, " + ", ".join(f"{c} string" for c in LINE_COLUMNS)
ENTITY_DDL = ", ".join(f"{c} string" for c in ENTITY_COLUMNS)

ACCOUNT = "PL77000000010000000200000003"
ENTITY = ("E000000017", "Młyn nad Wierzbą", "412", "5556667770", "987650001", "Polska", "Podlaskie", "suwalski",
          "Jeleniewo", "Polna", "7", "2", "Jeleniewo", "16-404", "Jeleniewo")


def header(delivery: int, number: str, created="01.05.2024", account=ACCOUNT, currency="PLN",
           period_from="31.03.2024", period_to="30.04.2024", opening="1000.00", closing="1800.00"):
    return (delivery, number, created, account, currency, period_from, period_to, opening, closing)


def line(delivery: int, number: str, line_no="1", op_date="15.04.2024", amount="100.00", balance="1100.00",
         counterparty="ABCD", description="Wpłata"):
    return (delivery, number, line_no, op_date, amount, balance, counterparty, description)


def feed(spark: SparkSession, headers, lines, deliveries=None, entities=None, accounts=None, currencies=None,
         requests=None) -> Feed:
    ids = sorted({h[0] for h in headers} | {l[0] for l in lines})
    if deliveries is None:
        deliveries = [(d, dt.datetime(2024, 5, 1, 8, 0) + dt.timedelta(days=i), "BANK01", "sftp", "UTF-16LE",
                       f"wb_na_{d}.txt", f"wb_poz_{d}.txt", None) for i, d in enumerate(ids)]
    frames = dict(
        headers=spark.createDataFrame(headers, HEADER_DDL),
        lines=spark.createDataFrame(lines, LINE_DDL),
        deliveries=spark.createDataFrame(
            deliveries, "delivery_id bigint, arrived_at timestamp_ntz, sender string, channel string, "
                        "encoding string, header_file string, line_file string, note string"),
        entities=spark.createDataFrame(entities if entities is not None else [ENTITY], ENTITY_DDL),
        accounts=spark.createDataFrame(accounts if accounts is not None else [(ACCOUNT, ENTITY[0])],
                                       "account_no string, entity_id string"),
        currencies=spark.createDataFrame(currencies if currencies is not None else
                                         [("PLN", "Zloty", "zł"), ("EUR", "Euro", "€"), ("DOP ", "Peso", "$"),
                                          ("INR", "Rupee", "₹"), ("INR", "Rupee", "₹")],
                                         "code string, name string, symbol string"),
    )
    if requests is not None:
        frames["requests"] = spark.createDataFrame(
            requests, "request_id bigint, requested_at timestamp_ntz, statement_no string, output_kind string, "
                      "requested_by string")
    return Feed(**frames)


# A made-up statement of a mill for April 2024.
MILL_LINES = [
    ("1", "02.04.2024", "-120.50", "879.50", "Energia Północ", "Prąd za marzec"),
    ("2", "05.04.2024", "940.00", "1819.50", "Piekarnia Kłos", "Mąka żytnia, 20 worków"),
    ("3", "11.04.2024", "-75.25", "1744.25", "Warsztat Zięba", "Naprawa przesiewacza"),
    ("4", "18.04.2024", "310.75", "2055.00", "Gospodarstwo Rosa", "Przemiał pszenicy"),
    ("5", "29.04.2024", "-55.00", "2000.00", "Poczta", "Znaczki"),
]


def mill_feed(spark: SparkSession) -> Feed:
    statement = "WB2404/0000000042"
    return feed(spark, [header(1, statement, opening="1000.00", closing="2000.00")],
                [(1, statement, *values) for values in MILL_LINES])
