"""Documents of whole account years (all statements made up for the tests)."""

import xml.etree.ElementTree as ET

from ledgerflow.operators.context import Reporting
from ledgerflow.schemas import TNS_URI
from tests.builders import ACCOUNT, feed, header, line, mill_feed

T = "{" + TNS_URI + "}"


def test_a_year_of_one_statement_is_that_statements_document(spark):
    mill = Reporting(mill_feed(spark))
    year, = mill.account_year_documents().collect()
    assert tuple(year)[:4] == (ACCOUNT, "PLN", 2024, 1)
    assert year["xml"] == mill.documents().first()["xml"]


def test_statements_of_a_year_follow_one_another(spark):
    period = lambda start, end: {"period_from": start, "period_to": end, "created": "01.01.2025"}
    headers = [
        header(1, "WB-B", opening="30.00", closing="5.00", **period("31.01.2024", "01.06.2024")),
        header(1, "WB-A", opening="30.00", closing="70.00", **period("31.01.2024", "01.03.2024")),
        header(1, "WB-C", opening="10.00", closing="30.00", **period("31.12.2023", "01.02.2024")),
        header(1, "WB-D", opening="70.00", closing="80.00", **period("01.02.2024", "01.04.2024")),
    ]
    lines = [line(1, "WB-A", "7", "10.02.2024", "2.00"), line(1, "WB-A", "3", "10.02.2024", "1.00"),
             line(1, "WB-B", "1", "10.02.2024", "-3.00"), line(1, "WB-C", "5", "10.01.2024", "9.00"),
             line(1, "WB-D", "2", "10.03.2024", "4.00")]
    rows = {r["year"]: r for r in Reporting(feed(spark, headers, lines), as_of="2025-06-01")
            .account_year_documents().collect()}
    assert {y: r["statements"] for y, r in rows.items()} == {2023: 1, 2024: 3}
    root = ET.fromstring(rows[2024]["xml"])
    text = lambda path: root.find("/".join(T + p for p in path.split("/"))).text
    assert text("Naglowek/DataOd") == "2024-01-31T00:00:00" and text("Naglowek/DataDo") == "2024-06-01T00:00:00"
    assert text("Salda/SaldoPoczatkowe") == "30.00" and text("Salda/SaldoKoncowe") == "5.00"
    assert [(i.find(T + "NumerWiersza").text, i.find(T + "KwotaOperacji").text) for i in root.iter(T + "WyciagWiersz")] \
        == [("1", "1.00"), ("2", "2.00"), ("3", "-3.00"), ("4", "4.00")]
    assert [text(f"WyciagCtrl/{name}") for name in ("LiczbaWierszy", "SumaObciazen", "SumaUznan")] == ["4", "-3.00", "7.00"]
