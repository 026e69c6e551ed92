import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from ledgerflow.operators.context import Reporting
from ledgerflow.operators.documents import read_filed_documents
from ledgerflow.schemas import ETD_URI, TNS_URI
from tests.builders import ACCOUNT, feed, mill_feed, header, line

T = "{" + TNS_URI + "}"
E = "{" + ETD_URI + "}"


def _text(root, path):
    el = root.find(path)
    return None if el is None else el.text


def test_whole_document(spark):
    r = Reporting(mill_feed(spark), as_of="2024-06-01")
    docs = r.documents().collect()
    assert len(docs) == 1 and docs[0]["statement_no"] == "WB2404/0000000042"
    root = ET.fromstring(docs[0]["xml"])
    assert root.tag == T + "JPK"
    assert [c.tag for c in root] == [T + "Naglowek", T + "Podmiot1", T + "NumerRachunku", T + "Salda"] + \
        [T + "WyciagWiersz"] * 5 + [T + "WyciagCtrl"]
    kod = root.find(f"{T}Naglowek/{T}KodFormularza")
    assert kod.text == "JPK_WB" and kod.attrib == {"wersjaSchemy": "1-0", "kodSystemowy": "JPK_WB (1)"}
    assert _text(root, f"{T}Naglowek/{T}DataWytworzeniaJPK") == "2024-04-12T17:36:16.487"
    assert _text(root, f"{T}Naglowek/{T}DataOd") == "2024-03-31T00:00:00"
    assert _text(root, f"{T}Naglowek/{T}KodUrzedu") == "412"
    assert _text(root, f"{T}Podmiot1/{T}IdentyfikatorPodmiotu/{E}NIP") == "5556667770"
    assert _text(root, f"{T}Podmiot1/{T}AdresPodmiotu/{E}KodKraju") == "PL"
    assert _text(root, f"{T}Podmiot1/{T}AdresPodmiotu/{E}Ulica") == "Polna"
    assert _text(root, f"{T}NumerRachunku/{T}NumerRachunku") == ACCOUNT
    assert _text(root, f"{T}Salda/{T}SaldoPoczatkowe") == "1000.00"
    lines = root.findall(f"{T}WyciagWiersz")
    assert [_text(l, f"{T}NumerWiersza") for l in lines] == ["1", "2", "3", "4", "5"]
    assert _text(lines[0], f"{T}OpisOperacji") == "Prąd za marzec"
    assert _text(lines[0], f"{T}KwotaOperacji") == "-120.50"
    assert _text(root, f"{T}WyciagCtrl/{T}LiczbaWierszy") == "5"
    assert _text(root, f"{T}WyciagCtrl/{T}SumaObciazen") == "-250.75"
    assert _text(root, f"{T}WyciagCtrl/{T}SumaUznan") == "1250.75"


def _odd_feed(spark):
    # made-up text with markup characters, a control character and a NULL counterparty
    lines = [line(1, "WB2406/0000000001", line_no=str(n), op_date="15.04.2024", amount="0,00" if n == 3 else "-1,5",
                  counterparty=None if n == 2 else "  Firma <&> \"X\"  ",
                  description=f"opis {n} \u0001 á") for n in range(1, 12)]
    return feed(spark, [header(1, "WB2406/0000000001", opening="10,00", closing="0.00")], lines)


def test_round_trip_through_the_document(spark):
    r = Reporting(_odd_feed(spark), as_of="2024-06-01")
    items = r.line_items().drop("position").withColumn("description", F.regexp_replace("description", "\u0001", ""))
    back = read_filed_documents(r.documents())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, items.select(*back.columns).collect()))
    positions = sorted((row["line_no"], row["position"]) for row in r.line_items().collect())
    assert positions == [(n, n) for n in range(1, 12)]
    xml = r.documents().first()["xml"]
    root = ET.fromstring(xml)
    second = root.findall(f"{T}WyciagWiersz")[1]
    assert second.find(f"{T}NazwaPodmiotu") is None
    assert _text(root, f"{T}WyciagCtrl/{T}SumaUznan") == "0.00"
