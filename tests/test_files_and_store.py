import datetime as dt

from pyspark.sql import functions as F
from ledgerflow.plans import loads
from ledgerflow.schemas import HEADER_COLUMNS, LINE_COLUMNS
from tests.builders import feed, header, line


def _write(path, columns, rows, encoding="utf-16-le"):
    import os
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "\t".join(columns) + "\r\n" + "".join("\t".join(r) + "\r\n" for r in rows)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def _deliveries(n):
    return [(d, dt.datetime(2024, 5, d), "BANK01", "sftp", "UTF-16LE", f"wb_na_{d}.txt", f"wb_poz_{d}.txt", None)
            for d in range(1, n + 1)]


def _files(root, headers, lines, deliveries):
    for d in deliveries:
        did = d[0]
        _write(f"{root}/{did}/{d[5]}", HEADER_COLUMNS, [h[1:] for h in headers if h[0] == did])
        _write(f"{root}/{did}/{d[6]}", LINE_COLUMNS, [tuple("" if v is None else v for v in l[1:])
                                                       for l in lines if l[0] == did])


def _small(spark):
    headers = [header(1, "S1"), header(2, "S2", currency="XXX"), header(3, "S1"), header(3, "S3")]
    lines = [line(1, "S1"), line(2, "S2"), line(3, "S1"), line(3, "S3", counterparty=None)]
    return headers, lines, _deliveries(4)


def test_an_empty_dimension_is_filled_later(spark, scratch):
    f = feed(spark, [header(1, "D1")], [line(1, "D1")])
    assert loads.load_currencies(spark, f.with_tables(currencies=f.currencies.limit(0)), scratch).count() == 0
    assert {r["code"] for r in loads.load_currencies(spark, f, scratch).collect()} == {"PLN", "EUR", "DOP", "INR"}
