from ledgerflow.operators.repairs import repairs
from tests.builders import LINE_DDL, feed, line

NUMBER = "WB2404/0000000042"


def _repaired(spark, raw, *readable):
    rows = spark.createDataFrame([(1, text) for text in raw], "delivery_id bigint, raw string")
    known = spark.createDataFrame([line(1, NUMBER, *values) for values in readable], LINE_DDL)
    return {r["raw"]: (r["found"], r["repairs"], r["fields"]) for r in repairs(rows, known).collect()}


def _brute_force(raw):
    """All valid rows that one tab more or less gives, by trying every place."""
    import re
    money = lambda t: re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", t) and len(t) <= 20
    valid = lambda f: (len(f) == 7 and f[0].strip() and len(f[0]) <= 20 and re.fullmatch(r"\d{1,20}", f[1]) and int(f[1]) < 1 << 31
                       and re.fullmatch(r"20\d\d-(0[1-9]|1[0-2])-(0[1-9]|1\d|2[0-8])", f[2]) and money(f[3]) and money(f[4])
                       and len(f[5]) <= 256 and len(f[6]) <= 256)
    texts = ([raw[:i] + "\t" + raw[i:] for i in range(len(raw) + 1)]
             + [raw[:i] + raw[i + 1:] for i, c in enumerate(raw) if c == "\t"])
    return {tuple(t.split("\t")) for t in texts if valid(t.split("\t"))}


def test_repairs_match_trying_every_place(spark):
    # made-up rows, each with a tab too few or too many
    good = [NUMBER, "12", "2024-04-15", "-120.50", "879.50", "Młyn", "Prąd 5"]
    raw = ["\t".join(good[:i] + [good[i] + good[i + 1]] + good[i + 2:]) for i in range(6)]
    raw += ["\t".join(good[:i] + [""] + good[i:]) for i in range(8)]
    raw += ["\t".join(good[:i] + [good[i][:2], good[i][2:]] + good[i + 1:]) for i in range(7)]
    raw += ["", "\t\t\t\t\t", "x", "\t".join(good + ["a", "b"]), "\t".join(good[:4]), "\t".join([*good[:5], "", "", "x" * 256])]
    found = _repaired(spark, raw)
    assert len(found) == len(set(raw))
    for text, (count, ways, fields) in found.items():
        expected = _brute_force(text)
        assert (count, ways) == (text.count("\t") + 1, len(expected)), text
        assert fields == (list(*expected) if len(expected) == 1 else None)


def test_the_balance_before_decides(spark):
    raw = f"{NUMBER}\t12\t2024-04-15\t-120.50879.50\tMłyn\tPrąd"
    fields = [NUMBER, "12", "2024-04-15", "-120.50", "879.50", "Młyn", "Prąd"]
    other = ("11", "14.04.2024", "5.00", "77.00")
    assert _repaired(spark, [raw], other)[raw][1:] == (len(_brute_force(raw)), None)
    assert _repaired(spark, [raw], other, ("11", "14.04.2024", "1.00", "1 000,00"))[raw] == (6, 1, fields)
    assert _repaired(spark, [raw], ("10", "14.04.2024", "1.00", "1000.00"))[raw][2] is None
