import random
from itertools import combinations

import pytest

from ledgerflow.operators.renumbered import renumbered_statements

LINES = "statement_no string, line_no int, op_date date, amount decimal(19,4), counterparty string, description string"


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pairs_match_comparing_all_statements(spark, threshold):
    import datetime as dt
    from decimal import Decimal
    chance = random.Random(21)
    day = dt.date(2024, 4, 1)
    line = lambda n: (day, Decimal(n), None if n % 5 == 0 else "" if n % 5 == 1 else "Młyn", f"opis {n // 2}")
    statements = {}
    for s in range(40):  # made-up statements, some of them copies with changed lines
        own = [chance.randrange(4000) for _ in range(chance.randint(1, 30))] + [1] * (s % 3)
        statements[f"S{s:02}"] = own
        for copy in range(s % 4):
            kept = [n for n in own if chance.random() > 0.1 * copy]
            statements[f"S{s:02}-{copy}"] = kept + [chance.randrange(4000) for _ in range(copy - 1)]
    statements |= {"T1": [1, 2, 3, 4], "T2": [1, 2, 3, 4, 5], "T3": [10, 10, 10], "T4": [11], "T5": [10]}
    rows = [(number, i, *line(n)) for number, own in statements.items() for i, n in enumerate(own)]
    expected = {}
    for a, b in combinations(sorted(n for n, own in statements.items() if own), 2):
        one, other = set(map(line, statements[a])), set(map(line, statements[b]))
        if len(one & other) / len(one | other) >= threshold:
            expected[a, b] = len(one & other), len(one & other) / len(one | other)
    found = renumbered_statements(spark.createDataFrame(rows, LINES), threshold).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected and len(found) == len(expected) > 10
    assert (("T1", "T2") in expected) == (threshold <= 0.8) and ("T3", "T5") in expected
