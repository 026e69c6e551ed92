import random
from decimal import Decimal
from itertools import combinations

from ledgerflow.operators.gaps import explain_closing_gaps
from ledgerflow.operators.suggestions import suggest_accounts

STATEMENTS = "statement_no string, opening_balance decimal(19,4), closing_balance decimal(19,4)"
LINES = "statement_no string, line_no int, amount decimal(19,4)"


def _explained(opening, closing, amounts):
    """Explanations found by trying every line and every pair."""
    gap = closing - opening - sum(amounts.values())
    cause = lambda x: [name for name, holds in (("extra", x == -gap), ("missing", x == gap), ("flipped", -2 * x == gap)) if holds]
    single = {(c, i, None) for i, x in amounts.items() for c in cause(x)}
    pairs = {(c, i, j) for i, j in combinations(sorted(amounts), 2) for c in cause(amounts[i] + amounts[j])}
    return {(gap, *e) for e in single or pairs or {(None, None, None)}} if gap else set()


def test_gaps_match_trying_all_lines_and_pairs(spark):
    chance = random.Random(4)
    statements, lines, expected = [], [], set()
    for s in range(60):  # made-up statements with few different amounts, so that many explanations meet
        number, opening = f"S{s}", Decimal(100)
        amounts = {n * 3: Decimal(chance.choice(["-5.0001", "5", "2.5", "-7.25", "0", "10", "1"])) for n in range(1, chance.randint(1, 9))}
        closing = opening + sum(amounts.values()) + Decimal(chance.choice(["0", "5", "-5", "14.5", "0.0001", "10.0002", "12.5", "3"]))
        statements.append((number, opening, closing))
        lines += [(number, n, x) for n, x in amounts.items()]
        expected |= {(number, *e) for e in _explained(opening, closing, amounts)}
    got = explain_closing_gaps(spark.createDataFrame(statements, STATEMENTS), spark.createDataFrame(lines, LINES)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r["cause"] for r in got} == {"extra", "missing", "flipped", None}


def _edits(a, b):
    """Edits between two texts, up to one; None beyond."""
    if a == b:
        return 0
    ways = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1:i + 2] + a[i:i + 1] + a[i + 2:] for i in range(len(a) - 1)}
    ways |= {a[:i] + c + a[i + skip:] for i in range(len(a) + 1) for c in set(b) for skip in (0, 1)}
    return 1 if b in ways else None


def test_suggestions_match_comparing_all_accounts(spark):
    chance = random.Random(8)
    letters = "12 3"
    text = lambda low=0: "".join(chance.choice(letters) for _ in range(chance.randint(low, 6)))  # made-up account numbers
    known = sorted({text(1) for _ in range(60)})
    numbers = [text() for _ in range(300)] + ["99999999", ""]
    got = suggest_accounts(spark.createDataFrame([(n,) for n in [*numbers, None]], "account_no string"),
                           spark.createDataFrame([(k,) for k in known], "account_no string")).collect()
    assert {r["account_no"] for r in got} == set(numbers) - set(known) and len(got) == len({r["account_no"] for r in got})
    for r in got:
        apart = {k: _edits(r["account_no"].replace(" ", ""), k.replace(" ", "")) for k in known}
        best = min((e for e in apart.values() if e is not None), default=None)
        assert (r["edits"], r["headers"]) == (best, numbers.count(r["account_no"]))
        assert r["suggestions"] == ([] if best is None else [k for k in known if apart[k] == best])
