import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators.transfers import own_account_transfers

COLUMNS = ("entity_id string, account_no string, currency string, statement_no string, line_no int, op_date date, "
           "amount decimal(19,4)")


def _chosen(lines, max_days):
    """All possible pairs in order, each taken if both lines are free."""
    possible = []
    for d in lines:
        for c in lines:
            days = (c[5] - d[5]).days
            if d[6] < 0 and c[6] == -d[6] and (d[0], d[2]) == (c[0], c[2]) and d[1] != c[1] and 0 <= days <= max_days:
                possible.append((days, d[3], d[4], c[3], c[4], d[0], d[2], c[6]))
    used, out = set(), set()
    for days, ds, dl, cs, cl, *rest in sorted(possible):
        if not {(ds, dl), (cs, cl)} & used:
            used |= {(ds, dl), (cs, cl)}
            out.add((ds, dl, cs, cl, *rest, days))
    return out


def test_pairs_match_trying_all_in_order(spark):
    chance = random.Random(11)
    lines = []
    for n in range(700):  # made-up lines on few accounts, days and amounts, so that many could meet
        account = chance.choice(["a1", "a1", "a1", "a2", "a3", "b1", "b2", "c1"])
        lines.append((account[0], account, chance.choice(["PLN", "PLN", "EUR"]), f"{account}{chance.choice('zż9')}{n % 3}", n,
                      dt.date(2024, 2, 26) + dt.timedelta(days=chance.randint(0, 6)), Decimal(chance.choice([-200, -100, 0, 100, 200]))))
    frame = spark.createDataFrame(lines, COLUMNS)
    for max_days in (0, 3):
        got = [tuple(r) for r in own_account_transfers(frame, max_days).collect()]
        assert len(got) == len(set(got)) > 50 and set(got) == _chosen(lines, max_days)
    assert own_account_transfers(frame.limit(0)).isEmpty()
