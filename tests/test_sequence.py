import random
from decimal import Decimal

from ledgerflow.operators.sequence import ordered_prefix


def test_rank_and_running_sum_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    # one group holds most rows, with sparse and negative line numbers; others are small
    hot = rnd.sample(range(-5000, 200000), 3000)
    rows += [("HOT", n, Decimal(rnd.randint(-10000, 10000)) / 100) for n in hot]
    for g in range(40):
        for n in rnd.sample(range(1, 50), rnd.randint(1, 12)):
            rows.append((f"G{g:02d}", n, Decimal(rnd.randint(-500, 500)) / 100))
    df = spark.createDataFrame(rows, "g string, n int, v decimal(19,4)")
    out = ordered_prefix(df, "g", "n", value="v").collect()
    expected = {}
    for g in {r[0] for r in rows}:
        acc = Decimal(0)
        for pos, (_, n, v) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1]), start=1):
            acc += v
            expected[(g, n)] = (pos, acc)
    got = {(r["g"], r["n"]): (r["position"], r["running"]) for r in out}
    assert got == expected


def test_running_sum_begins_with_the_start_value(spark):
    df = spark.createDataFrame([("A", 1, Decimal(5)), ("A", 9000, Decimal(-2)), ("B", 1, Decimal(1))],
                               "g string, n int, v decimal(19,4)")
    start = spark.createDataFrame([("A", Decimal(100))], "g string, start decimal(19,4)")
    out = ordered_prefix(df, "g", "n", value="v", start=start).collect()
    assert {(r["g"], r["n"]): r["running"] for r in out} == {("A", 1): 105, ("A", 9000): 103}
