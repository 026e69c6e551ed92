import random

import numpy as np

from ledgerflow.llm.leaks import align, highest_score, leaked_items
from ledgerflow.llm.lines import aligned, held, without_repeats

DOC = "doc_id long, text string, starts string, seed long"


def prose(rng, n):
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_patience_diff_aligns_equal_lines():
    assert aligned([1, 2, 3, 4, 5], [9, 2, 3, 8, 4, 5]) == [(1, 3), (3, 5)]
    assert aligned([7, 7, 1, 7], [7, 7, 1, 7]) == [(0, 4)]
    assert aligned([1, 2], [3, 4]) == [] == aligned([], [1])
    assert aligned([1, 2, 3], [3, 1, 2]) == [(0, 2)]


def test_alignment_equals_the_textbook_table():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1,
                                  table[i][j - 1] - 1)
        assert align(np.array(a), np.array(b))[0] == max(map(max, table)) <= highest_score(np.array(a), np.array(b))


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(5)
    passages = [prose(rng, 60) for _ in range(20)]
    rows, kept = [], {}
    for i in range(60):
        own, passage = prose(rng, 40), passages[i % 20]
        rows.append((i, " ".join(own[:20] + passage + own[20:])))
        kept[i] = own
    rows += [(100, rows[0][1]), (101, None), (102, ""), (103, "short line\nshort line"), (104, "short line\nshort line")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOC)
    found = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert len(found) == len(rows) and found[0].starts == "clash"
    for i in range(60):
        left = found[i].text.split()
        assert set(kept[i]) <= set(left)
        copied = len(set(passages[i % 20]) & set(left))
        assert copied == 60 if i < 20 else copied <= 20
    assert found[100].text == "" and found[101].text is None and found[102].text == ""
    assert found[104].text == "short line\nshort line" and found[104].cut_bytes == 0
    assert without_repeats(docs.limit(0)).count() == 0


def test_copied_and_edited_items_are_found(spark):
    rng = random.Random(6)
    items = {i: prose(rng, 40) for i in range(12)}
    edited = {i: [w if k % 7 else f"e{i}{k}" for k, w in enumerate(words)] for i, words in items.items()}
    rows = [(i, " ".join(prose(rng, 50) + items[i] + prose(rng, 50))) for i in range(6)]
    rows += [(i, " ".join(prose(rng, 50)) + "! " + ", ".join(edited[i]).upper()) for i in range(6, 12)]
    rows += [(i, " ".join(prose(rng, 100) + items[i % 12][:8])) for i in range(20, 40)]  # a phrase isn't a leak
    rows += [(50, None), (51, ""), (52, " ".join(items[0] + items[1])), (53, "tiny thing"), (0, rows[0][1])]
    tests = [(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (92, "tiny thing"), (93, "tiny thing")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOC)
    bench = spark.createDataFrame(tests, "item_id long, text string")
    found = leaked_items(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(
        [(i, i) for i in range(12)] + [(52, 0), (52, 1), (53, 92), (53, 93)])
    assert all(r.similarity == 1 for r in found if r.doc_id < 6)
    assert leaked_items(docs, bench.limit(0)).count() == 0 == leaked_items(docs.limit(0), bench).count()


def test_exact_copies_do_not_hide_edited_ones(spark):
    rng = random.Random(7)
    item, other = prose(rng, 40), prose(rng, 40)
    edited = [w if k % 7 else f"e{k}" for k, w in enumerate(item)]
    rows = [(1, item), *((i, edited) for i in range(2, 30)), (30, other), (31, [w if k % 7 else "e" for k, w in enumerate(other)])]
    docs = spark.createDataFrame([(i, " ".join(prose(rng, 30) + w + prose(rng, 30))) for i, w in rows],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaked_items(docs, bench).collect()) == [
        *((i, 0) for i in range(1, 30)), (30, 1), (31, 1)]


def test_blocks_are_found_wherever_the_other_document_has_them():
    rng = random.Random(8)
    for _ in range(300):
        own, other = (np.array([rng.randrange(6) for _ in range(rng.randrange(1, 14))]) for _ in range(2))
        sizes = own + 1
        wanted = set()
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                there = any((other[at:at + end - start] == own[start:end]).all()
                            for at in range(len(other) - (end - start) + 1))
                if there and sizes[start:end].sum() >= 8:
                    wanted.update(range(start, end))
        assert {i for a, b in held(own, sizes, other, 8) for i in range(a, b)} == wanted


def test_doubled_and_moved_passages_go(spark):
    rng = random.Random(9)
    p, q, twice, again = (prose(rng, 80) for _ in range(4))
    new = lambda: prose(rng, 30)
    texts = [new() + p + new() + q + new(), new() + q + new() + p + new(),
             new() + twice + new() + twice + new(), new() + twice + new(),
             new() + again + new(), new() + again + new() + again + new()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in without_repeats(docs).collect()}
    assert all(left[i] == texts[i] for i in (0, 2, 4))
    assert len({*left[1]} & {*p}) <= 20 and len({*left[1]} & {*q}) <= 20
    assert len({*left[3]} & {*twice}) <= 20 and sum(w in again for w in left[5]) <= 40


def test_passages_of_lines_that_others_hold_in_pairs_go(spark):
    rng = random.Random(10)
    line = [" ".join(prose(rng, 12)) for _ in range(5)]
    texts = [*("\n".join(line[i:i + 2]) for i in range(4)), "\n".join(line), "\n".join(line)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert [left[i] for i in range(5)] == texts[:5] and left[5] == ""


def test_rows_with_one_id_lose_only_what_they_repeat(spark):
    rng = random.Random(12)
    text = lambda n=60: " ".join(prose(rng, n))
    shared, polish = text(), " ".join(f"żółć{i}" for i in range(90))  # made-up words
    rows = [(1, shared), (5, f"{text()}. {shared}"), (5, polish), (5, text()), (None, shared), (None, text())]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    changed = [r for r in found if (r.doc_id, r.text) not in rows]
    assert [r.doc_id for r in changed] == [5] and len({*changed[0].text.split()} & {*shared.split()}) <= 20


def test_repeats_are_joined_alike_at_every_size(spark):
    passage = " ".join(f"word{i}" for i in range(40))  # made up: one passage in two documents
    docs = spark.createDataFrame([(1, passage), (2, "More. " + passage)], "doc_id long, text string")
    done = without_repeats(docs)
    assert {r["doc_id"]: r["cut_bytes"] > 0 for r in done.collect()} == {1: False, 2: True}
    assert "SortMergeJoin" in done._jdf.queryExecution().executedPlan().toString()
