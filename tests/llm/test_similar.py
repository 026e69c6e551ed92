import random
import re

import pytest

from ledgerflow.llm.frames import components
from ledgerflow.llm.similar import linked, search, signature_length

DOC = "doc_id long, text string, keys string, cluster long"


def brute_force(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[key] = grams
    group = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(group[a], group[b])
                    changed |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
    return {key: (len(sets[key]), group[key]) for key in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    rng = random.Random(size)
    rows, key = [], 100
    passage = " ".join(f"p{i}" for i in range(30))
    for length in (5, 6, 7, 9, 12, 40, 130, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for edits in (0, 0, 1, 1, 1, 2, 3, 5):
            rows.append((key, edited(rng, base, min(edits, length // 6))))
            rows.append((key + 1, " ".join(base[:-1]) if edits == 1 else f"{edited(rng, base, 8)} {passage}"))
            key += 2
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "one"), (7, "É a b c d e"),
             (8, "é a b c d e"), (9, "same " * 3000), (10, "same " * 50)]
    result = linked(spark.createDataFrame([(*r, "clash", 0) for r in rows], DOC), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows, size, percent)


def test_large_clusters_are_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.similar.CHUNK_SHINGLES", 500)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, edited(rng, base, rng.choice([0, 1, 1, 2, 3]))) for i in range(60)]
    result = linked(spark.createDataFrame([(*r, "", 0) for r in rows], DOC), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows, 4, 85)


def test_empty_table(spark):
    assert linked(spark.createDataFrame([], DOC)).count() == 0


def test_search_keeps_only_connecting_links():
    import numpy as np
    same = np.arange(40, dtype=np.int64)
    assert len(search([3, 1, 2], [same, same, same[:39]], 80)) == 2


def test_signatures_are_long_enough_for_the_allowed_miss():
    assert signature_length(90) < signature_length(85) < signature_length(80) < 100


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(100, 99), (7, 7), (None, 1)], "a long, b long")
    found = {r.id: r.component_id for r in components(links).collect()}
    assert found == {i: 5 for i in range(5, 61)} | {99: 99, 100: 99}
