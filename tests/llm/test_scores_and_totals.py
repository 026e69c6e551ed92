import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from ledgerflow.llm import fluency, jobs, quality, rollups

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_backoff_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fluency, "PART_TOKENS", 300)
    monkeypatch.setattr(fluency, "BLOCK_TOKENS", 200)
    rng = random.Random(1)
    words = "the cat sat on a mat and then it ran off to see some other cats".split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(2, 60)))) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "x"), (93, rows[0][1])]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = {i: library.encode(t or "") for i, t in rows}
    ones = Counter(x for own in ids.values() for x in own)
    pairs = Counter(p for own in ids.values() for p in zip(own, own[1:], strict=False))
    wanted = {}
    for i, own in ids.items():
        mine = Counter(zip(own, own[1:], strict=False))
        wanted[i] = sum(n * math.log((pairs[p] - n) / ones[p[0]] if pairs[p] > n
                                     else fluency.BACKOFF * ones[p[1]] / ones.total()) for p, n in mine.items())
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score long")
    found = fluency.backoff_scores(docs, MODEL).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.score is None if r.n_tokens < 2 else r.score == pytest.approx(wanted[r.doc_id])
    assert fluency.backoff_scores(docs.limit(0), MODEL).count() == 0


def test_repeated_and_missing_ids_score_like_others(spark):
    texts = ["the cat sat on the mat", "a cat ran off", "a cat ran off", "a dog sat on the cat"]
    scores = lambda ids: sorted(r.mean_score for r in fluency.backoff_scores(
        spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string"), MODEL).collect())
    assert scores([1, 2, 2, None]) == pytest.approx(scores([1, 2, 3, 4]))


def test_totals_follow_the_changes_and_ignore_repeats(spark, scratch):
    kind = "source string, lang string, tokenizer string, change string, tokens long, old_tokens long"
    first = rollups.deltas(spark.createDataFrame(
        [("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", 3, None),
         ("b", "en", "v1", "insert", 7, None)], kind))
    second = rollups.deltas(spark.createDataFrame(
        [("a", "en", "v1", "revise", 12, 10), ("b", "en", "v1", "delete", None, 7), ("a", "en", "v2", "insert", 9, None)],
        kind))
    totals = rollups.TokenTotals(spark, scratch)
    assert totals.totals().count() == 0
    assert totals.commit("first", first) and totals.commit("second", second)
    assert not totals.commit("first", first) and not rollups.TokenTotals(spark, scratch).commit("second", second)
    assert totals.commit("nothing", second.limit(0))
    assert {(r.source, r.tokenizer): (r.docs, r.tokens) for r in totals.totals().collect()} == {
        ("a", "v1"): (2, 17), (None, "v1"): (1, 3), ("a", "v2"): (1, 9)}


def test_totals_after_a_history_of_changes_equal_a_direct_count(spark, scratch, monkeypatch):
    rows = [(("a", "b", None)[i % 3], "en", "word " * (i % 11)) for i in range(60)] + [("c", None, None)]
    spark.createDataFrame(rows, "source string, lang string, text string").write.parquet(f"{scratch}/documents.parquet")
    commit, commits = rollups.TokenTotals.commit, []

    def watched(self, name, signed):
        commits.append((commit(self, name, signed), signed.agg({"docs": "min"}).first()[0]))
        return commits[-1][0]

    monkeypatch.setattr(rollups.TokenTotals, "commit", watched)
    found = {(r.source, r.lang): (r.docs, r.tokens) for r in jobs.token_totals(spark, scratch).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs, tokens = Counter(r[:2] for r in rows), Counter()
    for source, lang, text in rows:
        tokens[source, lang] += len(library.encode(text or ""))
    assert found == {group: (docs[group], tokens[group]) for group in docs}
    assert [new for new, _ in commits] == [True, True, False, True] and min(n for _, n in commits) < 0


def test_half_written_versions_do_not_count(spark, scratch):
    kind = "source string, lang string, tokenizer string, docs long, tokens long"
    totals = rollups.TokenTotals(spark, scratch)
    totals.commit("first", spark.createDataFrame([("a", "en", "v1", 1, 10)], kind))
    spark.createDataFrame([("a", "en", "v1", 9, 90, None)], rollups.STORED).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/v000002")
    assert [r.tokens for r in totals.totals().collect()] == [10]
    totals.commit("second", spark.createDataFrame([("a", "en", "v1", 1, 1)], kind))
    assert [r.tokens for r in totals.totals().collect()] == [11]


def test_classifier_ranks_texts_that_it_has_not_seen(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").collect()}
    held = [(r.score, labels[r.doc_id]) for r in jobs.quality_scores(spark, folder).collect()
            if r.held_out and r.doc_id in labels]
    good, bad = [s for s, q in held if q == 1], [s for s, q in held if q == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_every_byte_counts_and_odd_texts_have_a_score(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice("some plain words in a row".split()) for _ in range(rng.randrange(5, 60)))
    texts = [plain() for _ in range(200)] + [plain() + " %%$$##@@!! " + plain() for _ in range(200)]
    net = quality.train([t.encode() for t in texts], np.repeat([1, 0], 200).astype(np.float32))
    rows = [(1, plain()), (2, "plain words " * 30000 + "%%$$##@@!! in a row"), (3, None), (4, ""), (1, "plain row")]
    found = quality.scored(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string"), net)
    score = {r.doc_id: r.score for r in found.collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] and 0 <= score[3] <= 1
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    assert {r.doc_id for r in quality.kept(docs, net, 0.5).collect()} == {i for i in score if score[i] >= 0.5}
    for known, low, high in (([1, 1, 1], 0.8, 1), ([0, 0, 0], 0, 0.2), ([], 0.5, 0.5)):  # nothing to learn
        same = quality.train([b"a"] * len(known), np.array(known, np.float32))
        assert len({low <= r.score <= high for r in quality.scored(docs, same).collect()} - {True}) == 0
