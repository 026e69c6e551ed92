import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from ledgerflow.llm import pieces
from ledgerflow.llm.text import ngrams, slices, words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_words_of_a_column():
    texts = ["One two", None, "", "  two\tone ", "Two" * 700_000 + " one", "Été one"]
    found = []
    for _, data, offsets in slices(pa.RecordBatch.from_pydict({"text": pa.array(texts)})):
        own = words(data, offsets)
        found += [own.hashes[a:b].tolist() for a, b in zip(own.first[:-1], own.first[1:], strict=True)]
    (one, two), none, empty, (two2, one2), (long, one3), (_, one4) = found
    assert none == empty == [] and one == one2 == one3 == one4 and two == two2 and len({one, two, long}) == 3


def test_ngrams_depend_on_order():
    a = np.array([1, 2, 3, 1, 2], np.uint64)
    pairs = ngrams(a, 2)
    assert len(pairs) == 4 and pairs[0] == pairs[3] and len({*pairs.tolist()}) == 3 and len(ngrams(a, 6)) == 0


@pytest.fixture(scope="module")
def both():
    return pieces.PieceEncoder(pieces.read_model(MODEL)), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(both):
    own, library = both
    rng = random.Random(3)
    letters = "aab the ing  \n\t▁.,!-é中ß　\x85\U0001f600<s>0x0A\x00\r"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(4000)]
    texts += ["".join(rng.choice(own.texts) for _ in range(rng.randrange(12))) for _ in range(2000)]
    texts += [" " * n + "a" * (n % 3) for n in range(40)] + ["ab" * 3000, " " * 2000, "<0x0A>", "�"]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text), repr(text)
        assert own.decode(ids) == library.decode(ids), repr(text)


def test_bounded_tables_change_no_result(both, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_CHUNKS", 3)
    own = pieces.PieceEncoder(pieces.read_model(MODEL))
    text = "some words come again and some words do not come again"
    assert own.encode(text) == both[1].encode(text)


def test_encoded_rows(spark, both):
    rows = [(1, "Hello  there\n", "x"), (2, None, "y"), (3, "", "z"), (None, "Hello", None), (1, "Hello  there\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted(((r.doc_id, r.ids, r.decoded) for r in pieces.encoded(docs, MODEL).collect()), key=str)
    assert found == sorted(((i, both[1].encode(t or ""), t or "") for i, t, _ in rows), key=str)
    assert pieces.digests(docs.limit(0), MODEL).count() == 0


def test_chunk_pattern_covers_the_text(both):
    text = "▁a  b\n\nc \n d"
    assert "".join(both[0].chunks(text)) == text and re.search("b", text)
