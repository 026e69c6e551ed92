import random

import corpus_pipeline


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    rng = random.Random(11)
    text = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))
    copied, repeated, near, unnamed = (text() for _ in range(4))
    rows = [(None, text()), (None, text()), (None, None), (7, ""), (None, copied), (5, copied), (3, copied),
            (8, repeated), (8, repeated), (9, near + " end"), (2, near), (None, unnamed), (None, unnamed), (8, text())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    wanted = [rows[i] for i in (0, 1, 2, 3, 6, 7, 10, 11, 13)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))


def _saved(spark, scratch, docs, labels, items):
    for name, rows in (("documents", docs), ("labels", labels), ("benchmark", items)):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_the_whole_pipeline_works_by_row(spark, scratch):
    rng = random.Random(13)
    text = lambda n=60: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    item, copied, short = text(40), text(), text(20)
    clean = [(i, text()) for i in range(40)] + [(None, text()), (None, text()), (7, text())]
    leaked = [(None, f"{text()} {item} {text()}"), (8, f"{text()} {item}")]  # id 8 is also a clean document's
    rows = [(*r, 5) for r in [*clean, *leaked, (50, copied), (51, copied), (52, short), (53, short + " end")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    folder = _saved(spark, scratch, docs, labels, spark.createDataFrame([(1, item)], "item_id long, text string"))
    decoded = sorted(r["decoded"] for r in corpus_pipeline.run(spark, folder).collect())
    assert decoded == sorted(t for _, t in [*clean, (50, copied), (52, short)])


def test_the_pipeline_takes_empty_tables(spark, scratch):
    none = lambda layout: spark.createDataFrame([], layout)
    folder = _saved(spark, scratch, none("doc_id long, text string"), none("doc_id long, quality int"),
                    none("item_id long, text string"))
    assert corpus_pipeline.run(spark, folder).collect() == []
