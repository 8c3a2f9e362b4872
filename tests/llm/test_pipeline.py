"""Every stage keeps the columns, drops what it should and leaves clean documents alone. Texts are made up."""

import corpus_pipeline as P


def test_stages(spark, tmp_path):
    words = lambda n, k: " ".join(f"w{(i * i * k + i) % 997}x" for i in range(n))
    item = words(30, 7)
    rows = [(i, words(300, i + 11) + ".", "s") for i in range(12)]
    rows += [(20, rows[0][1], "s"), (21, rows[1][1] + " end", "s"), (22, words(60, 3) + " " + item + " " + words(50, 5), "s"), (3, rows[3][1], "s")]
    docs = spark.createDataFrame(rows + [(None, None, None), (None, None, None)], "doc_id long, text string, row_key string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clean = [*range(12), None]
    left = docs
    for (_, stage), gone in zip(P.STAGES, ([], [20], [21], [22])):
        before = left.count()
        left = P.materialize(stage(spark, left, str(tmp_path)), "stage")
        ids = [r.doc_id for r in left.collect()]
        assert left.columns == docs.columns and not set(gone) & set(ids) and set(clean) <= set(ids)
        assert before - len(ids) == (len(gone) + 2 if gone == [20] else len(gone))  # the repeated rows go with exact copies
    assert P.STAGES[4][1](spark, left, str(tmp_path)).count() == 13
    empty = docs.limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
