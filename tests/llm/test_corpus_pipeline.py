"""Pipeline stages over rows with odd ids. All texts are made up."""

import random

import corpus_pipeline


def test_stages_keep_rows_with_null_and_repeated_ids(spark, scratch):
    """Columns may have the names that a stage would use itself."""
    r = random.Random(9)
    text = lambda: " ".join(r.choice("abcdefgh") * r.randint(1, 9) for _ in range(30))
    same, rows = text(), [(None, text(), "a") for _ in range(20)] + [(5, text(), "a") for _ in range(20)]
    rows = [(*row, 1, "x") for row in rows + [(None, same, "a"), (9, same, "a"), (8, same, "a"), (8, same, "a")]]
    spark.createDataFrame(rows, "doc_id long, text string, source string, row_key int, copy string").repartition(3).write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()), key=key) == sorted(rows, key=key)
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=key) == sorted([*rows[:40], rows[-1]], key=key)


def test_filters_keep_good_rows_with_odd_ids(spark, scratch):
    """Bad texts are runs of signs, toxic ones hold a made-up word."""
    r = random.Random(3)
    good = lambda: "\n".join(" ".join(r.choices(["a", "house", "stood", "on", "the", "hill"], k=8)) for _ in range(4))
    bad = lambda: "\n".join("".join(r.choices("#$%=<>{}0123", k=40)) for _ in range(4))
    rows = [(k, (good, bad)[k % 2]() + (" zorkish" if k % 4 == 0 else "")) for k in range(200)]
    rows += [(0, None), (1, None), (1, bad()), (None, good()), (None, None), (7_000, "")]
    spark.createDataFrame([(k, text, "x") for k, text in rows], "doc_id long, text string, y string").write.parquet(f"{scratch}/documents")
    spark.createDataFrame([(k, 1 - k % 2, int(k % 4 == 0)) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents")
    kept = {tuple(row) for row in corpus_pipeline.keep_good(spark, docs, scratch).where("text <> ''").collect()}
    assert kept == {(k, text, "x") for k, text in rows if text and (k is None or k % 2 == 0) and k != 7_000}
    clean = {tuple(row) for row in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert clean == {(k, text, "x") for k, text in rows if "zorkish" not in (text or "")}
    assert corpus_pipeline.keep_good(spark, docs.limit(0), scratch).count() == 0
