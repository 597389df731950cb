"""The pipeline's stages on a small table with odd rows."""

import os
import random

import corpus_pipeline


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    rng = random.Random(1)
    text = lambda: " ".join(f"w{rng.randint(0, 500)}" for _ in range(60))
    a, b = text(), text()
    rows = [(5, a), (3, a), (3, a), (8, b), (None, a), (None, a), (None, b), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted([(3, a), (8, b), (0, a), (0, b), (9, "")])


def test_near_duplicate_stage_tells_texts_with_one_id_or_none_apart(spark):
    rng = random.Random(2)
    a, b, c = (" ".join(f"w{rng.randint(0, 500)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c.replace(" ", "  ", 1)), (None, c.upper())]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, " ".join(r["text"].lower().split())) for r in kept) == sorted([(1, a), (1, b), (0, c)])


def test_stages_keep_the_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns and after.count() <= docs.count()
        docs = after
