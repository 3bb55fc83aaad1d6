import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    pick = random.Random(8)
    text = lambda: " ".join("".join(pick.choices("aeilnorst", k=6)) for _ in range(60))
    rows = [(i, text(), "en", f"s{i % 2}", 0) for i in range(80)]
    rows += [(100, rows[0][1], "en", "s0", 0), (101, rows[1][1] + " more", "en", "s1", 0), (102, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(docs.count())
    assert left[:3] == [83, 82, 81]
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == left[3] and encoded.filter("n_pieces = 0").count() == 0
