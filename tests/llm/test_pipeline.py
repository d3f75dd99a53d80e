"""The corpus pipeline, stage by stage."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        after = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert after <= before
        if name in ("quality rules", "language"):
            assert len(good & before - after) <= 0.05 * len(good & before)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == first.columns
    assert docs.where("size(ids) = 0").count() == 0
