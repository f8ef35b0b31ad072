import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_run_on_one_another(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        left.write.parquet(out := f"{tmp_path}/{stage.__name__}")
        left = spark.read.parquet(out)
        assert left.count() > 0
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(len(r.ids) == r.n_tokens for r in rows)
    assert {r.text for r in rows} == {r.text for r in left.collect()}
