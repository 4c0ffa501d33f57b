"""The corpus pipeline from documents to packed sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("tables", ["odd", "none"])
def test_stages_keep_the_columns_of_documents_and_only_shrink(spark, data_root, tmp_path, tables):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.where("false") if tables == "none" else docs
    columns, count = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        after = spark.read.parquet(str(tmp_path / str(number)))
        if name != "packing":
            assert after.columns == columns
            assert after.count() <= count
            count = after.count()
            docs = after
    assert (count > 0) == (tables == "odd")
    assert after.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert after.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
