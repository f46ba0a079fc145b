"""The stages keep the columns of documents, take effect and pass odd rows on."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_through(stage(spark, docs, folder), "test-stage")
        assert docs.dtypes == raw.dtypes
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3] > kept[4] > kept[0] / 2
    assert docs.where("n_chars <> length(text)").count() == 0


def test_odd_rows(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "", "en", "a", 0), (None, "Two plain words here.", "en", "a", 4), (2, "Two plain words there.", "en", "a", 4), (2, "Two plain words there.", "en", "a", 4)], schema)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for table, rows in ((docs, 5), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, str(tmp_path))
        assert table.count() == rows
