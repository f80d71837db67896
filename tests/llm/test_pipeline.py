"""The corpus pipeline over made-up documents: every stage hands on whole documents, the last one packs them."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def test_stages(spark, docs, tmp_path):
    copies = docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 500)
    docs.unionByName(copies).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == docs.columns
        left.append(kept.count())
    # Texts without letters go, then the copies; mixing samples what is left.
    assert left[:3] == [67, 67, 62] and 0 < left[3] <= 62
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == left[3]


def test_unknown_languages_go(spark, docs):
    strange = spark.createDataFrame([(900, "русский текст " * 20, "en", "s", None), (901, "日本語の文章", None, "s", None)], docs.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.unionByName(strange.withColumn("lang", F.lit(None))), "").collect()}
    assert kept == set(range(60)) | {63, 65}
    with pytest.raises(ValueError, match="label"):
        corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0
