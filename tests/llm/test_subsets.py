"""Picking rows by id."""

import corpus_pipeline
from pyspark.sql import functions as F

from knightshift.llm import subsets


def test_split_finds_every_id(spark):
    rows = spark.range(-3000, 3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    ids = spark.range(-3000, 3000, 7).select(F.col("id").alias("doc_id"))
    others, candidates = ({r["doc_id"] for r in part.collect()} for part in subsets.split(rows, ids))
    wanted = set(range(-3000, 3000, 7))
    assert wanted <= candidates and len(candidates - wanted) < 10
    assert others == set(range(-3000, 3000)) - candidates
    others, candidates = subsets.split(rows, ids.limit(0))
    assert (others.count(), candidates.count()) == (6000, 0)


def test_texts_without_copies_are_not_shuffled(spark):
    rows = [(i, f"text {i // 2 if i < 4 else i} of some words that nobody else has written") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.no_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, *range(4, 40)]
    # The first part of the result passes by the ids of copies, which every task has; only the second is joined by id.
    sure = left._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "Join LeftAnti" in sure and "Join LeftSemi" not in sure
