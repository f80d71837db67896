"""Corpus pipeline: from crawled documents to packed training sequences.

Each stage keeps all columns of its documents and hands on what it keeps; the
last one returns the packed pieces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.llm import language, mixing, near_duplicates, packing, quality, queries, subsets


#: A text whose words are less familiar than this is in no language that the labels know.
FAMILIAR = 0.1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels know; texts without any letter go.

    Raises ValueError if there are documents but no labelled text to learn from.
    """
    model = language.learn(docs)
    if not model.langs and not docs.isEmpty():
        raise ValueError("no document has both a text and a language label")
    found = language.detector(spark, model)("text")
    return docs.where((found["lang_pred"] != language.UNKNOWN) & (found["known"] >= FAMILIAR))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a labeller would hardly call bad."""
    labels = queries.table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.learn(quality.measured(docs), labels)
    return docs.where(quality.score(model, quality.text_statistics("text")) >= queries.GOOD)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    found = storage.materialize(near_duplicates.groups(docs).select("doc_id", "kept"), "near_duplicates")
    # Few documents go, so only those that may be among them are looked up.
    sure, others = subsets.split(docs, found.where("not kept"))
    return sure.where(F.col("doc_id").isNotNull()).unionByName(others.join(found.where("kept"), "doc_id", "semi"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics are nearer to balance."""
    return mixing.weighted(docs, keep=queries.KEPT_TOKENS).where("kept").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", no_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each one's result is written before the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
