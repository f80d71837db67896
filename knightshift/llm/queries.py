"""The corpus operators over a folder of tables: each function takes (spark, folder) and returns its full result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift.llm import (
    contamination,
    filter_audit,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    resampling,
    sharding,
    top_scores,
    url_filter,
)
from knightshift.llm.text import held_out

#: From this probability on, a document counts as good.
GOOD = 0.3
#: Part of all tokens that a mix keeps at least; the more it keeps, the more scarce texts fall short of their targets.
KEPT_TOKENS = 0.4
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by approximate search."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.groups(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability for a corpus with balanced sources, languages and topics."""
    return mixing.weighted(table(spark, folder, "documents"), keep=KEPT_TOKENS).select(
        "doc.doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every crawled page's address."""
    return url_filter.judged(table(spark, folder, "pages"), URL_RULES)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    return sharding.balanced(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out()))
    return language.predicted(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def best_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The exact five highest integer inner products of every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return top_scores.top(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scanned(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learned from the labels that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    measures = quality.measured(table(spark, folder, "documents"))
    scores = measures.select("doc_id", quality.score(quality.learn(measures, labels), F.col("stats")).alias("score"))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids."""
    return packing.packed(table(spark, folder, "documents"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of the filters."""
    return filter_audit.audited(spark, f"{folder}/documents.parquet", table(spark, folder, "labels"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten words or more of an evaluation text."""
    found = contamination.overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the evaluation texts."""
    return resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
