"""Importance resampling: draw the documents whose word n-grams look most like a target collection.

Each n-gram is found by an overlapped regular-expression scan and counted in
the bucket of its checksum. A bucket's gain is the log of how much more of the
target than of the corpus falls into it. A document weighs the mean gain of its
n-grams; a random part from a hash of its id turns taking the best ones into
drawing without replacement, in proportion to the weights.
"""

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.llm.text import alphanumeric_words, per_row

COUNTER = np.dtype("<u4")


def spans(size: int) -> regex.Pattern:
    """Every run of `size` words in a text whose words are parted by single spaces, if scanned with overlaps."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (size - 1))


def hashed(docs: DataFrame, sizes: range, buckets: int) -> DataFrame:
    """Per document: doc_id, n_words and the buckets of its n-grams, as packed 32-bit numbers."""
    def rows(batch: dict) -> Iterator[tuple]:
        patterns = [spans(size) for size in sizes]
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            words = alphanumeric_words(text)
            line = b" ".join(words)
            found = [crc32(m[0]) % buckets for p in patterns for m in p.finditer(line, overlapped=True)]
            yield doc_id, len(words), np.array(found, dtype=COUNTER).tobytes()

    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "grams": pa.binary()})
    return per_row(docs.select("doc_id", "text"), rows, schema, "doc_id long, n_words long, grams binary")


def counts(grams: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("grams"):
                total += np.bincount(np.frombuffer(packed.as_py(), dtype=COUNTER), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": at, "n": total[at]})

    table = grams.select("grams").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, dtype=np.int64)
    total[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: a thousand times the log of its share of the target over its share of the corpus, each n-gram counted once more."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weighed(grams: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight, the mean gain of its n-grams rounded down."""
    def rows(batch: dict) -> Iterator[tuple]:
        for doc_id, n_words, packed in zip(batch["doc_id"], batch["n_words"], batch["grams"], strict=True):
            found = np.frombuffer(packed, dtype=COUNTER)
            yield doc_id, n_words, len(found), int(gain[found].sum()) // max(len(found), 1)

    names = ["doc_id", "n_words", "n_features", "weight"]
    return per_row(grams, rows, pa.schema({name: pa.int64() for name in names}), ", ".join(f"{name} long" for name in names))


def resampled(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10000, percent: int = 10,
              min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, n_features, weight, score and rank.

    Features are all runs of 1 to `longest` words, repeats counted. Of the
    documents with at least `min_words` words, `percent` of a hundred are
    drawn; `rank` numbers them from the highest score on, ties to the smaller
    doc_id, and is null for all others. A null or empty text has no features
    and weight 0. doc_id must be unique and not null; other columns are
    ignored, and `target` needs only a text.
    """
    sizes = range(1, longest + 1)
    grams = storage.materialize(hashed(docs.select(F.col("doc_id").cast("long"), "text"), sizes, buckets), "resampling")
    wanted = counts(hashed(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), sizes, buckets), buckets)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    luck = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(2**32))))
    scored = storage.materialize(
        weighed(grams, gains(counts(grams, buckets), wanted)).select(
            "*", (F.col("weight") + luck).alias("score"), (F.col("n_words") >= min_words).alias("eligible")), "resampling")

    drawn = scored.where("eligible").count() * percent // 100
    # Scores are whole numbers of a narrow range, so a table of them stays small however many documents there are.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    higher = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher"))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    return scored.join(higher, "score", "left").withColumn("place", place).select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
