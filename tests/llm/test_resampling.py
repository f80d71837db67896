"""Importance resampling against its formula, worked out document by document."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from knightshift.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, least):
    counted = {doc_id: features(text, longest) for doc_id, text in rows}
    def bucket(gram):
        return crc32(gram.encode()) % buckets

    corpus = Counter(bucket(g) for _, grams in counted.values() for g in grams)
    wanted = Counter(bucket(g) for text in target for g in features(text, longest)[1])
    out = {}
    for doc_id, (n_words, grams) in counted.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
                 for b in map(bucket, grams)]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [n_words, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    able = sorted((doc_id for doc_id in out if out[doc_id][0] >= least), key=lambda d: (-out[d][3], d))
    for rank, doc_id in enumerate(able[:len(able) * percent // 100], 1):
        out[doc_id][4] = rank
    return {doc_id: tuple(values) for doc_id, values in out.items()}


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10000, 10), (3, 7, 55), (2, 100_000, 100)])
def test_scores_and_ranks(spark, clashing, longest, buckets, percent):
    target = ["the of and to in that", "Über, die BRÜCKE", None, ""]
    found = resampling.resampled(clashing, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, percent)
    rows = [(r.doc_id, r.text) for r in clashing.collect()]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected(rows, target, longest, buckets, percent, 20)


def test_ties_go_to_the_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(resampling.F, "sha2", lambda *_: F.lit("80000000"))
    docs = spark.createDataFrame([(i, "same words " * 20) for i in (5, 3, 9, 1)], "doc_id long, text string")
    ranks = {r.doc_id: r["rank"] for r in resampling.resampled(docs, docs, percent=50).collect()}
    assert ranks == {1: 1, 3: 2, 5: None, 9: None}


def test_empty_tables(spark, docs):
    assert resampling.resampled(docs.limit(0), docs).count() == 0
    assert resampling.resampled(docs, docs.limit(0)).count() == docs.count()
