"""Document operators on small made-up texts: brute-force results, laws, odd rows and empty tables."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from knightshift import storage
from knightshift.llm import language, licenses, mixing, near_duplicates, packing, quality, sharding
from tests.llm.conftest import SCHEMA, prose


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, clashing):
    base = prose("en", 120, 1)
    words = base.split()
    # Copies with ever more words changed, so that some are linked only through others; equal texts, ties in all but case.
    edits = [" ".join(words[:i] + ["changed"] * i + words[2 * i:]) for i in range(0, 30, 3)]
    texts = [*edits, *edits[:3], base.upper(), "one two", "one  TWO", "one"]
    more = spark.createDataFrame([(100 + i, t, "en", "s", None) for i, t in enumerate(texts)], SCHEMA)
    docs = clashing.select(*more.columns).unionByName(more)
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    smallest = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    got = by_id(near_duplicates.groups(docs))
    assert {i: r["component_id"] for i, r in got.items()} == smallest
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_near_duplicates_among_pages_of_one_template(spark):
    # Made-up pages: most words are the template's, two pages each share 50 more, which makes those two similar enough.
    template = " ".join(f"t{i}" for i in range(550))
    rows = [(i, " ".join([template, *[f"s{i // 2}x{j}" for j in range(50)], *[f"o{i}x{j}" for j in range(96)]])) for i in range(400)]
    got = by_id(near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in got.items()} == {i: i - i % 2 for i in range(400)}


def test_shards_keep_groups_and_balance(spark, clashing):
    copies = spark.range(200, 450).select(F.col("id").alias("doc_id"), F.lit("a copied text " * 40).alias("text"))
    small = spark.range(1000, 3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") * 37 % 900).cast("int")).alias("text"))
    docs = clashing.where("doc_id < 65").select("doc_id", "text").unionByName(copies).unionByName(small)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = sharding.balanced(docs, shards=7, bucket_rows=500).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    shards, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r["shard"]].append(r)
        homes[texts[r["doc_id"]]].add(r["shard"])
    sums = [sum(r["size"] for r in members) for members in shards.values()]
    assert len(sums) == 7 and max(sums) - min(sums) < 0.01 * max(sums)
    assert all(sorted(r["slot"] for r in members) == list(range(len(members))) for members in shards.values())
    assert all(len(places) == 1 for places in homes.values())


def test_a_group_larger_than_a_shard_stays_whole(spark):
    rows = [(i, "the same " * 50 if i % 3 else f"own text {i}") for i in range(900)]
    placed = by_id(sharding.balanced(spark.createDataFrame(rows, "doc_id long, text string"), shards=7, bucket_rows=100))
    (hot,) = {placed[i]["shard"] for i in range(900) if i % 3}
    others = [sum(r["size"] for r in placed.values() if r["shard"] == shard) for shard in range(7) if shard != hot]
    assert max(others) - min(others) < 100 and all(placed[i]["shard"] != hot for i in range(0, 900, 3))


def test_language_held_out_and_odd_texts(clashing):
    model = language.learn(clashing.where("doc_id < 40"))
    got = by_id(language.predicted(clashing, model))
    assert all(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(40, 60))
    assert {i for i, r in got.items() if r["lang_pred"] == language.UNKNOWN} == {60, 61, 62, 64}
    assert got[63]["lang_pred"] == got[65]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.learn(clashing.where("false"))
    assert {r["lang_pred"] for r in language.predicted(clashing, nothing).collect()} == {language.UNKNOWN}


def test_quality_ranks_noise_low(spark):
    rows = [(i, prose("en", 80, i) if i % 4 else " | ".join(prose("en", 80, i).upper().split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 4 != 0, 1).otherwise(0).alias("label"))
    measures = quality.measured(docs)
    model = quality.learn(measures, labels.unionByName(labels.limit(1).select("doc_id", F.lit(None).cast("int").alias("label"))))
    got = by_id(measures.select("doc_id", quality.score(model, F.col("stats")).alias("score")))
    assert all((got[i]["score"] > 0.5) == (i % 4 != 0) for i in range(300, 400))
    assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got.values())
    assert quality.learn(measures, labels.where("false")) is None


def test_mixing_reaches_its_targets(clashing):
    docs = clashing.drop("topic_").withColumn("topic", F.when(F.col("doc_id") % 3 == 0, "a").otherwise("b")).where("doc_id < 60")
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 7 < 5, "hot").otherwise("rare"))
    rows = mixing.weighted(docs).collect()
    assert len(rows) == 60 and max(r["probability"] for r in rows) == pytest.approx(1)
    for dim in mixing.DIMENSIONS:
        had, got = defaultdict(float), defaultdict(float)
        for r in rows:
            had[r[dim]] += r["tokens"]
            got[r[dim]] += r["tokens"] * r["probability"]
        goal = {k: v ** 0.7 for k, v in had.items()}
        for k in had:
            assert got[k] / sum(got.values()) == pytest.approx(goal[k] / sum(goal.values()), abs=1e-4)


def test_a_tiny_source_leaves_the_rest_of_the_mix(clashing):
    docs = clashing.where("doc_id < 61").withColumn("source", F.when(F.col("doc_id") == 60, "tiny").otherwise("hot"))
    rows = mixing.weighted(docs).collect()
    assert all(0 < r["probability"] <= 1 for r in rows)
    assert sum(r["tokens"] * r["probability"] for r in rows) >= 0.499 * sum(r["tokens"] for r in rows)


def test_mixing_to_stated_shares(spark):
    """Scarce combinations are kept whole, and others make up for them."""
    kinds = [("web", "en", "a", 700), ("web", "de", "b", 100), ("books", "en", "b", 40), ("books", "de", "a", 60), ("books", "en", "a", 50), ("web", "en", "b", 50)]
    rows = [(i, "w " * 10, lang, source, topic) for i, (source, lang, topic) in enumerate(k[:3] for k in kinds for _ in range(k[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    cells = mixing.mix(docs, targets={"source": {"books": 0.3}, "lang": {"en": 0.7, "de": 0.3}}, keep=0.45)
    found = {(r["dimension"], r["value"]): r for r in mixing.reached(cells).collect()}
    assert all(r["share"] == pytest.approx(r["target"], abs=1e-3) for r in found.values())
    assert found["source", "books"]["target"] == 0.3 and found["lang", "de"]["target"] == pytest.approx(0.3)
    assert cells.where("weight > tokens * 1.000001").count() == 0
    short = {(r["dimension"], r["value"]): r for r in mixing.reached(mixing.mix(docs, targets={"source": {"books": 0.6}}, keep=0.5)).collect()}
    assert short["source", "books"]["share"] < 0.4  # 150 of the 500 documents to keep are all there are
    for bad in ({"none": 0.1}, {"web": 0.8, "books": 0.3}, {"web": 0.5, "books": 0.1}):
        with pytest.raises(ValueError, match="source"):
            mixing.mix(docs, targets={"source": bad})


def test_no_job_of_the_fitting_holds_many_sorts(clashing, monkeypatch, capsys):
    sorts, save = [], storage.Rounds.save

    def counted(self, df):
        capsys.readouterr()
        df.explain()
        sorts.append(capsys.readouterr().out.count("Sort ["))
        return save(self, df)

    monkeypatch.setattr(storage.Rounds, "save", counted)
    mixing.mix(clashing)
    assert sorts and 0 < max(sorts) <= 6


def test_mixing_takes_odd_rows(clashing):
    assert mixing.weighted(clashing).count() == 66
    assert mixing.weighted(clashing.where("false")).count() == 0


def test_license_phrases_equal_brute_force(spark, clashing):
    notice = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    texts = ["Under the MIT license. under THE mit-license!", "CC-BY-NC cc by nc", "under the émit license", "the Apache License, Version 2.0",
             notice, notice.replace("you can ", "you really can "), "mit license", "cc by"]
    more = spark.createDataFrame([(100 + i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    docs = clashing.select(*more.columns).unionByName(more)
    got = by_id(licenses.scanned(docs))
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r["text"] or "").lower())
        at = [(i, label) for label, p in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(at))
        assert (row["first_word"], row["last_word"]) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in at}))
    assert "gpl-notice" in got[104]["labels"] and "gpl-notice" in got[105]["labels"]
    assert got[0]["labels"] == "" and got[0]["score"] == 0 and got[100]["score"] == 1


def test_notices_in_direct_succession_keep_their_label(spark):
    texts = ["All rights reserved. " * n for n in (1, 2, 3, 9)] + ["Creative Commons Attribution\n" * 5]
    got = by_id(licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(5)] == ["all-rights-reserved"] * 4 + ["cc-by"]
    assert all(r["score"] == 1 for r in got.values())


def test_packed_pieces_cover_all_tokens(clashing):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in clashing.collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.packed(clashing).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert zlib.crc32(ids[at:at + r["length"]].tobytes()) == r["ids_crc32"]
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_words_are_encoded_as_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.TokenBytes(os.path.join(folder, packing.RANKS_FILE))
    for text in ["a  b", "a   b \n c", "x\n \n y", " lead", "trail  ", "it's  'quoted'\tand\u00a0 odd", "日本 語  é", "\n\n  \n", "a\u2003 b",
                 "one <|endoftext|> two", "a  <|endoftext|>\n <|endoftext|><|endoftext|>", "<|endoftext|", "<|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_tables(clashing):
    nothing = clashing.where("false")
    for result in (near_duplicates.groups(nothing), sharding.balanced(nothing), licenses.scanned(nothing), packing.packed(nothing)):
        assert result.count() == 0
