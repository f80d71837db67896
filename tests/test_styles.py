"""Repertoire vectors and clusters: exact shares, and planted styles kept apart."""

import os
from collections import Counter

from pyspark.sql import functions as F

from knightshift.operators import styles as Y
from knightshift.plans.game_reports import games_of
from tests.conftest import data_root


def test_repertoire_shares_are_exact(spark):
    df = games_of(spark, os.path.join(data_root(), "sf0.01"))
    vectors = {r["player"]: r for r in Y.repertoires(df).collect()}
    games, slots = Counter(), Counter()
    for g in df.collect():
        if g["opening"] is not None and g["opening"] != "?":
            games[g["white"]] += 1
            games[g["black"]] += 1
            for side in ("white", "black"):
                slots[g[side], side, g["opening"].split(":")[0].strip()] += 1
    places = sorted({slot[1:] for slot in slots})
    assert set(vectors) == {p for p in games}
    for p, r in vectors.items():
        assert r["games"] == games[p]
        assert list(r["features"].toArray()) == [slots[p, *place] / games[p] for place in places]


def test_planted_styles_split(spark):
    # Made-up games of four styles: a* open with the Alpha Gambit as White, b* with the Beta Defense; x* and y* face them.
    rows = []
    for i in range(12):
        for j in range(3):
            rows.append((f"s{i}{j}", f"a{i % 4}", f"x{i}{j}", "Alpha Gambit: Main", "1-0"))
            rows.append((f"t{i}{j}", f"b{i % 4}", f"y{i}{j}", "Beta Defense", "0-1"))
    df = spark.createDataFrame(rows, "site string, white string, black string, opening string, result string")
    for c in ("event", "utc_date", "utc_time", "white_elo", "black_elo", "white_title", "black_title"):
        df = df.withColumn(c, F.lit(None).cast("bigint" if "elo" in c else "string"))
    got = {r["player"]: r["cluster"] for r in Y.repertoire_clusters(df, k=4).collect()}
    assert len({got[f"a{i}"] for i in range(4)}) == 1 and len({got[f"b{i}"] for i in range(4)}) == 1
    assert got["a0"] != got["b0"]
