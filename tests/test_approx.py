"""Estimates and the sample against exact Python computations over the same games."""

import math
import os
from collections import Counter, defaultdict

import pytest

from knightshift.operators import approx as X
from knightshift.plans.game_reports import games_of
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def games(request, spark):
    df = games_of(spark, os.path.join(data_root(), request.param))
    return df, df.collect()


def test_distinct_opponents_within_error(games):
    df, rows = games
    exact = defaultdict(set)
    for g in rows:
        for me, opp in ((g["white"], g["black"]), (g["black"], g["white"])):
            if me is not None:
                exact[me].add(opp)
    got = {r["player"]: r["opponents_est"] for r in X.distinct_opponents(df).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - len({o for o in exact[p] if o is not None})) / max(len(exact[p]), 1) for p in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_rating_quantiles_rank_bounds(games):
    df, rows = games
    elos = defaultdict(list)
    for g in rows:
        if g["white_elo"] is not None and g["black_elo"] is not None and g["opening"] is not None:
            elos[g["opening"]].append((g["white_elo"] + g["black_elo"]) / 2)
    got = {r["opening"]: r for r in X.rating_quantiles_by_opening(df).collect()}
    assert set(got) == set(elos)
    for opening, values in elos.items():
        values.sort()
        n = len(values)
        assert got[opening]["games"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[opening][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * n)
            assert ranks and any(abs(r - q * n) <= slack + 1 for r in ranks), (opening, col)


def test_frequent_sequences_exact(games):
    df, rows = games
    lines = Counter(
        " ".join(t.translate(str.maketrans("", "", "+#!?")) for t in g["notations"][:8])
        for g in rows if len(g["notations"]) >= 8
    )
    n = sum(lines.values())
    got = {r["sequence"]: r["games_est"] for r in X.frequent_sequences(df).collect()}
    assert got == {s: f for s, f in lines.items() if f >= 0.001 * n}


def test_sample_is_seeded_and_balanced(spark, games):
    df, rows = games
    first = {tuple(r) for r in X.stratified_sample(df, seed=7).collect()}
    again = {tuple(r) for r in X.stratified_sample(df.repartition(5), seed=7).collect()}
    assert first == again
    sites = {g["site"] for g in rows}
    assert {s for s, _ in first} <= sites and len(first) == len({s for s, _ in first})
    per_kind = Counter(k for _, k in first)
    sizes = Counter(r[1] for r in X.stratified_sample(df, fraction=1.0).collect())
    for kind, m in sizes.items():
        bound = 4 * math.sqrt(m * 0.01 * 0.99)
        # Below seven games the bound is under one game: keeping any game of
        # such a kind breaks it, which an independent 1% draw does now and then.
        if bound >= 1:
            assert abs(per_kind[kind] - 0.01 * m) <= bound
        assert per_kind[kind] <= m
