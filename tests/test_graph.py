"""Player communities and PageRank against plain-Python versions over the same games."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from knightshift.operators import graph as N
from knightshift.plans.game_reports import games_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def games(spark):
    df = games_of(spark, os.path.join(data_root(), "sf0.01"))
    return df, df.collect()


def test_components_union_find(games):
    df, rows = games
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in rows:
        for p in (g["white"], g["black"]):
            if p is not None:
                parent.setdefault(p, p)
        if g["white"] is not None and g["black"] is not None:
            a, b = find(g["white"]), find(g["black"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r["player"]: (r["component"], r["component_size"]) for r in N.components(df).collect()}
    assert got == expected


def test_components_of_a_chain(spark):
    # Made-up games: a chain d-c-b-a needs several rounds; e-f is a separate pair; g plays itself.
    rows = [("d", "c"), ("c", "b"), ("b", "a"), ("f", "e"), ("g", "g")]
    df = spark.createDataFrame(rows, "white string, black string")
    got = {r["player"]: (r["component"], r["component_size"]) for r in N.components(df).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "e": ("e", 2), "f": ("e", 2), "g": ("g", 1)}


def test_pagerank_power_iteration(games):
    df, rows = games
    names = sorted({p for g in rows for p in (g["white"], g["black"]) if p is not None})
    index = {p: i for i, p in enumerate(names)}
    n = len(names)
    weight = Counter()
    for g in rows:
        if g["white"] is None or g["black"] is None:
            continue
        if g["result"] == "1-0":
            weight[(g["black"], g["white"])] += 1
        elif g["result"] == "0-1":
            weight[(g["white"], g["black"])] += 1
    m = np.zeros((n, n))
    for (u, v), w in weight.items():
        m[index[v], index[u]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {row["player"]: row["rank"] for row in N.pagerank(df).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[p] - r[index[p]]) for p in names) < 1e-10


def test_bradley_terry_solves_likelihood_equations(games):
    df, rows = games
    n = defaultdict(Counter)
    score = Counter()
    names = {p for g in rows for p in (g["white"], g["black"]) if p is not None}
    for g in rows:
        a, b, r = g["white"], g["black"], g["result"]
        if a is None or b is None or a == b or r not in ("1-0", "0-1", "1/2-1/2"):
            continue
        s = {"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5}[r]
        n[a][b] += 1
        n[b][a] += 1
        score[a] += s
        score[b] += 1 - s
    got = {r["player"]: r for r in N.bradley_terry(df).collect()}
    assert set(got) == names
    p = {x: got[x]["strength"] for x in names}
    for x in names:
        # At the maximum, expected and observed scores agree (one drawn game with the reference included).
        expected = sum(c * p[x] / (p[x] + p[y]) for y, c in n[x].items()) + p[x] / (p[x] + 1)
        assert abs(expected - (score[x] + 0.5)) <= 1e-4 * (score[x] + 1), x
        assert got[x]["score"] == score[x]


def test_strengths_settle_in_few_steps(games):
    df, rows = games
    got = N.bradley_terry(df, max_cycles=12)  # raises if these don't suffice
    assert got.count() == len({p for g in rows for p in (g["white"], g["black"]) if p is not None})


def test_strengths_of_few_games(spark):
    # Made-up games: a winner, a player who only met themselves, and a game without a result.
    games = spark.createDataFrame([("a", "b", "1-0"), ("c", "c", "1-0"), ("c", "a", "*")], "white string, black string, result string")
    got = {r["player"]: r for r in N.bradley_terry(games).collect()}
    a = got["a"]["strength"]
    assert abs(a / (a + 1 / a) + a / (a + 1) - 1.5) < 1e-7 and abs(got["b"]["strength"] * a - 1) < 1e-7
    assert (got["c"]["games"], got["c"]["score"], got["c"]["strength"], got["c"]["rating"]) == (0, 0.0, 1.0, 1500.0)
    assert N.bradley_terry(games.limit(0)).count() == 0
