"""Vector searches against brute force, with copies, ties, odd vectors and more than one block."""

import numpy as np
import pytest

from knightshift.llm import neighbours, top_scores, url_filter


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(3).standard_normal((900, 16)).astype("float32") / 4
    x[100:400] = x[100]  # a vector that a third of all rows share
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x"), (904, [], "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), x


def best(x, ids, q, k):
    scores = (x * x[q]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
    return [(int(ids[i]), scores[i]) for i in order]


def ranked(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_nearest_recall(vectors):
    df, x = vectors
    x = x.astype(float)
    got = ranked(neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=20))
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for q, found in got.items():
        want = best(x, np.arange(900), q, 20)
        hits += len({i for i, _ in want} & {i for i, _ in found})
        assert all(s == pytest.approx(float(x[q] @ x[i]), abs=1e-12) for i, s in found)
    assert hits >= 0.9 * 20 * len(got)
    assert [i for i, _ in got[200]] == list(range(100, 120))  # ties go to the smaller ids


def test_top_scores_are_exact(vectors):
    df, x = vectors
    whole = np.vstack([np.floor(256 * x.astype(float)), np.zeros((1, 16))])
    got = ranked(top_scores.top(df, df.where("vec_id % 50 = 0"), k=5))
    ids = np.append(np.arange(900), 901)
    assert got == {q: best(whole, ids, q, 5) for q in range(0, 900, 50)}


def test_top_scores_at_ties():
    """Small whole numbers tie at the last place all the time."""
    pick = np.random.default_rng(4)
    for turn in range(1000):
        x = pick.integers(-1, 3, (int(pick.integers(4, 80)), 3)).astype(float)
        if turn == 0:
            x = np.ones((67, 3))
            x[7:] = pick.integers(0, 2, (60, 3))
        ids = pick.permutation(len(x))
        found = list(zip(*top_scores.find_top(ids, x, ids[:4], x[:4], 5, 16), strict=True))
        for q in range(4):
            got = sorted(((i, s) for query, i, s in found if query == ids[q]), key=lambda r: (-r[1], r[0]))[:5]
            assert got == best(x, ids, q, 5)


def test_few_or_no_vectors(vectors):
    df, _ = vectors
    few = df.where("vec_id in (0, 1, 900)")
    assert ranked(top_scores.top(few, few))[0][0][0] == 1 and len(ranked(neighbours.nearest(few, few))[0]) == 1
    assert neighbours.nearest(df.where("false"), df).count() == top_scores.top(df, df.where("false")).count() == 0


def test_urls(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    # Made-up addresses; the last two sites are in no rule.
    cases = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://b.org/fr#/es/": ("b.org", "/fr", "org/", "allow"),
        "http://b.org": ("b.org", "", None, "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://y.com/de/?u=http://b.org/": ("y.com", "/de/", "com/de/", "block"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no-scheme.org/es/": ("", "", None, "allow"),
        "https://best-casino.example.net/en/5": ("best-casino.example.net", "/en/5", None, "block"),
        "https://city-library.example.net/en/5": ("city-library.example.net", "/en/5", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x", "x") for i, url in enumerate(cases)], "page_id long, url string, host string, score string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judged(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judged(pages.where("false"), rules).count() == 0
