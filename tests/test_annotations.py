"""Clock and evaluation reports against a brute-force Python reading of the comments."""

import os
import re

import pytest
from knightshift.operators import games as G
from knightshift.plans import jobs
from tests import pgn_bruteforce as B
from tests.conftest import data_root


def latest_bodies(spark, path):
    best = {}
    for r in jobs.records_of(spark, path).collect():
        p = B.parse(r["value"])
        if not p["valid"]:
            continue
        key = (r["fetched_at"], r["record_id"])
        if p["Site"] not in best or key > best[p["Site"]][0]:
            best[p["Site"]] = (key, B.split_record(r["value"])[1])
    return {site: B.annotated_moves(body) for site, (_, body) in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    path = os.path.join(data_root(), request.param)
    games = G.latest_per_site(G.parse_records(jobs.records_of(spark, path), annotated=True))
    return games.drop("movetext_result"), latest_bodies(spark, path)


def test_annotated_main_line_keeps_the_moves(case):
    games, expected = case
    for r in games.collect():
        assert [t for t in r["annotated"] if not t.startswith("{")] == r["notations"]
        assert r["notations"] == [m for m, _ in expected[r["site"]]]
