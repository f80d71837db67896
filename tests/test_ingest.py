"""Record parsing and ingest against a brute-force Python reading of the same records."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from knightshift import schemas
from knightshift.functions import pgn
from knightshift.operators import games as G
from knightshift.operators import records as A
from knightshift.operators import reports as R
from knightshift.plans import jobs
from tests import pgn_bruteforce as B
from tests.conftest import data_root


def movetext_tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    return [r[0] for r in df.select(pgn.without_results(pgn.main_line_tokens(F.col("m")))).collect()]


def test_main_line_cases(spark):
    cases = {
        "1. e4 $1 e5 1-0": ["e4", "e5"],
        "1. e4  e5 1-0": ["e4", "e5"],
        "1. e4 { best by test } 1... e5 1-0": ["e4", "e5"],
        "1. e4 { [%eval #3] } 1... e5 1-0": ["e4", "e5"],
        "1. e4 (1. d4 d5 (1... f5)) 1... e5 1-0": ["e4", "e5"],
        "1.e4 e5 2.Nf3?! 1-0": ["e4", "e5", "Nf3?!"],
        "0-1": [],
        "1. e4 ; a rest-of-line comment (not a variation\n1... c5 *": ["e4", "c5"],
        "1. e4 ( ( ( 1. d4 ) ) ) e5 12...Nf6 1/2-1/2": ["e4", "e5", "Nf6"],
        "1. e4 {unterminated": ["e4"],
        "1. e4$1 e5$14 2. Nf3! $2 1-0": ["e4", "e5", "Nf3!"],
        "1. e4 { good { move [%clk 0:00:05] } e5 1-0": ["e4", "e5"],
    }
    assert movetext_tokens(spark, list(cases)) == list(cases.values())


def test_tags_and_validity(spark):
    # Made-up records for the test: escaped quotes, a repeated tag, CR LF, a BOM, no Site.
    value = (
        '\ufeff[Event "Rated Blitz game"]\r\n[Site "https://example.org/abc"]\r\n'
        '[White "a \\"b\\" c"]\r\n[White "second"]\r\n[WhiteElo "?"]\r\n[BlackElo "1500"]\r\n\r\n'
        "1. e4 e5 1-0\r\n\r\n"
    )
    no_site = '[Event "Casual"]\n\n1. e4 *\n'
    truncated = '[Event "Rated Blitz game"]\n[Site "https://example.org/t"]\n\n1. e4 e5 2. Nf3'
    df = spark.createDataFrame(
        [(1, "f", 0, None, value), (2, "f", 10, None, no_site), (3, "f", 20, None, truncated)], schemas.RECORDS
    )
    rows = {r["record_id"]: r for r in G.parse_records(df).collect()}
    r = rows[1]
    assert (r["site"], r["white"], r["white_elo"], r["black_elo"]) == ("abc", "second", None, 1500)
    assert r["notations"] == ["e4", "e5"] and r["valid"]
    assert rows[2]["reasons"] == ["no_site"] and pgn_kind(spark, "Casual") is None
    assert rows[3]["reasons"] == ["no_result"]


def pgn_kind(spark, event):
    return spark.createDataFrame([(event,)], "e string").select(pgn.event_kind(F.col("e"))).first()[0]


def record_dicts(spark, folder):
    return [r.asDict() for r in jobs.records_of(spark, folder).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_bruteforce(spark, scratch, folder):
    path = os.path.join(data_root(), folder)
    expected = B.games(record_dicts(spark, path))
    got = jobs.ingest_archive_games(spark, path, scratch)
    assert got.columns == schemas.PGN_COLUMNS
    rows = {r["Site"]: r.asDict() for r in got.collect()}
    assert set(rows) == set(expected)
    for site, row in rows.items():
        want = expected[site]
        for col in schemas.PGN_COLUMNS:
            assert row[col] == want[col], (site, col, row[col], want[col])
    bad = spark.read.parquet(f"{scratch}/quarantine")
    invalid = {r["record_id"] for r in record_dicts(spark, path) if not B.parse(r["value"])["valid"]}
    assert {r["record_id"] for r in bad.collect()} == invalid
    assert bad.count() == len(invalid)


def test_compat_plies_matches_bruteforce(spark):
    path = os.path.join(data_root(), "odd")
    seen = {}
    for r in record_dicts(spark, path):
        seen[r["record_id"]] = B.compat_plies(r["value"])
    counts = Counter()
    for v in seen.values():
        if v is None:
            continue
        result, plies = v
        counts[(plies, "B")] += result == "0-1"
        counts[(plies, "W")] += result == "1-0"
        counts[(plies, "D")] += result == "1/2-1/2"
        counts[(plies, "n")] += 1
    got = R.plies_compat(jobs.records_of(spark, path)).collect()
    assert {r["Plies"] for r in got} == {p for p, k in counts if k == "n"}
    for r in got:
        assert (r["BlackWins"], r["WhiteWins"], r["Draw"]) == (
            counts[(r["Plies"], "B")], counts[(r["Plies"], "W")], counts[(r["Plies"], "D")])


def test_validate_records_matches_bruteforce(spark):
    path = os.path.join(data_root(), "odd")
    expected = {}
    for r in record_dicts(spark, path):
        p = B.parse(r["value"])
        tags = p["tags"]
        reasons = []
        if "Site" not in tags:
            reasons.append("no_site")
        if p["final"] is None:
            reasons.append("no_result")
        if "Result" not in tags or (p["final"] is not None and p["final"] != tags["Result"]):
            reasons.append("result_mismatch")
        if any(not tags.get(k, "").isdigit() or not tags.get(k, "").isascii() for k in ("WhiteElo", "BlackElo")):
            reasons.append("bad_rating")
        if reasons:
            expected[r["record_id"]] = reasons
    got = {r["record_id"]: r["reasons"] for r in A.validate_records(jobs.records_of(spark, path)).collect()}
    assert got == expected


def test_carry_forward_chunks_agree(spark):
    path = os.path.join(data_root(), "odd")
    recs = sorted({r["record_id"]: r for r in record_dicts(spark, path)}.values(),
                  key=lambda r: (r["archive"], r["byte_offset"], r["record_id"]))
    expected = {}
    last = {}
    for r in recs:
        tags = B.parse(r["value"])["tags"]
        prev = last.setdefault(r["archive"], {})
        for k in ("WhiteTitle", "BlackTitle"):
            if k in tags:
                prev[k] = tags[k]
        expected[r["record_id"]] = (prev.get("WhiteTitle"), prev.get("BlackTitle"))
    records = jobs.records_of(spark, path)
    for chunk in (1 << 26, 4096):
        got = {r["record_id"]: (r["white_title"], r["black_title"])
               for r in A.carry_forward_titles(records, chunk_bytes=chunk).collect()}
        assert got == expected


def test_dedupe_and_summary(spark):
    path = os.path.join(data_root(), "odd")
    recs = {r["record_id"]: r for r in record_dicts(spark, path)}
    per_site = {}
    for r in recs.values():
        site = B.parse(r["value"])["tags"].get("Site")
        if site is None:
            continue
        per_site.setdefault(site.split("/")[-1], []).append(r)
    got = {r["site"]: r for r in A.dedupe_records(jobs.records_of(spark, path)).collect()}
    assert set(got) == set(per_site)
    for site, rs in per_site.items():
        best = max(rs, key=lambda r: (r["fetched_at"], r["record_id"]))
        assert (got[site]["record_id"], got[site]["copies"]) == (best["record_id"], len(rs))
    summary = {r["archive"]: r for r in A.archive_file_summary(jobs.records_of(spark, path)).collect()}
    for archive, row in summary.items():
        mine = [r for r in recs.values() if r["archive"] == archive]
        assert row["records"] == len(mine)
        assert row["bytes"] == sum(len(r["value"].encode("utf-8")) for r in mine)
        assert row["invalid"] == sum(not B.parse(r["value"])["valid"] for r in mine)


def test_compat_landings_match_bruteforce(spark):
    path = os.path.join(data_root(), "odd")
    seen = {r["record_id"]: r["value"] for r in record_dicts(spark, path)}
    expected = Counter()
    for value in seen.values():
        for landing in B.compat_landings(value) or []:
            expected[landing] += 1
    got = {(r["Piece"], r["Location"]): r["Count"] for r in R.piece_square_counts_compat(jobs.records_of(spark, path)).collect()}
    assert got == dict(expected)


def test_compat_openings_match_bruteforce(spark):
    path = os.path.join(data_root(), "odd")
    seen = {r["record_id"]: r["value"] for r in record_dicts(spark, path)}
    table = Counter()
    for value in seen.values():
        row = B.compat_opening_row(value)
        if row is None or row[1] is None or row[2] is None:
            continue
        elo = (row[1] + row[2]) / 2
        band = "Below1500" if 0 <= elo < 1500 else "From1500To2000" if elo < 2000 else "Above2000" if elo <= 9999 else None
        if band is not None:
            table[(row[0], band)] += 1
    openings = {o for o, _ in table}
    totals = {o: sum(table[(o, b)] for b in ("Below1500", "From1500To2000", "Above2000")) for o in openings}
    top = sorted(openings, key=lambda o: (-totals[o], o))[:10]
    got = [tuple(r) for r in R.top_openings_compat(jobs.records_of(spark, path)).collect()]
    assert sorted(got, key=lambda r: (-r[4], r[0])) == [
        (o, table[(o, "Below1500")], table[(o, "From1500To2000")], table[(o, "Above2000")], totals[o]) for o in top
    ]
