"""Streaming and incremental ingest equal a one-off ingest, whatever the batches and restarts.

Records of sf0.01 are cut into files by fetch time and fed to the stream a
file per batch; part of the files arrive only after a stop, and one file is
delivered twice. Reports over the result are checked against the batch
reports and against brute-force Python over the ingested games.
"""

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from knightshift import schemas
from knightshift.operators import activity as A
from knightshift.operators import games as G
from knightshift.plans import incremental, jobs, saved_reports, stream_reports
from knightshift.plans.game_reports import games_of, openings_top10, plies_outcomes
from knightshift.sources.game_store import GameStore
from knightshift.streaming import aggregates


def frozen(value):
    return tuple(frozen(v) for v in value) if isinstance(value, (list, tuple)) else value


def rows_of(df):
    return Counter(frozen(r) for r in df.collect())


@pytest.fixture(scope="module")
def batch_games(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ingest"))
    games = jobs.ingest_archive_games(spark, sf001, out)
    return rows_of(games)


@pytest.fixture(scope="module")
def staged(spark, sf001, tmp_path_factory):
    """Record files cut by fetch time, in a folder; the last two held back; one file twice."""
    root = tmp_path_factory.mktemp("staged")
    records = jobs.records_of(spark, sf001)
    bounds = records.select(F.percentile_approx("fetched_at", [0.25, 0.5, 0.75])).first()[0]
    edges = [None] + sorted(set(bounds)) + [None]
    files = []
    for i in range(len(edges) - 1):
        cut = records
        if edges[i] is not None:
            cut = cut.where(F.col("fetched_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            cut = cut.where(F.col("fetched_at") < F.lit(edges[i + 1]))
        path = str(root / f"held-{i}")
        cut.coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return root, files


def feed(root, files, names):
    source = root / "source"
    source.mkdir(exist_ok=True)
    for i in names:
        target = source / f"records-{i:03d}.parquet"
        target.write_bytes(open(files[i % len(files)], "rb").read())
    return str(source)


def test_stream_survives_restart_and_repeats(spark, staged, batch_games, sf001, tmp_path):
    root, files = staged
    out = str(tmp_path / "stream")
    source = feed(root, files, [0, 1])
    stream_reports.stream_archive_ingest(spark, source, out, files_per_batch=1, pattern="*.parquet")
    # Later files arrive after the stop, one of them a second delivery of file 1.
    feed(root, files, [2, 3, 5])
    games = stream_reports.stream_archive_ingest(spark, source, out, files_per_batch=1, pattern="*.parquet")
    assert rows_of(games) == batch_games
    plies = stream_reports.stream_plies_outcomes(spark, source, out, files_per_batch=1, pattern="*.parquet")
    expected = jobs.plies_report_job(spark, sf001, str(tmp_path / "plies"))
    assert rows_of(plies) == rows_of(expected)
    audit = {r["archive"]: r for r in stream_reports.stream_ingest_audit(
        spark, source, out, files_per_batch=1, pattern="*.parquet").collect()}
    delivered = spark.read.parquet(*[os.path.join(source, f) for f in os.listdir(source)])
    per_archive = Counter(r[0] for r in delivered.select("archive").collect())
    assert {a: r["rows"] for a, r in audit.items()} == per_archive
    distinct = Counter(r[0] for r in delivered.dropDuplicates(["record_id"]).select("archive").collect())
    assert {a: r["records"] for a, r in audit.items()} == distinct


def test_incremental_merge_is_idempotent(spark, sf001, batch_games, tmp_path):
    out = str(tmp_path / "merge")
    records = jobs.records_of(spark, sf001)
    store = GameStore(spark, out)
    # A first run over a part of the records, old and new; then all of them, twice.
    incremental.merge_batches(store, records.where("record_id % 3 = 0"), incremental.DEFAULT_CUTOFF)
    first = incremental.incremental_archive_ingest(spark, sf001, out)
    assert rows_of(first) == batch_games
    batches = store.batch_ids()
    assert rows_of(incremental.incremental_archive_ingest(spark, sf001, out)) == batch_games
    assert store.batch_ids() == batches
    bad = store.quarantine().select("record_id").collect()
    expected = G.quarantine(G.parse_records(records)).select("record_id").collect()
    assert Counter(bad) == Counter(expected)


def test_stream_reads_a_table_of_part_files(spark, staged, batch_games, tmp_path):
    """The table may be a folder; a second call resumes, and a lost checkpoint loses and doubles nothing."""
    root, files = staged
    table = tmp_path / "pgn_records.parquet"
    table.mkdir()
    out = str(tmp_path / "store")

    def deliver(names):
        for i in names:
            (table / f"part-{i}.parquet").write_bytes(open(files[i], "rb").read())
        return rows_of(stream_reports.stream_archive_ingest(spark, str(tmp_path), out, files_per_batch=1))

    deliver([0, 1])
    assert len(GameStore(spark, out).batch_ids()) == 2
    deliver([2])
    assert len(GameStore(spark, out).batch_ids()) == 3
    os.rename(f"{out}/checkpoint", f"{out}/lost")
    assert deliver([3]) == batch_games


def test_stream_of_one_file_resumes_by_default(spark, sf001, batch_games):
    assert rows_of(stream_reports.stream_archive_ingest(spark, sf001)) == batch_games
    assert rows_of(stream_reports.stream_archive_ingest(spark, sf001)) == batch_games


def test_saved_reports_round_trip(spark, sf001, tmp_path):
    back = saved_reports.read_saved_report(spark, sf001, str(tmp_path / "csv"))
    declared = [(f.name, f.dataType) for f in openings_top10(spark, sf001).schema]
    assert [(f.name, f.dataType) for f in back.schema] == declared
    assert rows_of(back) == rows_of(openings_top10(spark, sf001))
    parts = saved_reports.union_report_parts(spark, sf001, str(tmp_path / "parts"))
    summed = parts.groupBy("Plies").agg(*[F.sum(c).alias(c) for c in ("BlackWins", "WhiteWins", "Draw")])
    assert rows_of(summed) == rows_of(plies_outcomes(spark, sf001))
    out = str(tmp_path / "partitioned")
    saved_reports.write_games_partitioned(spark, sf001, out)
    again = saved_reports.write_games_partitioned(spark, sf001, out)
    assert again.count() == games_of(spark, sf001).count()
    january = saved_reports.read_games_partitioned(spark, out).where("month = '2024.01'")
    assert january.count() == games_of(spark, sf001).where(F.col("utc_date").startswith("2024.01")).count()


def starts(games):
    for g in games:
        try:
            start = datetime.datetime.strptime(f"{g['utc_date']} {g['utc_time']}", "%Y.%m.%d %H:%M:%S")
        except (TypeError, ValueError):
            continue
        for player in (g["white"], g["black"]):
            if player is not None:
                yield player, start


def test_player_sessions_brute_force(spark, sf001):
    games = games_of(spark, sf001)
    by_player = defaultdict(list)
    for player, start in starts(games.collect()):
        by_player[player].append(start)
    expected = Counter()
    for player, times in by_player.items():
        times.sort()
        first = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > 30 * 60:
                expected[(player, first, last, n)] += 1
                first, n = t, 0
            last = t
            n += 1
        expected[(player, first, last, n)] += 1
    assert rows_of(A.player_sessions(games)) == expected


def test_player_sessions_chain_across_days(spark):
    # Made-up games: one session crossing midnight twice, one break, a lone game.
    rows = [
        ("a", "b", "2024.03.01", "23:50:00"),
        ("b", "a", "2024.03.02", "00:15:00"),
        ("a", "c", "2024.03.02", "23:59:59"),
        ("a", "c", "2024.03.03", "00:20:00"),
        ("a", "c", "2024.03.03", "05:00:00"),
        ("a", "c", "bad", "05:00:00"),
    ]
    games = spark.createDataFrame(rows, "white string, black string, utc_date string, utc_time string")
    got = {(r["player"], r["games"]) for r in A.player_sessions(games).collect()}
    assert ("a", 2) in got and ("b", 2) in got and ("c", 2) in got
    assert sorted(r["games"] for r in A.player_sessions(games).where("player = 'a'").collect()) == [1, 2, 2]


def test_monthly_leaderboard_brute_force(spark, sf001):
    games = games_of(spark, sf001)
    wins = Counter()
    for g in games.collect():
        winner = {"1-0": g["white"], "0-1": g["black"]}.get(g["result"])
        if winner is not None:
            wins[(g["utc_date"][:7], winner)] += 1
    expected = set()
    for month in {m for m, _ in wins}:
        ranked = sorted(((-n, p) for (m, p), n in wins.items() if m == month))[:10]
        expected |= {(month, i + 1, p, -n) for i, (n, p) in enumerate(ranked)}
    assert {tuple(r) for r in A.monthly_leaderboard(games).collect()} == expected


def test_plies_report_updates_batch_by_batch(spark, staged, sf001, tmp_path):
    root, files = staged
    out = str(tmp_path / "plies")
    source = feed(root, files, [0, 1])
    stream_reports.stream_plies_outcomes(spark, source, out, files_per_batch=1, pattern="*.parquet")
    # The rest after a stop, including a second delivery of file 1: every version is built from the one before.
    feed(root, files, [2, 3, 5])
    plies = stream_reports.stream_plies_outcomes(spark, source, out, files_per_batch=1, pattern="*.parquet")
    store = GameStore(spark, out)
    assert len(store.batch_ids()) == 5
    assert len(aggregates.IncrementalReports(store, []).versions(aggregates.PLIES)) == 5
    expected = jobs.plies_report_job(spark, sf001, str(tmp_path / "job"))
    assert rows_of(plies) == rows_of(expected)


def test_plies_report_replaces_a_refetched_game(spark, tmp_path):
    # Made-up records: game "g" fetched twice with different results, game "h" once.
    def record(rid, site, result, moves, day):
        value = f'[Event "Rated Blitz game"]\n[Site "https://example.org/{site}"]\n[Result "{result}"]\n\n{moves} {result}\n\n'
        return (rid, "export_2024-01_000.pgn", rid * 100, datetime.datetime(2024, 2, day), value)

    store = GameStore(spark, str(tmp_path / "store"))
    report = aggregates.IncrementalReports(store, [aggregates.PLIES])
    first = [record(1, "g", "1-0", "1. e4 e5", 1), record(2, "h", "0-1", "1. d4", 1)]
    second = [record(3, "g", "1/2-1/2", "1. e4 e5 2. Nf3", 2), record(1, "g", "1-0", "1. e4 e5", 1)]
    for batch_id, rows in (("000000000000", first), ("000000000001", second)):
        store.commit(batch_id, spark.createDataFrame(rows, schemas.RECORDS))
        report.update(batch_id)
    got = {tuple(r) for r in report.latest(aggregates.PLIES).collect()}
    assert got == {(1, 1, 0, 0), (3, 0, 0, 1)}


def test_quarantine_keeps_the_text_once(spark, tmp_path):
    # Made-up records: cut off in the Site tag, without a result, without both, and a whole one; some are delivered twice.
    texts = ['\ufeff[Event "x"]\r\n[Site "https://example.org/a', '[Site "https://example.org/b"]\r\n\r\n1. e4 { 1-0 }',
             "", '[Site "https://example.org/c"]\n\n1. e4 1-0\n\n', None]
    rows = [(i, "export", 100 * i, None, text) for i, text in enumerate(texts)]
    source, out = str(tmp_path / "records"), str(tmp_path / "store")
    for batch in (rows[:2], rows[1:4], rows):
        spark.createDataFrame(batch, schemas.RECORDS).coalesce(1).write.mode("append").parquet(source)
        held = stream_reports.stream_quarantine(spark, source, out, files_per_batch=1, pattern="*.parquet")
    reasons = {0: ["no_site", "no_result"], 1: ["no_result"], 2: ["no_site", "no_result"], 4: ["no_site", "no_result"]}
    assert sorted(tuple(r) for r in held.collect()) == [
        (i, "export", 100 * i, None, found, texts[i]) for i, found in reasons.items()]
    assert [r["site"] for r in GameStore(spark, out).games().collect()] == ["c"]
