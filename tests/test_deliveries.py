"""Reports from PGN files and from monthly deliveries, and the compacted games store."""

import datetime
from collections import Counter

import pytest

from knightshift import schemas
from knightshift.operators import stats
from knightshift.plans import deliveries, jobs
from knightshift.sources.game_store import GameStore, committed_folders
from knightshift.streaming import aggregates


def rows(df):
    def frozen(value):
        return tuple(map(frozen, value)) if isinstance(value, (list, tuple)) else value
    return Counter(frozen(r) for r in df.collect())


def game(site, opening="Made-up Opening", result="1-0", moves="1. e4 e5 2. Ke2", elo=1600, date="2024.01.05"):
    return (f'[Event "Rated Blitz game"]\n[Site "https://example.org/{site}"]\n[Result "{result}"]\n[UTCDate "{date}"]\n[WhiteElo "{elo}"]\n'
            f'[BlackElo "{elo}"]\n[Opening "{opening}"]\n\n{moves} {result}\n\n')


def test_report_straight_from_files(spark, tmp_path):
    """Made-up files: text before the first game, a cut-off game that runs into the next, and games that come again."""
    files = tmp_path / "pgn"
    files.mkdir()
    cut = game("cut")[:-30]
    (files / "b.pgn").write_text("﻿" + game("again", "Second", elo=2100) + cut + game("next") + "".join(game(f"b{i}") for i in range(300)))
    (files / "a.pgn").write_text("x\"]\n" + game("hidden").split("\n", 1)[1] + game("again", "First") + game("twice", "Old") + game("twice", "New"))
    expected = {("Made-up Opening", 0, 301, 0, 301), ("New", 0, 1, 0, 1), ("Second", 0, 0, 1, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("4096", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            out = str(tmp_path / f"report-{size}")
            assert {tuple(r) for r in deliveries.pgn_file_report(spark, str(files), "openings", out).collect()} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    kings = deliveries.pgn_file_report(spark, str(files), "kings", out)
    assert {tuple(r) for r in kings.collect()} == {("e2", 303)}
    with pytest.raises(ValueError, match="queen"):
        deliveries.pgn_file_report(spark, "/no/such/folder", "queen")


def record(number, month, text, day=1):
    return (number, f"export_2024-{month:02d}_000.pgn", number * 100, datetime.datetime(2024, month + 1, day), text)


@pytest.fixture
def deliveries_folder(spark, tmp_path):
    """Made-up records of three months: a game that comes again with another result, one that comes late, one invalid."""
    records = [record(1, 1, game("g")), record(2, 1, game("h", "Other", "0-1")), record(3, 1, "no game"),
               record(4, 2, game("g", "Changed", "1/2-1/2", "1. d4")), record(5, 2, game("i", date="2024.01.09")),
               record(6, 3, game("h", "Other", "0-1"), 2), record(7, 3, game("j", moves="1. e4 e5 2. Ke2 Ke7"), 2)]
    spark.createDataFrame(records + records[:2], schemas.RECORDS).write.parquet(str(tmp_path / "in/pgn_records.parquet"))
    return str(tmp_path / "in"), records


def test_monthly_refresh_equals_full_reports(spark, deliveries_folder, tmp_path):
    folder, records = deliveries_folder
    out = str(tmp_path / "out")
    found = deliveries.monthly_refresh_job(spark, folder, out).collect()
    assert rows(deliveries.monthly_refresh_job(spark, folder, out)) == Counter(map(tuple, found))
    for month in (1, 2, 3):
        until = spark.createDataFrame([r for r in records if r[3].month <= month + 1], schemas.RECORDS)
        games = jobs.G.games_from_records(until)
        for name in jobs.REPORTS:
            report = jobs.report(games, name)
            line = next(tuple(r)[2:] for r in found if r["month"] == f"2024-{month:02d}" and r["report"] == name)
            assert line == deliveries.saved_counts(report, name)
            if month == 3:
                assert rows(spark.read.parquet(f"{out}/{name}/parquet")) == rows(report)


def test_compaction_changes_no_game(spark, deliveries_folder, tmp_path):
    folder, records = deliveries_folder
    expected = rows(jobs.ingest_archive_games(spark, folder, str(tmp_path / "ingest")))
    for i, months in enumerate([(), ("2024-02",), ("2024-02", "2024-03", "2024-04")]):
        assert rows(deliveries.compact_games_store_job(spark, folder, str(tmp_path / f"store-{i}"), months)) == expected
    store = GameStore(spark, str(tmp_path / "store-2"))
    assert not any("/parts/" in f for f in store.games().inputFiles())
    # A run that stopped before its end leaves a folder without a marker, which nobody reads.
    (tmp_path / "store-2/snapshots/00000003").mkdir()
    store.commit("late", spark.createDataFrame([record(0, 0 + 1, game("g", "Too old"), 1), record(9, 4, game("k"))], schemas.RECORDS))
    assert {r["site"]: r["opening"] for r in store.games().collect()} == {
        "g": "Changed", "h": "Other", "i": "Made-up Opening", "j": "Made-up Opening", "k": "Made-up Opening"}
    before = rows(store.games())
    store.compact()
    assert rows(store.games()) == before and len(committed_folders(spark, f"{store.root}/snapshots")) == 4


def test_kept_reports_follow_replaced_games(spark, deliveries_folder, tmp_path):
    _, records = deliveries_folder
    store = GameStore(spark, str(tmp_path / "store"))
    every = [aggregates.OPENINGS, aggregates.PLIES, aggregates.SQUARES, aggregates.DAILY_OPENINGS, aggregates.HOURLY_RESULTS,
             aggregates.MONTHLY_WINS, aggregates.OPENING_TREND]
    kept = aggregates.IncrementalReports(store, every)
    for i, month in enumerate((1, 2, 3)):
        store.commit(str(i), spark.createDataFrame([r for r in records if r[3].month == month + 1], schemas.RECORDS))
        if i == 1:
            store.compact()
        kept.update(str(i))
        for report in every:
            assert rows(kept.latest(report)) == rows(report.finish(report.count(store.games()))), report.name
    assert rows(kept.latest(aggregates.OPENING_TREND)) == rows(stats.opening_trend_by_month(store.games()))


def test_a_batch_is_compared_with_earlier_games_once(spark, deliveries_folder, tmp_path):
    _, records = deliveries_folder
    store = GameStore(spark, str(tmp_path / "store"))
    for month in (1, 2, 3):
        store.commit(str(month), spark.createDataFrame([r for r in records if r[3].month == month + 1] * 2, schemas.RECORDS))
    # A late copy of the first month's game changes nothing.
    store.commit("4", spark.createDataFrame([record(0, 1, game("g", "Too old")), record(9, 4, game("k"))], schemas.RECORDS))
    changed = [store.changes(str(month), [str(m) for m in range(1, month)]) for month in (1, 2, 3, 4)]
    assert [{(r["site"], r["opening"], r["old_site"], r["old_opening"]) for r in c.collect()} for c in changed] == [
        {("g", "Made-up Opening", None, None), ("h", "Other", None, None)},
        {("g", "Changed", "g", "Made-up Opening"), ("i", "Made-up Opening", None, None)},
        {("h", "Other", "h", "Other"), ("j", "Made-up Opening", None, None)}, {("k", "Made-up Opening", None, None)}]
    plan = changed[2]._jdf.queryExecution().optimizedPlan().toString()
    # One window over the batch and one over the earlier games.
    assert plan.count("Window [") == 2, plan
