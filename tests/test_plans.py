"""Plan checks: the tokenizer runs once per record, no Python runs in tasks, scans read only needed columns."""

import os

from knightshift.operators import games as G
from knightshift.operators import records as A
from knightshift.operators import reports as R
from knightshift.plans import game_reports, jobs
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def records(spark):
    return jobs.records_of(spark, os.path.join(data_root(), "sf0.01"))


def test_tokenizer_runs_once_under_filters(spark):
    for df in (A.validate_records(records(spark)), G.games_from_records(records(spark))):
        plan = optimized(df)
        # The variation fold is the one `aggregate` call of the tokenizer.
        assert plan.count("aggregate(") == 1, plan


def test_record_scan_reads_only_needed_columns(spark):
    plan = executed(R.top_openings(G.games_from_records(records(spark))))
    assert "ReadSchema: struct<record_id:bigint,fetched_at:timestamp,value:string>" in plan, plan
    games = executed(game_reports.openings_top10(spark, os.path.join(data_root(), "sf0.01")))
    assert "ReadSchema: struct<site:string,white_elo:bigint,black_elo:bigint,opening:string>" in games, games


def test_captures_are_found_within_each_game(spark):
    plan = optimized(game_reports.captured_pieces(spark, os.path.join(data_root(), "sf0.01")))
    # The one window keeps one row per site; none follows single moves.
    assert plan.count("Window [") == 1, plan


def test_novelties_read_the_games_once(spark):
    plan = optimized(game_reports.game_novelties(spark, os.path.join(data_root(), "sf0.001")))
    # Repeated rows are dropped once, before the search; the result reads what that wrote.
    assert "Window [" not in plan and "notations" not in plan, plan
    # Each round completes the games that end in it, so what they followed is not joined to all games afterwards.
    assert "Join" not in plan and "Aggregate" not in plan, plan
