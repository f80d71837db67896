"""Streaming jobs: the games table and reports kept current as export records arrive.

Every job reads the export records of a folder (the table
`pgn_records.parquet`, a file or a folder of part files, or else the files
of the folder that match `pattern`) as a stream into a `GameStore` under
`out`, then states its report over the store's games table. Because the
store takes the newest record per site whatever the batches, each report
equals the same report over a one-off ingest, across restarts from the
checkpoint in `out`. By default `out` is one folder per job and input, so a
second call reads only what has arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from knightshift import storage
from knightshift.operators import activity as A
from knightshift.sources.game_store import GameStore, is_folder
from knightshift.streaming import aggregates
from knightshift.streaming.ingest import run_ingest

RECORDS_FILE = "pgn_records.parquet"


def ingest_stream(
    spark: SparkSession, folder: str, out: str, files_per_batch: int = None, after_batch=None, pattern: str = None
) -> GameStore:
    table = f"{folder.rstrip('/')}/{RECORDS_FILE}"
    if pattern is None and is_folder(spark, table):
        folder = table
    elif pattern is None:  # a stream reads folders only
        pattern = RECORDS_FILE
    return run_ingest(spark, folder, out, files_per_batch, after_batch, pattern)


def stream_archive_ingest(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """The games table (PGN column names) after the record stream has been read."""
    out = out or storage.output_dir(spark, "stream_archive_ingest", folder)
    return ingest_stream(spark, folder, out, **stream).games_pgn()


def kept_report(spark: SparkSession, folder: str, out: str, report: aggregates.Additive, **stream) -> DataFrame:
    """An additive report, saved again after every batch from that batch's changes; the latest read back."""
    def refresh(store: GameStore, batch_id: str) -> None:
        aggregates.IncrementalReports(store, [report]).update(batch_id)

    store = ingest_stream(spark, folder, out, after_batch=refresh, **stream)
    return aggregates.IncrementalReports(store, [report]).latest(report)


def stream_plies_outcomes(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Outcomes by game length, kept current batch by batch."""
    out = out or storage.output_dir(spark, "stream_plies_outcomes", folder)
    return kept_report(spark, folder, out, aggregates.PLIES, **stream)


def stream_opening_trend(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Each opening's games and share per month of play; a late game changes all shares of its month."""
    out = out or storage.output_dir(spark, "stream_opening_trend", folder)
    return kept_report(spark, folder, out, aggregates.OPENING_TREND, **stream)


def stream_daily_opening_counts(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Games per day of play and opening, late records counted in their own day."""
    out = out or storage.output_dir(spark, "stream_daily_opening_counts", folder)
    return kept_report(spark, folder, out, aggregates.DAILY_OPENINGS, **stream)


def stream_hourly_results(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Results per one-hour window of game start."""
    out = out or storage.output_dir(spark, "stream_hourly_results", folder)
    return kept_report(spark, folder, out, aggregates.HOURLY_RESULTS, **stream)


def stream_player_sessions(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Playing sessions per player (gaps of at most 30 minutes)."""
    out = out or storage.output_dir(spark, "stream_player_sessions", folder)
    return A.player_sessions(ingest_stream(spark, folder, out, **stream).games())


def stream_monthly_leaderboard(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """The ten players with most wins in each month of play."""
    out = out or storage.output_dir(spark, "stream_monthly_leaderboard", folder)
    return kept_report(spark, folder, out, aggregates.MONTHLY_WINS, **stream)


def stream_ingest_audit(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Per export file: delivered rows, records, invalid records and repeated games."""
    out = out or storage.output_dir(spark, "stream_ingest_audit", folder)
    return A.ingest_audit(ingest_stream(spark, folder, out, **stream).parts())


def stream_quarantine(spark: SparkSession, folder: str, out: str = None, **stream) -> DataFrame:
    """Every invalid record once, with its reasons and its untouched text, from the quarantine kept beside the games."""
    out = out or storage.output_dir(spark, "stream_quarantine", folder)
    return ingest_stream(spark, folder, out, **stream).quarantine().select(
        "record_id", "archive", "byte_offset", "fetched_at", "reasons", "value")
