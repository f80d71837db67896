"""Whole jobs over export files that arrive month by month, and reports straight from PGN files.

An export file is named after its month (`export_2024-05_003.pgn`). A month's
records are one batch of a `GameStore`, so each is parsed once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.operators import games as G
from knightshift.plans import jobs
from knightshift.sources import records as S
from knightshift.sources.game_store import GameStore, is_committed
from knightshift.streaming import aggregates


def months_of(records: DataFrame, month: F.Column) -> list[str]:
    """The months of the records, in order."""
    return sorted(r[0] for r in records.select(month).distinct().collect() if r[0])


def saved_counts(saved: DataFrame, name: str) -> tuple[int, int]:
    """A saved report's number of rows, and the games or landings that they count."""
    counted = {"openings": ["Total"], "plies": ["BlackWins", "WhiteWins", "Draw"]}.get(name, ["Count"])
    total = F.coalesce(F.sum(sum((F.col(c) for c in counted), F.lit(0))), F.lit(0))
    return tuple(saved.agg(F.count("*"), total).first())


def refresh_reports(kept: aggregates.IncrementalReports, month: str, out: str) -> DataFrame:
    """Save all eight reports as of `month`; one row per report: month, report, rows and total."""
    spark, rows = kept.store.spark, []
    squares = kept.counts(aggregates.SQUARES, month)
    for name in jobs.REPORTS:
        if name in jobs.PIECE_OF_REPORT:
            report = squares.where(F.col("Piece") == jobs.PIECE_OF_REPORT[name]).select("Location", "Count")
        else:
            source = aggregates.OPENINGS if name == "openings" else aggregates.PLIES
            report = source.finish(kept.counts(source, month))
        rows.append((month, name, *saved_counts(jobs.save_report(spark, report, name, out), name)))
    return spark.createDataFrame(rows, "month string, report string, rows bigint, total bigint")


def monthly_refresh_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Add each month's export to the games table and bring all eight reports up to date after it.

    Months are taken in order. The reports are updated from the games that a
    month adds or replaces. One row per month and report: month, report, its
    number of rows then, and the games or landings that it counts. Months that
    are done already are not run again; a run cut short goes on where it ended.
    """
    out = out or storage.output_dir(spark, "monthly_refresh_job", folder)
    records = jobs.records_of(spark, folder)
    store = GameStore(spark, f"{out}/store")
    kept = aggregates.IncrementalReports(store, [aggregates.OPENINGS, aggregates.PLIES, aggregates.SQUARES])
    months = months_of(records, F.regexp_extract("archive", r"^export_(\d{4}-\d{2})", 1))
    for month in months:
        done = f"{out}/months/{month}"
        if not is_committed(spark, done):
            store.commit(month, records.where(F.col("archive").startswith(f"export_{month}")))
            kept.update(month)
            refresh_reports(kept, month, out).coalesce(1).write.mode("overwrite").parquet(done)
    schema = "month string, report string, rows bigint, total bigint"
    paths = [f"{out}/months/{month}" for month in months]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def compact_games_store_job(spark: SparkSession, folder: str, out: str = None, compact_after=("2024-09",)) -> DataFrame:
    """The games table after the records of each month of fetching were delivered in turn.

    After the months in `compact_after`, all deliveries so far are folded into
    one snapshot; later ones are read on top of it. The games are the same
    with any months there, or none.
    """
    out = out or storage.output_dir(spark, "compact_games_store_job", folder)
    records = jobs.records_of(spark, folder)
    store = GameStore(spark, out)
    fetched = F.coalesce(F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz")),
                                       "yyyy-MM"), F.lit("unknown"))
    for month in months_of(records, fetched):
        store.commit(month, records.where(fetched == month))
        if month in compact_after:
            store.compact()
    return store.games_pgn()


def pgn_file_report(spark: SparkSession, files: str, name: str = "openings", out: str = None) -> DataFrame:
    """One of the eight reports straight from a folder of PGN export files, saved as Parquet and CSV.

    If a game comes several times, the last one counts, by file name and then
    by place in the file. `name` is checked before anything is read.
    """
    if name not in jobs.REPORTS:
        raise ValueError(f"unknown report {name!r}; expected one of {jobs.REPORTS}")
    out = out or storage.output_dir(spark, f"{name}_pgn_report", files)
    parsed = storage.materialize(G.parse_records(S.scan_archive(spark, files)), "pgn_file_report")
    games = G.latest_per_site(S.without_preambles(parsed), by=("archive", "byte_offset", "record_id"))
    return jobs.save_report(spark, jobs.report(games, name), name, out)
