"""Whole jobs over export records: ingest, the eight saved reports, incremental merge.

Each job reads the `pgn_records` table of a folder, parses it once and
writes its outputs under `out` (by default a folder named after the job in
the session's shared folder). Jobs return their written output read back,
so the returned rows are exactly what was saved.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift import schemas, storage
from knightshift.operators import games as G
from knightshift.operators import reports as R
from knightshift.sources import records as S
from knightshift.sources import reports as W

# Header text of the openings CSV; the middle band's column is named
# From1500To2000 in tables but printed as 1500-2000.
OPENINGS_CSV_HEADER = {"From1500To2000": "1500-2000"}

REPORTS = ("openings", "plies", "kings", "queens", "rooks", "bishops", "knights", "pawns")
PIECE_OF_REPORT = {"kings": "K", "queens": "Q", "rooks": "R", "bishops": "B", "knights": "N", "pawns": "P"}


def records_of(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_records(spark, f"{folder.rstrip('/')}/pgn_records.parquet")


def write_games(games: DataFrame, path: str) -> None:
    """Replace the games table at `path` (PGN column names)."""
    G.to_pgn_columns(games).write.mode("overwrite").parquet(path)


def ingest(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Parse, validate, quarantine and write the games table under `out`.

    Writes `out/games` (one row per Site) and `out/quarantine` (record_id,
    archive, fetched_at, reasons). Returns the games table read back.
    """
    # Parsed once for both outputs: kept (spilling to disk) between the two writes.
    parsed = G.parse_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        G.quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        write_games(G.latest_per_site(parsed), f"{out}/games")
    finally:
        parsed.unpersist()
    return spark.read.schema(schemas.GAMES_PGN).parquet(f"{out}/games")


def ingest_archive_games(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Typed games table from the export records of `folder`; invalid records quarantined."""
    out = out or storage.output_dir(spark, "ingest_archive_games", folder)
    return ingest(spark, records_of(spark, folder), out)


def report(games: DataFrame, name: str) -> DataFrame:
    """One of the eight reports over a snake_case games table."""
    if name == "openings":
        return R.top_openings(games)
    if name == "plies":
        return R.plies_outcomes(games)
    if name in PIECE_OF_REPORT:
        return R.piece_squares(games, PIECE_OF_REPORT[name])
    raise ValueError(f"unknown report {name!r}; expected one of {REPORTS}")


def save_report(spark: SparkSession, df: DataFrame, name: str, out: str) -> DataFrame:
    """Write a report as Parquet (at most eight files) and as one CSV; return it read back."""
    parquet = f"{out}/{name}/parquet"
    W.write_parquet(df, parquet)
    saved = spark.read.parquet(parquet)
    if name == "openings":
        W.write_csv(saved, f"{out}/{name}/csv", order=[F.desc("Total"), F.asc("Opening")], header_names=OPENINGS_CSV_HEADER)
    elif name == "plies":
        W.write_csv(saved, f"{out}/{name}/csv", order=["Plies"])
    else:
        W.write_csv(saved, f"{out}/{name}/csv")
    return saved


def run_reports(spark: SparkSession, folder: str, names=REPORTS, out: str = None) -> DataFrame:
    """Parse the archive once and write the chosen reports; one row per report with its row count.

    Unknown names fail before anything is written. The parsed games table is
    written once to the shared folder and every report reads it from there;
    the landing counts of all six pieces are computed in one pass.
    """
    names = list(names)
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}; expected names from {REPORTS}")
    out = out or storage.output_dir(spark, "all_reports_job", folder)
    games_path = f"{out}/games"
    G.games_from_records(records_of(spark, folder)).write.mode("overwrite").parquet(games_path)
    games = spark.read.parquet(games_path)
    squares = None
    if any(n in PIECE_OF_REPORT for n in names):
        # All six piece reports come from one pass over the moves, saved once.
        R.piece_square_counts(games).write.mode("overwrite").parquet(f"{out}/piece_square_counts")
        squares = spark.read.parquet(f"{out}/piece_square_counts")
    counts = []
    for name in names:
        if name in PIECE_OF_REPORT:
            df = squares.where(F.col("Piece") == PIECE_OF_REPORT[name]).select("Location", "Count")
        else:
            df = report(games, name)
        saved = save_report(spark, df, name, out)
        counts.append((name, saved.count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def report_job(spark: SparkSession, folder: str, name: str, out: str = None) -> DataFrame:
    """Whole job for one report: parse the records, compute the report, save it."""
    out = out or storage.output_dir(spark, f"{name}_report", folder)
    games = G.games_from_records(records_of(spark, folder))
    return save_report(spark, report(games, name), name, out)


def openings_report_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Top ten openings by rating band from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "openings", out)


def plies_report_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Outcomes by game length from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "plies", out)


def kings_squares_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """King landings per square from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "kings", out)


def queens_squares_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Queen landings per square from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "queens", out)


def rooks_squares_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Rook landings per square from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "rooks", out)


def bishops_squares_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Bishop landings per square from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "bishops", out)


def knights_squares_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Knight landings per square from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "knights", out)


def pawns_squares_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Pawn landings per square from export records, saved as Parquet and CSV."""
    return report_job(spark, folder, "pawns", out)


def all_reports_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """All eight reports from one parse; one row per report with the rows it wrote."""
    return run_reports(spark, folder, REPORTS, out)
