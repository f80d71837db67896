"""Saved reports as later jobs see them: CSV read back, per-month parts, a month-partitioned games table.

Each function writes under `out` (by default a fresh folder for the run in
the session's shared folder) and returns what it wrote, read back from
storage, so the result shows exactly what a later job would load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightshift import schemas, storage
from knightshift.operators import erasure, export, recap
from knightshift.operators import reports as R
from knightshift.plans.game_reports import games_of, players_of
from knightshift.plans.jobs import OPENINGS_CSV_HEADER, records_of
from knightshift.sources import pgn_files
from knightshift.sources import reports as W

# Columns of the games table that the partitioned write shows back.
PARTITIONED_GAME_COLUMNS = ["site", "month", "white", "black", "result", "opening"]


def month_of_play(utc_date: F.Column) -> F.Column:
    """`yyyy.MM`: the first seven characters of the UTCDate text."""
    return F.substring(utc_date, 1, 7)


def read_saved_report(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """The top-ten openings report written as CSV with a header, read back with its declared schema."""
    out = out or storage.run_dir(spark, "read_saved_report")
    W.write_csv(
        R.top_openings(games_of(spark, folder), 10),
        out,
        order=[F.desc("Total"), F.asc("Opening")],
        header_names=OPENINGS_CSV_HEADER,
    )
    return W.read_csv_report(spark, out, schemas.OPENINGS_REPORT, OPENINGS_CSV_HEADER)


def union_report_parts(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """The outcomes-by-length report of each month, saved one folder per month, read back as one table.

    One aggregate computes every month's report, and the write splits it
    into a `month=yyyy.MM` folder per month. Reading the parent folder
    returns the union of all parts, duplicates kept; month is read as text.
    """
    out = out or storage.run_dir(spark, "union_report_parts")
    games = games_of(spark, folder).withColumn("month", month_of_play(F.col("utc_date")))
    monthly = R.plies_outcomes(games, by=["month"])
    monthly.write.mode("overwrite").partitionBy("month").parquet(out)
    schema = T.StructType(schemas.PLIES_REPORT.fields + [T.StructField("month", T.StringType())])
    parts = W.union_parts(spark, [out], schema)
    return parts.select("month", *schemas.PLIES_REPORT.fieldNames())


def write_games_partitioned(spark: SparkSession, folder: str, out: str = None, files_per_month: int = 8) -> DataFrame:
    """Distinct games written as Parquet partitioned by month of play; the written rows read back.

    The write replaces the whole folder (static overwrite), so a rerun
    leaves exactly one copy of every game. Readers that filter on month
    read only that month's folder. A month's games are gathered in at most
    `files_per_month` tasks, so it gets that many files and not one per task.
    """
    out = out or storage.output_dir(spark, "write_games_partitioned", folder)
    games = games_of(spark, folder).withColumn("month", month_of_play(F.col("utc_date")))
    (
        games.repartition("month", F.pmod(F.xxhash64("site"), F.lit(files_per_month)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(out)
    )
    return read_games_partitioned(spark, out).select(*PARTITIONED_GAME_COLUMNS)


def read_games_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned games folder, with month kept as text (`2024.01`, not a number)."""
    schema = T.StructType(
        [f for f in spark.read.parquet(path).schema.fields if f.name != "month"]
        + [T.StructField("month", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def export_pgn_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """The games table written as PGN text files under `out`, each game whole in one file; earlier files there are replaced.

    Returns each game's site and text.
    """
    out = out or storage.output_dir(spark, "export_pgn_job", folder)
    texts = export.pgn_texts(games_of(spark, folder))
    # The writer ends every row with a line feed, which is the text's own last one.
    texts.select(F.expr("left(pgn, length(pgn) - 1)").alias("value")).write.mode("overwrite").text(out)
    return texts


def year_recap_job(spark: SparkSession, folder: str, out: str = None, year: int = 2024) -> DataFrame:
    """Every player's year in review, saved as JSON under `out`, one object per line; earlier files there are replaced."""
    out = out or storage.output_dir(spark, "year_recap_job", folder)
    report = recap.year_recap(games_of(spark, folder), year)
    report.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return spark.read.schema(report.schema).json(out)


def erase_accounts_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """The export files written anew under `out/files`, without the names of closed accounts; earlier files are replaced.

    Returns the new records, also saved under `out/records`, each with the number of names removed.
    """
    out = out or storage.output_dir(spark, "erase_accounts_job", folder)
    closed = players_of(spark, folder).where("disabled").select(F.col("username").alias("name"))
    records = pgn_files.placed(erasure.without_names(records_of(spark, folder), closed))
    records.select("record_id", "archive", "byte_offset", "value", "names_removed").write.mode("overwrite").parquet(f"{out}/records")
    saved = spark.read.parquet(f"{out}/records")
    pgn_files.write_files(saved, f"{out}/files")
    return saved
