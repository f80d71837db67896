"""Readers for export records, the games table and raw PGN text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift import schemas

#: What every game of an export file starts with.
EVENT = '[Event "'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Export records (record_id, archive, byte_offset, fetched_at, value), declared schema.

    Parsing a record costs far more than reading it, so a scan that yields
    fewer partitions than the session has cores (a few large row groups) is
    spread by a hash of record_id first. Large inputs already split into many
    partitions and are not shuffled.
    """
    return spread(spark.read.schema(schemas.RECORDS).parquet(path), "record_id")


def spread(df: DataFrame, key: str) -> DataFrame:
    """`df` hash-partitioned on `key` over all cores, if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_archive(spark: SparkSession, paths) -> DataFrame:
    """Splittable scan of PGN text files (plain or compressed), one game per row.

    Every `[Event "` starts a game, also in the middle of a line, where a game
    that was cut off runs into the next. A game never straddles two rows,
    whatever the split size. The result has the export-record columns, with the
    file's name as `archive`. `byte_offset` is where the split that a game
    starts in begins, and `record_id` grows with the games of a split, so the
    two together give a file's order. A file's first row is the text before its
    first game; `without_preambles` drops it.
    """
    raw = spark.read.option("lineSep", EVENT).text(paths)
    return raw.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("_metadata.file_name").alias("archive"),
        F.col("_metadata.file_block_start").alias("byte_offset"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.concat(F.lit(EVENT), F.col("value")).alias("value"),
    )


def without_preambles(scanned: DataFrame) -> DataFrame:
    """Rows of `scan_archive`, or rows parsed from them, without the text before each file's first game.

    Reads `scanned` twice, so it should be a written table.
    """
    place = F.struct("byte_offset", "record_id")
    first = scanned.groupBy("archive").agg(F.min(place).alias("_first"))
    return scanned.join(first, "archive").where(place > F.col("_first")).drop("_first")
