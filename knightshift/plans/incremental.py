"""Incremental ingest: merge newly fetched export records into an existing games table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.plans.jobs import records_of
from knightshift.sources.game_store import GameStore

# Records fetched before this instant form the existing table; the rest are the new batch.
DEFAULT_CUTOFF = datetime.datetime(2024, 7, 1, tzinfo=datetime.UTC)


def merge_batches(store: GameStore, records: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Add the records fetched before `cutoff` to the store, then the rest as a new batch.

    Only records that the store does not hold yet are added, so a rerun
    changes nothing, a run restarted after a failure does what is left, and
    records that arrive between two runs are merged by the second one.
    Returns the merged games table with PGN column names.
    """
    stamp = F.lit(cutoff).cast("timestamp")
    store.add_new(records.where(F.col("fetched_at") < stamp))
    store.add_new(records.where((F.col("fetched_at") >= stamp) | F.col("fetched_at").isNull()))
    return store.games_pgn()


def incremental_archive_ingest(
    spark: SparkSession, folder: str, out: str = None, cutoff: datetime.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Games table after merging the records fetched from `cutoff` on into the table built before it."""
    out = out or storage.output_dir(spark, "incremental_archive_ingest", folder)
    return merge_batches(GameStore(spark, out), records_of(spark, folder), cutoff)
