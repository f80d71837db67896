"""Structured Streaming ingest of export records into the games table.

Records arrive as Parquet files in a folder. Each micro-batch is committed
to a `GameStore` under its batch id, so a batch replayed after a restart
(Spark replays the last uncommitted batch with the same id and the same
files) is skipped or rewritten, never added twice. The stream's checkpoint
records which files were read; the store records which batches landed.

Reports derived from the games table can be refreshed after every batch
with `after_batch`; they read the store, so they too are the same whatever
the batch sizes and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from knightshift import schemas
from knightshift.sources.game_store import GameStore


def record_stream(
    spark: SparkSession, source: str, files_per_batch: int = None, pattern: str = None
) -> DataFrame:
    """Export records read as a stream from the Parquet files of the folder `source`, declared schema.

    `pattern` restricts the files read by name (such as `pgn_records.parquet`).
    """
    reader = spark.readStream.schema(schemas.RECORDS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def store_batch_id(committed: list, query_id: str, number: int) -> str:
    """Name of a stream's batch in the store; names sort in the order of their commits.

    A stream keeps its query id in the checkpoint. If that is lost, batch
    numbers start again at 0 under a new id, so they never meet old names.
    """
    stream = query_id.replace("-", "")
    own = [b for b in committed if f"-{stream}-" in b]
    start = own[0].split("-")[0] if own else f"{len(committed):08d}"
    return f"{start}-{stream}-{number:012d}"


def start_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_batch: int = None,
    after_batch=None,
    available_now: bool = True,
    pattern: str = None,
):
    """Start the ingest stream from `source` into the store at `root`; returns the StreamingQuery.

    `root/checkpoint` holds the stream's progress. `after_batch(store,
    batch_id)` runs after each committed batch. With `available_now`, the
    query reads what is there and stops; otherwise it keeps running.
    """
    store = GameStore(spark, root)

    def handle(batch: DataFrame, number: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = store_batch_id(store.batch_ids(), query_id, number)
        store.commit(batch_id, batch)
        if after_batch is not None:
            after_batch(store, batch_id)

    writer = (
        record_stream(spark, source, files_per_batch, pattern)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest(
    spark: SparkSession, source: str, root: str, files_per_batch: int = None, after_batch=None, pattern: str = None
) -> GameStore:
    """Read everything now in `source` into the store at `root` and wait until done."""
    query = start_ingest(spark, source, root, files_per_batch, after_batch, True, pattern)
    query.awaitTermination()
    return GameStore(spark, root)
