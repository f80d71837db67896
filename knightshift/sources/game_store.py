"""A games table kept up to date from batches of export records.

Each batch of records is parsed and written once, as its own Parquet folder
(a part) named by the caller's batch id. A part counts only once Spark has
committed it, which it marks with a `_SUCCESS` file at the end of the job;
a part cut short by a failure is simply written again by the next run of the
same batch, and a committed batch is skipped. That makes every batch
idempotent and the commit of a batch atomic.

The table is the newest valid record of each site over all committed parts
(latest fetched_at, then largest record_id). Taking a maximum does not
depend on the order or grouping of batches, nor on a batch being applied
twice, so a table grown from any sequence of batches, with restarts in
between, equals one ingest of all the records. Reading it is one shuffle on
site, the same as a full ingest.

Many small parts are slow to read, so they can be folded into a snapshot, the
newest record of each site so far. Parts are never changed by that. Readers
turn to a snapshot once its `_SUCCESS` file is there, and read only the parts
that it does not hold on top of it. Since it keeps each record's fetch time and
id, a late record still replaces older ones only.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knightshift import schemas
from knightshift.operators import games as G

# Columns kept for every parsed record in a part; `value`, the record's text, only for invalid ones.
PART_COLUMNS = (
    ["record_id", "archive", "byte_offset", "fetched_at"]
    + schemas.GAME_COLUMNS
    + ["movetext_result", "valid", "reasons", "value"]
)
# What the quarantine holds besides the reasons, so that a record can be repaired and delivered again.
ORIGINAL = ("byte_offset", "value")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to `path` finished (its `_SUCCESS` marker exists)."""
    fs, p = _hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed_folders(spark: SparkSession, root: str) -> list:
    """Sub-folders of `root` whose Spark write finished, sorted by name."""
    fs, p = _hadoop_path(spark, f"{root}/*/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(p) or [])


def parsed_part(records: DataFrame) -> DataFrame:
    """The rows of a part from export records."""
    parsed = G.parse_records(records.select(*schemas.RECORDS.fieldNames(), F.col("value").alias("_original")))
    return parsed.withColumn("value", F.when(~F.col("valid"), F.col("_original"))).select(*PART_COLUMNS)


@cache
def part_schema(spark: SparkSession) -> StructType:
    """Schema of a part; worked out once per session, since it takes planning a whole parse."""
    empty = spark.createDataFrame([], schemas.RECORDS)
    return parsed_part(empty).schema


class GameStore:
    """Games table grown from batches of export records under the folder `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def part_path(self, batch_id: str) -> str:
        return f"{self.root}/parts/batch={batch_id}"

    def has_batch(self, batch_id: str) -> bool:
        return is_committed(self.spark, self.part_path(batch_id))

    def commit(self, batch_id: str, records: DataFrame) -> bool:
        """Parse and write one batch of records; False if that batch was already committed.

        Every delivered row is kept in the part, valid or not, so audits can
        count deliveries; the games table reads only valid rows. Invalid
        records are also written to the quarantine, also when a run stopped
        between the two writes is repeated.
        """
        new = not self.has_batch(batch_id)
        if new:
            parsed_part(records).write.mode("overwrite").parquet(self.part_path(batch_id))
        held = f"{self.root}/quarantine/batch={batch_id}"
        if not is_committed(self.spark, held):
            bad = G.quarantine(self.parts([batch_id]), ORIGINAL)
            if known := committed_folders(self.spark, f"{self.root}/quarantine"):
                bad = bad.join(self.spark.read.parquet(*known).select("record_id"), "record_id", "left_anti")
            bad.write.mode("overwrite").parquet(held)
        return new

    def add_new(self, records: DataFrame) -> bool:
        """Commit the records whose record_id no part holds yet as one more batch; False if there are none."""
        fresh = records.join(self.parts().select("record_id").distinct(), "record_id", "left_anti")
        if fresh.isEmpty():
            return False
        return self.commit(f"{len(self.batch_ids()):08d}-merge", fresh)

    def has_any(self) -> bool:
        return bool(committed_folders(self.spark, f"{self.root}/parts"))

    def batch_ids(self) -> list:
        """Ids of the committed batches, in name order."""
        paths = committed_folders(self.spark, f"{self.root}/parts")
        return [p.rstrip("/").rsplit("batch=", 1)[1] for p in paths]

    def parts(self, batch_ids=None) -> DataFrame:
        """Every parsed row of the committed parts (of `batch_ids` only, if given)."""
        ids = self.batch_ids() if batch_ids is None else [b for b in batch_ids if self.has_batch(b)]
        schema = part_schema(self.spark)
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.part_path(b) for b in ids])

    def snapshot(self) -> tuple:
        """The latest snapshot and the set of batches in it; (None, empty) if there is none."""
        done = committed_folders(self.spark, f"{self.root}/snapshots")
        if not done:
            return None, set()
        folded = self.spark.read.parquet(f"{self.root}/folded/{done[-1].rsplit('/', 1)[1]}")
        return self.spark.read.schema(part_schema(self.spark)).parquet(done[-1]), {r["batch"] for r in folded.collect()}

    def compact(self) -> None:
        """Fold all committed batches into one new snapshot; a run cut short leaves the earlier one in use."""
        ids = self.batch_ids()
        if not ids or self.snapshot()[1] == set(ids):
            return
        name = f"{len(committed_folders(self.spark, f'{self.root}/snapshots')):08d}"
        folded = self.spark.createDataFrame([(b,) for b in ids], "batch string")
        folded.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/folded/{name}")
        self.newest(ids).write.mode("overwrite").parquet(f"{self.root}/snapshots/{name}")

    def newest(self, batch_ids=None, only: DataFrame = None) -> DataFrame:
        """The newest valid record of each site among the batches (all by default), of the sites in `only` if given."""
        ids = self.batch_ids() if batch_ids is None else batch_ids
        snapshot, folded = self.snapshot()
        if snapshot is None or not folded <= set(ids):
            snapshot, folded = None, set()
        parts = self.parts([b for b in ids if b not in folded])
        rows = parts if snapshot is None else snapshot.unionByName(parts)
        if only is not None:
            rows = rows.join(only.select("site"), "site", "left_semi")
        # A snapshot has one row per site already.
        return rows if snapshot is not None and folded == set(ids) else G.latest_per_site(rows)

    def changes(self, batch_id: str, earlier: list) -> DataFrame:
        """The games that a batch puts into the table of the `earlier` batches, each beside the game that it replaces.

        Columns are those of the games table, and once more with `old_` before
        their names for the replaced game, NULL if there is none.
        """
        rows = self.parts([batch_id])
        batch = G.latest_per_site(rows)
        old = self.newest(earlier, only=rows.where("valid")) if earlier else batch.limit(0)
        order = ["fetched_at", "record_id"]
        old = old.select(*[F.col(c).alias(f"old_{c}") for c in [*schemas.GAME_COLUMNS, *order]])
        later = F.col("old_site").isNull() | (F.struct(*order) > F.struct(*[F.col(f"old_{c}").alias(c) for c in order]))
        paired = batch.join(old, F.col("site") == F.col("old_site"), "left").where(later)
        return paired.select(*schemas.GAME_COLUMNS, *[f"old_{c}" for c in schemas.GAME_COLUMNS])

    def games(self) -> DataFrame:
        """The games table (snake_case columns), one row per site."""
        return self.newest().select(*schemas.GAME_COLUMNS)

    def games_pgn(self) -> DataFrame:
        """The games table with PGN tag names as columns."""
        return G.to_pgn_columns(self.games())

    def quarantine(self) -> DataFrame:
        """The written quarantine: invalid records, each once, with the rules they break and their untouched text."""
        known = committed_folders(self.spark, f"{self.root}/quarantine")
        return self.spark.read.parquet(*known) if known else G.quarantine(self.parts(), ORIGINAL)
