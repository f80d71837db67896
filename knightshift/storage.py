"""Where jobs keep their outputs and checkpoints.

The shared folder is the one the cluster names in `spark.checkpoint.dir`.
Only a local-mode session without that setting gets a fresh folder of its
own; on a cluster the setting is required, because a machine-local folder
is not visible to other executors.
"""

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session (from `spark.checkpoint.dir`)."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="knightshift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """Default output folder of a job over the folder `source`, the same one for every run of it."""
    return f"{shared_dir(spark)}/knightshift/{name}/{hashlib.md5(source.rstrip('/').encode()).hexdigest()}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of `name`, under the shared folder."""
    return f"{shared_dir(spark)}/knightshift/{name}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet to a new folder of the shared folder and read back.

    For an intermediate table read several times by one job: it is computed
    once, and a lost executor rereads files instead of recomputing it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class Rounds:
    """Per-round tables of an iterative job, written as Parquet under a new folder of the shared folder.

    Reading each round back from files cuts the plan (every round starts
    from a plain scan) and gives the optimizer real sizes; a checkpointed
    plan would carry the estimated sizes of its origin, which multiply with
    each round of joins. A round's folder is removed once the next round is
    written, so only the latest `keep` rounds stay.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 1):
        self.spark = spark
        self.root = run_dir(spark, name)
        self.count = 0
        self.keep = keep
        self.kept = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{self.count:06d}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)  # stated, so no job looks for it
        self.kept.append(path)
        while len(self.kept) > self.keep:
            _delete(self.spark, self.kept.pop(0))
        self.count += 1
        return saved
