"""Export records written as PGN files, byte for byte."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift import storage


def placed(records: DataFrame) -> DataFrame:
    """`records` with `byte_offset` as it is when each archive holds their values in their old order, with nothing between."""
    before = Window.partitionBy("archive").orderBy("byte_offset", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("byte_offset", F.coalesce(F.sum(F.octet_length("value")).over(before), F.lit(0)).cast("long"))


def write_files(records: DataFrame, out: str) -> None:
    """One UTF-8 file per archive under `out`, with its name and its records' values in order; files of these names are replaced.

    One task writes an archive's file. `records` is read twice, so it should be
    a written table. A file appears under its name only when it is complete.
    """
    spark = records.sparkSession
    # The text writer ends each row with a line feed. Records that end without one are joined to the next ones.
    order = Window.partitionBy("archive").orderBy("byte_offset", "record_id")
    ended = F.coalesce(F.lag(F.col("value").endswith("\n")).over(order), F.lit(True))
    runs = records.withColumn("_ended", ended.cast("int")).withColumn("_run", F.sum("_ended").over(order))
    parts = F.array_sort(F.collect_list(F.struct("byte_offset", "record_id", "value")))
    rows = runs.groupBy("archive", "_run").agg(F.array_join(F.transform(parts, lambda r: r["value"]), "").alias("value"))
    made = storage.run_dir(spark, "pgn_files")
    (
        rows.repartition("archive").sortWithinPartitions("archive", "_run")
        .select("archive", F.regexp_replace("value", r"\n\z", "").alias("value"))
        .write.partitionBy("archive").text(made)
    )
    sizes = {r["archive"]: r["size"] for r in records.groupBy("archive").agg(F.sum(F.octet_length("value")).alias("size")).collect()}
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.fs.Path(out).getFileSystem(conf)
    files.mkdirs(hadoop.fs.Path(out))
    context = hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    replace = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    replace[0] = hadoop.fs.Options.Rename.OVERWRITE
    for part in files.globStatus(hadoop.fs.Path(f"{made}/archive=*/part-*")):
        source = part.getPath()
        archive = unquote(source.getParent().getName().removeprefix("archive="))
        if part.getLen() > sizes[archive]:  # its last record ends without a line feed: copy all but the writer's
            source = hadoop.fs.Path(f"{made}/{archive}")
            whole, cut = files.open(part.getPath()), files.create(source)
            spark.sparkContext._jvm.org.apache.commons.io.IOUtils.copyLarge(whole, cut, 0, sizes[archive])
            whole.close()
            cut.close()
        context.rename(files.makeQualified(source), files.makeQualified(hadoop.fs.Path(out, archive)), replace)
