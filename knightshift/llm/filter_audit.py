"""What each quality filter removes, alone and behind the others, kept current while documents stream in.

A filter's effect depends on what ran before it, so documents are counted by
their mask: the set of filters that they fail. The masks of a part of the
corpus answer every order of the filters.

The filter for copies needs the whole table: a document fails it if an equal
text has a smaller id. Documents come in micro-batches. Each one counts as a
copy at first; a text's smallest id so far is then counted as an original.
The smallest ids are kept by text, and when a smaller one arrives later, the
earlier original's mask is taken back and counted again as a copy.
"""

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.sources.game_store import committed_folders, is_folder

#: Per filter, when a document fails it; `measured` lists the columns that conditions can use.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "text RLIKE '[#$%&*|]'",
}
COUNTED = "part string, mask int, quality int, toxic int"
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def measured(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, lang, text) with n_words, n_distinct, n_capitals and n_chars of the text; words are parted by ASCII white space."""
    text = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    return words.select(
        "doc_id", "lang", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"), F.length("text").alias("n_chars"))


def masks(docs: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Per document: key (of equal texts), doc_id, part, mask, quality and toxic."""
    failed = sum((F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    own = measured(docs).select(
        F.unhex(F.sha2("text", 256)).alias("key"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.cast("int").alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"), F.max("toxic").cast("int").alias("toxic"))
    return own.join(marks, "doc_id", "left").select("key", "doc_id", "part", "mask", "quality", "toxic")


class Audit:
    """Running counts of masks per part, under the folder `root`.

    Each batch writes the texts' new smallest ids and its changes of the
    counts under its number. A batch that is repeated after a failure reads
    only what earlier numbers wrote and replaces its own files, so nothing
    counts twice.
    """

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame, filters: dict[str, str]):
        self.spark, self.root, self.labels, self.filters = spark, root.rstrip("/"), labels, filters
        self.copy = 1 << len(filters)

    def written(self, kind: str, before: int | None = None) -> DataFrame | None:
        folders = [f for f in committed_folders(self.spark, f"{self.root}/{kind}")
                   if before is None or int(f.rsplit("-", 1)[1]) < before]
        return self.spark.read.parquet(*folders) if folders else None

    def save(self, df: DataFrame, kind: str, number: int) -> DataFrame:
        path = f"{self.root}/{kind}/batch-{number:09d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def add(self, batch: DataFrame, number: int) -> None:
        """Count one more batch of documents."""
        rows = self.save(masks(batch, self.labels, self.filters), "masks", number)
        fields = ["doc_id", "part", "mask", "quality", "toxic"]
        first = rows.groupBy("key").agg(F.min(F.struct(*fields)).alias("new"))
        known = self.written("originals", before=number)
        if known is None:
            met = first.withColumn("old", F.lit(None).cast(first.schema["new"].dataType))
        else:
            known = known.join(first.select("key"), "key", "semi").groupBy("key").agg(F.min(F.struct(*fields)).alias("old"))
            met = first.join(known, "key", "left")
        changed = met.where(F.col("old").isNull() | (F.col("new.doc_id") < F.col("old.doc_id")))
        changed = self.save(changed.select("key", "new.*", "old"), "originals", number)

        def counted(df: DataFrame, prefix: str, copy: bool, sign: int) -> DataFrame:
            mask = F.col(f"{prefix}mask") + (self.copy if copy else 0)
            return df.select(*[F.col(f"{prefix}{c}").alias(c) for c in ("part", "quality", "toxic")], mask.alias("mask"), F.lit(sign).alias("n"))

        replaced = changed.where(F.col("old").isNotNull())
        changes = (
            counted(rows, "", True, 1)
            .unionByName(counted(changed, "", True, -1)).unionByName(counted(changed, "", False, 1))
            .unionByName(counted(replaced, "old.", False, -1)).unionByName(counted(replaced, "old.", True, 1))
        )
        self.save(changes.groupBy("part", "mask", "quality", "toxic").agg(F.sum("n").alias("n")), "changes", number)

    def counts(self) -> DataFrame:
        """How many documents of each part have each mask and labels."""
        changes = self.written("changes")
        if changes is None:
            return self.spark.createDataFrame([], f"{COUNTED}, n long")
        return changes.groupBy("part", "mask", "quality", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


def effects(counts: DataFrame, names: str) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there. `names` has a letter per bit of the masks."""
    def report(pdf: pd.DataFrame) -> pd.DataFrame:
        mask, n = pdf["mask"].to_numpy(), pdf["n"].to_numpy()
        labelled = {"good_lost": n * (pdf["quality"] == 1).to_numpy(), "toxic_lost": n * (pdf["toxic"] == 1).to_numpy()}
        orders = list(permutations(range(len(names))))
        # Each of the filters that a document fails comes first of them in an equal number of orders.
        turns = n * len(orders) // np.maximum(np.bitwise_count(mask), 1)
        rows = []
        for order in orders:
            earlier = 0
            for step, bit in enumerate(order, 1):
                own, gone = mask >> bit & 1 == 1, mask & earlier != 0
                removed = own & ~gone
                earlier |= 1 << bit
                rows.append({
                    "part": pdf["part"].iloc[0], "filter_order": "".join(names[b] for b in order), "step": step,
                    "kept": n[mask & earlier == 0].sum(), "removed": n[removed].sum(), "redundant": n[own & gone].sum(),
                    "unique_fails": n[mask == 1 << bit].sum(), **{k: v[removed].sum() for k, v in labelled.items()},
                    "shapley": turns[own].sum(),
                })
        return pd.DataFrame(rows)

    # A part has at most one row for each mask and labels, however many documents it has.
    return counts.groupBy("part").applyInPandas(report, RESULT)


def audited(spark: SparkSession, path: str, labels: DataFrame, filters: dict[str, str] = FILTERS, copies: str = "E",
            batches: int = 4, root: str | None = None) -> DataFrame:
    """The effect of every filter in every order, over all documents (doc_id, lang, text) of the Parquet table `path`.

    Result: part, filter_order, step, and the numbers of documents kept after
    the step; removed by it; redundant, which fail its filter but were removed
    earlier; unique_fails, which fail no other filter; good_lost and
    toxic_lost among the removed ones; and shapley, what the filter removes
    over all orders together. Parts are the languages, null and empty as one.
    A null text is an empty one. Where labels are missing or null, a document
    counts as neither good nor toxic. doc_id must be unique and not null.
    Other columns are ignored; an empty table gives an empty result.

    The table's files are read in about so many `batches`. With a lasting
    `root`, a later call reads only files that are new since.
    """
    root = root or storage.run_dir(spark, "filter_audit")
    audit = Audit(spark, root, labels, filters)
    table = spark.read.parquet(path)
    files = -(-len(table.inputFiles()) // batches) or 1
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files)
    # A stream reads folders only, so a table in a single file is picked from its folder.
    stream = reader.parquet(path) if is_folder(spark, path) else reader.option("pathGlobFilter", name).parquet(folder)
    stream.select("doc_id", "lang", "text").writeStream.foreachBatch(audit.add).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return effects(audit.counts(), "".join(filters) + copies)
