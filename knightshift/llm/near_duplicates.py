"""Near-duplicate documents: groups linked by word shingles of a given Jaccard similarity.

Every document gets one MinHash slot per bin of a single hash of its shingles
(one-permutation hashing); an empty bin copies a filled one, chosen by a hash
of its own (optimal densification). Documents that agree on a band of slots
share a bucket. A bucket proposes a star: its members paired with one hub, the
one that shares most with others, so pairs grow with the members and not with
their square. Set sizes and a few
bits of every slot rule out pairs that are far from similar; the others are
confirmed on the full shingle sets.

Stars join the large groups cheaply, but two similar texts may share their
buckets only with unlike ones. So the documents of buckets that still hold
several groups are compared by a prefix filter, which misses no pair: with every
set ordered from its rarest shingle on, similar sets have one in common early.

Documents with equal shingle sets are one class and take part as one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.llm import subsets
from knightshift.llm.text import per_row, shingles
from knightshift.operators.graph import connected_components

#: With 32 bands of 4 slots a pair of similarity 0.75 misses every bucket about 5 times in a million.
BANDS, BAND_SLOTS = 32, 4
BINS = BANDS * BAND_SLOTS
#: A sketch has two bits of every slot. Sets smaller than this fill too few bins for a sketch to tell much.
SKETCH_WORDS, SKETCHED = BINS * 2 // 64, 32
#: Bins that an empty bin looks at, in order, until one is filled.
DETOURS = np.random.default_rng(5).integers(0, BINS, (BINS, 64 * BINS), dtype=np.int16)

#: Counters for how common shingles are; those that share one count together, which only makes the order less sharp.
COUNTERS = 2**22
#: Counters that a task hands on at once.
COUNTER_ROWS = 2**16


def slots(hashes: np.ndarray) -> np.ndarray:
    """Smallest hash per bin, empty bins filled from others; `hashes` are sorted and not empty."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    smallest = np.zeros(BINS, dtype=np.uint64)
    smallest[filled] = hashes[first]
    full = np.zeros(BINS, dtype=bool)
    full[filled] = True
    source = np.arange(BINS)
    if len(filled) == 1:
        return smallest[np.full(BINS, filled[0])]
    empty = np.flatnonzero(~full)
    for step in range(DETOURS.shape[1]):
        if not len(empty):
            break
        source[empty] = DETOURS[empty, step]
        empty = empty[~full[source[empty]]]
    source[empty] = filled[0]
    return smallest[source]


def bands(found: np.ndarray) -> list[int]:
    """One 64-bit bucket key per band of the slots `found`."""
    rows = found.reshape(BANDS, BAND_SLOTS)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(rows)]


def sketch(found: np.ndarray) -> list[int]:
    """The two lowest bits of every slot, as 64-bit words."""
    bits = (found[:, None] >> np.arange(2, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def may_be_similar(percent: int) -> Column:
    """Whether a member and its hub can reach `percent`: exact for the sizes, within five deviations for the sketches.

    A slot differs with a chance of 1 - similarity, and then each of its two
    bits differs with a chance of a half.
    """
    n, hub_n = F.col("n_shingles"), F.col("hub_n")
    unlike = 1 - percent / 100
    limit = BINS * unlike + 5 * math.sqrt(BINS * (1.5 * unlike - unlike**2))
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("hub_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (F.least(n, hub_n) * 100 >= F.greatest(n, hub_n) * percent) & (
        (F.least(n, hub_n) < SKETCHED) | (differing <= limit))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_hash (null without words), bands and sketch."""
    def rows(batch: dict) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingles(text, size)
            if len(found):
                signature = slots(found)
                yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), bands(signature), sketch(signature)
            else:
                yield doc_id, 0, None, [], []

    schema = pa.schema({"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_hash": pa.binary(),
                        "bands": pa.list_(pa.int64()), "sketch": pa.list_(pa.int64())})
    return per_row(docs.select(F.col("doc_id").cast("long"), "text"), rows, schema,
                   "doc_id long, n_shingles long, set_hash binary, bands array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    def rows(batch: dict) -> Iterator[tuple]:
        last, left = None, None
        for src, dst, a, b in zip(batch["src"], batch["dst"], batch["src_text"], batch["dst_text"], strict=True):
            if src != last:
                last, left = src, shingles(a, size)
            right = shingles(b, size)
            # The larger set bounds the union from below, which spares many pairs the comparison.
            if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
                continue
            both = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * both >= percent * (len(left) + len(right) - both):
                yield src, dst

    full = (
        pairs.join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("dst_text")), "dst")
        .join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("src_text")), "src")
        .select("src", "dst", "src_text", "dst_text")
    )
    return per_row(full, rows, pa.schema({"src": pa.int64(), "dst": pa.int64()}), "src long, dst long")


def commonness(texts: DataFrame, size: int) -> np.ndarray:
    """Per counter, how often its shingles occur in `texts`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(found, counter(shingles(text.as_py(), size)), 1)
        for start in range(0, COUNTERS, COUNTER_ROWS):
            part = found[start:start + COUNTER_ROWS]
            at = np.flatnonzero(part)
            yield pa.record_batch({"at": at + start, "n": part[at].astype(np.int64)})

    # A task has each counter once, so there is nothing to add up before the counters are dealt out.
    counted = texts.select("text").mapInArrow(run, "at long, n long").repartition("at")
    table = counted.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, dtype=np.uint32)
    total[table["at"].to_numpy()] = table["n"].to_numpy()
    return total


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text (doc_id, label, text) and early shingle: doc_id, label, n, shingle and its place `at` from the rarest on.

    Early are those that can be the first one in common with a set of
    similarity `percent`; shingles of a single text are left out.
    """
    common = commonness(texts, size)

    def rows(batch: dict) -> Iterator[tuple]:
        for doc_id, label, text in zip(batch["doc_id"], batch["label"], batch["text"], strict=True):
            found = shingles(text, size)
            often = common[counter(found)]
            early = np.lexsort((found, often))[:len(found) * (100 - percent) // 100 + 1]
            at = np.flatnonzero(often[early] > 1)
            yield doc_id, label, len(found), found[early[at]].view(np.int64).tolist(), at.tolist()

    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int64(), "n": pa.int64(),
                        "shingle": pa.list_(pa.int64()), "at": pa.list_(pa.int64())})
    listed = per_row(texts.select("doc_id", "label", "text"), rows, schema,
                     "doc_id long, label long, n long, shingle array<long>, at array<long>")
    return listed.select("doc_id", "label", "n", F.inline(F.arrays_zip("shingle", "at")))


def remaining(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (src, dst) of differently labelled texts that can reach `percent`, from their `rare_shingles`."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in ("label", "doc_id", "n", "at")])

    # The smaller set of a pair has the first common shingle even earlier, so what most texts share seldom counts.
    small = side(rare.where((F.col("n") - F.col("at")) * (100 + percent) >= F.col("n") * 2 * percent), "small")
    large = side(rare, "large")
    # Labels meet before their texts do: a large group is never paired with itself, and only if some of their texts can match.
    def bounds(rows: DataFrame, name: str) -> DataFrame:
        n = F.col(f"{name}_n")
        return rows.groupBy("shingle", f"{name}_label").agg(
            F.min(n).alias(f"{name}_least"), F.max(n).alias(f"{name}_most"), F.max(n - F.col(f"{name}_at")).alias(f"{name}_left"))

    both = (F.col("small_least") + F.col("large_least")) * percent
    meeting = bounds(small, "small").join(bounds(large, "large"), "shingle").where(
        (F.col("small_label") != F.col("large_label"))
        & (F.col("small_least") <= F.col("large_most")) & (F.col("small_most") * 100 >= F.col("large_least") * percent)
        & (F.least("small_left", "large_left") * (100 + percent) >= both)
    ).select("shingle", "small_label", "large_label", "large_least", "large_most", "large_left")
    n, m = F.col("small_n"), F.col("large_n")
    left = F.least(n - F.col("small_at"), m - F.col("large_at"))
    # Then each text of the one group has to be able to match the other group.
    able = (n <= F.col("large_most")) & (n * 100 >= F.col("large_least") * percent) & (
        F.least(n - F.col("small_at"), "large_left") * (100 + percent) >= (n + F.col("large_least")) * percent)
    return (
        meeting.join(small, ["shingle", "small_label"]).where(able).join(large, ["shingle", "large_label"])
        .where((n <= m) & (n * 100 >= m * percent) & (left * (100 + percent) >= (n + m) * percent))
        .select(F.greatest("small_doc_id", "large_doc_id").alias("src"), F.least("small_doc_id", "large_doc_id").alias("dst"))
        .distinct()
    )


def groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if 100 * |shared shingles| >= `percent` * |all
    shingles|. component_id is the smallest doc_id reachable over links, and
    `kept` marks that document. A null, empty or blank text has no shingles
    and is linked with nothing; one shorter than `size` words is one shingle.
    Other columns are ignored; doc_id must be unique and not null.
    """
    signed = storage.materialize(signatures(docs, size), "near_duplicates")
    classes = signed.where(F.col("set_hash").isNotNull()).groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    classes = storage.materialize(classes, "near_duplicates")
    members = (
        signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("bucket"))
    )
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # Texts with the fewest changes of their own share the fullest buckets.
    central = F.sum("n").over(Window.partitionBy("doc_id"))
    members = storage.materialize(
        members.join(shared, "bucket").withColumn("central", central).drop("n"), "near_duplicates")
    outlines = storage.materialize(
        signed.select("doc_id", "n_shingles", "sketch").join(members.select("doc_id").distinct(), "doc_id", "semi"), "near_duplicates")
    hub_outlines = outlines.toDF("hub", "hub_n", "hub_sketch")
    _, candidates = subsets.split(docs.select(F.col("doc_id").cast("long"), "text"), outlines)
    texts = storage.materialize(candidates.join(outlines, "doc_id", "semi"), "near_duplicates")

    def joined(pairs: DataFrame, labels: DataFrame | None) -> DataFrame | None:
        """The labels after the links among `pairs`."""
        new = storage.materialize(confirmed(pairs, texts, size, percent), "near_duplicates")
        if new.isEmpty():
            return labels
        if labels is None:
            return connected_components(new, "near_duplicates")
        # Only groups that the new links join are looked at again.
        for end in ("src", "dst"):
            new = new.join(labels.toDF(end, "group"), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
        merged = connected_components(new, "near_duplicates")
        return labels.join(merged.toDF("component", "low"), "component", "left").select(
            "node", F.coalesce("low", "component").alias("component")
        ).unionByName(merged.join(labels, "node", "left_anti"))

    order = Window.partitionBy("bucket").orderBy(F.col("central").desc(), "doc_id")
    hubs = members.withColumn("place", F.row_number().over(order)).where("place = 1").select("bucket", F.col("doc_id").alias("hub"))
    pairs = (
        members.join(hubs, "bucket").where("doc_id != hub")
        .select(F.greatest("hub", "doc_id").alias("hub"), F.least("hub", "doc_id").alias("doc_id")).distinct()
        .join(outlines, "doc_id").join(hub_outlines, "hub").where(may_be_similar(percent))
        .select(F.col("hub").alias("src"), F.col("doc_id").alias("dst"))
    )
    labels = joined(pairs, None)
    named = members.withColumn("label", F.col("doc_id")) if labels is None else members.join(
        labels.toDF("doc_id", "component"), "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id"))
    mixed = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    unsettled = storage.materialize(
        texts.join(named.join(mixed.select("bucket"), "bucket").select("doc_id", "label").distinct(), "doc_id"), "near_duplicates")
    rare = storage.materialize(rare_shingles(unsettled, size, percent), "near_duplicates")
    labels = joined(remaining(rare, percent), labels)

    first = classes if labels is None else classes.join(
        labels.withColumnRenamed("node", "first_id"), "first_id", "left"
    ).select("set_hash", F.coalesce("component", "first_id").alias("first_id"))
    component = F.coalesce("first_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_hash").join(first, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
