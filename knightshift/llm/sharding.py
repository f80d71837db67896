"""Shards of near-equal bytes from indivisible groups, by Karmarkar-Karp differencing.

Differencing starts with one partial partition per group and keeps merging
the two whose shard sizes differ most, the largest shard of one with the
smallest of the other. The few groups that make up a noticeable part of a
shard are divided first. All others are dealt to buckets that one task can
hold, and each bucket is divided so that it also evens out its part of what
the large groups left uneven.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift import storage

#: Groups above this part of a shard are large; there can be at most so many of them per shard.
LARGE = 1024


def difference(sizes: np.ndarray) -> np.ndarray:
    """Shard of every entry of `sizes` (items x shards): partial partitions are merged until one is left."""
    count, shards = sizes.shape
    order = np.argsort(-sizes, axis=1, kind="stable")
    ranked = np.take_along_axis(sizes, order, axis=1)
    heap = [(int(r[-1] - r[0]), i) for i, r in enumerate(ranked)]  # smallest first: minus the spread
    heapq.heapify(heap)
    nodes: list = list(ranked)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = nodes[a] + nodes[b][::-1]
        place = np.argsort(-total, kind="stable")
        merges.append((a, b, place))
        nodes[a], nodes[b] = None, None
        nodes.append(total := total[place])
        heapq.heappush(heap, (int(total[-1] - total[0]), len(nodes) - 1))
    # Back from the last merge: where each rank of a node ended up.
    final: list = [None] * len(nodes)
    final[-1] = np.arange(shards)
    for node, (a, b, place) in zip(range(len(nodes) - 1, count - 1, -1), reversed(merges), strict=True):
        back = np.empty(shards, dtype=np.int64)
        back[place] = final[node]
        final[a], final[b], final[node] = back, back[::-1], None
    out = np.empty((count, shards), dtype=np.int64)
    np.put_along_axis(out, order, np.stack(final[:count]), axis=1)
    return out


def balanced(docs: DataFrame, shards: int = 40, overhead: int = 16, bucket_rows: int = 16384) -> DataFrame:
    """Per document (doc_id, text): doc_id, size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus `overhead`; shards end up with
    near-equal sums of it. Documents of equal text (null is a text of its
    own) always stay in one shard, so one with a group larger than the mean
    shard is larger too, and the others even out the rest. Slots number a
    shard's documents from 0 without gaps. Other columns are ignored; repeated
    doc_ids are separate rows.
    """
    binary = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = storage.materialize(docs.select(
        "doc_id", (F.octet_length(binary) + overhead).cast("long").alias("size"), F.crc32(binary).alias("text_crc32"),
        F.xxhash64("text", F.lit(1)).alias("text_hash"),
    ), "sharding")
    key = ["text_hash", "text_crc32", "size"]
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = -(-count // bucket_rows) or 1
    groups = storage.materialize(rows.groupBy(*key).agg(F.sum("size").alias("bytes")), "sharding")

    is_large = F.col("bytes") * LARGE * shards > total
    large = groups.where(is_large).toPandas()
    sizes = np.zeros((len(large) + 1, shards), dtype=np.int64)
    sizes[1:, 0] = large["bytes"]
    large["shard"] = difference(sizes)[1:, 0]
    filled = np.bincount(large["shard"], weights=large["bytes"], minlength=shards).astype(np.int64)

    def divide(pdf: pd.DataFrame) -> pd.DataFrame:
        # Which shard is named first varies, so that what is left uneven does not add up.
        names = np.random.default_rng(int(pdf["bucket"].iloc[0])).permutation(shards)
        sizes = np.zeros((len(pdf) + 1, shards), dtype=np.int64)
        sizes[0], sizes[1:, 0] = filled[names] // buckets, pdf["bytes"]
        place = difference(sizes)
        shard = np.empty(shards, dtype=np.int64)
        shard[place[0]] = names
        return pdf[key].assign(shard=shard[place[1:, 0]])

    kinds = "text_hash long, text_crc32 long, size long, shard int"
    small = (
        groups.where(~is_large).withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
        .groupBy("bucket").applyInPandas(divide, kinds)
    )
    # Rows of large groups stay where they are: these groups are few, at most LARGE a shard.
    large = F.broadcast(docs.sparkSession.createDataFrame(large[[*key, "shard"]], kinds))
    placed = rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))
    placed = storage.materialize(placed.select(
        "doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("part")), "sharding")
    # Documents are numbered within a part of their shard, after all documents of the parts before it.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return placed.withColumn("number", number).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
