"""Picking documents by their ids without shuffling all texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that ids are hashed to: 8 MB, in which ten million ids leave six of seven others recognizable.
BITS = 2**26


def split(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `rows` whose doc_id is certainly not among the `ids` (doc_id), and all others.

    A join of texts with many ids shuffles every text. Here the ids are marked
    in a bitmap of fixed size, which each task looks at on its own, so that only the
    second part is left for an exact join. It holds every row with one of the
    ids and a few more. A null doc_id can be in either part.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = (
        ids.select(bucket.alias("_bucket"), position.alias("_position")).repartition("_bucket")
        .groupBy("_bucket").agg(F.bitmap_construct_agg("_position").alias("_bitmap"))
    )
    byte = F.conv(F.hex(F.substring("_bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (bucket == F.col("_bucket")) & (F.getbit(byte, (position % 8).cast("int")) == 1)
    return rows.join(F.broadcast(marks), marked, "anti"), rows.join(F.broadcast(marks), marked, "semi")
