"""Corpus mixing: sample documents so that sources, languages and topics reach target shares of all tokens.

Iterative proportional fitting works on one row per combination of source,
language and topic. It scales the rows' tokens to each dimension's targets in
turn until all of them hold. A combination's scaling is the relative
probability of its documents. The largest becomes 1, unless that would keep too
little of the corpus: then fitting goes on with all probabilities held at 1 or
less, so that other combinations make up for the scarce ones.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightshift import storage

DIMENSIONS = ("source", "lang", "topic")
#: Sweeps that run as one job. Each has three sorts, and a task sets aside memory for all its sorts at once, however few the rows.
JOB_SWEEPS = 2


def tokens() -> Column:
    """Words of a text, parted by white space."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))


def topic() -> Column:
    """What a text is made of, for documents without a topic of their own: table, notes, article or book."""
    n = F.coalesce(F.length("text"), F.lit(0))
    bars = n - F.coalesce(F.length(F.replace("text", F.lit("|"), F.lit(""))), F.lit(0))
    return F.when(bars * 50 > n, "table").when(n < 1000, "notes").when(n < 10000, "article").otherwise("book")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents as one struct column, beside the keys that mixing needs; null and empty keys are one value."""
    own = F.col("topic") if "topic" in docs.columns else topic()
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": own}
    return docs.select(F.struct("*").alias("doc"), *[F.coalesce(c, F.lit("")).alias(k) for k, c in keys.items()],
                       tokens().cast("double").alias("tokens"))


def shares(cells: DataFrame, dim: str, power: float, given: dict[str, float]) -> DataFrame:
    """Per value of a dimension, its target share of all tokens: the `given` one, or its part of the rest by the power rule."""
    spark = cells.sparkSession
    # From an Arrow table, since rows from a list would start Python processes on the executors.
    stated = spark.createDataFrame(pa.table(
        {dim: pa.array(given, type=pa.string()), "stated": pa.array(given.values(), type=pa.float64())}))
    present = cells.groupBy(dim).agg(F.sum("tokens").alias("present")).join(stated, dim, "left")
    unknown = stated.join(present, dim, "left_anti").where("stated > 0").count()
    rest = 1 - sum(given.values())
    if unknown or rest < -1e-9 or min(given.values(), default=0) < 0:
        raise ValueError(f"target shares of {dim} must name values that exist and add up to 1 at most: {given}")
    rule = F.when(F.col("stated").isNull(), F.pow("present", F.lit(power)))
    total = present.agg(F.sum(rule)).first()[0]
    if not total and rest > 1e-9 and present.count():
        raise ValueError(f"target shares of all values of {dim} must add up to 1: {given}")
    return present.select(dim, F.coalesce("stated", rule / (total or 1.0) * max(rest, 0.0)).alias(f"{dim}_share"))


def fitted(cells: DataFrame, amount: float, bounded: bool, tolerance: float, sweeps: int, max_turns: int) -> DataFrame:
    """The cells with weights that add up to `amount` and meet the targets of each dimension.

    If `bounded`, no weight exceeds its cell's tokens: what a full cell lacks
    goes to the others of its row in the next sweep.
    """
    rounds = storage.Rounds(cells.sparkSession, "mixing")
    before = None
    for _ in range(max_turns):
        for done in range(0, sweeps, JOB_SWEEPS):
            # The combinations are few, and in one partition no sweep has to move them.
            cells = cells.repartition(1)
            for dim in DIMENSIONS * min(JOB_SWEEPS, sweeps - done):
                present = F.sum("weight").over(Window.partitionBy(dim))
                weight = F.col("weight") * F.col(f"{dim}_share") * amount / F.greatest(present, F.lit(1e-300))
                cells = cells.withColumn("weight", F.least(weight, F.col("tokens")) if bounded else weight)
            cells = rounds.save(cells)
        # The last dimension fits exactly, so the first one shows what is left.
        off = reached(cells, amount).agg(F.max(F.abs(F.col("share") - F.col("target")))).first()[0] or 0.0
        if off <= tolerance or (before is not None and before - off < tolerance):
            break
        before = off
    return cells


def reached(cells: DataFrame, amount: float | None = None) -> DataFrame:
    """Per dimension and value of fitted cells: its target share of all kept tokens, and the share reached."""
    total = amount or cells.agg(F.sum("weight")).first()[0] or 1.0
    parts = [cells.groupBy(F.lit(dim).alias("dimension"), F.col(dim).alias("value")).agg(
        F.first(f"{dim}_share").alias("target"), (F.sum("weight") / total).alias("share")) for dim in DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mix(docs: DataFrame, power: float = 0.7, targets: dict[str, dict[str, float]] | None = None, tolerance: float = 1e-6,
        sweeps: int = 8, max_turns: int = 12, keep: float = 0.5) -> DataFrame:
    """Per combination of source, lang and topic: tokens, weight (the tokens to keep) and the target shares.

    `targets` gives shares of all tokens for some values of a dimension, as in
    {"source": {"web": 0.2}}. Every other value's target is its share of
    tokens to the given `power`, which lifts small ones; 1 leaves the mix as it
    is. Fitting ends when all shares are within `tolerance` of their targets,
    or come no nearer.

    At least the share `keep` of all tokens is kept. Where that leaves a value
    with fewer tokens than its target needs, all its documents are kept and it
    falls short; `reached` tells by how much. Targets that contradict each
    other (a topic known in one language only) show there too.
    """
    if not 0 <= keep <= 1:
        raise ValueError(f"keep must be a share from 0 to 1: {keep}")
    cells = keyed(docs).groupBy(*DIMENSIONS).agg(F.greatest(F.sum("tokens"), F.lit(1.0)).alias("tokens"))
    cells = storage.materialize(cells, "mixing")
    for dim in DIMENSIONS:
        cells = cells.join(shares(cells, dim, power, (targets or {}).get(dim, {})), dim)
    cells = storage.materialize(cells.withColumn("weight", F.col("tokens")), "mixing")
    cells = fitted(cells, 1.0, False, tolerance, sweeps, max_turns)
    most, weight, tokens = cells.agg(F.max(F.col("weight") / F.col("tokens")), F.sum("weight"), F.sum("tokens")).first()
    if not most:
        return cells
    if weight / most >= keep * tokens:
        return cells.withColumn("weight", F.col("weight") / most)
    start = cells.withColumn("weight", F.least(F.col("weight") * (keep * tokens / weight), F.col("tokens")))
    return fitted(start, keep * tokens, True, tolerance, sweeps, max_turns)


def weighted(docs: DataFrame, seed: int = 13, **fitting) -> DataFrame:
    """Per document: the struct `doc`, source, lang, topic, tokens, probability, and whether it is `kept`.

    A document is kept if a hash of its doc_id and `seed` falls below its
    probability, so a repeated run keeps the same ones. Documents need
    doc_id, text, source and lang; they may bring a topic, and other columns
    stay in `doc`. A null text has no tokens.
    """
    draw = F.pmod(F.xxhash64(F.col("doc.doc_id"), F.lit(seed)), F.lit(2**40)) / F.lit(float(2**40))
    chances = mix(docs, **fitting).select(*DIMENSIONS, F.least(F.col("weight") / F.col("tokens"), F.lit(1.0)).alias("probability"))
    return keyed(docs).join(chances, list(DIMENSIONS)).select(
        "doc", *DIMENSIONS, F.col("tokens").cast("long"), "probability", (draw < F.col("probability")).alias("kept"))
