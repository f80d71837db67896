"""Estimates and samples over the games table: distinct opponents, rating quantiles,
frequent opening lines and a per-speed random sample.

The estimators are Spark's mergeable aggregates (HyperLogLog and the
Greenwald-Khanna quantile summary): each map task builds a fixed-size
summary per group and only summaries cross the shuffle, so a group holding
a large share of all games costs no more than any other.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift.functions import pgn
from knightshift.operators import players as P

# Log of the distinct-count sketch's size: 2**13 registers err by about 1%. A player with
# few opponents keeps a short list instead.
DISTINCT_LOG_SIZE = 13
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Lines that the summary of frequent ones can hold.
TRACKED = 2**17


def distinct_opponents(games: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Per player name: estimated number of different opponent names."""
    return (
        P.sides(games)
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("opponent", log_size)).alias("opponents_est"))
    )


def rating_quantiles_by_opening(games: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per opening: rated games and the 10th, 50th and 90th percentile of their mean rating."""
    elo = (F.col("white_elo") + F.col("black_elo")) / F.lit(2.0)
    rated = games.where(
        F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull() & F.col("opening").isNotNull()
    ).select("opening", elo.alias("elo"))
    q = F.percentile_approx("elo", [0.1, 0.5, 0.9], accuracy)
    return rated.groupBy("opening").agg(F.count("*").alias("games"), q.alias("q")).select(
        "opening", "games", *[F.col("q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))]
    )


def frequent_sequences(games: DataFrame, plies: int = 8, support: float = 0.001) -> DataFrame:
    """Opening lines of `plies` moves (marks removed) played in about `support` of the games that long, with estimated counts.

    One pass with a summary of TRACKED lines at most: whenever it is full,
    all counts are lowered until half of them are gone, which errs by at most
    3.5 / TRACKED of the games. Every line with `support` is in the result, and
    none with less than half of it.
    """
    moves = F.transform(F.slice("notations", 1, plies), pgn.strip_marks)
    lines = games.where(F.size("notations") >= plies).select(F.array_join(moves, " ").alias("sequence"))
    found = lines.agg(
        F.expr(f"approx_top_k(sequence, {math.ceil(2 / support)}, {TRACKED})").alias("top"), F.count("*").alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (0.75 * support)).select(
        F.col("item").alias("sequence"), F.col("count").alias("games_est"))


def unit_hash(key: F.Column, seed: int) -> F.Column:
    """A number in [0, 1) fixed by `key` and `seed`, uniform over keys."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / F.lit(float(1 << 53))


def stratified_sample(games: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each game kept with probability `fraction`, independently, with its speed.

    The draw is a hash of the site and the seed, not a random stream, so it
    does not depend on partitioning and a recomputed task (after a lost
    executor) keeps exactly the same games. Every speed is sampled at the
    same rate, so each keeps its share of the table.
    """
    return games.where(unit_hash(F.col("site"), seed) < fraction).select(
        "site", pgn.event_kind(F.col("event")).alias("kind")
    )
