"""Playing styles: players grouped by the openings they choose, with k-means over repertoires.

A player's repertoire is the share of their games in each opening family
(the opening name before any `: variation`), counted separately as White
and as Black, over all families. Games are counted per player and family
before anything else, so a busy account is a few rows; the vectors are
clustered with Spark's distributed k-means.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift.operators import players as P

CLUSTERS = 8
SEED = 7


def opening_family(opening: F.Column) -> F.Column:
    """The opening name without its variation (text before the first `:`)."""
    return F.trim(F.substring_index(opening, ":", 1))


def repertoires(games: DataFrame) -> DataFrame:
    """Per player with a named opening: games and a vector of family shares by colour, in the order of colour and family.

    The vector has a place for every family that is played. Their names go
    through the driver; openings are named from a fixed catalog of a few hundred.
    """
    slot = F.concat_ws(" ", "color", opening_family(F.col("opening")))
    played = P.sides(games).where(F.col("opening").isNotNull() & (F.col("opening") != "?")).groupBy(
        "player", slot.alias("slot")).agg(F.count("*").alias("n"))
    slots = [r["slot"] for r in played.select("slot").distinct().orderBy("slot").collect()]
    counts = played.groupBy("player").agg(
        F.sum("n").alias("games"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("by_slot"))
    places = F.array(*map(F.lit, slots)).cast("array<string>")
    shares = F.transform(places, lambda s: F.coalesce(F.try_element_at("by_slot", s), F.lit(0)) / F.col("games"))
    return counts.select("player", "games", array_to_vector(shares).alias("features"))


def repertoire_clusters(games: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Per player: cluster id (k-means over repertoire vectors), games, and the player's top family."""
    vectors = repertoires(games)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("player", "games", F.col("cluster").cast("int"))
    favourite = (
        P.sides(games).where(F.col("opening").isNotNull() & (F.col("opening") != "?"))
        .groupBy("player", opening_family(F.col("opening")).alias("family"))
        .agg(F.count("*").alias("n"))
        .groupBy("player")
        .agg(F.max_by("family", F.struct("n", F.col("family"))).alias("top_family"))
    )
    return clustered.join(favourite, "player", "left").select("player", "cluster", "games", "top_family")
