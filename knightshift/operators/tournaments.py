"""Final standings of tournaments, with Sonneborn-Berger tie-breaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.operators.players import sides


def standings(games: DataFrame) -> DataFrame:
    """Per tournament and player: games, points, tie_break and place.

    A tournament is all games of one event, except those named after a speed
    only, such as `Rated Blitz game`. Unfinished games and games against
    oneself don't count. The tie-break adds up the final points of everyone
    beaten, and half of those of everyone drawn with.

    Games are summed per pair of opponents before they meet the opponents'
    points. Places are counted over the different scores of a tournament, of
    which there are far fewer than players, so no task sorts all its players.
    """
    played = sides(games).where(
        ~F.col("event").endswith(" game") & F.col("score").isNotNull() & (F.col("player") != F.col("opponent")))
    pairs = played.groupBy("event", "player", "opponent").agg(F.count("*").alias("games"), F.sum("score").alias("score"))
    points = pairs.groupBy("event", "player").agg(F.sum("games").alias("games"), F.sum("score").alias("points"))
    faced = points.select("event", F.col("player").alias("opponent"), F.col("points").alias("theirs"))
    tie_breaks = pairs.join(faced, ["event", "opponent"]).groupBy("event", "player").agg(
        F.sum(F.col("score") * F.col("theirs")).alias("tie_break"))
    scores = points.join(tie_breaks, ["event", "player"])
    ahead = Window.partitionBy("event").orderBy(F.desc("points"), F.desc("tie_break")).rowsBetween(Window.unboundedPreceding, -1)
    places = scores.groupBy("event", "points", "tie_break").agg(F.count("*").alias("players")).select(
        "event", "points", "tie_break", (F.coalesce(F.sum("players").over(ahead), F.lit(0)) + 1).alias("place"))
    return scores.join(places, ["event", "points", "tie_break"]).select(
        "event", "player", "games", "points", "tie_break", "place")
