"""How players score in the game right after a win, a draw or a loss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.functions import clock
from knightshift.operators.players import sides

#: Seconds between the starts of two games up to which the second one follows the first.
BREAK = 30 * 60
#: Seconds of play that one task looks at for one player.
SLICE = 4 * 3600


def next_game_scores(games: DataFrame) -> DataFrame:
    """Per result of the game before: games, mean score, and the mean score that the ratings predict.

    A game follows another if no other game of the player lies between them
    and both start at most half an hour apart. Games run in the order of
    their start, ties by site; unfinished ones, those without a readable
    start and those against oneself don't count.

    Each player's year is cut into slices of a few hours. A game that starts
    shortly before the end of a slice is also shown to the next one, so every
    game meets the one before it, and no task holds a busy player's year.
    """
    start = clock.start_time(F.col("utc_date"), F.col("utc_time")).cast("long")
    played = sides(games).where(F.col("score").isNotNull() & (F.col("player") != F.col("opponent"))).select(
        "player", "site", "outcome", "score", "own_elo", "opp_elo", start.alias("start")).where(F.col("start").isNotNull())
    own = F.floor(F.col("start") / SLICE)
    shown = played.withColumn("own", own).withColumn(
        "slice", F.explode(F.array_distinct(F.array("own", F.floor((F.col("start") + BREAK) / SLICE)))))
    order = Window.partitionBy("player", "slice").orderBy("start", "site")
    pairs = (
        shown.withColumn("before", F.lag(F.struct("start", "outcome")).over(order))
        .where((F.col("slice") == F.col("own")) & (F.col("start") - F.col("before.start") <= BREAK)
               & F.col("own_elo").isNotNull() & F.col("opp_elo").isNotNull())
    )
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("opp_elo") - F.col("own_elo")) / 400))
    return pairs.groupBy(F.col("before.outcome").alias("previous")).agg(
        F.count("*").alias("games"), F.avg("score").alias("score"), F.avg(expected).alias("expected"))
