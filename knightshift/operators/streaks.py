"""Winning streaks of players, across days, without sorting a player's whole history in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.functions import clock
from knightshift.operators.stats import DECIDED


def winning_streaks(games: DataFrame) -> DataFrame:
    """Per player with a win: wins, first_start and last_start of the longest winning streak, the earliest of several.

    Games run in the order of their start, ties by site. Draws and losses end
    a streak; games without a final result, without a readable start or
    against oneself don't count.

    A streak is named by the number of games not won before it. These are
    counted within each day of a player and, on one row per day, over the
    days before it; so a streak that runs over midnight keeps its name.
    """
    start = clock.start_time(F.col("utc_date"), F.col("utc_time"))
    white, black = (F.struct(F.col(side).alias("player"), (F.col("result") == won).alias("won"))
                    for side, won in (("white", "1-0"), ("black", "0-1")))
    played = games.where(F.col("result").isin(*DECIDED) & (F.col("white") != F.col("black"))).select(
        F.explode(F.array(white, black)).alias("side"), start.alias("start"), "site")
    played = played.where(F.col("start").isNotNull()).select("side.*", "start", "site", F.to_date("start").alias("day"))

    before = Window.partitionBy("player", "day").orderBy("start", "site").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        played.withColumn("run", F.count_if(~F.col("won")).over(before))
        .groupBy("player", "day", "run")
        .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("ended"),
             F.min(F.when(F.col("won"), F.col("start"))).alias("first_start"), F.max(F.when(F.col("won"), F.col("start"))).alias("last_start"))
    )
    earlier = Window.partitionBy("player").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("player", "day").agg(F.sum("ended").alias("ended")).select(
        "player", "day", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("offset"))
    streaks = (
        runs.where(F.col("wins") > 0).join(days, ["player", "day"])
        .groupBy("player", (F.col("run") + F.col("offset")).alias("run"))
        .agg(F.sum("wins").alias("wins"), F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"))
    )
    best = F.min(F.struct((-F.col("wins")).alias("fewer"), "run", "wins", "first_start", "last_start")).alias("best")
    return streaks.groupBy("player").agg(best).select("player", "best.wins", "best.first_start", "best.last_start")
