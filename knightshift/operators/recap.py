"""Every player's year in review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _side(me: str, other: str, won: str, lost: str, moves: Column) -> Column:
    result = F.col("result")
    score = F.when(result == won, 1.0).when(result == "1/2-1/2", 0.5).when(result == lost, 0.0)
    return F.struct(F.col(me).alias("player"), F.col(other).alias("opponent"), F.col(f"{other}_elo").alias("rating"),
                    score.alias("score"), moves.cast("bigint").alias("moves"))


def year_recap(games: DataFrame, year: int) -> DataFrame:
    """Per player of the year: games, score, moves, opening, opponent, busiest_date and best_win.

    Opening, opponent and date are the most frequent ones; best_win is the
    site of the win over the highest-rated opponent. Ties go to the value
    that sorts first. The score is the mean over finished games. Games
    against oneself don't count.

    A busy player's games are counted per opening, opponent and date before
    the most frequent one is picked, so they reach a shuffle as counts.
    """
    plies = F.size("notations")
    sides = games.where(F.col("utc_date").startswith(str(year)) & (F.col("white") != F.col("black"))).select(
        "site", "opening", "utc_date", F.inline(F.array(
            _side("white", "black", "1-0", "0-1", F.ceil(plies / 2)), _side("black", "white", "0-1", "1-0", F.floor(plies / 2)))))
    best = F.min(F.when((F.col("score") == 1) & F.col("rating").isNotNull(), F.struct(-F.col("rating"), "site")))
    totals = sides.groupBy("player").agg(
        F.count("*").alias("games"), F.avg("score").alias("score"), F.sum("moves").alias("moves"), best["site"].alias("best_win"))

    opening = F.when(F.col("opening") != "?", F.col("opening"))
    kinds = {"opening": opening, "opponent": F.col("opponent"), "busiest_date": F.col("utc_date")}
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds.items()])
    counted = sides.select("player", F.inline(values)).where(F.col("value").isNotNull()).groupBy("player", "kind", "value").count()
    # The least of (-count, value) is the most frequent value, and the first of several.
    favourites = counted.groupBy("player").agg(*[
        F.min(F.when(F.col("kind") == kind, F.struct(-F.col("count"), "value")))["value"].alias(kind) for kind in kinds])
    return totals.join(favourites, "player").select(
        "player", "games", "score", "moves", "opening", "opponent", "busiest_date", "best_win")
