"""Opening explorer: every line of moves that enough games begin with, at any depth.

The tree of lines grows from the root. A round looks only at games whose line
so far is shared by enough games, and only a few moves ahead. Games carry the
number of their line instead of its text, and lose the moves already taken.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.functions import pgn
from knightshift.operators.similarity import settled

RESULTS = {"white_wins": "1-0", "draws": "1/2-1/2", "black_wins": "0-1"}


def shared_lines(games: DataFrame, least: int = 10, ahead: int = 4) -> DataFrame:
    """Per line that at least `least` games begin with: line, plies, games, white_wins, draws and black_wins.

    A line is the first moves of a game without the marks + # ! ?, joined by
    single spaces. A game counts in each of its lines; results other than a
    win or a draw count in `games` only. A round goes `ahead` moves deeper.
    """
    rounds = storage.Rounds(games.sparkSession, "opening_explorer")
    out = storage.run_dir(games.sparkSession, "opening_lines")
    # Line numbers are digests of the line's text, so equal lines agree without a shuffle; the root has none.
    left = rounds.save(games.where(F.size("notations") > 0).select(
        F.lit("").alias("id"), F.transform("notations", pgn.strip_marks).alias("moves"), "result"))
    texts, depth, paths = None, 0, []
    while not left.isEmpty():
        steps = F.sequence(F.lit(1), F.least(F.size("moves"), F.lit(ahead)))
        nexts = settled(left, ["id", "result"], moves=F.slice("moves", 1, ahead)).select(
            "id", "result", F.explode(F.transform(steps, lambda k: F.array_join(F.slice("moves", 1, k), " "))).alias("more"))
        counts = [F.count_if(F.col("result") == r).alias(name) for name, r in RESULTS.items()]
        found = nexts.groupBy("id", "more").agg(F.count("*").alias("games"), *counts).where(F.col("games") >= least)
        # The few lines of the round before name the start of the new ones.
        found = found.withColumn("line", F.col("more")) if texts is None else found.join(texts, "id").withColumn(
            "line", F.concat_ws(" ", "start", "more"))
        paths.append(f"{out}/from-{depth}")
        found.select("id", "more", "line", (F.size(F.split("more", " ")) + depth).alias("plies"), "games", *RESULTS).write.parquet(paths[-1])
        depth += ahead
        found = games.sparkSession.read.parquet(paths[-1]).where(F.col("plies") == depth)
        texts = found.select(F.md5(F.col("line").cast("binary")).alias("id"), F.col("line").alias("start"))
        grown = left.where(F.size("moves") > ahead).withColumn("more", F.array_join(F.slice("moves", 1, ahead), " "))
        left = rounds.save(grown.join(found.select("id", "more", "line"), ["id", "more"]).select(
            F.md5(F.col("line").cast("binary")).alias("id"), F.slice("moves", ahead + 1, F.size("moves")).alias("moves"), "result"))
    columns = "line string, plies int, games bigint, white_wins bigint, draws bigint, black_wins bigint"
    if not paths:
        return games.sparkSession.createDataFrame([], columns)
    return games.sparkSession.read.parquet(*paths).select("line", "plies", "games", *RESULTS)
