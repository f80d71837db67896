"""Where each game left everything played before, and the earlier game it followed until then.

Games are compared line by line, a line being the first moves of a game. A
round looks some moves deeper, and only at games whose line so far has company;
each round goes further than the one before, so long copies end soon too.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.functions import clock, pgn
from knightshift.operators.games import one_row_per
from knightshift.operators.similarity import settled


def latest_before(lines: DataFrame, rounds: storage.Rounds) -> DataFrame:
    """Of the rows (site, start, line, plies, hour), those that share their line: site, plies, line, followed and leads.

    `followed` is the latest earlier game in the line, NULL for its first game;
    `leads` says whether a later game is in it. Rows of crowded lines name their
    hour and are ordered within it; the first and last games of the hours are
    then ordered among themselves. So no task sorts all games that begin with a
    common move. Other lines have a NULL hour.
    """
    def neighbours(*keys):
        ordered = Window.partitionBy(*keys).orderBy("start", "site")
        return F.lag("site").over(ordered), F.lead("plies").over(ordered).isNotNull()

    followed, leads = neighbours("line", "hour")
    placed = lines.withColumns({"followed": followed, "leads": leads})
    shared = F.col("followed").isNotNull() | F.col("leads")
    placed = rounds.save(placed.where(F.col("hour").isNotNull() | shared))
    edge = F.col("hour").isNotNull() & (F.col("followed").isNull() | ~F.col("leads"))
    followed, leads = neighbours("line")
    edges = placed.where(edge).withColumns({"followed": F.coalesce("followed", followed), "leads": F.col("leads") | leads})
    return placed.where(~edge).unionByName(edges).where(shared).drop("start", "hour")


def novelties(games: DataFrame, ahead: int = 6, furthest: int = 64, crowded: int = 1_000_000) -> DataFrame:
    """Per game with moves: site, known_plies, novelty and followed.

    `known_plies` is the longest start that an earlier game has too, `followed`
    the latest such game (NULL if 0), and `novelty` the next move, NULL if all
    of the game had been played before. Moves count without the marks + # ! ?.
    Games are ordered by start, then site; those without a readable start come
    first. There is no limit on depth: the first round looks at `ahead` moves,
    later ones at twice as many as before, up to `furthest`. Lines of more than
    `crowded` games are ordered hour by hour. Rows that share a site count once.
    """
    spark = games.sparkSession
    rounds, out = storage.Rounds(spark, "novelties"), storage.run_dir(spark, "followed_games")
    played = games.where(F.size("notations") > 0).select(
        "site", clock.start_time(F.col("utc_date"), F.col("utc_time")).alias("start"),
        F.array_join(F.transform("notations", pgn.strip_marks), "\n").alias("text"))
    # Moves are written and shuffled as one text, which is far smaller than an array.
    played = storage.materialize(one_row_per(played, "site"), "novelties_games")
    moves = F.split("text", "\n")
    # `text` has the moves from `depth` on, `line` stands for those before. A game without a line is done.
    left = played.select("*", F.lit("").cast("binary").alias("line"), F.lit(0).alias("known_plies"),
                         F.get(moves, F.lit(0)).alias("novelty"), F.lit(None).cast("string").alias("followed"))
    depth, paths = 0, []
    while count := left.count():
        full = F.lit(depth == 0)
        if depth and count > crowded:
            # Few rows: each stands for more than `crowded` games.
            crowds = left.groupBy("line").count().where(F.col("count") > crowded).select("line", F.lit(True).alias("full"))
            left, full = left.join(F.broadcast(crowds), "line", "left"), F.col("full")
        hour = F.when(full, F.coalesce(F.floor(F.unix_seconds("start") / 3600), F.lit(-(1 << 40))))
        starts = F.transform(F.sequence(F.lit(1), F.size("next")), lambda k: F.struct(
            (k + depth).alias("plies"), F.unhex(F.md5(F.concat_ws(" ", "line", F.array_join(F.slice("next", 1, k), " ")))).alias("line")))
        lines = settled(left, ["site", "start", "line", hour.alias("hour")], next=F.slice(moves, 1, ahead))
        shared = latest_before(lines.select("site", "start", "hour", F.inline(starts)), rounds)
        at_end = F.col("plies") == depth + ahead
        found = shared.where(F.col("followed").isNotNull() | at_end).groupBy("site").agg(
            F.max(F.when(F.col("followed").isNotNull(), F.struct("plies", "followed"))).alias("known"),
            F.max(F.when(at_end, F.col("line"))).alias("onward"))
        rest = F.array_join(F.slice(moves, ahead + 1, F.size(moves)), "\n")
        goes_on = F.col("onward").isNotNull() & (F.size(moves) > ahead)
        new = F.col("known").isNotNull()
        looked = left.join(found, "site", "left").select(
            "site", "start", F.when(goes_on, rest).alias("text"), F.when(goes_on, F.col("onward")).alias("line"),
            F.coalesce("known.plies", "known_plies").alias("known_plies"),
            F.when(new, F.get(moves, F.col("known.plies") - depth)).otherwise(F.col("novelty")).alias("novelty"),
            F.coalesce("known.followed", left["followed"]).alias("followed"))
        paths.append(f"{out}/from-{depth}")
        looked.write.parquet(paths[-1])
        left = spark.read.schema(looked.schema).parquet(paths[-1]).where(F.col("line").isNotNull())
        depth += ahead
        ahead = min(2 * ahead, furthest)
    if not paths:
        return left.select("site", "known_plies", "novelty", "followed")
    done = spark.read.schema(left.schema).parquet(*paths).where(F.col("line").isNull())
    return done.select("site", "known_plies", "novelty", "followed")
