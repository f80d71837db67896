"""Reports on when games are played and who wins them: daily openings, hourly results,
playing sessions, monthly leaderboards, and an audit of delivered records.

All take the games table (snake_case columns, one row per site) except the
audit, which reads parsed records (one row per delivered record).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.functions import clock

# Longest pause, in seconds, between two games of one playing session.
SESSION_GAP_SECONDS = 30 * 60


def game_start(games: DataFrame) -> F.Column:
    """UTCDate and UTCTime read as one UTC timestamp (NULL if either is malformed)."""
    return clock.start_time(F.col("utc_date"), F.col("utc_time"))


def daily_opening_counts(games: DataFrame) -> DataFrame:
    """Games per day of play and Opening tag (a NULL opening is its own group)."""
    day = F.try_to_date(F.col("utc_date"), "yyyy.MM.dd")
    return games.groupBy(day.alias("day"), F.col("opening")).agg(F.count("*").alias("games"))


def hourly_results(games: DataFrame) -> DataFrame:
    """Results per one-hour tumbling window of game start."""
    r = F.col("result")
    window = F.window(game_start(games), "1 hour")
    return (
        games.where(game_start(games).isNotNull())
        .groupBy(window.alias("w"))
        .agg(
            F.count_if(r == "1-0").alias("white_wins"),
            F.count_if(r == "0-1").alias("black_wins"),
            F.count_if(r == "1/2-1/2").alias("draws"),
            F.count_if(r.isNull() | ~r.isin("1-0", "0-1", "1/2-1/2")).alias("other"),
        )
        .select(F.col("w.start").alias("window_start"), "white_wins", "black_wins", "draws", "other")
    )


def player_sessions(games: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of a player's games with at most `gap_seconds` between consecutive starts.

    A busy account can hold a large share of all games, so sessions are not
    cut from one window over each player's whole history. Games are first
    split into sessions within each (player, day of play); the per-day
    pieces, one small row each, are then chained across days: a day's first
    piece joins the previous day's last session when the gap allows. No task
    ever holds more than one player's games of one day.
    """
    start = game_start(games)
    sides = games.where(start.isNotNull()).select(
        F.explode(F.array(F.col("white"), F.col("black"))).alias("player"),
        start.alias("start"),
    ).where(F.col("player").isNotNull())
    sides = sides.withColumn("day", F.to_date("start"))
    secs = F.col("start").cast("long")

    in_day = Window.partitionBy("player", "day").orderBy("start")
    local = sides.withColumn(
        "_new", F.coalesce((secs - F.lag(secs).over(in_day)) > gap_seconds, F.lit(True)).cast("int")
    ).withColumn("local_id", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))

    days = local.groupBy("player", "day").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.max("local_id").alias("pieces")
    )
    across = Window.partitionBy("player").orderBy("day")
    joins = F.coalesce(
        (F.col("first").cast("long") - F.lag(F.col("last").cast("long")).over(across)) <= gap_seconds,
        F.lit(False),
    ).cast("int")
    days = days.withColumn("_joins", joins).withColumn(
        "offset",
        F.coalesce(
            F.sum(F.col("pieces") - F.col("_joins")).over(across.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        - F.col("_joins"),
    )
    numbered = local.join(days.select("player", "day", "offset"), ["player", "day"]).withColumn(
        "session", F.col("offset") + F.col("local_id")
    )
    return numbered.groupBy("player", "session").agg(
        F.min("start").alias("session_start"),
        F.max("start").alias("last_start"),
        F.count("*").alias("games"),
    ).select("player", "session_start", "last_start", "games")


def monthly_wins(games: DataFrame) -> DataFrame:
    """Wins per month of play and player."""
    r = F.col("result")
    winner = F.when(r == "1-0", F.col("white")).when(r == "0-1", F.col("black"))
    return (
        games.select(F.substring("utc_date", 1, 7).alias("month"), winner.alias("player"))
        .where(F.col("player").isNotNull())
        .groupBy("month", "player")
        .agg(F.count("*").alias("wins"))
    )


def leaders(wins: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k players with most `monthly_wins`; ties by player name (code points)."""
    order = Window.partitionBy("month").orderBy(F.desc("wins"), F.col("player").cast("binary"))
    return (
        wins.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "player", "wins")
    )


def monthly_leaderboard(games: DataFrame, k: int = 10) -> DataFrame:
    """Per month of play, the k players with most wins; ties by player name (code points)."""
    return leaders(monthly_wins(games), k)


def ingest_audit(parsed: DataFrame) -> DataFrame:
    """Per archive: delivered rows, distinct records, invalid records, and repeated games.

    `parsed` holds one row per delivered record (copies included), with
    `valid` and `site`. A valid record repeats a game when another valid
    record of the same site comes before it in (fetched_at, record_id) order.
    """
    rows = parsed.groupBy("archive").agg(F.count("*").alias("rows"))
    records = parsed.dropDuplicates(["record_id"])
    earlier = Window.partitionBy("site").orderBy("fetched_at", "record_id")
    repeats = (
        records.where("valid")
        .withColumn("_n", F.row_number().over(earlier))
        .groupBy("archive")
        .agg(F.count_if(F.col("_n") > 1).alias("duplicate_games"))
    )
    counts = records.groupBy("archive").agg(
        F.count("*").alias("records"), F.count_if(~F.col("valid")).alias("invalid")
    )
    return (
        rows.join(counts, "archive")
        .join(repeats, "archive", "left")
        .select(
            "archive",
            "rows",
            "records",
            "invalid",
            F.coalesce(F.col("duplicate_games"), F.lit(0)).cast("bigint").alias("duplicate_games"),
        )
    )
