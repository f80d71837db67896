"""Player-level statistics: every game seen once from each side.

`sides` turns a game into two rows without a shuffle. Per-player results
are aggregated before any join with the accounts table, so a busy account
(a bot may play a large share of all games) becomes one row before it meets
a shuffle join, and per-player rankings use a rank filter that Spark limits
map-side.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.functions import clock, pgn

WHITE_WIN, BLACK_WIN, DRAW = "1-0", "0-1", "1/2-1/2"


def sides(games: DataFrame) -> DataFrame:
    """Two rows per game: player, color (white/black), opponent, own and opponent rating,
    own and opponent title, outcome (win/draw/loss, NULL if unfinished), score (1/0.5/0),
    plus site, event, opening, utc_date, utc_time."""
    r = F.col("result")

    def side(color, me, opp, win, loss):
        outcome = F.when(r == win, "win").when(r == DRAW, "draw").when(r == loss, "loss")
        return F.struct(
            F.lit(color).alias("color"),
            F.col(me).alias("player"),
            F.col(opp).alias("opponent"),
            F.col(f"{me}_elo").alias("own_elo"),
            F.col(f"{opp}_elo").alias("opp_elo"),
            F.col(f"{me}_title").alias("title"),
            outcome.alias("outcome"),
        )

    both = F.array(
        side("white", "white", "black", WHITE_WIN, BLACK_WIN),
        side("black", "black", "white", BLACK_WIN, WHITE_WIN),
    )
    out = games.select("site", "event", "opening", "utc_date", "utc_time", F.inline(both))
    score = F.when(F.col("outcome") == "win", 1.0).when(F.col("outcome") == "draw", 0.5).when(
        F.col("outcome") == "loss", 0.0
    )
    return out.withColumn("score", score)


def _counts():
    o = F.col("outcome")
    return [
        F.count_if(o == "win").alias("wins"),
        F.count_if(o == "draw").alias("draws"),
        F.count_if(o == "loss").alias("losses"),
    ]


def player_results(games: DataFrame) -> DataFrame:
    """Per player name: games, white games, wins, draws, losses, unfinished, mean opponent rating."""
    return sides(games).groupBy("player").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("color") == "white").alias("white_games"),
        *_counts(),
        F.count_if(F.col("outcome").isNull()).alias("unfinished"),
        F.avg("opp_elo").alias("mean_opponent_elo"),
    )


def head_to_head(games: DataFrame, min_games: int = 2) -> DataFrame:
    """Results within every unordered pair of players who met at least `min_games` times."""
    a = F.least("white", "black")
    b = F.greatest("white", "black")
    r = F.col("result")
    pairs = games.select(a.alias("player_a"), b.alias("player_b"), "white", "black", "result")
    a_won = ((r == WHITE_WIN) & (F.col("white") == F.col("player_a"))) | (
        (r == BLACK_WIN) & (F.col("black") == F.col("player_a"))
    )
    b_won = ((r == WHITE_WIN) & (F.col("white") == F.col("player_b"))) | (
        (r == BLACK_WIN) & (F.col("black") == F.col("player_b"))
    )
    return (
        pairs.groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(a_won).alias("a_wins"),
            F.count_if(b_won).alias("b_wins"),
            F.count_if(r == DRAW).alias("draws"),
        )
        .where(F.col("games") >= min_games)
    )


def titled_player_games(games: DataFrame) -> DataFrame:
    """Per title: appearances, wins, draws, losses and mean opponent rating."""
    return (
        sides(games)
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count("*").alias("appearances"), *_counts(), F.avg("opp_elo").alias("mean_opponent_elo"))
        .select("title", "appearances", "wins", "draws", "losses", "mean_opponent_elo")
    )


def player_monthly_activity(games: DataFrame) -> DataFrame:
    """Per (player, month): games, rated games, own rating in the month's latest game."""
    s = sides(games).withColumn("start", clock.start_time(F.col("utc_date"), F.col("utc_time")))
    return s.groupBy("player", clock.month(F.col("utc_date")).alias("month")).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("event").startswith("Rated")).alias("rated_games"),
        F.max_by("own_elo", F.struct("start", "site")).alias("last_elo"),
    )


def player_repertoire(games: DataFrame) -> DataFrame:
    """Per (player, color, opening): games and the player's score."""
    out = (
        sides(games)
        .where(F.col("opening").isNotNull())
        .groupBy("player", "color", "opening")
        .agg(F.count("*").alias("games"), *_counts())
    )
    decided = F.col("wins") + F.col("draws") + F.col("losses")
    return out.select(
        "player", "color", "opening", "games",
        F.when(decided > 0, (F.col("wins") + F.col("draws") / 2.0) / decided).alias("score"),
    )


def rating_histogram_by_kind(games: DataFrame) -> DataFrame:
    """Sides per (speed, 100-point rating bin)."""
    s = sides(games).where(F.col("own_elo").isNotNull())
    return s.groupBy(
        pgn.event_kind(F.col("event")).alias("kind"),
        (F.floor(F.col("own_elo") / 100) * 100).cast("bigint").alias("bin"),
    ).agg(F.count("*").alias("sides"))


def disabled_account_games(games: DataFrame, players: DataFrame) -> DataFrame:
    """Games and results of closed accounts, with the date of their last game."""
    per_player = sides(games).groupBy("player").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("outcome") == "win").alias("wins"),
        F.count_if(F.col("outcome") == "loss").alias("losses"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
        F.max("utc_date").alias("last_game"),
    )
    closed = players.where(F.col("disabled")).select("username")
    return closed.join(per_player, closed.username == per_player.player).select(
        "username", "games", "wins", "losses", "draws", "last_game"
    )


def flag_opening_preferences(games: DataFrame, players: DataFrame) -> DataFrame:
    """Per country flag: appearances and the opening its players choose most."""
    per_player = (
        sides(games).where(F.col("opening").isNotNull()).groupBy("player", "opening").agg(F.count("*").alias("n"))
    )
    flags = players.where(F.col("flag").isNotNull()).select("username", "flag")
    per_flag = (
        per_player.join(flags, per_player.player == flags.username)
        .groupBy("flag", "opening")
        .agg(F.sum("n").alias("n"))
    )
    best = Window.partitionBy("flag").orderBy(F.desc("n"), F.asc("opening"))
    total = Window.partitionBy("flag")
    return (
        per_flag.select("flag", "opening", "n", F.sum("n").over(total).alias("appearances"),
                        F.row_number().over(best).alias("_rank"))
        .where("_rank = 1")
        .select("flag", F.col("appearances").cast("bigint"), F.col("opening").alias("top_opening"),
                F.col("n").cast("bigint").alias("top_count"))
    )


MONTHS_2024 = [f"2024.{m:02d}" for m in range(1, 13)]


def player_rating_asof(games: DataFrame, players: DataFrame, months=MONTHS_2024) -> DataFrame:
    """Each account's last known own rating at the end of every month, carried forward.

    Ratings are first reduced to one per (player, month) with a partial
    aggregate; accounts then get one row per month, and a per-account window
    of bounded size (months plus months with games) carries values forward.
    """
    s = sides(games).where(F.col("own_elo").isNotNull()).withColumn(
        "start", clock.start_time(F.col("utc_date"), F.col("utc_time"))
    ).where(F.col("start").isNotNull())
    last = months[-1]
    m = clock.month(F.col("utc_date"))
    accounts = players.select("username")
    monthly = (
        s.where(m <= last)
        .groupBy(F.col("player").alias("username"), m.alias("month"))
        .agg(F.max_by("own_elo", F.struct("start", "site")).alias("elo"))
        .join(accounts, "username", "left_semi")
        .withColumn("_slot", F.lit(0))
    )
    skeleton = accounts.select(
        "username", F.explode(F.array(*[F.lit(x) for x in months])).alias("month"),
        F.lit(None).cast("bigint").alias("elo"), F.lit(1).alias("_slot"),
    )
    both = monthly.unionByName(skeleton)
    carry = Window.partitionBy("username").orderBy("month", "_slot").rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("elo", F.last("elo", ignorenulls=True).over(carry))
        .where(F.col("_slot") == 1)
        .select("username", "month", "elo")
    )


def new_player_first_games(
    games: DataFrame, players: DataFrame, created_since: str = "2023-10-01 00:00:00", first_n: int = 10
) -> DataFrame:
    """For game numbers 1..first_n of recent accounts: how many reached it and their mean score."""
    s = sides(games).withColumn("start", clock.start_time(F.col("utc_date"), F.col("utc_time")))
    order = Window.partitionBy("player").orderBy("start", "site")
    # The rank filter is applied per map task before the shuffle as well.
    firsts = s.withColumn("game_number", F.row_number().over(order)).where(F.col("game_number") <= first_n)
    recent = players.where(F.col("created_at") >= F.to_timestamp(F.lit(created_since + " +0000"), "yyyy-MM-dd HH:mm:ss Z")).select(
        F.col("username").alias("player")
    )
    picked = firsts.join(recent, "player", "left_semi")
    out = picked.groupBy(F.col("game_number").cast("int").alias("game_number")).agg(
        F.count("*").alias("players"), F.avg("score").alias("score")
    )
    spark = games.sparkSession
    numbers = spark.range(1, first_n + 1).select(F.col("id").cast("int").alias("game_number"))
    return numbers.join(F.broadcast(out), "game_number", "left").select(
        "game_number", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"), "score"
    )
