"""Game-level statistics over the games table.

All functions take a games table with snake_case columns whose rows are
already one per site (see `operators.games.distinct_games`). Group keys
are few (bands, speeds, moves), so each report is a partial aggregate per
map task and one small shuffle; shares are computed on the aggregated rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.functions import clock, pgn, san
from knightshift.operators import reports as R

WHITE_WIN, BLACK_WIN, DRAW = "1-0", "0-1", "1/2-1/2"
DECIDED = (WHITE_WIN, BLACK_WIN, DRAW)


def _share(df: DataFrame, count: str, by) -> DataFrame:
    """Adds `share` = count / total of count within `by` (all rows when empty)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn("share", F.col(count) / F.sum(count).over(w))


def _score(wins, draws, losses) -> F.Column:
    decided = wins + draws + losses
    return F.when(decided > 0, (wins + draws / F.lit(2.0)) / decided)


def event_kind_counts(games: DataFrame) -> DataFrame:
    """Games per (mode, kind) of the Event text."""
    return games.groupBy(
        pgn.event_mode(F.col("event")).alias("mode"), pgn.event_kind(F.col("event")).alias("kind")
    ).agg(F.count("*").alias("games"))


def termination_by_event_kind(games: DataFrame) -> DataFrame:
    """Share of each termination reason within each game speed."""
    counts = games.groupBy(pgn.event_kind(F.col("event")).alias("kind"), "termination").agg(
        F.count("*").alias("games")
    )
    return _share(counts, "games", ["kind"])


def game_length_by_event_kind(games: DataFrame) -> DataFrame:
    """Plies statistics per game speed; the median is the lower median."""
    plies = F.size("notations")
    return (
        games.select(pgn.event_kind(F.col("event")).alias("kind"), plies.alias("plies"))
        .groupBy("kind")
        .agg(
            F.count("*").alias("games"),
            F.min("plies").cast("int").alias("min_plies"),
            F.max("plies").cast("int").alias("max_plies"),
            F.avg("plies").alias("mean_plies"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY plies)").cast("int").alias("median_plies"),
        )
    )


def eco_popularity(games: DataFrame) -> DataFrame:
    """Games and distinct opening names per ECO code."""
    return games.groupBy("eco").agg(
        F.count("*").alias("games"), F.count_distinct("opening").alias("openings")
    )


def opening_outcomes_by_band(games: DataFrame) -> DataFrame:
    """White's wins, draws, losses and score per (opening, band)."""
    banded = R.with_band(games).where(F.col("band").isNotNull() & F.col("opening").isNotNull())
    out = banded.groupBy("opening", "band").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result") == WHITE_WIN).alias("white_wins"),
        F.count_if(F.col("result") == DRAW).alias("draws"),
        F.count_if(F.col("result") == BLACK_WIN).alias("black_wins"),
    )
    return out.withColumn("white_score", _score(F.col("white_wins"), F.col("draws"), F.col("black_wins")))


def first_move_share(games: DataFrame) -> DataFrame:
    """White's first moves per band and their share of the band's games with moves."""
    banded = R.with_band(games).where(F.col("band").isNotNull() & (F.size("notations") > 0))
    counts = banded.groupBy(
        "band", pgn.strip_marks(F.get(F.col("notations"), 0)).alias("first_move")
    ).agg(F.count("*").alias("games"))
    return _share(counts, "games", ["band"])


def _marked_prefix(n: int) -> F.Column:
    return F.array_join(F.transform(F.slice("notations", 1, n), pgn.strip_marks), " ")


def opening_sequence_counts(games: DataFrame, plies: int = 6, k: int = 100) -> DataFrame:
    """The k most frequent sequences of the first `plies` moves (marks removed)."""
    return (
        games.where(F.size("notations") >= plies)
        .groupBy(_marked_prefix(plies).alias("sequence"))
        .agg(F.count("*").alias("games"))
        .orderBy(F.desc("games"), F.asc("sequence"))
        .limit(k)
    )


def castling_stats(games: DataFrame) -> DataFrame:
    """Per side and castling kind: games with one, castlings, mean move number. Four rows."""
    moves = R.moves(games)
    kind = pgn.strip_marks(F.col("token"))
    castles = moves.where(kind.isin("O-O", "O-O-O")).select(
        "site", san.side(F.col("ply")).alias("side"), kind.alias("kind"),
        (F.floor(F.col("ply") / 2) + 1).alias("move"),
    )
    # A game's moves sit in one partition, so this first level stays map-side.
    per_game = castles.groupBy("site", "side", "kind").agg(
        F.count("*").alias("n"), F.sum("move").alias("moves_sum")
    )
    totals = per_game.groupBy("side", "kind").agg(
        F.count("*").alias("games"), F.sum("n").alias("moves"), F.sum("moves_sum").alias("_sum")
    )
    spark = games.sparkSession
    skeleton = spark.createDataFrame(
        [(s, k) for s in ("White", "Black") for k in ("O-O", "O-O-O")], "side string, kind string"
    )
    return skeleton.join(F.broadcast(totals), ["side", "kind"], "left").select(
        "side",
        "kind",
        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
        F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
        (F.col("_sum") / F.col("moves")).alias("mean_move"),
    )


def promotion_counts(games: DataFrame) -> DataFrame:
    """Promotions per (side, file, promoted_to)."""
    t = F.col("token")
    eq = F.instr(t, "=")
    promos = R.moves(games).where(F.substring(t, 1, 1).isin(*"abcdefgh") & (eq > 0))
    return promos.groupBy(
        san.side(F.col("ply")).alias("side"),
        F.substring(t, eq - 2, 1).alias("file"),
        F.substring(t, eq + 1, 1).alias("promoted_to"),
    ).agg(F.count("*").alias("promotions"))


def capture_check_rates(games: DataFrame) -> DataFrame:
    """Per piece: moves, captures, checks, mates and capture rate (castling as K)."""
    t = F.col("token")
    counted = R.moves(games).select(san.mover(t).alias("piece"), "token").where(F.col("piece").isNotNull())
    out = counted.groupBy("piece").agg(
        F.count("*").alias("moves"),
        F.count_if(t.contains("x")).alias("captures"),
        F.count_if(t.contains("+")).alias("checks"),
        F.count_if(t.contains("#")).alias("mates"),
    )
    return out.withColumn("capture_rate", F.col("captures") / F.col("moves"))


def mate_squares(games: DataFrame) -> DataFrame:
    """Mating moves per (piece, location); castling with mate counts the rook."""
    land = R.move_landings(games).where(F.col("token").contains("#"))
    castle = pgn.strip_marks(F.col("token")).isin("O-O", "O-O-O")
    return (
        land.where(~castle | (F.col("piece") == "R"))
        .groupBy("piece", "location")
        .agg(F.count("*").alias("mates"))
    )


def move_transition_counts(games: DataFrame) -> DataFrame:
    """Counts of each (move, reply) pair of consecutive plies, marks removed."""
    # The cleaned list is its own column so each element is cleaned once.
    cleaned = games.select(F.transform("notations", pgn.strip_marks).alias("_s"))
    s = F.col("_s")
    pairs = F.transform(
        F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0))),
        lambda x, i: F.struct(x.alias("move"), F.get(s, i + 1).alias("reply")),
    )
    return cleaned.select(F.inline(pairs)).groupBy("move", "reply").agg(F.count("*").alias("pairs"))


def upset_rate_by_rating_gap(games: DataFrame) -> DataFrame:
    """How often the lower-rated side wins, per 100-point gap bucket (800 and up together)."""
    w, b, r = F.col("white_elo"), F.col("black_elo"), F.col("result")
    kept = games.where(w.isNotNull() & b.isNotNull() & (w != b) & r.isin(WHITE_WIN, BLACK_WIN))
    gap = F.abs(w - b)
    bucket = F.least(F.floor(gap / 100) * 100, F.lit(800)).cast("int")
    upset = ((w < b) & (r == WHITE_WIN)) | ((b < w) & (r == BLACK_WIN))
    out = kept.groupBy(bucket.alias("gap_bucket")).agg(
        F.count("*").alias("games"), F.count_if(upset).alias("upsets")
    )
    return out.withColumn("upset_rate", F.col("upsets") / F.col("games"))


def _signed(text: F.Column) -> F.Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), F.regexp_replace(text, r"^\+", "").try_cast("bigint"))


def rating_change_by_band(games: DataFrame) -> DataFrame:
    """Mean rating change per game for each (band, side)."""
    banded = R.with_band(games).where(F.col("band").isNotNull())
    changes = banded.select(
        "band",
        F.inline(
            F.array(
                F.struct(F.lit("White").alias("side"), _signed(F.col("white_rating_diff")).alias("change")),
                F.struct(F.lit("Black").alias("side"), _signed(F.col("black_rating_diff")).alias("change")),
            )
        ),
    ).where(F.col("change").isNotNull())
    return changes.groupBy("band", "side").agg(
        F.count("*").alias("changes"), F.avg("change").alias("mean_change")
    )


def activity_by_weekday_hour(games: DataFrame) -> DataFrame:
    """Games per (weekday 1=Monday..7, hour) of the UTC start."""
    start = clock.start_time(F.col("utc_date"), F.col("utc_time"))
    day = F.try_to_date(F.col("utc_date"), "yyyy.MM.dd")
    return (
        games.where(start.isNotNull())
        .groupBy(
            (F.weekday(day) + 1).cast("int").alias("weekday"),
            F.substring("utc_time", 1, 2).cast("int").alias("hour"),
        )
        .agg(F.count("*").alias("games"))
    )


def bot_games_by_month(games: DataFrame) -> DataFrame:
    """Per month, the share of games with a bot on either side."""
    bot = (F.col("white_title") == "BOT") | (F.col("black_title") == "BOT")
    out = games.groupBy(clock.month(F.col("utc_date")).alias("month")).agg(
        F.count("*").alias("games"), F.count_if(F.coalesce(bot, F.lit(False))).alias("bot_games")
    )
    return out.withColumn("bot_share", F.col("bot_games") / F.col("games"))


def openings_by_month(games: DataFrame) -> DataFrame:
    """Games per month of play and opening; a NULL opening is a row of its own, games without a date are left out."""
    dated = games.where(F.col("utc_date").isNotNull())
    return dated.groupBy(clock.month(F.col("utc_date")).alias("month"), "opening").agg(F.count("*").alias("games"))


def month_shares(counts: DataFrame) -> DataFrame:
    """`openings_by_month` with each opening's share of its month; NULL openings count in the total only."""
    return _share(counts, "games", ["month"]).where(F.col("opening").isNotNull())


def opening_trend_by_month(games: DataFrame) -> DataFrame:
    """Games per (month, opening) and share of the month's games (NULL openings count in the total)."""
    return month_shares(openings_by_month(games))


def color_advantage_by_band(games: DataFrame) -> DataFrame:
    """White's score per (band, speed) over decided and drawn games."""
    banded = R.with_band(games).where(F.col("band").isNotNull() & F.col("result").isin(*DECIDED))
    out = banded.groupBy("band", pgn.event_kind(F.col("event")).alias("kind")).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result") == WHITE_WIN).alias("_w"),
        F.count_if(F.col("result") == DRAW).alias("_d"),
    )
    return out.select("band", "kind", "games", ((F.col("_w") + F.col("_d") / 2.0) / F.col("games")).alias("white_score"))


def time_control_popularity(games: DataFrame) -> DataFrame:
    """Games, distinct players and share of all games per time control."""
    per_tc = games.groupBy("time_control").agg(F.count("*").alias("games"))
    names = games.select("time_control", F.explode(F.array("white", "black")).alias("player"))
    players = names.dropDuplicates(["time_control", "player"]).groupBy("time_control").agg(
        F.count("*").alias("players")
    )
    out = per_tc.join(players, "time_control", "left").select(
        "time_control", "games", F.coalesce("players", F.lit(0)).cast("bigint").alias("players")
    )
    return _share(out, "games", [])
