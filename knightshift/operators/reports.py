"""The archive reports: openings by rating band, outcomes by length, landings per square.

Each report takes a games table with snake_case columns and returns a small
aggregate. Aggregates are written as conditional counts in one `groupBy`,
so Spark runs one partial aggregate per map task and one shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightshift.functions import pgn, ratings, san

RESULT_COUNTS = (("0-1", "BlackWins"), ("1-0", "WhiteWins"), ("1/2-1/2", "Draw"))


def rated_games_banded(games: DataFrame) -> DataFrame:
    """Games with both ratings: site, mean rating `Elo`, `EloRangeID`, `EloRange`."""
    elo = ratings.mean_rating(F.col("white_elo"), F.col("black_elo"))
    return (
        games.where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull())
        .select("site", elo.alias("Elo"))
        .select(
            "site",
            "Elo",
            ratings.rating_bucket(F.col("Elo")).alias("EloRangeID"),
            ratings.rating_band(F.col("Elo")).alias("EloRange"),
        )
    )


def with_band(games: DataFrame, name: str = "band") -> DataFrame:
    """Adds the rating band label of the game's mean rating (NULL if unrated or out of range)."""
    elo = ratings.mean_rating(F.col("white_elo"), F.col("black_elo"))
    return games.withColumn(name, ratings.rating_band(elo))


def opening_crosstab(games: DataFrame) -> DataFrame:
    """Games per opening and band, every opening with a banded game, plus `Total`."""
    banded = with_band(games).where(F.col("band").isNotNull() & F.col("opening").isNotNull())
    counts = [
        F.count_if(F.col("band") == label).alias(column)
        for label, column in zip(ratings.LABELS, ratings.BAND_COLUMNS)
    ]
    total = sum((F.col(c) for c in ratings.BAND_COLUMNS), F.lit(0))
    return (
        banded.groupBy(F.col("opening").alias("Opening"))
        .agg(*counts)
        .withColumn("Total", total.cast("bigint"))
    )


def most_played(crosstab: DataFrame, k: int = 10) -> DataFrame:
    """The k openings of an `opening_crosstab` with the largest Total, ties by Opening ascending."""
    return crosstab.orderBy(F.desc("Total"), F.asc("Opening")).limit(k)


def top_openings(games: DataFrame, k: int = 10) -> DataFrame:
    """The k openings with the largest Total, ties by Opening ascending."""
    return most_played(opening_crosstab(games), k)


def length_counts(games: DataFrame, by=()) -> DataFrame:
    """Per game length in plies: games, and of these BlackWins, WhiteWins and Draw; see `plies_outcomes`."""
    kept = games.where(F.col("result").isNotNull() & (F.col("result") != ""))
    return kept.groupBy(*by, F.size("notations").cast("int").alias("Plies")).agg(
        F.count("*").alias("games"), *[F.count_if(F.col("result") == r).alias(c) for r, c in RESULT_COUNTS]
    )


def plies_outcomes(games: DataFrame, by=()) -> DataFrame:
    """Per game length in plies: BlackWins, WhiteWins and Draw counts.

    Games with a NULL or empty result are left out; other results (such as `*`)
    only make their length's row exist. `by` names extra grouping columns
    (such as a month) placed before Plies.
    """
    return length_counts(games, by).drop("games")


def plies_compat(records: DataFrame) -> DataFrame:
    """Outcomes by length counted as the original line parser did, from raw records.

    Plies counts pieces of a single-space split of the joined movetext lines,
    without those containing `.`, `{`, `}` or `%`, so the result token, empty
    pieces and leaked comment words count too.
    """
    text = pgn.normalize(F.col("value"))
    moves = pgn.compat_movetext(text)
    per_record = records.select(
        "record_id",
        pgn.compat_result(text).alias("result"),
        moves.alias("_moves"),
    ).where((F.col("result") != "") & F.col("_moves").contains("1. "))
    sized = per_record.select(
        "record_id", "result", F.size(pgn.compat_tokens(F.col("_moves"))).alias("Plies")
    ).dropDuplicates(["record_id"])
    return sized.groupBy(F.col("Plies").cast("int").alias("Plies")).agg(
        *[F.count_if(F.col("result") == r).alias(c) for r, c in RESULT_COUNTS]
    )


def moves(games: DataFrame) -> DataFrame:
    """One row per move: site, 0-based ply, token."""
    # posexplode_outer keeps the tokenizer from being copied into an inferred
    # non-empty filter; the null filter drops the outer rows again.
    return (
        games.select("site", F.posexplode_outer("notations").alias("ply", "token"))
        .where(F.col("token").isNotNull())
    )


def move_landings(games: DataFrame) -> DataFrame:
    """One row per piece landing: site, ply, side, piece, location, token."""
    return moves(games).select(
        "site",
        "ply",
        san.side(F.col("ply")).alias("side"),
        "token",
        F.inline(san.landings(F.col("token"), F.col("ply"))),
    ).select("site", "ply", "side", "piece", "location", "token")


def piece_square_counts(games: DataFrame) -> DataFrame:
    """Landings per (Piece, Location) for all six pieces in one pass."""
    return (
        move_landings(games)
        .groupBy(F.col("piece").alias("Piece"), F.col("location").alias("Location"))
        .agg(F.count("*").alias("Count"))
    )


def piece_squares(games: DataFrame, piece: str) -> DataFrame:
    """Landings per Location of one piece (`K`, `Q`, `R`, `B`, `N` or `P`)."""
    if piece not in san.PIECES:
        raise ValueError(f"unknown piece {piece!r}; expected one of {san.PIECES}")
    return (
        move_landings(games)
        .where(F.col("piece") == piece)
        .groupBy(F.col("location").alias("Location"))
        .agg(F.count("*").alias("Count"))
    )


def top_openings_compat(records: DataFrame, k: int = 10) -> DataFrame:
    """Top openings by rating band counted as the original job did, from raw records.

    Absent rating tags read as 0 and pass the rating filter (halving the
    mean); an absent Opening is the empty name; records whose movetext lacks
    `1. ` are dropped; each record counts once.
    """
    text = pgn.normalize(F.col("value"))
    tagged = records.select(
        "record_id",
        pgn.compat_rating(text, "WhiteElo").alias("white_elo"),
        pgn.compat_rating(text, "BlackElo").alias("black_elo"),
        pgn.compat_tag(text, "Opening").alias("opening"),
        pgn.compat_movetext(text).alias("_moves"),
    ).where(F.col("_moves").contains("1. ")).dropDuplicates(["record_id"])
    rated = tagged.where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull())
    return top_openings(rated, k)


def piece_square_counts_compat(records: DataFrame) -> DataFrame:
    """Landings per (Piece, Location) counted as the original line parser did, from raw records.

    Records whose movetext lacks `1. ` are dropped; moves are the pieces of
    the single-space split kept by `pgn.compat_tokens`, so leaked comment
    words shift the colours; castling with a mark counts nothing. Each
    record counts once however often it was delivered.
    """
    text = pgn.normalize(F.col("value"))
    moves = records.select("record_id", pgn.compat_movetext(text).alias("_moves")).where(
        F.col("_moves").contains("1. ")
    ).dropDuplicates(["record_id"])
    tokens = moves.select(F.posexplode(pgn.compat_tokens(F.col("_moves"))).alias("ply", "token"))
    landed = tokens.select(F.inline(san.compat_landings(F.col("token"), F.col("ply"))))
    return landed.groupBy(F.col("piece").alias("Piece"), F.col("location").alias("Location")).agg(
        F.count("*").alias("Count")
    )


def board_matrix(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Eight rows per piece (Rank 1-8), one column per file a-h, 0 where unvisited.

    `counts` has Piece, Location and Count. Only real squares are kept. The
    grid skeleton is a fixed 48-row table, so joining it costs nothing.
    """
    files = "abcdefgh"
    real = counts.where(F.col("Location").rlike("^[a-h][1-8]$")).select(
        "Piece",
        F.substring("Location", 2, 1).cast("bigint").alias("Rank"),
        F.substring("Location", 1, 1).alias("_file"),
        "Count",
    )
    grid = real.groupBy("Piece", "Rank").agg(
        *[F.sum(F.when(F.col("_file") == f, F.col("Count"))).alias(f) for f in files]
    )
    skeleton = spark.createDataFrame(
        [(p, r) for p in san.PIECES for r in range(8, 0, -1)],
        T.StructType([T.StructField("Piece", T.StringType()), T.StructField("Rank", T.LongType())]),
    )
    # Both sides hold at most 48 rows (six pieces by eight ranks).
    joined = skeleton.join(F.broadcast(grid), ["Piece", "Rank"], "left")
    return joined.select(
        "Piece", "Rank", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in files]
    )


def piece_destinations(games: DataFrame) -> DataFrame:
    """Per game and piece, the squares that piece type landed on in move order.

    Computed inside each game's move array, so no shuffle is needed; every
    game gets six rows, empty lists included.
    """
    # The landing list is its own column so it is built once, not per piece.
    staged = games.select("site", F.flatten(F.transform("notations", lambda t, i: san.landings(t, i))).alias("_l"))
    landed = F.col("_l")

    def squares_of(piece):
        return F.transform(F.filter(landed, lambda x: x["piece"] == piece), lambda x: x["location"])

    per_piece = F.array(
        *[F.struct(F.lit(p).alias("piece"), squares_of(p).alias("locations")) for p in san.PIECES]
    )
    return staged.select("site", F.inline(per_piece))
