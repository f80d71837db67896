"""Declared schemas of the inputs, the games table and the reports."""

from pyspark.sql import types as T

RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Tag names in the order the export writes them, with the snake_case column
# each one becomes in the parsed games table.
TAGS = [
    ("Event", "event"),
    ("Site", "site"),
    ("White", "white"),
    ("Black", "black"),
    ("Result", "result"),
    ("UTCDate", "utc_date"),
    ("UTCTime", "utc_time"),
    ("WhiteElo", "white_elo"),
    ("BlackElo", "black_elo"),
    ("WhiteRatingDiff", "white_rating_diff"),
    ("BlackRatingDiff", "black_rating_diff"),
    ("WhiteTitle", "white_title"),
    ("BlackTitle", "black_title"),
    ("ECO", "eco"),
    ("Opening", "opening"),
    ("TimeControl", "time_control"),
    ("Termination", "termination"),
]
RATING_TAGS = ("WhiteElo", "BlackElo")

# Columns of the games table, snake_case, as every report reads them.
GAME_COLUMNS = [snake for _, snake in TAGS] + ["notations"]

# Columns of the published games table (PGN tag names).
PGN_COLUMNS = [pgn for pgn, _ in TAGS] + ["Notations"]

GAMES_PGN = T.StructType(
    [
        T.StructField(
            pgn,
            T.LongType() if pgn in RATING_TAGS else T.StringType(),
        )
        for pgn, _ in TAGS
    ]
    + [T.StructField("Notations", T.ArrayType(T.StringType()))]
)

QUARANTINE = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

OPENINGS_REPORT = T.StructType(
    [
        T.StructField("Opening", T.StringType()),
        T.StructField("Below1500", T.LongType()),
        T.StructField("From1500To2000", T.LongType()),
        T.StructField("Above2000", T.LongType()),
        T.StructField("Total", T.LongType()),
    ]
)

PLIES_REPORT = T.StructType(
    [
        T.StructField("Plies", T.IntegerType()),
        T.StructField("BlackWins", T.LongType()),
        T.StructField("WhiteWins", T.LongType()),
        T.StructField("Draw", T.LongType()),
    ]
)

SQUARES_REPORT = T.StructType(
    [
        T.StructField("Location", T.StringType()),
        T.StructField("Count", T.LongType()),
    ]
)
