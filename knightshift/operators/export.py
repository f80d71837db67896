"""The games table written back as PGN text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def tag_line(name: str, value: Column) -> Column:
    """`[Name "value"]` and a line feed; nothing for NULL."""
    escaped = F.replace(F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.coalesce(F.concat(F.lit(f'[{name} "'), escaped, F.lit('"]\n')), F.lit(""))


def movetext(moves: Column, result: Column) -> Column:
    """Moves in one line, with a number before each of White's, and the result last."""
    numbered = F.transform(moves, lambda move, ply: F.when(
        ply % 2 == 0, F.concat((ply / 2 + 1).cast("int").cast("string"), F.lit(". "), move)).otherwise(move))
    return F.array_join(F.array_append(numbered, result), " ")


def pgn_texts(games: DataFrame, site_prefix: str = "https://example.org/") -> DataFrame:
    """Per game: site and pgn, its text as in an export file, which ends in an empty line."""
    tags = {
        "Event": "event", "Site": F.concat(F.lit(site_prefix), F.col("site")), "Date": "utc_date", "Round": F.lit("-"),
        "White": "white", "Black": "black", "Result": "result", "UTCDate": "utc_date", "UTCTime": "utc_time",
        "WhiteElo": "white_elo", "BlackElo": "black_elo", "WhiteRatingDiff": "white_rating_diff",
        "BlackRatingDiff": "black_rating_diff", "WhiteTitle": "white_title", "BlackTitle": "black_title",
        "ECO": "eco", "Opening": "opening", "TimeControl": "time_control", "Termination": "termination",
    }
    head = [tag_line(name, F.col(value) if isinstance(value, str) else value) for name, value in tags.items()]
    moves = movetext(F.coalesce("notations", F.array().cast("array<string>")), F.coalesce("result", F.lit("*")))
    return games.select("site", F.concat(*head, F.lit("\n"), moves, F.lit("\n\n")).alias("pgn"))
