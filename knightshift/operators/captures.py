"""Which piece a capture takes, followed from square to square within each game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightshift.functions import pgn, san
from knightshift.operators.similarity import settled

BACK_RANK = dict(zip("abcdefgh", "RNBQKBNR", strict=True))


def starting_piece(location: Column) -> Column:
    """The piece that stands on a square when a game begins; NULL if none."""
    file, rank = F.substring(location, 1, 1), F.substring(location, 2, 1)
    officer = F.coalesce(*[F.when(file == f, piece) for f, piece in BACK_RANK.items()])
    return F.when(rank.isin("1", "8"), officer).when(rank.isin("2", "7") & file.isin(*BACK_RANK), "P")


def landed_pieces(games: DataFrame) -> DataFrame:
    """Per game: `landed`, its landings in order with the piece that then stands there, and `places`, their squares."""
    def of_move(token, ply):
        takes = token.contains("x")
        return F.transform(san.plain_landings(token, ply), lambda m: F.struct(
            ply.alias("ply"), m["piece"].alias("piece"), m["location"].alias("location"), takes.alias("takes"),
            F.when((m["piece"] == "P") & token.contains("="), promoted(token)).otherwise(m["piece"]).alias("stands")))

    def promoted(token):
        new = F.regexp_extract(token, "=([QRBNK])", 1)
        return F.when(new != "", new).otherwise("P")

    plain = settled(games, [], moves=F.transform("notations", pgn.strip_marks))
    landed = settled(plain, [], landed=F.flatten(F.transform("moves", of_move)))
    return settled(landed, ["landed"], places=F.transform("landed", lambda m: m["location"]))


def captured_pieces(games: DataFrame) -> DataFrame:
    """Captures per side, capturing piece and captured piece.

    The captured piece is the last one that landed on the square, or else the
    one that started there. A promoted pawn landed as its new piece. A pawn
    taken en passant stood behind the square: the move before was its double
    step. Squares are looked up within the game's row, so only counts are shuffled.
    """
    def capture(move, k):
        square, white = move["location"], move["ply"] % 2 == 0
        ago = F.array_position(F.reverse(F.slice("places", 1, k)), square)
        stood = F.get("landed", (k - F.nullif(ago, F.lit(0))).cast("int"))["stands"]
        step = F.when(k > 0, F.get("landed", k - 1))
        en_passant = (
            (move["piece"] == "P") & (step["piece"] == "P") & ~step["takes"] & (step["ply"] == move["ply"] - 1)
            & (F.substring(square, 2, 1) == F.when(white, "6").otherwise("3"))
            & (step["location"] == F.concat(F.substring(square, 1, 1), F.when(white, "5").otherwise("4")))
        )
        return F.when(move["takes"], F.struct(
            san.side(move["ply"]).alias("side"), move["piece"].alias("piece"),
            F.when(en_passant, "P").otherwise(F.coalesce(stood, starting_piece(square))).alias("captured")))

    captures = F.filter(F.transform("landed", capture), lambda c: c.isNotNull())
    return landed_pieces(games).select(F.inline(captures)).groupBy("side", "piece", "captured").agg(F.count("*").alias("captures"))
