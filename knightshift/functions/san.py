"""Standard Algebraic Notation: which piece a move moves and where it lands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from knightshift.functions.pgn import strip_marks

PIECES = ("K", "Q", "R", "B", "N", "P")

# Squares of castling: (side, castle) -> king square, rook square.
CASTLING = {
    ("White", "O-O"): ("g1", "f1"),
    ("White", "O-O-O"): ("c1", "d1"),
    ("Black", "O-O"): ("g8", "f8"),
    ("Black", "O-O-O"): ("c8", "d8"),
}


def side(ply: Column) -> Column:
    """White moves at even 0-based index, Black at odd."""
    return F.when(ply % 2 == 0, F.lit("White")).otherwise(F.lit("Black"))


def moved_piece(token: Column) -> Column:
    """Piece letter of a non-castling move: K Q R B N by first character, P for a-h."""
    first = F.substring(token, 1, 1)
    return F.when(first.isin("K", "Q", "R", "B", "N"), first).when(
        first.isin(*"abcdefgh"), F.lit("P")
    )


def destination(token: Column) -> Column:
    """Last two characters after marks, captures and any promotion are removed."""
    return _plain_destination(strip_marks(token))


def _plain_destination(s: Column) -> Column:
    s = F.when(F.substring(s, 1, 1).isin(*"abcdefgh"), F.substring_index(s, "=", 1)).otherwise(s)
    return F.right(F.translate(s, "x", ""), F.lit(2))


def _castle(kind: str, ply: Column) -> Column:
    white = ply % 2 == 0
    wk, wr = CASTLING[("White", kind)]
    bk, br = CASTLING[("Black", kind)]
    return F.array(
        F.struct(F.lit("K").alias("piece"), F.when(white, wk).otherwise(bk).alias("location")),
        F.struct(F.lit("R").alias("piece"), F.when(white, wr).otherwise(br).alias("location")),
    )


def compat_landings(token: Column, ply: Column) -> Column:
    """Landings as a line-by-line reader finds them: castling only when written bare.

    `O-O+` or `O-O?!` lands nothing, since castling is looked up before marks
    are stripped. A token that starts with P, such as a leaked comment word,
    lands a pawn; every other token is read as in `landings`.
    """
    piece = F.when(token.startswith("P"), F.lit("P")).otherwise(moved_piece(token))
    one = F.array(F.struct(piece.alias("piece"), destination(token).alias("location")))
    none = F.array().cast("array<struct<piece:string,location:string>>")
    return (
        F.when(token == "O-O", _castle("O-O", ply))
        .when(token == "O-O-O", _castle("O-O-O", ply))
        .when(piece.isNotNull(), one)
        .otherwise(none)
    )


def landings(token: Column, ply: Column) -> Column:
    """array<struct<piece, location>> of the squares a move lands pieces on.

    Castling lands the king and the rook; other moves land one piece; a token
    that names no piece lands nothing.
    """
    return plain_landings(strip_marks(token), ply)


def plain_landings(s: Column, ply: Column) -> Column:
    """`landings` of a move without marks, for moves whose marks were stripped before.

    Within a lambda nothing is shared between subexpressions, so stripping
    them once there saves most of the work.
    """
    white = ply % 2 == 0

    def castle(kind):
        wk, wr = CASTLING[("White", kind)]
        bk, br = CASTLING[("Black", kind)]
        return F.array(
            F.struct(F.lit("K").alias("piece"), F.when(white, wk).otherwise(bk).alias("location")),
            F.struct(F.lit("R").alias("piece"), F.when(white, wr).otherwise(br).alias("location")),
        )

    piece = moved_piece(s)
    one = F.array(F.struct(piece.alias("piece"), _plain_destination(s).alias("location")))
    none = F.array().cast("array<struct<piece:string,location:string>>")
    return (
        F.when(piece.isNotNull(), one)
        .when(s == "O-O", castle("O-O"))
        .when(s == "O-O-O", castle("O-O-O"))
        .otherwise(none)
    )


def mover(token: Column) -> Column:
    """Piece credited with a move, castling counted once as the king."""
    s = strip_marks(token)
    return F.when(s.isin("O-O", "O-O-O"), F.lit("K")).otherwise(moved_piece(s))
