"""Openings named by the catalog of known openings: tag checks and naming by moves.

The catalog is a fixed reference table (a few hundred rows, not growing with
the archive); it is broadcast once its row count is checked against a bound,
and joined on its columns otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift.functions import pgn

# Largest catalog, in rows, that is sent whole to every task.
BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast if it has at most `max_rows` rows, else unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def plain_moves(tokens: F.Column) -> F.Column:
    """Move tokens without check, mate and annotation marks."""
    return F.transform(tokens, pgn.strip_marks)


def catalog_moves(catalog: DataFrame) -> DataFrame:
    """Catalog rows with `moves`: the defining moves as tokens, no numbers and no marks."""
    text = F.regexp_replace(F.col("pgn"), r"\d+\.+", " ")
    tokens = F.filter(F.split(F.trim(text), r"\s+"), lambda t: t != "")
    return catalog.select("eco", "name", plain_moves(tokens).alias("moves"))


def opening_catalog_check(games: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per Opening tag: games, whether the catalog knows the name, and games whose moves fit it."""
    named = games.where(F.col("opening").isNotNull() & (F.col("opening") != "?")).select(
        "site", "opening", plain_moves(F.col("notations")).alias("game_moves")
    )
    entries = bounded_broadcast(catalog_moves(catalog))
    fits = F.slice(F.col("game_moves"), 1, F.size("moves")) == F.col("moves")
    per_game = (
        named.join(entries, named["opening"] == entries["name"], "left")
        .groupBy("site", "opening")
        .agg(
            F.max(F.col("name").isNotNull()).alias("known"),
            F.max(F.coalesce(fits & (F.size("game_moves") >= F.size("moves")), F.lit(False))).alias("fits"),
        )
    )
    return per_game.groupBy("opening").agg(
        F.count("*").alias("games"),
        F.max("known").alias("in_catalog"),
        F.count_if("fits").alias("matching_games"),
    )


def classify_by_moves(games: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per game: the catalog entry with the most moves that the game begins with.

    Each game offers its move prefixes up to the longest catalog line; these
    are equi-joined with the catalog on the moves themselves. Ties go to the
    smaller eco, then the smaller name; no fit gives NULL names and 0 plies.
    """
    entries = catalog_moves(catalog).select(
        "eco", "name", F.array_join("moves", " ").alias("line"), F.size("moves").alias("plies")
    )
    longest = entries.agg(F.max("plies")).first()[0] or 0
    entries = bounded_broadcast(entries)
    moves = plain_moves(F.slice("notations", 1, longest))
    upto = F.sequence(F.lit(1), F.size(moves))
    prefixes = games.select(
        "site",
        F.explode_outer(
            F.when(F.size(moves) > 0, F.transform(upto, lambda n: F.array_join(F.slice(moves, 1, n), " ")))
        ).alias("line"),
    )
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("plies")).alias("p"), "eco", "name")))
    return (
        prefixes.join(entries, "line", "left")
        .groupBy("site")
        .agg(best.alias("b"))
        .select(
            "site",
            F.col("b.eco").alias("eco"),
            F.col("b.name").alias("name"),
            F.coalesce(-F.col("b.p"), F.lit(0)).cast("int").alias("matched_plies"),
        )
    )
