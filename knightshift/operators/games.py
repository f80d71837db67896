"""From export records to the games table.

`parse_records` is one narrow projection: every record is parsed where it
lies, with no shuffle. `latest_per_site` is the single shuffle of ingest; it
keeps the newest record of each game.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift import schemas
from knightshift.functions import pgn


def tokenize(records: DataFrame, keep, annotated: bool = False) -> DataFrame:
    """Adds `_head` (tag section), `_tokens` (main line with result) and `_last` to records.

    With `annotated`, also `_annotated`: the main line with each move's
    comments kept as tokens after it (see `pgn.annotated_pieces`).

    Each step is its own projection over column references, so every regex
    and array function runs once per record. The tag section and tokens leave
    through a one-row generator: the optimizer pushes a filter through a plain
    projection by copying the projected expression into it, which would run
    the tokenizer again for every later filter on validity; it cannot push a
    filter on generated columns below the generator.
    """
    text = records.select(*keep, pgn.normalize(F.col("value")).alias("_text"))
    moves = text.select(
        *keep,
        pgn.header(F.col("_text")).alias("_head"),
        pgn.movetext(F.col("_text")).alias("_moves"),
    )
    bodies = [pgn.movetext_body(F.col("_moves")).alias("_body")]
    if annotated:
        bodies.append(pgn.annotated_pieces(F.col("_moves")).alias("_notes"))
    split = moves.select(*keep, "_head", *bodies)
    fields = [F.col("_head").alias("_head"), pgn.body_tokens(F.col("_body")).alias("_tokens")]
    if annotated:
        fields.append(pgn.annotated_tokens(F.col("_notes")).alias("_annotated"))
    tokens = split.select(*keep, F.inline(F.array(F.struct(*fields))))
    return tokens.select("*", pgn.last_token(F.col("_tokens")).alias("_last"))


def parse_records(records: DataFrame, annotated: bool = False) -> DataFrame:
    """One row per input row: its columns but `value`, the games-table columns and validity.

    Columns added: the snake_case game columns (`event` is the full Event
    text, `site` the game id), `notations` (main-line SAN tokens),
    `movetext_result` (the terminating result token, NULL if missing),
    `has_site`, `valid`, and `reasons` (`no_site`, `no_result`). With
    `annotated`, also `annotated`: the main line with comment tokens after
    the moves they follow, result markers removed.
    """
    keys = [c for c in records.columns if c != "value"]
    staged = tokenize(records, keys, annotated)
    extra = [pgn.without_results(F.col("_annotated")).alias("annotated")] if annotated else []
    raw = staged.select(
        *keys,
        *extra,
        *[pgn.tag(F.col("_head"), name).alias(snake) for name, snake in schemas.TAGS],
        pgn.without_results(F.col("_tokens")).alias("notations"),
        pgn.terminal_result(F.col("_last")).alias("movetext_result"),
    )
    typed = {name: snake for name, snake in schemas.TAGS}
    parsed = raw.withColumns(
        {
            typed["WhiteElo"]: pgn.rating(F.col("white_elo")),
            typed["BlackElo"]: pgn.rating(F.col("black_elo")),
            typed["Site"]: pgn.game_id(F.col("site")),
        }
    )
    has_site = F.col("site").isNotNull()
    has_result = F.col("movetext_result").isNotNull()
    return parsed.select(
        "*",
        has_site.alias("has_site"),
        (has_site & has_result).alias("valid"),
        F.array_compact(
            F.array(
                F.when(~has_site, F.lit("no_site")),
                F.when(~has_result, F.lit("no_result")),
            )
        ).alias("reasons"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Rows with the same record_id are copies of one record: keep one."""
    return records.dropDuplicates(["record_id"])


def latest_per_site(parsed: DataFrame, by=("fetched_at", "record_id")) -> DataFrame:
    """Among valid parsed records, one per site: the last one in the order of the columns `by`.

    Copies of one record (same record_id) tie completely and are identical, so
    no separate copy removal is needed. The window's rank filter lets Spark
    cut each map partition to its local winners before the shuffle.
    """
    order = Window.partitionBy("site").orderBy(*[F.desc(c) for c in by])
    return (
        parsed.where("valid")
        .withColumn("_rank", F.row_number().over(order))
        .where("_rank = 1")
        .drop("_rank")
    )


def games_from_records(records: DataFrame) -> DataFrame:
    """The games table (snake_case columns) from raw export records."""
    return latest_per_site(parse_records(records)).select(*schemas.GAME_COLUMNS)


def quarantine(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Invalid records, each once, with the reasons they fail and the columns `keep`."""
    return (
        parsed.where(~F.col("valid"))
        .select("record_id", "archive", "fetched_at", "reasons", *keep)
        .transform(lambda df: one_row_per(df, "record_id"))
    )


def to_pgn_columns(games: DataFrame) -> DataFrame:
    """Games table in PGN tag names; Event becomes its second word."""
    cols = []
    for name, snake in schemas.TAGS:
        c = F.col(snake)
        if name == "Event":
            c = pgn.event_kind(c)
        cols.append(c.alias(name))
    return games.select(*cols, F.col("notations").alias("Notations"))


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """One row of each group of rows sharing `key`, for tables where such rows are copies.

    A rank filter rather than `dropDuplicates`: Spark cuts each map task to
    one row per key before the shuffle, and array columns do not force a
    sort-based aggregate.
    """
    first = Window.partitionBy(key).orderBy(key)
    return df.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")


def distinct_games(games: DataFrame) -> DataFrame:
    """Rows of the games table that share a site are copies: keep one."""
    return one_row_per(games, "site")
