"""Audits of export records: rule checks, copies, late games, per-file summaries, title carry-forward."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightshift.functions import pgn
from knightshift.operators import games as G


def validate_records(records: DataFrame) -> DataFrame:
    """Records breaking a rule, each once, with reason codes in rule order.

    Rules: no_site, no_result (movetext without comments and variations does
    not end in a result), result_mismatch (Result tag absent, or it differs
    from the movetext result), bad_rating (a rating tag absent or not all digits).
    """
    head = F.col("_head")
    checked = G.tokenize(records, ["record_id", "archive"]).select(
        "record_id", "archive",
        pgn.tag(head, "Site").alias("_site"),
        pgn.tag(head, "Result").alias("_result"),
        pgn.terminal_result(F.col("_last")).alias("_final"),
        pgn.tag(head, "WhiteElo").alias("_we"),
        pgn.tag(head, "BlackElo").alias("_be"),
    )
    digits = "^[0-9]+$"
    mismatch = F.col("_result").isNull() | (
        F.col("_final").isNotNull() & (F.col("_final") != F.col("_result"))
    )
    bad_rating = (
        F.col("_we").isNull() | F.col("_be").isNull() | ~F.col("_we").rlike(digits) | ~F.col("_be").rlike(digits)
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_site").isNull(), F.lit("no_site")),
            F.when(F.col("_final").isNull(), F.lit("no_result")),
            F.when(mismatch, F.lit("result_mismatch")),
            F.when(bad_rating, F.lit("bad_rating")),
        )
    )
    return (
        checked.select("record_id", "archive", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .transform(lambda df: G.one_row_per(df, "record_id"))
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per game id: the kept record (latest fetched_at, then largest record_id) and copies."""
    text = pgn.normalize(F.col("value"))
    keyed = (
        records.select(
            "record_id", "fetched_at", pgn.game_id(pgn.tag(pgn.header(text), "Site")).alias("site")
        )
        .where(F.col("site").isNotNull())
        .dropDuplicates(["record_id"])
    )
    kept = F.max(F.struct("fetched_at", "record_id"))
    return keyed.groupBy("site").agg(kept.alias("_k"), F.count("*").alias("copies")).select(
        "site", F.col("_k.record_id").alias("record_id"), F.col("_k.fetched_at").alias("fetched_at"), "copies"
    )


def archive_file_summary(records: DataFrame) -> DataFrame:
    """Per export file: distinct records, distinct valid games, invalid records, bytes, fetch range."""
    sized = records.select("record_id", "archive", "fetched_at", "value", F.octet_length("value").alias("bytes"))
    per_record = (
        G.parse_records(sized)
        .select("record_id", "archive", "fetched_at", "valid", "site", "bytes")
        .dropDuplicates(["record_id"])
    )
    return per_record.groupBy("archive").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.when(F.col("valid"), F.col("site"))).alias("games"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def late_records(records: DataFrame) -> DataFrame:
    """Per export file: valid games, games played in an earlier month, and the largest lag in days."""
    valid = (
        G.parse_records(records)
        .where("valid")
        .select("record_id", "archive", "utc_date")
        .dropDuplicates(["record_id"])
    )
    file_month = F.regexp_extract("archive", r"export_(\d{4}-\d{2})", 1)
    play_month = F.regexp_replace(F.substring("utc_date", 1, 7), r"\.", "-")
    late = play_month < file_month
    first_day = F.try_to_date(F.concat(file_month, F.lit("-01")), "yyyy-MM-dd")
    lag = F.datediff(first_day, F.try_to_date("utc_date", "yyyy.MM.dd"))
    return valid.groupBy("archive").agg(
        F.count("*").alias("games"),
        F.count_if(late).alias("late_games"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def carry_forward(
    records: DataFrame, columns, chunk_bytes: int = 1 << 26
) -> DataFrame:
    """Fill NULLs of `columns` from the nearest earlier record of the same archive.

    Records are ordered by (byte_offset, record_id) within an archive. To keep
    an archive of any size from landing in one task, each archive is cut into
    byte ranges of `chunk_bytes`: values are carried within each range by a
    window, each range's last value is carried across ranges on a table of
    one row per range, and the two are combined with a join on the same keys,
    so the large side is shuffled only once.
    """
    chunked = records.withColumn("_chunk", F.floor(F.col("byte_offset") / F.lit(chunk_bytes)))
    order = ["byte_offset", "record_id"]
    within = Window.partitionBy("archive", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = chunked.select(
        "*", *[F.last(c, ignorenulls=True).over(within).alias(f"_in_{c}") for c in columns]
    )
    ends = chunked.groupBy("archive", "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_end_{c}") for c in columns]
    )
    before = Window.partitionBy("archive").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = ends.select(
        "archive", "_chunk", *[F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_prev_{c}") for c in columns]
    )
    joined = filled.join(carried_in, ["archive", "_chunk"], "left")
    return joined.select(
        *[c for c in records.columns if c not in columns],
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_prev_{c}")).alias(c) for c in columns],
    )


def carry_forward_titles(records: DataFrame, chunk_bytes: int = 1 << 26) -> DataFrame:
    """Per record: its White/Black title, else the nearest earlier one in the same archive."""
    text = pgn.normalize(F.col("value"))
    head = pgn.header(text)
    titles = records.select(
        "record_id", "archive", "byte_offset",
        pgn.tag(head, "WhiteTitle").alias("white_title"),
        pgn.tag(head, "BlackTitle").alias("black_title"),
    ).dropDuplicates(["record_id"])
    return carry_forward(titles, ["white_title", "black_title"], chunk_bytes).select(
        "record_id", "archive", "white_title", "black_title"
    )
