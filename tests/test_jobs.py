"""The whole-archive jobs: eight saved reports from one parse, in Parquet and CSV."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from knightshift import schemas
from knightshift.operators import reports as R
from knightshift.plans import jobs
from knightshift.sources import reports as W


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def csv_lines(folder):
    (part,) = glob.glob(os.path.join(folder, "part-*.csv"))
    with open(part, encoding="utf-8") as f:
        return f.read().splitlines()


def test_all_reports_agree_with_single_jobs(spark, sf0001, tmp_path):
    out = str(tmp_path / "all")
    counts = {r["report"]: r["rows"] for r in jobs.all_reports_job(spark, sf0001, out).collect()}
    assert set(counts) == set(jobs.REPORTS)
    games = jobs.ingest_archive_games(spark, sf0001, str(tmp_path / "ingest"))
    snake = games.select(*[F.col(pgn).alias(snake) for pgn, snake in schemas.TAGS], F.col("Notations").alias("notations"))
    for name in jobs.REPORTS:
        saved = spark.read.parquet(f"{out}/{name}/parquet")
        assert saved.count() == counts[name]
        single = getattr(jobs, f"{name}_report_job" if name in ("openings", "plies") else f"{name}_squares_job")
        assert rows(single(spark, sf0001, str(tmp_path / name))) == rows(saved)
        if name in jobs.PIECE_OF_REPORT:
            assert rows(R.piece_squares(snake, jobs.PIECE_OF_REPORT[name])) == rows(saved)
    header, *body = csv_lines(f"{out}/openings/csv")
    assert header == "Opening,Below1500,1500-2000,Above2000,Total"
    assert len(body) == counts["openings"]
    plies = [int(line.split(",")[0]) for line in csv_lines(f"{out}/plies/csv")[1:]]
    assert plies == sorted(plies)
    back = W.read_csv_report(spark, f"{out}/openings/csv", schemas.OPENINGS_REPORT, jobs.OPENINGS_CSV_HEADER)
    assert rows(back) == rows(spark.read.parquet(f"{out}/openings/parquet"))
