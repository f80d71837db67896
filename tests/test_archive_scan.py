"""Reading PGN export files as text gives the same games whatever the split size or compression."""

import gzip
import os
from collections import Counter

from knightshift.operators import games as G
from knightshift.plans import jobs
from knightshift.sources import records as S
from tests.conftest import data_root


def export_files(spark, folder, target, compress=False):
    """The export files rebuilt from the records: values of each archive in byte order, copies once."""
    by_archive = {}
    for r in jobs.records_of(spark, folder).dropDuplicates(["record_id"]).collect():
        by_archive.setdefault(r["archive"], []).append((r["byte_offset"], r["value"]))
    os.makedirs(target, exist_ok=True)
    for archive, parts in by_archive.items():
        data = "".join(v for _, v in sorted(parts)).encode("utf-8")
        if compress:
            with gzip.open(os.path.join(target, archive + ".gz"), "wb") as f:
                f.write(data)
        else:
            with open(os.path.join(target, archive), "wb") as f:
                f.write(data)
    return target


def games_of_text(spark, path):
    parsed = S.without_preambles(G.parse_records(S.scan_archive(spark, path)))
    rows = parsed.where("valid").select("site", "white", "black", "result", "notations").collect()
    return Counter((r[0], r[1], r[2], r[3], tuple(r[4])) for r in rows)


def test_text_scan_matches_records(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    expected = Counter(
        (r["Site"], r["White"], r["Black"], r["Result"], tuple(r["Notations"]))
        for r in jobs.ingest_archive_games(spark, folder, str(tmp_path / "ingest")).collect()
    )
    plain = export_files(spark, folder, str(tmp_path / "plain"))
    assert games_of_text(spark, plain) == expected
    packed = export_files(spark, folder, str(tmp_path / "gz"), compress=True)
    assert games_of_text(spark, packed) == expected
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        split = G.parse_records(S.scan_archive(spark, plain))
        assert split.rdd.getNumPartitions() > 10
        assert games_of_text(spark, plain) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
