"""Export files without the names of closed accounts, on made-up records."""

from pathlib import Path

from knightshift import schemas
from knightshift.plans import jobs, saved_reports

PLAYERS = "player_id long, username string, disabled boolean"


def erased(spark, folder, out):
    return {r["record_id"]: r for r in saved_reports.erase_accounts_job(spark, str(folder), str(out)).collect()}


def test_only_closed_names_go(spark, tmp_path):
    values = {  # archive, old offset, text, expected text, names removed
        1: ("a.pgn", 0, '\ufeff[White "gone"]\r\n[Black "Gone"]\r\n\r\n1. e4 {gone} 1-0\r\n\r\n', '\ufeff[White "?"]\r\n[Black "Gone"]\r\n\r\n1. e4 {gone} 1-0\r\n\r\n', 1),
        2: ("a.pgn", 90, '[Event "gone"]\n[White "ann"]\n[Black "go', None, 0),
        3: ("a.pgn", 200, '[White "gone"]\n[White "gone"]\n[Annotator "https://example.org/@/gone"]\n\n[Black "gone"] é 0-1\n\n',
            '[White "?"]\n[White "?"]\n[Annotator "?"]\n\n[Black "gone"] é 0-1\n\n', 3),
        4: ("a.pgn", 200, '[Black "q\\"uote"]\n[Annotator "gone/x"]\n\n*\n', '[Black "?"]\n[Annotator "gone/x"]\n\n*\n', 1),
        5: ("b 12%.pgn", 7, '[White "gone"]', '[White "?"]', 1),
        6: ("c.pgn", 0, "no tags, gone", None, 0),
        7: ("c.pgn", 5, "", None, 0),
        8: ("c.pgn", 9, '[Black "gone"]\n\n\n', '[Black "?"]\n\n\n', 1),
    }
    records = [(i, archive, offset, None, text) for i, (archive, offset, text, _, _) in values.items()]
    spark.createDataFrame(records + records[:3], schemas.RECORDS).write.parquet(str(tmp_path / "in/pgn_records.parquet"))
    players = [(1, "gone", True), (2, 'q"uote', True), (3, "ann", False), (4, "Gone", False)]
    spark.createDataFrame(players, PLAYERS).write.parquet(str(tmp_path / "in/players.parquet"))
    for _ in range(2):  # the second run replaces the first one's files
        found = erased(spark, tmp_path / "in", tmp_path / "out")
        assert {i: (r["value"], r["names_removed"]) for i, r in found.items()} == {
            i: (text if new is None else new, removed) for i, (_, _, text, new, removed) in values.items()}
        written = {p.name: p.read_bytes() for p in (tmp_path / "out/files").iterdir() if not p.name.startswith(".")}
        assert written == {name: b"".join(found[i]["value"].encode() for i in ids) for name, ids in {
            "a.pgn": (1, 2, 3, 4), "b 12%.pgn": (5,), "c.pgn": (6, 7, 8)}.items()}
        assert all(written[r["archive"]][r["byte_offset"]:].startswith(r["value"].encode()) for r in found.values())


def test_a_second_run_over_the_output_changes_nothing(spark, sf0001, tmp_path):
    first = erased(spark, sf0001, tmp_path / "first")
    assert set(first) == {r[0] for r in jobs.records_of(spark, sf0001).select("record_id").collect()}
    (tmp_path / "in").mkdir()
    (tmp_path / "in/players.parquet").symlink_to(Path(sf0001) / "players.parquet")
    spark.read.parquet(str(tmp_path / "first/records")).selectExpr(
        "record_id", "archive", "byte_offset", "timestamp '2024-01-01' AS fetched_at", "value").write.parquet(str(tmp_path / "in/pgn_records.parquet"))
    second = erased(spark, tmp_path / "in", tmp_path / "second")
    assert {i: (r["byte_offset"], r["value"], 0) for i, r in first.items()} == {
        i: (r["byte_offset"], r["value"], r["names_removed"]) for i, r in second.items()}
