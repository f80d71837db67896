"""Captures, scores after a result, tournaments, late files and landings per game, on made-up games."""

import datetime

from knightshift import schemas
from knightshift.operators import captures, form, recap, records, reports, tournaments
from tests.test_lines_and_chains import games_of


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_captures_follow_the_pieces(spark):
    # Not legal play, but each token says what lands where.
    en_passant = ["e4", "a6", "e5", "d5", "exd6+", "Qxd6", "O-O", "h5"]
    promoted = ["b8=Q", "Rxb8", "Nxe8?!", "Kxc3"]
    no_step = ["a3", "d6", "h3", "d5", "Nf3", "a6", "exd6"]  # the double step was two moves ago, and d6 holds the pawn that stood there
    games = games_of(spark, {"notations": en_passant}, {"notations": promoted}, {"notations": no_step}, {"notations": []}, {"notations": None})
    assert rows(captures.captured_pieces(games)) == {
        ("White", "P", "P", 2), ("Black", "Q", "P", 1), ("Black", "R", "Q", 1), ("White", "N", "K", 1), ("Black", "K", None, 1)}


def test_next_game_within_half_an_hour(spark):
    def game(date, time, result, white="ann", black="bob", rating=1500):
        return {"utc_date": date, "utc_time": time, "result": result, "white": white, "black": black, "white_elo": rating, "black_elo": 1500}

    games = games_of(
        spark, game("2024.01.01", "23:30:00", "1-0"), game("2024.01.02", "00:00:00", "0-1", "ann", "carl"),  # over midnight, after just half an hour
        game("2024.01.02", "00:10:00", "*", "ann", "dora"), game("2024.01.02", "00:20:00", "1/2-1/2", "ann", "dora", 1900),
        game("2024.01.02", "00:50:01", "1-0"), game("2024.01.02", "00:55:00", "1-0", rating=None), game("2024.01.02", "01:00:00", "1-0", "ann", "ann"))
    found = {r["previous"]: (r["games"], r["score"], round(r["expected"], 6)) for r in form.next_game_scores(games).collect()}
    assert found == {"win": (1, 0.0, 0.5), "loss": (1, 0.5, round(1 / (1 + 10 ** -1), 6))}


def test_standings_with_shared_places(spark):
    def game(white, black, result, event="Spring Cup"):
        return {"event": event, "white": white, "black": black, "result": result}

    games = games_of(
        spark, game("ann", "bob", "1-0"), game("carl", "ann", "1-0"), game("bob", "carl", "1-0"), game("dora", "carl", "1/2-1/2"),
        game("dora", "dora", "1-0"), game("bob", "ann", "*"), game("ann", "bob", "1-0", "Rated Blitz game"), game("x", "y", "1/2-1/2", "Final"))
    assert rows(tournaments.standings(games)) == {
        ("Spring Cup", "carl", 3, 1.5, 1.25, 1), ("Spring Cup", "bob", 2, 1.0, 1.5, 2), ("Spring Cup", "ann", 2, 1.0, 1.0, 3),
        ("Spring Cup", "dora", 1, 0.5, 0.75, 4), ("Final", "x", 1, 0.5, 0.25, 1), ("Final", "y", 1, 0.5, 0.25, 1)}


def test_recap_of_one_year(spark):
    def game(white, black, result, **more):
        return {"white": white, "black": black, "result": result, "utc_date": "2024.02.03", "notations": ["e4", "e5", "f4"], **more}

    games = games_of(
        spark, game("ann", "bob", "1-0", opening="Zed", black_elo=1500), game("bob", "ann", "0-1", opening="Abe", white_elo=1500),
        game("ann", "carl", "*", opening="?", utc_date="2024.12.31"), game("ann", "carl", "1-0", utc_date="2023.12.31", black_elo=2000), game("ann", "ann", "1-0"))
    assert rows(recap.year_recap(games, 2024)) == {
        ("ann", 3, 1.0, 5, "Abe", "bob", "2024.02.03", "s00000"), ("bob", 2, 0.0, 3, "Abe", "ann", "2024.02.03", None),
        ("carl", 1, None, 1, None, "ann", "2024.12.31", None)}


def test_late_games_per_file(spark):
    def record(i, archive, date, result="1-0"):
        return i, archive, i, datetime.datetime(2024, 4, 1), f'[Site "https://example.org/{i}"]\n[UTCDate "{date}"]\n\n1. e4 {result}\n\n'

    found = records.late_records(spark.createDataFrame([
        record(1, "export_2024-03_001.pgn", "2024.03.01"), record(2, "export_2024-03_001.pgn", "2024.02.29"), record(2, "export_2024-03_001.pgn", "2024.02.29"),
        record(3, "export_2024-03_001.pgn", "2024.01.31"), record(4, "export_2024-03_001.pgn", "2024.01.01", ""), record(5, "export_2024-03_002.pgn", "2024.03.31"),
    ], schemas.RECORDS))
    assert rows(found) == {("export_2024-03_001.pgn", 3, 2, 30), ("export_2024-03_002.pgn", 1, 0, None)}


def test_landings_of_each_piece_in_order(spark):
    found = reports.piece_destinations(games_of(spark, {"notations": ["e4", "O-O", "exd5+", "Nf6", "a8=Q#", "Rxf6"]}, {"notations": []}))
    played = {"P": ["e4", "d5", "a8"], "K": ["g8"], "R": ["f8", "f6"], "N": ["f6"]}
    assert {(r["site"], r["piece"]): r["locations"] for r in found.collect()} == {
        (site, piece): lists.get(piece, []) for site, lists in (("s00000", played), ("s00001", {})) for piece in "KQRBNP"}
