"""Opening lines, winning streaks, win chains and exported PGN on made-up games."""

import datetime
import random
from collections import Counter

from knightshift import schemas
from knightshift.operators import explorer, export, graph, novelties, streaks
from knightshift.operators import games as G

GAMES = ("site string, event string, white string, black string, result string, utc_date string, utc_time string, white_elo long, "
         "black_elo long, white_rating_diff string, black_rating_diff string, white_title string, black_title string, eco string, "
         "opening string, time_control string, termination string, notations array<string>")
COLUMNS = [field.split()[0] for field in GAMES.split(", ")]


def games_of(spark, *games):
    """Made-up games from dicts of their columns."""
    return spark.createDataFrame([tuple({"site": f"s{i:05d}", **g}.get(c) for c in COLUMNS) for i, g in enumerate(games)], GAMES)


def test_lines_have_no_depth_limit(spark):
    marks = ("", "+", "?!", "#")
    long = [f"m{i}" for i in range(43)]
    played = [{"notations": [m + marks[(i + k) % 4] for k, m in enumerate(long)], "result": ("1-0", "0-1", "1/2-1/2", "*")[i % 4]} for i in range(9)]
    played += [{"notations": long[:17], "result": "1-0"}, {"notations": [*long[:41], "other"], "result": None}, {"notations": [], "result": "1-0"}]
    played += [{"notations": ["bxc3"], "result": "1-0"}] * 5 + [{"notations": ["Bxc3"], "result": "1-0"}] * 5 + [{"notations": None}]
    found = {r["line"]: tuple(r)[1:] for r in explorer.shared_lines(games_of(spark, *played)).collect()}
    expected = Counter(" ".join(long[:k]) for g in played[:11] for k in range(1, min(len(g["notations"]), 41) + 1))
    assert {line: counts[1] for line, counts in found.items()} == {line: n for line, n in expected.items() if n >= 10}
    assert found["m0"] == (1, 11, 4, 2, 2) and found[" ".join(long[:41])] == (41, 10, 3, 2, 2)
    assert explorer.shared_lines(games_of(spark, {"notations": []})).count() == 0


def test_novelties_follow_the_latest_earlier_game(spark):
    long = [f"m{i}" for i in range(150)]
    moves = [["e4", "e5"], ["e4+", "e5!", "Nf3"], ["e4", "c5"], long, [*long[:149], "x"], long, ["d4"], ["e4", "e5", "Nf3"], [], None, ["E4"]]
    played = [{"notations": m, "utc_date": "2024.01.01", "utc_time": f"{i // 2:02d}:00:00"} for i, m in enumerate(moves)]
    played.append({"notations": ["e4", "e5", "a3"], "utc_date": "2023.12.31", "utc_time": "23:59:59"})
    expected = {
        ("s00011", 0, "e4", None), ("s00000", 2, None, "s00011"), ("s00001", 2, "Nf3", "s00000"), ("s00002", 1, "c5", "s00001"),
        ("s00003", 0, "m0", None), ("s00004", 149, "x", "s00003"), ("s00005", 150, None, "s00003"), ("s00006", 0, "d4", None),
        ("s00007", 3, None, "s00001"), ("s00010", 0, "E4", None)}
    for crowded in (1, 1_000_000):
        assert {tuple(r) for r in novelties.novelties(games_of(spark, *played), crowded=crowded).collect()} == expected
    assert novelties.novelties(games_of(spark, {"notations": []})).count() == 0


def test_novelties_across_hours_and_odd_rows(spark):
    """Made-up games over few hours with few moves, some without a readable start, some of them twice."""
    draw = random.Random(5)
    played = [{"site": f"s{i:03d}", "notations": [draw.choice(["a4", "b4+", "b4"]) for _ in range(draw.randrange(9))],
               "utc_date": "2024.01.01", "utc_time": draw.choice([None, "??:??:??", *(f"{h:02d}:{m}:00" for h in range(5) for m in (10, 20))])}
              for i in range(120)]
    moves = {g["site"]: [m.strip("+") for m in g["notations"]] for g in played if g["notations"]}
    start = {g["site"]: "" if g["utc_time"] in (None, "??:??:??") else g["utc_time"] for g in played}
    order, expected = sorted(moves, key=lambda site: (start[site], site)), set()
    for i, site in enumerate(order):
        known, followed = 0, None
        for earlier in order[:i]:
            k = next((k for k, (a, b) in enumerate(zip(moves[site], moves[earlier])) if a != b), min(len(moves[site]), len(moves[earlier])))
            if k and k >= known:
                known, followed = k, earlier
        expected.add((site, known, (moves[site] + [None])[known], followed))
    games = games_of(spark, *played, *played[:20])
    for ahead, crowded in ((1, 3), (3, 1_000_000)):
        found = [tuple(r) for r in novelties.novelties(games, ahead=ahead, crowded=crowded).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_streaks_run_over_midnight(spark):
    def game(day, hour, result, white="ann", black="bob", **more):
        return {"utc_date": f"2024.01.{day:02d}", "utc_time": f"{hour:02d}:00:00", "result": result, "white": white, "black": black, **more}

    played = [
        game(1, 1, "1-0"), game(1, 2, "0-1"), game(1, 3, "1-0"), game(1, 4, "*"), game(2, 5, "0-1", "bob", "ann"), game(4, 1, "1-0"),
        game(4, 1, "1/2-1/2"), game(5, 1, "1-0"), game(5, 2, "1-0"), game(5, 3, "1-0"), game(6, 1, "1-0", "ann", "ann"),
        game(6, 2, "1-0", "carl", "dora"), game(6, 2, "1-0", "carl", "dora"), {**game(6, 3, "1-0"), "utc_time": "unknown"},
    ]
    at = datetime.datetime
    assert {tuple(r) for r in streaks.winning_streaks(games_of(spark, *played)).collect()} == {
        ("ann", 3, at(2024, 1, 1, 3), at(2024, 1, 4, 1)), ("bob", 1, at(2024, 1, 1, 2), at(2024, 1, 1, 2)),
        ("carl", 2, at(2024, 1, 6, 2), at(2024, 1, 6, 2))}


def test_win_chain_of_fifty_players(spark):
    names = [f"p{i:02d}" for i in range(50)]
    chain = [{"white": b, "black": a, "result": "1-0", "white_elo": 1000} for a, b in zip(names, names[1:])]
    more = [{"white": "p00", "black": "zoe", "result": "1-0", "white_elo": 2000}, {"white": "zoe", "black": "q", "result": "1/2-1/2", "black_elo": 2000},
            {"white": "p02", "black": "q1", "result": "0-1"}, {"white": "q1", "black": "p01", "result": "0-1"}, {"white": "a", "black": "p01", "result": "1-0"},
            {"white": "p02", "black": "a", "result": "1-0"}]
    found = {r["player"]: (r["wins"], r["via"]) for r in graph.win_chains(games_of(spark, *chain, *more)).collect()}
    expected = {name: (i, names[i - 1] if i else None) for i, name in enumerate(names)}
    assert found == {**expected, "zoe": (None, None), "q": (None, None), "q1": (3, "p02"), "a": (2, "p01")}
    unrated = graph.win_chains(games_of(spark, {"white": "x", "black": "y", "result": "1-0"})).collect()
    assert {tuple(r) for r in unrated} == {("x", None, None), ("y", None, None)}
    assert graph.win_chains(games_of(spark).limit(0)).count() == 0 and graph.pagerank(games_of(spark).limit(0)).count() == 0


def test_exported_text_reads_back(spark):
    game = {"site": "abcd1234", "event": 'Rated "Open" \\ cup', "white": "ann", "black": "bob", "result": "1-0", "utc_date": "2024.01.02",
            "utc_time": "03:04:05", "white_elo": 1500, "notations": ["e4", "e5", "Nf3+"]}
    games = games_of(spark, game, {"site": "x", "result": "*", "notations": []})
    texts = {r["site"]: r["pgn"] for r in export.pgn_texts(games).collect()}
    assert texts["abcd1234"] == (
        '[Event "Rated \\"Open\\" \\\\ cup"]\n[Site "https://example.org/abcd1234"]\n[Date "2024.01.02"]\n[Round "-"]\n[White "ann"]\n'
        '[Black "bob"]\n[Result "1-0"]\n[UTCDate "2024.01.02"]\n[UTCTime "03:04:05"]\n[WhiteElo "1500"]\n\n1. e4 e5 2. Nf3+ 1-0\n\n')
    assert texts["x"].endswith('[Result "*"]\n\n*\n\n')
    records = spark.createDataFrame([(i, "a", i, None, text) for i, text in enumerate(texts.values())], schemas.RECORDS)
    back = G.games_from_records(records)
    assert {tuple(map(str, r)) for r in back.collect()} == {tuple(map(str, r)) for r in games.select(*back.columns).collect()}
