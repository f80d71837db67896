"""Reports over the games table of a folder, one function per report.

Each function takes a session and a folder holding `games.parquet` (and
`players.parquet` where accounts are needed), keeps one row per site, and
returns the report as a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightshift.operators import activity as V
from knightshift.operators import approx as X
from knightshift.operators import captures as T
from knightshift.operators import catalog as C
from knightshift.operators import explorer as E
from knightshift.operators import form as W
from knightshift.operators import games as G
from knightshift.operators import graph as N
from knightshift.operators import novelties as L
from knightshift.operators import players as P
from knightshift.operators import outcomes as O
from knightshift.operators import reports as R
from knightshift.operators import similarity as M
from knightshift.operators import styles as Y
from knightshift.operators import stats as S
from knightshift.operators import streaks as K
from knightshift.operators import tournaments as U
from knightshift.sources.records import read_table


def games_of(spark: SparkSession, folder: str) -> DataFrame:
    """The games table of `folder`, one row per site."""
    return G.distinct_games(read_table(spark, folder, "games"))


def players_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "players")


def openings_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played openings with game counts per rating band."""
    return R.top_openings(games_of(spark, folder), 10)


def opening_band_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Game counts of every opening per rating band, with Total."""
    return R.opening_crosstab(games_of(spark, folder))


def plies_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """White wins, Black wins and draws per game length in plies."""
    return R.plies_outcomes(games_of(spark, folder))


def move_landings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per square a piece lands on, per game and ply."""
    return R.move_landings(games_of(spark, folder))


def piece_square_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landing counts for all six pieces on every square."""
    return R.piece_square_counts(games_of(spark, folder))


def board_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-by-eight landing grid per piece, for heatmaps."""
    return R.board_matrix(spark, R.piece_square_counts(games_of(spark, folder)))


def piece_destinations_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and piece, the squares it landed on in move order."""
    return R.piece_destinations(games_of(spark, folder))


def rated_games_banded(spark: SparkSession, folder: str) -> DataFrame:
    """Rated games with mean rating, bucket and band label."""
    return R.rated_games_banded(games_of(spark, folder))


def event_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Games per rated/casual mode and speed."""
    return S.event_kind_counts(games_of(spark, folder))


def termination_by_event_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each termination reason per speed."""
    return S.termination_by_event_kind(games_of(spark, folder))


def game_length_by_event_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Game length statistics per speed."""
    return S.game_length_by_event_kind(games_of(spark, folder))


def eco_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Games and distinct opening names per ECO code."""
    return S.eco_popularity(games_of(spark, folder))


def opening_outcomes_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """White's results and score per opening and band."""
    return S.opening_outcomes_by_band(games_of(spark, folder))


def first_move_share(spark: SparkSession, folder: str) -> DataFrame:
    """White's first moves per band with their share."""
    return S.first_move_share(games_of(spark, folder))


def opening_sequence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent six-ply openings."""
    return S.opening_sequence_counts(games_of(spark, folder))


def castling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Castling frequency and timing per side and kind."""
    return S.castling_stats(games_of(spark, folder))


def promotion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pawn promotions per side, file and new piece."""
    return S.promotion_counts(games_of(spark, folder))


def capture_check_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Moves, captures, checks and mates per piece."""
    return S.capture_check_rates(games_of(spark, folder))


def mate_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Mating moves per piece and square."""
    return S.mate_squares(games_of(spark, folder))


def move_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each (move, reply) pair."""
    return S.move_transition_counts(games_of(spark, folder))


def upset_rate_by_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How often the lower-rated side wins, per rating gap bucket."""
    return S.upset_rate_by_rating_gap(games_of(spark, folder))


def rating_change_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating change per band and side."""
    return S.rating_change_by_band(games_of(spark, folder))


def activity_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Games started per weekday and hour (UTC)."""
    return S.activity_by_weekday_hour(games_of(spark, folder))


def bot_games_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of games with a bot, per month."""
    return S.bot_games_by_month(games_of(spark, folder))


def opening_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Games and share per month and opening."""
    return S.opening_trend_by_month(games_of(spark, folder))


def color_advantage_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """White's score per band and speed."""
    return S.color_advantage_by_band(games_of(spark, folder))


def time_control_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Games, players and share per time control."""
    return S.time_control_popularity(games_of(spark, folder))


def player_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: games, results and mean opponent rating."""
    return P.player_results(games_of(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Results within pairs of players who met at least twice."""
    return P.head_to_head(games_of(spark, folder))


def titled_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Results of titled players per title."""
    return P.titled_player_games(games_of(spark, folder))


def player_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and month: games, rated games, last rating."""
    return P.player_monthly_activity(games_of(spark, folder))


def player_repertoire(spark: SparkSession, folder: str) -> DataFrame:
    """Per player, colour and opening: games and score."""
    return P.player_repertoire(games_of(spark, folder))


def rating_histogram_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Rating distribution in 100-point bins per speed."""
    return P.rating_histogram_by_kind(games_of(spark, folder))


def disabled_account_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games and results of closed accounts."""
    return P.disabled_account_games(games_of(spark, folder), players_of(spark, folder))


def flag_opening_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """The most chosen opening per country flag."""
    return P.flag_opening_preferences(games_of(spark, folder), players_of(spark, folder))


def player_rating_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's rating at the end of every month of 2024."""
    return P.player_rating_asof(games_of(spark, folder), players_of(spark, folder))


def new_player_first_games(spark: SparkSession, folder: str) -> DataFrame:
    """How recent accounts score in their first ten games."""
    return P.new_player_first_games(games_of(spark, folder), players_of(spark, folder))


def catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "opening_catalog")


def opening_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening tags checked against the catalog: known names and fitting moves."""
    return C.opening_catalog_check(games_of(spark, folder), catalog_of(spark, folder))


def classify_opening_by_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's opening named from its moves by the longest fitting catalog line."""
    return C.classify_by_moves(games_of(spark, folder), catalog_of(spark, folder))


def approx_distinct_opponents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different opponents per player."""
    return X.distinct_opponents(games_of(spark, folder))


def approx_rating_quantiles_by_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 10th, 50th and 90th rating percentiles per opening."""
    return X.rating_quantiles_by_opening(games_of(spark, folder))


def approx_frequent_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-ply opening lines played in at least 0.1% of the games that long."""
    return X.frequent_sequences(games_of(spark, folder))


def stratified_game_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent sample of games with their speed."""
    return X.stratified_sample(games_of(spark, folder))


def player_components(spark: SparkSession, folder: str) -> DataFrame:
    """Players grouped into communities linked by chains of games."""
    return N.components(games_of(spark, folder))


def player_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of players over edges from loser to winner."""
    return N.pagerank(games_of(spark, folder))


def bradley_terry_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Strength per player fitted so that expected scores best explain all results."""
    return N.bradley_terry(games_of(spark, folder))


def near_duplicate_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose move lists nearly repeat another game's, paired with a representative."""
    return M.near_duplicates(games_of(spark, folder))


def opening_repertoire_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Players grouped into styles by k-means over their opening-family shares."""
    return Y.repertoire_clusters(games_of(spark, folder))


def result_model(spark: SparkSession, folder: str) -> DataFrame:
    """Win, draw and loss probabilities for games from October 2024 on, trained on earlier games."""
    return O.result_model(games_of(spark, folder))


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Playing sessions per player (at most 30 minutes between starts) over the games table."""
    return V.player_sessions(games_of(spark, folder))


def opening_explorer(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of moves that ten games or more begin with, with their results."""
    return E.shared_lines(games_of(spark, folder))


def player_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's longest winning streak, with when it began and ended."""
    return K.winning_streaks(games_of(spark, folder))


def wins_to_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's shortest chain of wins up to the highest-rated player."""
    return N.win_chains(games_of(spark, folder))


def captured_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """How often each side's pieces capture each kind of piece."""
    return T.captured_pieces(games_of(spark, folder))


def next_game_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score right after a win, a draw or a loss, against what the ratings predict."""
    return W.next_game_scores(games_of(spark, folder))


def tournament_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Every tournament's final standings."""
    return U.standings(games_of(spark, folder))


def game_novelties(spark: SparkSession, folder: str) -> DataFrame:
    """The move with which each game left everything played before, and the game it followed until then."""
    return L.novelties(read_table(spark, folder, "games"))
