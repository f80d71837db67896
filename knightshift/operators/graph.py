"""Player graphs: communities of players linked by games, PageRank over losses, chains of wins, strengths.

All are iterative: each round is a join of the edge table with the
current per-player values and an aggregate per player. Every round's values
are written to the session's shared folder and read back (`storage.Rounds`),
which cuts the plan: a round reads the values more than once, so without
the cut the plan would multiply with every round, and a lost executor
recomputes at most one round. The edge
table is aggregated per pair first, so repeated pairings weigh once per
pair. A busy account is one hot join key on the edge side; adaptive
execution splits its partition (skew join) while the per-player side stays
one row per key.
"""

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift import storage

WHITE_WIN, BLACK_WIN = "1-0", "0-1"


def vertices(games: DataFrame) -> DataFrame:
    """Every player name of the games, once."""
    names = games.select(F.explode(F.array("white", "black")).alias("player"))
    return names.where(F.col("player").isNotNull()).distinct()


def links(games: DataFrame) -> DataFrame:
    """Undirected links between two different players, both directions, each pair once."""
    pairs = games.where(
        F.col("white").isNotNull() & F.col("black").isNotNull() & (F.col("white") != F.col("black"))
    ).select(F.explode(F.array(F.struct(F.col("white").alias("src"), F.col("black").alias("dst")),
                               F.struct(F.col("black").alias("src"), F.col("white").alias("dst")))).alias("e"))
    return pairs.select("e.src", "e.dst").distinct()


def connected_components(edges: DataFrame, name: str = "components", max_rounds: int = 200) -> DataFrame:
    """Per node of the undirected edges (src, dst): node and component, the smallest node it can reach.

    Alternates two rewrites until the edges no longer change: large-star
    links every larger neighbour of a node to the node's smallest neighbour,
    small-star does the same for the smaller ones. Path lengths shrink by a
    constant factor per round, so long chains need few rounds. The number of
    edges never grows. Raises RuntimeError if `max_rounds` does not suffice.
    """
    rounds = storage.Rounds(edges.sparkSession, name)
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    stars = rounds.save(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    before = stars.agg(F.count("*"), total).first()
    for _ in range(max_rounds):
        if not before[0]:
            break
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = (
            both.where(F.col("dst") > F.col("src")).join(lowest, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        )
        # Every edge now points from the larger node to the smaller one.
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src").select(
            F.explode(F.array(F.struct("src", F.col("low").alias("dst")),
                              F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))).alias("e")
        ).select("e.src", "e.dst").where(F.col("src") != F.col("dst")).distinct()
        stars = rounds.save(small)
        after = stars.agg(F.count("*"), total).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    hubs = stars.select(F.col("dst").alias("node")).distinct()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        hubs.select("node", F.col("node").alias("component"))
    )


def components(games: DataFrame) -> DataFrame:
    """Per player: component (the smallest name reachable through games) and component_size.

    Players without an opponent other than themselves are components of one.
    The sizes are few rows against the players, one per component.
    """
    found = connected_components(links(games).where(F.col("src") > F.col("dst")), "player_components")
    labels = vertices(games).join(found.withColumnRenamed("node", "player"), "player", "left").select(
        "player", F.coalesce("component", "player").alias("component")
    )
    labels = storage.materialize(labels, "player_components")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("player", "component", "component_size")


def loss_edges(games: DataFrame) -> DataFrame:
    """Weighted edges loser -> winner: one unit per decided game."""
    r = F.col("result")
    loser = F.when(r == WHITE_WIN, F.col("black")).when(r == BLACK_WIN, F.col("white"))
    winner = F.when(r == WHITE_WIN, F.col("white")).when(r == BLACK_WIN, F.col("black"))
    return (
        games.select(loser.alias("src"), winner.alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("w"))
    )


def pagerank(games: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 500) -> DataFrame:
    """Per player: PageRank over loser -> winner edges, players without losses spreading evenly.

    Power iteration until the summed absolute change of all ranks is below
    `tol` (the error then shrinks by `damping` per round).
    """
    nodes = vertices(games).persist(StorageLevel.MEMORY_AND_DISK)
    rounds = storage.Rounds(games.sparkSession, "player_pagerank")
    n = nodes.count() or 1
    edges = loss_edges(games)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    share = share.persist(StorageLevel.MEMORY_AND_DISK)
    has_out = nodes.join(out.select(F.col("src").alias("player"), F.lit(True).alias("has_out")), "player", "left")
    ranks = has_out.select("player", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                           F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        flow = (
            share.join(ranks.select(F.col("player").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("player"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1 - damping) / n + damping * dangling / n
        updated = ranks.join(flow, "player", "left").select(
            "player",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("previous"),
        )
        updated = rounds.save(updated)
        change, dangling = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.select("player", "has_out", "rank")
        if (change or 0.0) < tol:
            break
    else:
        raise RuntimeError(f"ranks not settled after {max_rounds} rounds")
    share.unpersist()
    nodes.unpersist()
    return ranks.select("player", "rank")


def win_chains(games: DataFrame) -> DataFrame:
    """Per player: wins, the length of the shortest chain of wins up to the champion, and via, the next player in it.

    The champion is the player with the highest rating shown in any game, ties
    to the first name. The search goes backwards from there: each round takes
    the players who beat one found in the round before. Their wins are then
    left out, so that rounds soon have little to read, however long the chains.
    Both columns are NULL where no chain exists; `via` is NULL for the champion.
    """
    spark = games.sparkSession
    everyone = vertices(games)
    rated = games.select(F.explode(F.array(
        F.struct(F.col("white_elo").alias("elo"), F.col("white").alias("player")),
        F.struct(F.col("black_elo").alias("elo"), F.col("black").alias("player")))).alias("r")).select("r.*")
    rated = rated.where(F.col("elo").isNotNull() & F.col("player").isNotNull())
    champion = rated.groupBy("player").agg(F.max("elo").alias("elo")).orderBy(F.desc("elo"), "player").limit(1)
    out = storage.run_dir(spark, "win_chains")
    place = "player string, wins int, via string"

    champion.select("player", F.lit(0).alias("wins"), F.lit(None).cast("string").alias("via")).write.parquet(f"{out}/found-0")
    rounds = storage.Rounds(spark, "win_chains_open")
    beaten = loss_edges(games).where(F.col("src") != F.col("dst")).select(F.col("dst").alias("player"), F.col("src").alias("via"))
    found = spark.read.schema(place).parquet(f"{out}/found-0")
    beaten, wins = rounds.save(beaten.join(found, "player", "left_anti")), 0
    while not found.isEmpty():
        wins += 1
        found = found.select(F.col("player").alias("via"))
        new = beaten.join(found, "via").groupBy("player").agg(F.min("via").alias("via"))
        new.select("player", F.lit(wins).alias("wins"), "via").write.parquet(f"{out}/found-{wins}")
        found = spark.read.schema(place).parquet(f"{out}/found-{wins}")
        beaten = rounds.save(beaten.join(found, "player", "left_anti"))
    chains = spark.read.schema(place).parquet(*[f"{out}/found-{i}" for i in range(wins + 1)])
    return everyone.join(chains, "player", "left").select("player", "wins", "via")


def pair_results(games: DataFrame) -> DataFrame:
    """Per ordered pair of different players: games between them and the first one's score (draw = 1/2)."""
    r = F.col("result")
    decided = games.where(
        F.col("white").isNotNull() & F.col("black").isNotNull() & (F.col("white") != F.col("black"))
        & r.isin("1-0", "0-1", "1/2-1/2")
    )
    white_score = F.when(r == "1-0", 1.0).when(r == "0-1", 0.0).otherwise(0.5)
    sides = F.array(
        F.struct(F.col("white").alias("a"), F.col("black").alias("b"), white_score.alias("s")),
        F.struct(F.col("black").alias("a"), F.col("white").alias("b"), (1.0 - white_score).alias("s")),
    )
    return (
        decided.select(F.inline(sides))
        .groupBy("a", "b")
        .agg(F.count("*").cast("double").alias("n"), F.sum("s").alias("score"))
    )


def _expected(pairs: DataFrame, strengths: DataFrame) -> DataFrame:
    """Per ordered pair (a, b): a's expected score against b, and by how much it grows with a's log-strength `t`."""
    wins = 1 / (1 + F.exp(F.col("tb") - F.col("ta")))
    return (
        pairs.join(strengths.select(F.col("player").alias("a"), F.col("t").alias("ta")), "a")
        .join(strengths.select(F.col("player").alias("b"), F.col("t").alias("tb")), "b")
        .select("a", "b", (F.col("n") * wins).alias("expected"), (F.col("n") * wins * (1 - wins)).alias("growth"))
    )


def _newton_step(pairs: DataFrame, strengths: DataFrame, rounds, tol: float) -> DataFrame:
    """`strengths` (player, games, score, t) plus `step`, the change of `t` that evens out expected and observed scores.

    The scores are taken as linear in the log-strengths, and the equations
    solved with conjugate gradients, scaled by each player's own growth. A
    pass joins the pairs with the current direction once. The first steps
    are solved roughly, later ones as closely as they are near the end.
    """
    links = storage.materialize(_expected(pairs, strengths), "bradley_terry_links")
    sums = links.groupBy(F.col("a").alias("player")).agg(F.sum("expected").alias("expected"), F.sum("growth").alias("growth"))
    even = 1 / (1 + F.exp(-F.col("t")))  # the score expected against the reference player
    own = ["player", "games", "score", "t"]
    state = rounds.save(
        strengths.join(sums, "player", "left")
        .select(*own, (F.coalesce("growth", F.lit(0.0)) + even * (1 - even)).alias("own"), F.lit(0.0).alias("step"),
                (F.col("score") + 0.5 - F.coalesce("expected", F.lit(0.0)) - even).alias("rest"))
        .withColumn("way", F.col("rest") / F.col("own")))
    rest, largest, least = state.agg(F.sum(F.col("rest") * F.col("way")), F.max(F.abs("way")), F.min("own")).first()
    enough = max(rest * min(0.3, 3 * largest) ** 2, (tol / 10) ** 2 * least) if rest else 0.0
    while rest:
        others = links.join(state.select(F.col("player").alias("b"), "way"), "b").groupBy(F.col("a").alias("player")).agg(
            F.sum(F.col("growth") * F.col("way")).alias("others"))
        state = rounds.save(state.join(others, "player", "left").withColumn(
            "gain", F.col("own") * F.col("way") - F.coalesce("others", F.lit(0.0))).drop("others"))
        gain, cross, square = state.agg(
            F.sum(F.col("way") * F.col("gain")), F.sum(F.col("rest") * F.col("gain") / F.col("own")),
            F.sum(F.col("gain") * F.col("gain") / F.col("own"))).first()
        far = rest / gain
        left = max(rest - 2 * far * cross + far * far * square, 0.0)
        step, remaining = F.col("step") + far * F.col("way"), F.col("rest") - far * F.col("gain")
        state = state.select(*own, "own", step.alias("step"), remaining.alias("rest"),
                             (remaining / F.col("own") + left / rest * F.col("way")).alias("way"))
        rest = left if left > enough else 0.0
    return state.select(*own, "step")


def bradley_terry(games: DataFrame, tol: float = 1e-8, max_cycles: int = 300) -> DataFrame:
    """Per player: a strength p such that p_a / (p_a + p_b) is the expected score of a against b.

    Fitted by maximum likelihood, a draw counting half a win. Every player
    also gets one drawn game against a fixed reference player of strength 1:
    this keeps players without wins or losses finite and fixes the scale, so
    strengths of separate communities are comparable. Newton's method starts
    from each player's own share of points. Its steps are shortened by how
    far apart they move two players, so each one improves the likelihood
    (Bach, 2010), and ends when no log-strength moves by more than `tol`.
    `rating` puts p on the Elo scale (1500 at the reference strength).
    """
    pairs = storage.materialize(pair_results(games), "bradley_terry_pairs")
    # A pass reads the table before it, and the first of a step the strengths that the last one left.
    rounds = storage.Rounds(games.sparkSession, "bradley_terry", keep=2)
    totals = pairs.groupBy(F.col("a").alias("player")).agg(F.sum("n").alias("games"), F.sum("score").alias("score"))
    players = vertices(games).join(totals, "player", "left").select(
        "player", F.coalesce("games", F.lit(0.0)).alias("games"), F.coalesce("score", F.lit(0.0)).alias("score"))
    strengths = rounds.save(players.withColumn(
        "t", F.log((F.col("score") + 0.5) / (F.col("games") - F.col("score") + 0.5))))
    for _ in range(max_cycles):
        moved = _newton_step(pairs, strengths, rounds, tol)
        up, down = moved.agg(F.max("step"), F.min("step")).first()
        spread = max(up or 0.0, 0.0) - min(down or 0.0, 0.0)
        share = math.log1p(spread) / spread if spread else 1.0
        strengths = rounds.save(moved.select("player", "games", "score", (F.col("t") + share * F.col("step")).alias("t")))
        if spread < tol:
            break
    else:
        raise RuntimeError(f"strengths not settled after {max_cycles} cycles")
    return strengths.select(
        "player",
        F.col("games").cast("bigint").alias("games"),
        "score",
        F.exp("t").alias("strength"),
        (F.lit(1500.0) + F.lit(400.0 / 2.302585092994046) * F.col("t")).alias("rating"),
    )
