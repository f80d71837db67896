"""Win, draw and loss probabilities for games from ratings, speed, time control and titles.

A multinomial logistic regression (Spark MLlib, fitted by distributed
L-BFGS) is trained on games before a cutoff date and applied to the games
from that date on. Features are built with Column expressions from the
game's tags only; the result, termination, rating changes and moves are
never read.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift.functions import pgn

# Label of each decided result.
LABELS = {"1-0": 0.0, "1/2-1/2": 1.0, "0-1": 2.0}
# Game speeds given their own indicator; any other Event kind shares one.
SPEEDS = ("UltraBullet", "Bullet", "Blitz", "Rapid", "Classical", "Correspondence")
DEFAULT_CUTOFF = "2024.10.01"


def flag(condition: F.Column) -> F.Column:
    return condition.cast("double")


def features(games: DataFrame) -> F.Column:
    """A vector of tag-derived numbers for each game."""
    we, be = F.col("white_elo").cast("double"), F.col("black_elo").cast("double")
    known = we.isNotNull() & be.isNotNull()
    diff = F.when(known, (we - be) / 400.0).otherwise(F.lit(0.0))
    mean = F.when(known, ((we + be) / 2.0 - 1500.0) / 400.0).otherwise(F.lit(0.0))
    kind = pgn.event_kind(F.col("event"))
    base = F.split(F.col("time_control"), r"\+").getItem(0).try_cast("double")
    inc = F.get(F.split(F.col("time_control"), r"\+"), 1).try_cast("double")
    parts = [
        diff,
        mean,
        diff * mean,
        flag(~known),
        flag(F.col("event").startswith("Rated")),
        F.log1p(F.coalesce(base, F.lit(0.0))) / 8.0,
        F.log1p(F.coalesce(inc, F.lit(0.0))) / 4.0,
        flag(F.col("white_title").isNotNull()),
        flag(F.col("black_title").isNotNull()),
        flag(F.col("white_title") == "BOT"),
        flag(F.col("black_title") == "BOT"),
        *[flag(kind == s) for s in SPEEDS],
    ]
    return array_to_vector(F.array(*[F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts]))


def decided(games: DataFrame) -> DataFrame:
    return games.where(F.col("result").isin(*LABELS))


def label(result: F.Column) -> F.Column:
    out = None
    for text, value in LABELS.items():
        out = F.when(result == text, F.lit(value)) if out is None else out.when(result == text, F.lit(value))
    return out


def result_model(games: DataFrame, cutoff: str = DEFAULT_CUTOFF, reg: float = 0.001) -> DataFrame:
    """Per decided game from `cutoff` on: p_white, p_draw, p_black from a model of earlier games."""
    rows = decided(games).select("site", "utc_date", label(F.col("result")).alias("label"), features(games).alias("features"))
    train = rows.where(F.col("utc_date") < cutoff)
    test = rows.where(F.col("utc_date") >= cutoff)
    model = LogisticRegression(family="multinomial", regParam=reg, maxIter=200).fit(train)
    p = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        "site", p[0].alias("p_white"), p[1].alias("p_draw"), p[2].alias("p_black")
    )


def log_loss(predictions: DataFrame, games: DataFrame) -> float:
    """Mean negative log-likelihood of the true results under `predictions` (one number)."""
    truth = decided(games).select("site", "result")
    p = (
        F.when(F.col("result") == "1-0", F.col("p_white"))
        .when(F.col("result") == "1/2-1/2", F.col("p_draw"))
        .otherwise(F.col("p_black"))
    )
    return predictions.join(truth, "site").agg(F.avg(-F.log(F.greatest(p, F.lit(1e-15))))).first()[0]


def class_shares(games: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The constant baseline: the training games' result shares, predicted for every test game."""
    train = decided(games).where(F.col("utc_date") < cutoff)
    n = train.count()
    shares = {r["result"]: r["count"] / n for r in train.groupBy("result").count().collect()}
    return decided(games).where(F.col("utc_date") >= cutoff).select(
        "site",
        F.lit(shares.get("1-0", 0.0)).alias("p_white"),
        F.lit(shares.get("1/2-1/2", 0.0)).alias("p_draw"),
        F.lit(shares.get("0-1", 0.0)).alias("p_black"),
    )
