"""Text quality: the probability that a labeller would call a document good.

Statistics of the whole text (lengths, repetition, kinds of characters) are
mapped to random Fourier features, which approximate a Gaussian kernel. Each
partition sums its share of the normal equations; their ridge solution ranks
the documents, and an isotonic fit on rows kept apart turns ranks into
probabilities.
"""

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from knightshift import storage

SPACE, LOWER, UPPER, DIGIT, STOP, SYMBOL = range(6)
#: Kind of every byte of UTF-8 text; letters beyond ASCII count as lower case.
KINDS = np.array([
    SPACE if b <= 32 else LOWER if b > 127 or 97 <= b <= 122 else UPPER if 65 <= b <= 90
    else DIGIT if 48 <= b <= 57 else STOP if chr(b) in ".,;:'\"-?()" else SYMBOL for b in range(256)
])


def statistics(text: str | None) -> list[float]:
    """Numbers that tell prose from tables, repetition, shouting and noise; shares unless said otherwise."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    kinds = np.bincount(KINDS[np.frombuffer(text.encode(errors="replace"), dtype=np.uint8)], minlength=6)
    solid = max(int(kinds[1:].sum()), 1)
    lines = text.count("\n") + 1
    return [
        np.log1p(len(words)),
        np.log1p(solid / n),  # bytes a word
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        kinds[UPPER] / solid,
        kinds[DIGIT] / solid,
        kinds[STOP] / solid,
        kinds[SYMBOL] / solid,
        np.log1p(n / lines),  # words a line
        np.log1p(text.count(". ") / n * 100),  # sentences in a hundred words
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    # One text at a time becomes a Python string; a batch of them takes several times its size.
    return pa.array((statistics(text.as_py()) for text in texts), type=pa.list_(pa.float64()))


def measured(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): doc_id and stats, measured once and kept in the shared folder."""
    return storage.materialize(docs.select("doc_id", text_statistics("text").alias("stats")), "quality")


class Features:
    """Random Fourier features of standardised statistics, with a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, size: int, width: float, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1)
        self.weights = random.standard_normal((len(mean), size)) / width
        self.shift = random.uniform(0, 2 * np.pi, size)

    def of(self, stats: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(stats) - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / len(self.shift)) * np.cos(x @ self.weights + self.shift)
        return np.column_stack([waves, np.ones(len(x))])


class Model:
    """Score of statistics: ridge weights on Fourier features, then steps of the calibration."""

    def __init__(self, features: Features, weights: np.ndarray):
        self.features, self.weights = features, weights
        self.bounds, self.levels = np.zeros(1), np.full(1, 0.5)

    def rank(self, stats: pd.Series) -> np.ndarray:
        return self.features.of(stats) @ self.weights

    def score(self, stats: pd.Series) -> np.ndarray:
        return np.interp(self.rank(stats), self.bounds, self.levels)


def learn(measures: DataFrame, labels: DataFrame, max_labelled: int = 100_000, size: int = 256, width: float = 3.0,
          ridge: float = 1e-3, seed: int = 9) -> Model | None:
    """A model from `measures` (doc_id, stats) and `labels` (doc_id, label 0 or 1); None without any label.

    Null labels are left out. The fit uses a random sample of about
    `max_labelled` rows, a quarter of them for the calibration. `size` is the
    number of random features and `width` the kernel's, in standard
    deviations.
    """
    known = measures.join(
        labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("double")), "doc_id")
    known = storage.materialize(known, "quality")
    count = known.count()
    if not count:
        return None
    known = known.sample(min(1.0, max_labelled / count), seed=seed).coalesce(16)
    n_stats = len(statistics(""))
    moments = known.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(n_stats)]).first()
    features = Features(np.array(moments[:n_stats], float), np.array(moments[n_stats:], float), size, width, seed)
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 2, size + 2))
        for batch in batches:
            if len(batch):
                z = np.column_stack([features.of(batch["stats"]), batch["label"]])
                total += z.T @ z
        yield pd.DataFrame({"total": [total.ravel()]})

    parts = known.where(~apart).mapInPandas(sums, "total array<double>").toLocalIterator()
    total = sum(np.array(r["total"]) for r in parts).reshape(size + 2, size + 2)
    inner = total[:-1, :-1] + ridge * max(total[-2, -2], 1) / size * np.eye(size + 1)
    model = Model(features, np.linalg.solve(inner, total[:-1, -1]))

    @F.pandas_udf("double")
    def rank(stats: pd.Series) -> pd.Series:
        return pd.Series(model.rank(stats))

    rows = known.select("label", rank("stats").alias("rank"), apart.alias("apart"))
    fit = rows.where("apart")
    curve = IsotonicRegression(featuresCol="rank").fit(rows if fit.isEmpty() else fit)
    model.bounds, model.levels = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score(model: Model | None, stats: Column) -> Column:
    """The probability of label 1, from the statistics of a text; 0.5 without a model.

    An empty or null text is scored by its statistics like any other.
    """
    if model is None:
        return F.lit(0.5)

    # Of the same kind as `text_statistics`, so that one Python process runs both.
    @F.arrow_udf("double")
    def probability(stats: pa.Array) -> pa.Array:
        return pa.array(model.score(stats.to_pandas()), type=pa.float64())

    return probability(stats)
