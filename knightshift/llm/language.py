"""Language identification by words, backing off to shorter and shorter character n-grams.

A known word adds its log frequency in each language. An unknown word adds
the mean of its longest known n-grams instead. The text's language is the one
with the highest mean over all words.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knightshift.llm.text import per_row

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4


def grams(word: str, size: int) -> list[str]:
    """The word's n-grams of `size` letters, with a space before and after it."""
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def counts(labelled: DataFrame) -> DataFrame:
    """Per lang, size (0: whole words) and gram, how often it occurs in the texts."""
    def rows(batch: dict) -> Iterator[tuple]:
        words: dict = {}
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
        for lang, found in words.items():
            parts = [Counter() for _ in range(LONGEST)]
            for word, n in found.items():
                for size in range(1, LONGEST + 1):
                    for gram in grams(word, size):
                        parts[size - 1][gram] += n
            for size, counter in enumerate([found, *parts]):
                for gram, n in counter.items():
                    yield lang, size, gram, n

    schema = pa.schema({"lang": pa.string(), "size": pa.int32(), "gram": pa.string(), "n": pa.int64()})
    made = per_row(labelled.select("lang", "text"), rows, schema, "lang string, size int, gram string, n long",
                   batch_rows=2048)
    return made.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))


class Model:
    """Log frequencies per language of the most frequent words and n-grams."""

    def __init__(self, rows: list, penalty: float):
        self.langs = sorted({r["lang"] for r in rows})
        at = {lang: i for i, lang in enumerate(self.langs)}
        self.tables: list[dict] = [{} for _ in range(LONGEST + 1)]
        for r in rows:
            absent = [penalty] * len(self.langs)
            self.tables[r["size"]].setdefault(r["gram"], absent)[at[r["lang"]]] = r["log_share"]

    def word(self, word: str) -> tuple[float, ...]:
        """Score of one word per language."""
        if word in self.tables[0]:
            return tuple(self.tables[0][word])
        for size in range(LONGEST, 0, -1):
            table = self.tables[size]
            if known := [table[gram] for gram in grams(word, size) if gram in table and gram != " "]:
                return tuple(sum(column) / len(known) for column in zip(*known, strict=True))
        return (0.0,) * len(self.langs)

    def familiar(self, word: str) -> bool:
        """Whether the word or a pair of its letters was learned; single letters tell little about a language."""
        return word in self.tables[0] or any(gram in self.tables[2] for gram in grams(word, 2))


class Scorer(dict):
    """Row numbers of words in a table of scores that fills as words are met."""

    limit = 300_000

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.scores = np.zeros((self.limit, len(model.langs) + 1), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row >= len(self.scores):  # one text may have more new words than the table has rows
            self.scores = np.vstack([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = *self.model.word(word), self.model.familiar(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float, float]:
        words = WORD.findall((text or "").lower())
        if not self.model.langs or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, 0.0
        if len(self) > self.limit // 2:
            self.clear()
        *total, known = self.scores[list(map(self.__getitem__, words))].mean(axis=0, dtype=np.float64)
        total = np.array(total)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.langs[best], float(odds[best] / odds.sum()), float(known)


def learn(labelled: DataFrame, docs_per_lang: int = 2000, entries: int = 5000, penalty: float = -14.0) -> Model:
    """A model from labelled texts (text, lang).

    It is fitted on a random sample of about `docs_per_lang` texts of each
    language and keeps the `entries` most frequent words, and n-grams of each
    length, per language. Rows with a null text or language teach nothing.
    `penalty` is the log frequency of an entry that a language lacks.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {lang: min(1.0, docs_per_lang / n) for lang, n in sizes.items()}, seed=1)
    kind = Window.partitionBy("lang", "size")
    top = (
        counts(sample).withColumn("all", F.sum("n").over(kind))
        .withColumn("rank", F.row_number().over(kind.orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= entries)
        .select("lang", "size", "gram", F.log(F.col("n") / F.col("all")).alias("log_share"))
    )
    return Model(top.collect(), penalty)


def detector(spark: SparkSession, model: Model) -> Callable[[str], Column]:
    """A function of a text column: the struct (lang_pred, score, known) of each text; `known` is the share of familiar words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known double")
    def detect(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in texts:
            # One text at a time becomes a Python string; a batch of them takes several times its size.
            columns = zip(*(scorer.predict(text.as_py()) for text in batch), strict=True) if len(batch) else ([], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64()), strict=True)],
                names=["lang_pred", "score", "known"])

    return detect


def predicted(docs: DataFrame, model: Model) -> DataFrame:
    """Per document (doc_id, text): doc_id, lang_pred and score.

    The score is the share of the best language in the mean evidence per
    word, from 0 to 1. A null text, or one without any letter, is `und` with
    score 0. The whole text counts, however long. Other columns are ignored;
    repeated rows are predicted each. A model that has learned no language
    answers `und` throughout.
    """
    found = detector(docs.sparkSession, model)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.lang_pred", "found.score")
