"""Small made-up documents with the odd rows that every corpus operator must take."""

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and to in that was with from have this which they their there would about".split(),
    "de": "der die und das nicht mit auf für eine auch nach wird schön über während können".split(),
}


def prose(lang, n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + str(pick.choice("abcdefgh")) * pick.choice((0, 0, 2)) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """60 texts in two languages, then a null, empty, blank, one-word, symbol-only and very long text; one source holds most."""
    rows = [(i, prose(("en", "de")[i % 2], 40 + i, i), ("en", "de")[i % 2], "hot" if i % 5 else f"s{i}", None) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "hot", None), (62, " \n\t", "en", "", None), (63, "the", "en", "hot", None),
             (64, "#### 123 | 45", None, "hot", None), (65, prose("en", 60_000, 65), "en", "hot", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def clashing(docs):
    """The same documents with extra columns named like those that operators make."""
    names = ["size", "shard", "score", "label", "component", "topic_", "bucket", "found", "rank", "w", "tokens", "kept"]
    return docs.withColumns({name: F.lit("x") for name in names})
