"""Benchmark decontamination against a plain search for every passage."""

import random
import re

import numpy as np
import pytest

from knightshift.llm import contamination

SCHEMA = "doc_id long, text string, items string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, benchmark, size):
    """Covered word numbers and items of a text, passage by passage."""
    found, hit, items = words(text), set(), set()
    for item_id, passage in benchmark:
        sought = words(passage)
        length = min(size, len(sought))
        for start in range(len(sought) - length + 1 if sought else 0):
            for at in range(len(found) - length + 1):
                if found[at:at + length] == sought[start:start + length]:
                    hit.update(range(at, at + length))
                    items.add(item_id)
    return hit, items - {None}


@pytest.fixture(scope="module")
def benchmark():
    pick = random.Random(1)
    texts = [" ".join(pick.choice("abc") for _ in range(12)) for _ in range(5)]
    return [*enumerate(texts), (5, texts[0]), (6, "Ünder FIVE"), (7, ""), (8, None), (9, "...!"), (None, "no id here at all"), (0, "second text of item nought")]


@pytest.fixture(scope="module")
def documents(benchmark):
    """Few words, so passages overlap and repeat; then odd texts, one passage very often, and repeated rows."""
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choice("abcd") for _ in range(pick.randrange(60))), "") for i in range(80)]
    odd = [None, "", " \n", "#!?", "under, under-five", "ünder\tfive ünder_five", "\x00Second text--of ITEM nought.", "x", "no id here at all",
           f"{benchmark[0][1]} " * 3000, "z " * 50_000]
    rows += [(100 + i, text, "") for i, text in enumerate(odd)]
    return rows + rows[-9:] + rows[-9:-7]


@pytest.mark.parametrize("size, block_bytes, shard_words", [(5, 2**26, 2**21), (5, 20, 300), (1, 2**26, 100), (20, 60, 2**21)])
def test_spans_are_the_words_that_passages_cover(spark, documents, benchmark, size, block_bytes, shard_words):
    docs = spark.createDataFrame(documents, SCHEMA).repartition(3)
    found = contamination.overlaps(docs, spark.createDataFrame(benchmark, "item_id long, text string"), size, block_bytes, shard_words).collect()
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in documents)
    texts = {doc_id: text for doc_id, text, _ in documents}
    expected = {doc_id: plain(text, benchmark, size) for doc_id, text in texts.items() if len(text or "") < 10_000}
    for row in found:
        covered = [i for span in row.spans for i in range(span.start, span.stop)]
        assert row.n_words == len(words(texts[row.doc_id]))
        assert covered == sorted(set(covered)) and all(a.stop < b.start for a, b in zip(row.spans, row.spans[1:]))
        if row.doc_id in expected:
            assert (set(covered), set(row.items)) == expected[row.doc_id]
        elif texts[row.doc_id][0] != "z":
            assert len(row.spans) == 1 and len(covered) == row.n_words


def test_empty_tables(spark, documents, benchmark):
    docs = spark.createDataFrame(documents, SCHEMA)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    assert contamination.overlaps(docs.limit(0), items).count() == 0
    assert {(tuple(r.spans), tuple(r["items"])) for r in contamination.overlaps(docs, items.limit(0)).collect()} == {((), ())}


def test_suffixes_are_sorted():
    pick = np.random.default_rng(3)
    for top in (1, 2, 5):
        text = np.append(pick.integers(0, top + 1, 300), 0)
        # Every 0 is unlike the others: they are sorted by place, before all words.
        ranked = [(0, i) if c == 0 else (1, int(c)) for i, c in enumerate(text)]
        assert contamination.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: ranked[i:])
