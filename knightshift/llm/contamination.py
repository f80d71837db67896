"""Benchmark decontamination: the words of documents that repeat passages of evaluation texts.

A task indexes its documents shard by shard. A shard is one sequence of word
numbers, sorted by what follows each word (a suffix array) and kept as an
FM-index: the words before the sorted suffixes, in a wavelet tree that counts
any word up to any place. A passage is searched from its last word to its
first, and each step narrows the suffixes that begin with it. Their places come
from a sample of known suffixes, reached by stepping back word by word.

Words that no evaluation text has only part the sequence, and stretches too
short for any passage stay out, so clean text costs little more than reading it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightshift.llm.text import alphanumeric_words

#: Room for a document's words in the number of a place: (document << PLACE) + word.
PLACE = 36
FOUND = pa.schema({
    "doc_id": pa.int64(), "n_words": pa.int64(), "text_hash": pa.binary(),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})), "items": pa.list_(pa.int64()),
})


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order. The text ends in 0, and every 0 differs from all others.

    Suffixes are sorted by their first word, then by twice as many words in
    each turn; only those that still tie take part.
    """
    order = np.argsort(text, kind="stable")
    ranked, rank = text[order], np.empty(len(text), dtype=np.int64)
    fresh = np.concatenate(([True], (ranked[1:] != ranked[:-1]) | (ranked[1:] == 0)))
    tied, at, width = np.arange(len(text)), order, 1
    while True:
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        if not len(tied):
            return order
        at = order[tied]
        own, following = rank[at], rank[at + width]
        by = np.lexsort((following, own))
        order[tied] = at = at[by]
        own, following = own[by], following[by]
        fresh = np.concatenate(([True], (own[1:] != own[:-1]) | (following[1:] != following[:-1])))
        width *= 2


class WaveletTree:
    """How often any symbol occurs before any place of a sequence.

    Each level holds one bit of every symbol, from the highest bit on, with
    the symbols of a zero moved before those of a one for the next level.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bit = (symbols >> shift & 1).astype(bool)
            padded = np.zeros(len(bit) // 64 * 64 + 64, dtype=bool)
            padded[:len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((shift, words, ones, len(bit) - int(ones[-1])))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))
        self.first = self.moved(np.arange(2 ** len(self.levels)), 0)

    @staticmethod
    def ones_before(words: np.ndarray, ones: np.ndarray, place: np.ndarray) -> np.ndarray:
        block, inside = place >> 6, (place & 63).astype(np.uint64)
        below = (np.uint64(1) << inside) - np.uint64(1)
        return ones[block] + np.bitwise_count(words[block] & below)

    def moved(self, symbol: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """Where `place` ends up below the last level, among the entries of `symbol`."""
        place = np.broadcast_to(place, symbol.shape)
        for shift, words, ones, zeros in self.levels:
            before = self.ones_before(words, ones, place)
            place = np.where(symbol >> shift & 1, zeros + before, place - before)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many entries before `place` are `symbol`."""
        return self.moved(symbol, place) - self.first[symbol]

    def read(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at `place`, and how many entries before it are the same."""
        symbol = np.zeros(place.shape, dtype=np.int64)
        for shift, words, ones, zeros in self.levels:
            bit = (words[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            before = self.ones_before(words, ones, place)
            place = np.where(bit, zeros + before, place - before)
            symbol |= bit << shift
        return symbol, place - self.first[symbol]


class FMIndex:
    """Finds phrases in a text of word numbers from 1 on, whose stretches each end in a 0."""

    def __init__(self, text: np.ndarray, every: int = 16):
        suffixes = suffix_array(text)
        before = text[suffixes - 1]
        self.tree = WaveletTree(before)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.size = len(text)
        # A stretch's first suffix is always sampled, so no step back leaves its stretch.
        self.rows = np.flatnonzero((suffixes % every == 0) | (before == 0))
        self.places = suffixes[self.rows]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-last suffix that begins with each phrase; row i of `phrases` holds its words from the last to the first."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > step) & (low < high))
            word = phrases[live, step]
            known = word < len(self.smaller) - 1
            low[live[~known]] = high[live[~known]] = 0
            live, word = live[known], word[known]
            low[live] = self.smaller[word] + self.tree.count(word, low[live])
            high[live] = self.smaller[word] + self.tree.count(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of `rows` start."""
        found, waiting, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(waiting):
            near = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
            known = self.rows[near] == rows
            found[waiting[known]] = self.places[near[known]] + steps
            word, same = self.tree.read(rows[~known])
            waiting, rows, steps = waiting[~known], self.smaller[word] + same, steps + 1
        return found


class Passages(NamedTuple):
    """The distinct windows of evaluation texts, and which texts have them."""

    numbers: dict[bytes, int]  # of every word, from 1 on
    windows: np.ndarray  # word numbers from the last word to the first, padded with 0
    lengths: np.ndarray
    window_of: np.ndarray  # pairs of a window and an item that has it, sorted by window
    item_of: np.ndarray


def passages(items: pa.Table, size: int) -> Passages:
    numbers: dict[bytes, int] = {}
    windows: dict[tuple, int] = {}
    pairs = set()
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist(), strict=True):
        words = [numbers.setdefault(w, len(numbers) + 1) for w in alphanumeric_words(text)]
        for start in range(max(len(words) - size, 0) + 1 if words else 0):
            window = tuple(words[start:start + size][::-1])
            pairs.add((windows.setdefault(window, len(windows)), item_id))
    matrix = np.zeros((len(windows), size), dtype=np.int64)
    for row, window in enumerate(windows):
        matrix[row, :len(window)] = window
    known = np.array(sorted(p for p in pairs if p[1] is not None), dtype=np.int64).reshape(-1, 2)
    return Passages(numbers, matrix, (matrix > 0).sum(axis=1), known[:, 0], known[:, 1])


class Shard:
    """Documents that are indexed together: their stretches of known words, long enough for some passage."""

    def __init__(self, sought: Passages):
        self.sought = sought
        self.least = int(sought.lengths.min()) if len(sought.lengths) else None
        self.documents: list[tuple] = []
        self.stretches: list[np.ndarray] = []
        self.places: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        words = alphanumeric_words(text)
        if self.least is not None and len(words) >= self.least:
            number = self.sought.numbers.get
            line = np.zeros(len(words) + 2, dtype=np.int64)
            line[1:-1] = [number(w, 0) for w in words]
            gaps = np.flatnonzero(line == 0)
            for i in np.flatnonzero(np.diff(gaps) > self.least):
                self.stretches.append(line[gaps[i] + 1:gaps[i + 1] + 1])
                self.places.append((len(self.documents) << PLACE) + int(gaps[i]))
                self.size += len(self.stretches[-1])
        self.documents.append((doc_id, len(words), xxhash.xxh3_128_digest((text or "").encode(errors="surrogatepass"))))

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """The places (document << PLACE) + word where passages begin, and which passage begins there."""
        if not self.stretches:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        index = FMIndex(np.concatenate(self.stretches))
        low, high = index.search(self.sought.windows, self.sought.lengths)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        at = index.locate(np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + low[window])
        begins = np.concatenate(([0], np.cumsum([len(s) for s in self.stretches])))
        stretch = np.searchsorted(begins, at, side="right") - 1
        return np.array(self.places)[stretch] + at - begins[stretch], window

    def found(self) -> pa.RecordBatch:
        """One row of FOUND for every document."""
        start, window = self.occurrences()
        order = np.argsort(start, kind="stable")
        start, window = start[order], window[order]
        stop = np.maximum.accumulate(start + self.sought.lengths[window]) if len(start) else start
        fresh = np.flatnonzero(np.concatenate(([True], start[1:] > stop[:-1]))) if len(start) else start
        spans = np.stack((start[fresh], stop[np.append(fresh[1:], len(start)) - 1] if len(start) else stop), axis=1)
        # Every (document, passage) once, then every item that has the passage.
        document, window = np.unique(np.stack((start >> PLACE, window)), axis=1)
        first, last = (np.searchsorted(self.sought.window_of, window, side) for side in ("left", "right"))
        shared = last - first
        pair = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared - first, shared)
        items = np.unique(np.stack((np.repeat(document, shared), self.sought.item_of[pair])), axis=1)

        texts = np.arange(len(self.documents) + 1)
        span_of, item_of = np.searchsorted(spans[:, 0] >> PLACE, texts), np.searchsorted(items[0], texts)
        inside = spans & ((1 << PLACE) - 1)
        doc_ids, n_words, hashes = zip(*self.documents, strict=True)
        fields = [pa.array(inside[:, i]) for i in (0, 1)]
        return pa.record_batch([
            pa.array(doc_ids, pa.int64()), pa.array(n_words, pa.int64()), pa.array(hashes, pa.binary()),
            pa.ListArray.from_arrays(pa.array(span_of, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "stop"])),
            pa.ListArray.from_arrays(pa.array(item_of, pa.int32()), pa.array(items[1])),
        ], schema=FOUND)


def search(docs: DataFrame, sought: Passages, shard_words: int, shard_docs: int) -> DataFrame:
    """One row of FOUND per document."""
    shared = docs.sparkSession.sparkContext.broadcast(sought)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                shard.add(batch.column("doc_id")[i].as_py(), batch.column("text")[i].as_py())
                if shard.size >= shard_words or len(shard.documents) >= shard_docs:
                    yield shard.found()
                    shard = Shard(shared.value)
        if shard.documents:
            yield shard.found()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, text_hash binary, spans array<struct<start: long, stop: long>>, items array<long>")


def merged(spans: Column) -> Column:
    """Sorted spans in which those that overlap or touch are one."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when(last["stop"] >= span["start"], F.array_append(F.slice(done, 1, F.size(done) - 1), joined)).otherwise(
            F.array_append(done, span))

    none = F.array().cast("array<struct<start: long, stop: long>>")
    return F.aggregate(F.array_sort(spans), none, add)


def overlaps(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = 2**26,
             shard_words: int = 2**21, shard_docs: int = 2**14) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, spans and items.

    Passages are all `size` consecutive words of an evaluation text (item_id,
    text), or the whole of a shorter one. `spans` are the stretches of a
    document's words that such passages cover, as start and stop counted in
    words from 0, apart from each other; `items` are the evaluation texts they
    come from. Words are runs of ASCII letters and digits and all characters
    outside ASCII, with A-Z lower-cased. A null or empty text has no words. Every
    row gets a result, repeated ones too, and other columns are ignored.

    Evaluation texts of more than `block_bytes` are searched in several
    blocks, each of which reads the documents once.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        new = search(docs, passages(part.select(F.col("item_id").cast("long"), "text").toArrow(), size), shard_words, shard_docs)
        found = new if found is None else found.unionByName(new)
    if blocks > 1:
        found = found.groupBy("doc_id", "n_words", "text_hash").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.count("*").alias("rows"),
        ).select("*", F.explode(F.array_repeat(F.lit(0), (F.col("rows") / blocks).cast("int"))))
        found = found.withColumn("spans", merged(F.col("spans")))
    return found.select("doc_id", "n_words", "spans", "items")
