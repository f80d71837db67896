"""What several operators need of texts: words, hashed shingles and safe document columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd 64-bit factors, one for each word of a shingle.
FACTORS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that part alphanumeric words become spaces, A-Z become a-z; letters outside ASCII stay.
ALPHANUMERIC = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased."""
    return (text or "").encode(errors="surrogatepass").translate(ALPHANUMERIC).split()


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's `size`-word shingles.

    Words are parted by ASCII white space, with A-Z lower-cased. A text with
    fewer words has one shingle of all of them; one without words has none.
    """
    words = (text or "").encode(errors="surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for j in range(size):
        total += hashed[j:len(words) - size + 1 + j] * FACTORS[j]
    total ^= total >> np.uint64(32)
    total *= FACTORS[-1]
    total ^= total >> np.uint64(29)
    return np.unique(total)


def per_row(df: DataFrame, rows: Callable[[dict], Iterator[tuple]], schema: pa.Schema, ddl: str,
            batch_rows: int = 512) -> DataFrame:
    """`rows(values by column)` over Arrow batches; it yields the result's rows as tuples.

    Results are handed on every `batch_rows` input rows, so a task holds few texts at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                part = batch.slice(start, batch_rows)
                made = list(rows({name: part.column(name).to_pylist() for name in part.schema.names}))
                columns = zip(*made, strict=True) if made else [[] for _ in schema]
                yield pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)

    return df.mapInArrow(run, ddl)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of them, by the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
