"""Token packing: documents cut and placed into training sequences with little padding.

Documents are dealt to random groups. Within a group, first-fit decreasing
puts each piece into the first open sequence with room for it; a tournament
tree over the room left finds that sequence in logarithmic time.
"""

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift import storage
from knightshift.llm.text import per_row

#: How the vocabulary parts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: No merge crosses the start of a space followed by something else.
WORD_START = re.compile(r"(?= \S)")
ID_BYTES = 4


class TokenBytes(dict):
    """Little-endian 32-bit token ids of a word with its leading space; words seen before are looked up."""

    limit = 200_000

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        whole = json.loads(Path(ranks_path).with_suffix(".json").read_bytes())["added_tokens"]
        self.whole = {token["content"]: np.array([token["id"]], dtype="<u4").tobytes() for token in whole}
        self.parts = re.compile("|".join(f"({re.escape(token)})" for token in self.whole) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(word), dtype="<u4").tobytes()
        if len(word) < 40:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text. Tokens that the vocabulary takes as a whole are cut out first; what is between them stands alone."""
        if not self.parts.search(text):
            return b"".join(map(self.__getitem__, WORD_START.split(text)))
        return b"".join(self.whole.get(part) or self.encode(part) for part in self.parts.split(text) if part)


@lru_cache(maxsize=1)
def token_bytes(ranks_path: str) -> TokenBytes:
    """The encoder of this Python process."""
    return TokenBytes(ranks_path)


def pieces(docs: DataFrame, ranks_path: str, length: int, end_id: int) -> DataFrame:
    """Per piece of at most `length` ids: doc_id, start, length, ids_crc32 and doc_tokens."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batch: dict) -> Iterator[tuple]:
        encoder = token_bytes(ranks_path)
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids = memoryview(encoder.encode(text or "") + end)
            total = len(ids) // ID_BYTES
            for start in range(0, total, length):
                piece = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                yield doc_id, start, len(piece) // ID_BYTES, crc32(piece), total

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return per_row(docs.select(F.col("doc_id").cast("long"), "text"), rows,
                   pa.schema({name: pa.int64() for name in names}), ", ".join(f"{name} long" for name in names))


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each size, taken in the given order, each in the first bin with room; no size exceeds `capacity`."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the winner: the most room that any bin has
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= size else 2 * node + 1
        bins.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def packed(docs: DataFrame, ranks_path: str | None = None, length: int = 2048, end_id: int = 1,
           group_docs: int = 8192, seed: int = 3) -> DataFrame:
    """Per piece of a document (doc_id, text): doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document is its token ids and `end_id`; a null or empty text is the end
    id alone. Documents longer than `length` are cut every `length` ids, so a
    piece's ids are found again from its start and length. A sequence holds
    at most `length` ids, its pieces one after another from offset 0.
    `ranks_path` is the vocabulary's rank file, by default that in the folder
    named by TOKENIZER_DIR; a JSON file of the same name beside it lists tokens
    that are never split. Other columns are ignored; repeated rows are
    packed each.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    groups = -(-docs.count() // group_docs) or 1
    cut = storage.materialize(pieces(docs, ranks_path, length, end_id), "packing")

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins = np.array(first_fit(pdf["length"].tolist(), length), dtype=np.int64)
        before = pdf["length"].groupby(bins).cumsum() - pdf["length"]
        return pdf.assign(sequence_id=pdf["pack"] * 2**32 + bins, offset=before).drop(columns="pack")

    return cut.withColumn("pack", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))).groupBy("pack").applyInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
