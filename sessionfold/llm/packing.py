"""Packing of tokenized documents into training sequences of a fixed size.

Every document becomes its token ids and one end id. Overlong documents are
first cut into full windows; what remains is packed best-fit decreasing: the
longest piece first, each into the open window with the least room that still
holds it. A segment tree indexed by remaining room finds that window.

Tasks pack their own documents, up to a bounded number of tokens at a time, so
nothing is shuffled and memory does not grow with the input. A null text
counts as empty and yields the end id alone. Repeated rows are packed again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.llm.tables import read_table

SEQUENCE_TOKENS = 1024
TOKENS_AT_A_TIME = 4_000_000
END_ID = 0
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's publisher splits text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from the lines of a rank file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class OpenWindows:
    """Open windows by remaining room, in a segment tree over the room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = True
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``need``, and its room."""
        filled, node = self.filled, need + self.leaves
        while not filled[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            filled[node] = False
            while node > 1 and not filled[node ^ 1]:
                node >>= 1
                filled[node] = False
        return window, room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, count = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        at, room = open_windows.take(need) or (count, size)
        count += at == count
        window[i], offset[i] = at, size - room
        if room > need:
            open_windows.put(room - need, at)
    return window, offset, count


def packed(docs: list[tuple[int | None, np.ndarray]], size: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of some documents, in windows numbered from ``first``."""
    rows = [(doc_id, start, ids[start : start + size], len(ids)) for doc_id, ids in docs for start in range(0, len(ids), size)]
    lengths = np.array([len(r[2]) for r in rows], np.int64)
    window, offset, count = best_fit(lengths, size)
    columns = [
        pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(lengths),
        pa.array([r[3] for r in rows], pa.int64()), pa.array([r[2].tobytes() for r in rows], pa.binary()),
        pa.array(window + first), pa.array(offset),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]), count


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``) with their place.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit
    numbers. A sequence is its pieces by ``offset``, which leave no gaps.
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; TOKENIZER_DIR by default.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode
        held, tokens = [], 0
        following = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), END_ID], "<u4")
                held.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= TOKENS_AT_A_TIME:
                    rows, count = packed(held, size, following)
                    yield rows
                    held, tokens, following = [], 0, following + count
        if held:
            yield packed(held, size, following)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
