"""SentencePiece encoding with the N best segmentations, and decoding.

A text's blanks become ``▁``, with one more in front. Its pieces form a lattice
that splits before every run of blanks, since no piece holds a blank after
another character. For each part, a forward Viterbi pass scores the best way to
every position; these scores are exact heuristics for an A* search from the end
backwards, which yields segmentations from best to worst. A text's N best
differ from its best only in the N - 1 parts whose second way costs least, so
only these are searched.

The vocabulary's pieces stand in order of frequency; a piece's log-probability
follows from its rank by Zipf's law. So the best segmentation is the likeliest
one, which is seldom the one that the vocabulary's own merges give; both decode
to the same text. Characters without a piece are spelled in
bytes. A null or empty text has no pieces. A ``▁`` in a text decodes to a blank.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.llm.tables import bound_batches, read_table

BLANK = "▁"
PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
BEST = 4
REMEMBERED_PARTS = 400_000
# Characters encoded before results are handed on, unless a single text is longer.
CHUNK_CHARS = 2_000_000
COLUMNS = "doc_id long, ids binary, n_pieces long, scores array<double>, next_ids array<binary>, decoded string"


class Pieces:
    """A piece vocabulary, and the segmentations of the parts it has met."""

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = read.get_piece_size()
        names = [read.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (read.is_control(i) or read.is_unknown(i) or read.is_byte(i) or read.is_unused(i))]
        total = math.log(sum(1 / k for k in range(1, len(normal) + 1)))
        self.ids = {names[i]: i for i in normal}
        self.scores = {names[i]: -math.log(rank) - total for rank, i in enumerate(normal, 1)}
        self.bytes_from = next(i for i in range(size) if read.is_byte(i))
        self.byte_score = -math.log(len(normal)) - total - 1
        # Scores of pieces, and None for what only starts one.
        self.starts = {name[:k]: None for name in self.ids for k in range(1, len(name))} | self.scores
        self.spelled = [b""] * size
        for i in normal:
            self.spelled[i] = names[i].replace(BLANK, " ").encode()
        for b in range(256):
            self.spelled[self.bytes_from + b] = bytes([b])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.best: list[tuple[int, ...]] = []
        self.best_scores, self.gaps = array("d"), array("d")
        self.others: dict[tuple[int, int], list[tuple[float, np.ndarray]]] = {}

    def forward(self, part: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second score to each position, and where the best piece there starts."""
        starts, size = self.starts, len(part)
        best, second, back = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [0] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            so_far, end = best[start], start + 1
            score = starts.get(part[start], -1)
            if score == -1 or score is None:
                reached = so_far + self.byte_score * len(part[start].encode())
                if reached > best[end]:
                    best[end], second[end], back[end] = reached, best[end], start
                elif reached > second[end]:
                    second[end] = reached
            while score != -1:
                if score is not None:
                    reached = so_far + score
                    if reached > best[end]:
                        best[end], second[end], back[end] = reached, best[end], start
                    elif reached > second[end]:
                        second[end] = reached
                end += 1
                if end > size:
                    break
                score = starts.get(part[start:end], -1)
        return best, second, back

    def ways(self, part: str) -> list[list[tuple[int, float]]]:
        """The lattice: for each position, the pieces (start, score) that end there."""
        ways = [[] for _ in range(len(part) + 1)]
        for start in range(len(part)):
            if part[start] not in self.scores:
                ways[start + 1].append((start, self.byte_score * len(part[start].encode())))
            for end in range(start + 1, len(part) + 1):
                if (piece := part[start:end]) not in self.starts:
                    break
                if piece in self.scores:
                    ways[end].append((start, self.scores[piece]))
        return ways

    def spell(self, part: str, cuts: list[int]) -> tuple[int, ...]:
        """Piece ids between cuts; characters without a piece as bytes."""
        out = []
        for start, end in zip(cuts, cuts[1:]):
            piece = part[start:end]
            out += [self.ids[piece]] if piece in self.ids else [self.bytes_from + b for b in piece.encode()]
        return tuple(out)

    def segmentations(self, part: str) -> Iterator[tuple[float, list[int]]]:
        """Scores and cuts of all segmentations, best first: A* from the end backwards."""
        (best, _, _), ways = self.forward(part), self.ways(part)
        # Of equal costs the way nearest to its goal goes on, so ties don't pile up.
        heap, entries = [(round(-best[-1], 6), len(part), 0, 0.0, (len(part), None))], 0
        while heap:
            cost, at, _, behind, path = heapq.heappop(heap)
            if at == 0:
                cuts = []
                while path:
                    cuts.append(path[0])
                    path = path[1]
                yield behind, cuts
                continue
            for start, score in ways[at]:
                entries += 1
                heapq.heappush(heap, (round(-(best[start] + score + behind), 6), start, entries, score + behind, (start, path)))

    def number(self, part: str) -> int:
        """Where the best segmentation of a part is kept, with the cost of the second."""
        best, second, back = self.forward(part)
        at, cuts, gap = len(part), [len(part)], math.inf
        while at:
            gap = min(gap, best[at] - second[at])
            at = back[at]
            cuts.append(at)
        self.known[part] = found = len(self.best)
        self.best.append(self.spell(part, cuts[::-1]))
        self.best_scores.append(best[-1])
        self.gaps.append(gap)
        return found

    def next_ways(self, part: str, count: int) -> list[tuple[float, np.ndarray]]:
        """What the ``count`` segmentations after the best cost (as a negative number), and their ids."""
        own = self.known[part]
        if (own, count) not in self.others:
            spelled = ((score, self.spell(part, cuts)) for score, cuts in self.segmentations(part))
            # Of equally good ones the search may meet another first.
            after = islice((way for way in spelled if way[1] != self.best[own]), count)
            self.others[own, count] = [(min(score - self.best_scores[own], 0.0), np.array(ids, "<u4")) for score, ids in after]
        return self.others[own, count]

    def encode(self, text: str, count: int) -> tuple[list[np.ndarray], list[float]]:
        """Ids and scores of the ``count`` best segmentations, best first."""
        if not text:
            return [], []
        if len(self.best) >= REMEMBERED_PARTS:
            self.forget()
        parts = PART.findall(BLANK + text.replace(" ", BLANK))
        known = self.known
        for part in set(parts).difference(known):
            self.number(part)
        numbers = list(map(known.__getitem__, parts))
        at = np.array(numbers)
        scores, gaps = np.frombuffer(self.best_scores)[at], np.frombuffer(self.gaps)[at]
        # Each segmentation as its cost and the parts in which it differs from the best.
        found = [(0.0, {})]
        for k in np.argsort(gaps, kind="stable")[: count - 1].tolist():
            if gaps[k] < math.inf:
                changed = [(cost + more, {**own, k: ids}) for cost, own in found for more, ids in self.next_ways(parts[k], count - 1)]
                found = sorted(found + changed, key=itemgetter(0), reverse=True)[:count]
        best = np.fromiter(chain.from_iterable(map(self.best.__getitem__, numbers)), "<u4")
        ends = np.cumsum([len(self.best[n]) for n in numbers]) if len(found) > 1 else []
        ways = []
        for _, own in found:
            pieces, done = [], 0
            for k in sorted(own):
                pieces += [best[done : ends[k] - len(self.best[numbers[k]])], own[k]]
                done = ends[k]
            ways.append(np.concatenate([*pieces, best[done:]]))
        return ways, [float(scores.sum() + cost) for cost, _ in found]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text, or single longer texts."""
    for batch in batches:
        ends = np.cumsum([len(text.as_py() or "") for text in batch["text"]])
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, side="right")))
            yield batch.slice(start, end - start)
            start = end


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, count: int = BEST) -> DataFrame:
    """``ids`` (little-endian 32-bit numbers) of each text's best segmentation.

    ``next_ids`` are those of the segmentations after it, ``count - 1`` at most,
    and ``scores`` the scores of all, best first. ``decoded`` is the text as decoded from ``ids``. ``tokenizer_dir`` holds
    ``piece_bpe_32k.model``; TOKENIZER_DIR by default.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in runs(batches):
            ways, scores = zip(*(pieces.encode(text.as_py() or "", count) for text in batch["text"])) if len(batch) else ((), ())
            best = [own[0] if own else np.zeros(0, "<u4") for own in ways]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([ids.tobytes() for ids in best], pa.binary()), pa.array([len(ids) for ids in best], pa.int64()),
                pa.array(scores, pa.list_(pa.float64())), pa.array([[ids.tobytes() for ids in own[1:]] for own in ways], pa.list_(pa.binary())),
                pa.array([pieces.decode(ids.tolist()) for ids in best], pa.string()),
            ], ["doc_id", "ids", "n_pieces", "scores", "next_ids", "decoded"])

    return bound_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, COLUMNS)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document: checksums and scores of its best segmentations."""
    return encode_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "scores",
        F.transform("next_ids", F.crc32).alias("next_ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256"))
