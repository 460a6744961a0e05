"""Byte-level BPE encoding and decoding in batched merge rounds.

The words of many texts lie in one flat array of symbols, at first their bytes.
In each round every word merges its pair of lowest rank, wherever the pair
occurs in the word; ranks are found by binary search over the sorted keys of all
pairs. Words without a known pair leave the array. A pair's parts are always
older than the pair, so this gives what merging one pair at a time gives.

A very long word would need many rounds of its own. There a pair is merged as
soon as none of lower rank stands within the length of the longest token: no
other merge could reach it before.

Ids equal those of the ``tokenizers`` library for the same vocabulary file,
without special tokens added. Strings of special tokens that stand in a text
become these tokens. A null text counts as empty and has no ids. Bytes that are
no UTF-8 decode to U+FFFD. Every row is encoded, repeated ones too.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionfold.llm.tables import bound_batches, read_table
from sessionfold.operators.barrier import materialize

# How the vocabulary's publisher splits text before merging bytes.
SPLIT = regex.compile(r"""'(?:[sdmt]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")
# Bytes that stand for themselves in a vocabulary file; the others follow from U+0100 on.
SHOWN_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NO_PAIR = np.iinfo(np.int32).max
LONG_WORD_BYTES = 256
# Characters encoded at once, unless a single text is longer.
CHUNK_CHARS = 2_000_000


@lru_cache(maxsize=1)
def newer_characters() -> re.Pattern:
    """Characters that came after Unicode 3.2: libraries may still class them differently."""
    known = bytes(unicodedata.ucd_3_2_0.category(chr(c)) != "Cn" for c in range(0x110000))
    runs = re.finditer(b"\0+", known)
    return re.compile("[" + "".join(f"\\U{run.start():08x}-\\U{run.end() - 1:08x}" for run in runs) + "]")


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(len(shift))]


def lowest_nearby(ranks: np.ndarray, reach: int) -> np.ndarray:
    """For each place, the least rank up to ``reach`` places away."""
    width = 2 * reach + 1
    size = -(-(len(ranks) + 2 * reach) // width) * width
    padded = np.full(size, NO_PAIR, np.int32)
    padded[reach : reach + len(ranks)] = ranks
    blocks = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    still = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(still[: len(ranks)], so_far[width - 1 : width - 1 + len(ranks)])


class BytePairs:
    """A byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        vocabulary, merges = read["model"]["vocab"], read["model"]["merges"]
        hidden = [b for b in range(256) if b not in set(SHOWN_BYTES)]
        byte_of = {chr(b): b for b in SHOWN_BYTES} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
        self.byte_ids = np.zeros(256, np.int32)
        for letter, b in byte_of.items():
            self.byte_ids[b] = vocabulary[letter]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        left, right, merged = (np.array([vocabulary[x] for x in part], np.int64) for part in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        self.merged = merged.astype(np.int32)
        created = np.full(len(vocabulary), -1)
        created[merged[::-1]] = np.arange(len(merges))[::-1]
        if (np.maximum(created[left], created[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before the merges that make its parts")
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, NO_PAIR).astype(np.int32)

        self.special = {token["content"]: token["id"] for token in read.get("added_tokens", [])}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        spelled = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items() if i not in self.special.values()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.longest = max(map(len, spelled.values()))
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Splits texts with newer characters as the library itself would.
        self.library = Tokenizer.from_str(definition).pre_tokenizer

    def words(self, text: str) -> list[str]:
        """The parts of a text within which bytes are merged, and special tokens."""
        if self.special_split and self.special_split.search(text):
            parts = self.special_split.split(text)
            return [word for k, part in enumerate(parts) for word in ([part] if k % 2 else self.words(part))]
        if not text.isascii() and newer_characters().search(text):
            return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, by binary search over the sorted keys."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes], lengths: np.ndarray, long: bool) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of non-empty words, and how many each word has."""
        ids, place = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.arange(lengths.sum())
        out, starts = np.full(len(ids), -1, np.int32), np.cumsum(lengths) - lengths
        first, sizes = starts, lengths
        ranks = np.append(self.rank(ids[:-1], ids[1:]), NO_PAIR).astype(np.int32)
        ranks[first[1:] - 1] = NO_PAIR
        while len(ids):
            lowest = np.minimum.reduceat(ranks, first)
            going = lowest < NO_PAIR
            if not going.all():  # words that are done leave
                stays = np.repeat(going, sizes)
                out[place[~stays]] = ids[~stays]
                ids, place, ranks, sizes, lowest = ids[stays], place[stays], ranks[stays], sizes[going], lowest[going]
                first = np.cumsum(sizes) - sizes
                if not len(ids):
                    break
            hit = (ranks == (lowest_nearby(ranks, self.longest) if long else np.repeat(lowest, sizes))) & (ranks < NO_PAIR)
            if (hit[1:] & hit[:-1]).any():
                # Equal symbols in a row merge two by two from the first on.
                at = np.arange(len(hit))
                before = np.maximum.accumulate(np.where(hit, -1, at))
                settled = (before < 0) | (ranks[before] != ranks)
                hit &= settled & ((at - before) % 2 == 1)
            merged = np.flatnonzero(hit)
            ids[merged] = self.merged[ranks[merged]]
            kept = np.ones(len(ids), np.bool_)
            kept[merged + 1] = False
            sizes = sizes - np.add.reduceat(hit.astype(np.int64), first)
            ends = np.cumsum(sizes) - 1
            merged -= np.arange(len(merged))
            ids, place, ranks = ids[kept], place[kept], ranks[kept]
            first = ends + 1 - sizes
            changed = np.concatenate([merged, np.maximum(merged - 1, 0)])
            ranks[changed] = self.rank(ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)])
            ranks[ends] = NO_PAIR
        return out[out >= 0], np.add.reduceat((out >= 0).astype(np.int64), starts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and how many each text has."""
        split = [self.words(text) for text in texts]
        words = list(chain.from_iterable(split))
        kinds: tuple[list[str], ...] = ([], [], [])
        for word in set(words):
            kinds[2 if word in self.special else len(word) > LONG_WORD_BYTES // 4].append(word)
        flat, lengths = [np.array([self.special[word] for word in kinds[2]], np.int32)], [np.ones(len(kinds[2]), np.int64)]
        for long in (False, True):
            if kinds[long]:
                data = [word.encode("utf-8", "surrogatepass") for word in kinds[long]]
                ids, counts = self.merge(data, np.array(list(map(len, data))), long)
                flat.append(ids)
                lengths.append(counts)
        flat, lengths = np.concatenate(flat), np.concatenate(lengths)
        number = {word: k for k, word in enumerate([*kinds[2], *kinds[0], *kinds[1]])}
        own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        before = np.append(0, np.cumsum(lengths[own]))
        bounds = before[np.append(0, np.cumsum(list(map(len, split)))).astype(np.int64)]
        return gathered(flat, starts[own], lengths[own]), np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of flat ids."""
        data = gathered(self.letters, self.starts[ids], self.lengths[ids]).tobytes()
        sizes = np.append(0, np.cumsum(self.lengths[ids]))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(sizes, sizes[1:])]


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def vocabulary_file(tokenizer_dir: str | None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def chunks(texts: Iterator[str]) -> Iterator[list[str]]:
    """Texts in runs of bounded length, or single longer ones."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def ids_column(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Token ids, ``array<int>``, for a column of texts.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; TOKENIZER_DIR by default.
    """
    definition = vocabulary_file(tokenizer_dir)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [byte_pairs(definition).encode(chunk) for chunk in chunks(text.as_py() or "" for text in texts)]
        ids, counts = (np.concatenate([np.zeros(0, np.int32), *own]) for own in zip(*parts)) if parts else (np.zeros(0, np.int32),) * 2
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids.astype(np.int32)))

    return encode(text.cast("string"))


def text_column(ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The texts of a column of token ids, ``array<int>``; null ids give an empty text."""
    definition = vocabulary_file(tokenizer_dir)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(byte_pairs(definition).decode(rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts.astype(np.int64)), pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and token ids (``ids``) of each row's ``text``, encoded once however often they are used."""
    return materialize(bound_batches(docs).select("doc_id", ids_column(docs["text"], tokenizer_dir).alias("ids")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids, and of the text decoded from them."""
    ids = F.col("ids")
    return encode_texts(read_table(spark, folder, "documents")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(text_column(ids), 256).alias("decoded_sha256"))
