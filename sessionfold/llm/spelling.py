"""Spelling variants: words one edit apart, grouped under their commonest form.

One inserted, deleted or replaced letter changes the counts of a word's letters
by two at most, all in all. So the words of each length lie in a k-d tree over
their letter counts. A word looks for neighbours in the trees of its own length
and of one letter more or less, each time passing over all boxes that one edit
cannot reach; for what is left, the order of the letters decides.

The upper part of these trees, learned from a sample of the words, deals all
words to cells of bounded size. A cell's task builds the lower part and answers
the words that may have neighbours there. The sample only shapes the cells: it
changes no result.

Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z lose their
case. Null texts have none. Repeated rows count each time. Where several
neighbours are equally common, the first in code point order is the form.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionfold.llm.tables import bound_batches, settle

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_USES = 5
# A form is this many times as common as its variant.
FORM_RATIO = 5
# Words that shape the cells, and the letters that a cell should hold.
SAMPLE_WORDS = 200_000
CELL_LETTERS = 300_000
LEAF_WORDS = 24
# Letter codes in Latin-1, numbered from 0.
KINDS = 26 + 64
NUMBER = np.zeros(256, np.uint8)
NUMBER[97:123] = np.arange(26)
NUMBER[0xC0:] = 26 + np.arange(64)
ANY = 1 << 30


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word`` and its number of uses, ``n``, in all texts."""
    runs = F.regexp_extract_all(docs["text"].cast("string"), F.lit(f"[{LETTERS}]{{{least_letters},}}+"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses)


def spelled(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    at = NUMBER[codes] + KINDS * np.arange(len(codes))[:, None]
    return np.bincount(at.ravel(), minlength=KINDS * len(codes)).reshape(-1, KINDS).astype(np.int32)


@dataclass
class Box:
    """A part of the letter-count space: one letter's bounds, cut after ``most``, or a leaf."""

    rows: np.ndarray | None = None
    leaf: int = -1
    letter: int = 0
    most: int = 0
    lower: int = 0
    upper: int = ANY
    sides: list[Box] = field(default_factory=list)


class LetterTree:
    """A k-d tree over letter counts, cut where it halves the words best."""

    def __init__(self, counts: np.ndarray, leaf_words: int):
        self.leaves = 0
        self.root = Box(np.arange(len(counts)))
        open_boxes = [(self.root, {})]
        while open_boxes:
            box, bounds = open_boxes.pop()
            own = counts[box.rows]
            cuts = [(own > most).mean(axis=0) for most in range(3)] if len(own) > leaf_words else [np.zeros(KINDS)]
            uneven = np.abs(np.array(cuts) - 0.5)
            most, letter = np.unravel_index(uneven.argmin(), uneven.shape)
            if uneven[most, letter] == 0.5:  # few words, or all with equal counts
                box.leaf, self.leaves = self.leaves, self.leaves + 1
                continue
            box.letter, box.most = int(letter), int(most)
            box.lower, box.upper = bounds.get(box.letter, (0, ANY))
            above = own[:, letter] > most
            box.sides = [Box(box.rows[~above]), Box(box.rows[above])]
            box.rows = None
            open_boxes += [(box.sides[0], bounds | {box.letter: (box.lower, box.most)}), (box.sides[1], bounds | {box.letter: (box.most + 1, box.upper)})]

    def reach(self, counts: np.ndarray, fewer: int, more: int) -> Iterator[tuple[Box, np.ndarray]]:
        """Leaves, and the rows of ``counts`` that get there by taking away and adding so many letters."""
        nothing = np.zeros(len(counts), np.int32)
        open_boxes = [(self.root, np.arange(len(counts)), nothing, nothing)]
        while open_boxes:
            box, rows, gone, come = open_boxes.pop()
            if not len(rows):
                continue
            if box.leaf >= 0:
                yield box, rows
                continue
            own = counts[rows, box.letter]
            away = gone + np.maximum(own - box.most, 0) - np.maximum(own - box.upper, 0)
            added = come + np.maximum(box.most + 1 - own, 0) - np.maximum(box.lower - own, 0)
            low, high = away <= fewer, added <= more
            open_boxes += [(box.sides[0], rows[low], away[low], come[low]), (box.sides[1], rows[high], gone[high], added[high])]


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one letter: replaced, or added on the longer side."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(axis=1) == 1
    short, long = (left, right) if left.shape[1] < right.shape[1] else (right, left)
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def neighbours(asked: list[str], known: list[str], tree: LetterTree, known_codes: np.ndarray, known_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``asked`` and ``known`` (each of one length) that are one edit apart."""
    codes = spelled(asked)
    counts = letter_counts(codes)
    longer = known_codes.shape[1] - codes.shape[1]
    pairs = [(np.zeros(0, np.int64),) * 2]
    wide, known_wide = counts.astype(np.float32), known_counts.astype(np.float32)
    for box, rows in tree.reach(counts, int(longer <= 0), int(longer >= 0)):
        # Letters gone and come are one each at most, so squares add up like the changes themselves.
        own = known_wide[box.rows]
        changes = (wide[rows] ** 2).sum(axis=1)[:, None] + (own**2).sum(axis=1) - 2 * wide[rows] @ own.T
        at, of = np.nonzero(changes == (1 if longer else 2))
        at, of = rows[at], box.rows[of]
        fits = one_edit(codes[at], known_codes[of])
        pairs.append((at[fits], of[fits]))
    at, of = (np.concatenate(part) for part in zip(*pairs))
    return at, of


def search_cell(cell: pa.Table) -> pa.Table:
    """For words that ask: how many neighbours the cell has, and the commonest of them."""
    words, uses = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
    asks, found = cell["asks"].to_numpy(), [(np.zeros(0, object), np.zeros(0, np.int64), np.zeros(0, object), np.zeros(0, np.int64))]
    known = np.flatnonzero(~asks)
    # The best form first: most uses, then code point order.
    known = np.array(sorted(known.tolist(), key=lambda k: (-uses[k], words[k])), np.int64)
    if len(known):
        codes = spelled(words[known].tolist())
        counts = letter_counts(codes)
        tree = LetterTree(counts, LEAF_WORDS)
        lengths = np.array(list(map(len, words)))
        for length in np.unique(lengths[asks]):
            asked = np.flatnonzero(asks & (lengths == length))
            at, of = neighbours(words[asked].tolist(), words[known].tolist(), tree, codes, counts)
            order = np.lexsort((of, at))
            who, first, near = np.unique(at[order], return_index=True, return_counts=True)
            best = known[of[order][first]]
            found.append((words[asked[who]], near, words[best], uses[best]))
    word, near, form, form_n = (np.concatenate(part) for part in zip(*found))
    return pa.table({"word": pa.array(word, pa.string()), "n_near": pa.array(near), "form": pa.array(form, pa.string()), "form_n": pa.array(form_n)})


def cell_trees(words: DataFrame) -> dict[int, LetterTree]:
    """For each length in a sample of the words: a tree whose leaves are cells."""
    step = 1 + words.count() // SAMPLE_WORDS
    sample: dict[int, list[str]] = {}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(step)) == 0).select("word").collect():
        sample.setdefault(len(row["word"]), []).append(row["word"])
    return {length: LetterTree(letter_counts(spelled(own)), max(1, CELL_LETTERS // length // step)) for length, own in sample.items()}


def near_words(words: DataFrame) -> DataFrame:
    """Of ``word`` and ``n``, the words with neighbours: ``n_near``, and the commonest as ``form`` and ``form_n``."""
    trees = cell_trees(words)
    whole = LetterTree(np.zeros((0, KINDS), np.int32), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(list(map(len, batch["word"].to_pylist())))
            for length in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(spelled(own["word"].to_pylist()))
                for other, fewer, more, asks in ((0, 0, 0, False), (0, 1, 1, True), (1, 0, 1, True), (-1, 1, 0, True)):
                    for box, rows in trees.get(length + other, whole).reach(counts, fewer, more):
                        part, size = own.take(pa.array(rows)), len(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(size, length + other)), pa.array(np.full(size, box.leaf)), pa.array(np.full(size, asks)), part["word"], part["n"]],
                            ["length", "leaf", "asks", "word", "n"])

    cells = bound_batches(words).select("word", "n").mapInArrow(deal, "length long, leaf long, asks boolean, word string, n long")
    found = cells.groupBy("length", "leaf").applyInArrow(search_cell, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame, most_uses: int) -> DataFrame:
    """``word`` and the last form that its chain of ``form`` leads to, as ``root``.

    Uses grow with every link, which bounds the chain; each join doubles the part of it that is known.
    """
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(max(most_uses, 1), FORM_RATIO))))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = settle(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return links


def spelling_variants(docs: DataFrame) -> DataFrame:
    """All words of the ``text`` of ``docs`` that are long and common enough.

    ``n`` uses and ``n_near`` words one edit away; ``form``, the commonest of
    these if it is common enough, with its uses ``form_n``; and ``root``, the last
    form of the chain, or the word itself.
    """
    words = settle(word_counts(docs), "words")
    near = settle(near_words(words), "near-words")
    counted = words.join(near, "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = settle(counted.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    most_uses = words.agg(F.max("n")).first()[0] or 0
    return judged.join(roots(judged.where("form is not null"), most_uses), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
