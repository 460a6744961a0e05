"""Language identification of mixed-language text.

Texts are cut into words. The script of a word narrows its candidates to the
languages that were seen writing it; hashed letter four-grams score it for
each candidate; a Viterbi pass with a penalty for every switch then labels the
words, so that spans of one language inside another are found without single
words flickering. A text's language is the one with the most letters, and its
score is that language's share of all letters. ``unwritten`` is the share of
letters in scripts that no learned language writes: they tell no language.

The model learns from all labelled rows: it is a table of counts for each
four-gram bucket and language, so its size does not depend on the input.

Texts that are null or have no letter get ``und`` and score 0, as do all texts
if no labelled row was given. Ties go to the language first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.llm.tables import bound_batches, crc_fold, read_table

UNKNOWN = "und"
BUCKET_BITS = 17
SWITCH_PENALTY = 12.0
# Characters scored at once.
CHUNK_CHARS = 1_000_000
# A language writes a script if so large a share of its letters belong to it.
SCRIPT_SHARE = 0.001
# First code points of script ranges; letters from one to the next share one.
SCRIPT_STARTS = (
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Devanagari
    0x0980,  # other scripts of India
    0x0E00,  # Thai
    0x0E80,  # Lao, Tibetan, Burmese, Georgian
    0x1100,  # Hangul letters
    0x1200,  # other scripts
    0x1E00,  # Latin and Greek with marks
    0x3040,  # Kana
    0x3100,  # Han
    0xAC00,  # Hangul
    0xD7B0,  # other forms
)


@dataclass(frozen=True)
class LanguageModel:
    """``scores[bucket, language]`` and which scripts each language writes."""

    languages: tuple[str, ...]
    scores: np.ndarray
    writes: np.ndarray


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), np.bool_)


def lowered(text: str) -> str:
    """Lower case with as many code points as before."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[0] for c in text)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts joined by line feeds: where letters stand, their four-gram buckets and scripts."""
    codes = np.frombuffer(("\n\n" + lowered("\n".join(texts)) + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(letter_table()[codes], codes, np.uint32(32))
    at = np.flatnonzero(codes != 32)
    mixed = codes[at - 2] * np.uint32(0x9E3779B1) + codes[at - 1] * np.uint32(0x85EBCA77) + codes[at] * np.uint32(0xC2B2AE3D) + codes[at + 1] * np.uint32(0x27D4EB2F)
    mixed ^= mixed >> 15
    return at - 2, (mixed * np.uint32(0x2C1B3C6D)) >> (32 - BUCKET_BITS), np.searchsorted(SCRIPT_STARTS, codes[at], side="right") - 1


def chunks(texts: list[str]) -> Iterator[list[str]]:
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


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language and four-gram bucket; scripts follow the buckets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = counts.setdefault(language, np.zeros((1 << BUCKET_BITS) + len(SCRIPT_STARTS), np.int64))
            for chunk in chunks(texts):
                _, buckets, scripts = letters_of(chunk)
                total[: 1 << BUCKET_BITS] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
                total[1 << BUCKET_BITS :] += np.bincount(scripts, minlength=len(SCRIPT_STARTS))
    for language, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``lang`` and ``text`` where neither is null."""
    rows = (
        bound_batches(labelled).select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
        .mapInArrow(count_letters, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toArrow()  # at most a row for each language and bucket
    )
    names = rows["lang"].to_numpy(zero_copy_only=False).astype(object)
    languages = tuple(sorted(set(names)))
    counts = np.zeros(((1 << BUCKET_BITS) + len(SCRIPT_STARTS), len(languages)))
    counts[rows["bucket"].to_numpy(), [languages.index(x) for x in names]] = rows["n"].to_numpy()
    grams, scripts = counts[: 1 << BUCKET_BITS] + 0.1, counts[1 << BUCKET_BITS :]
    logs = np.log(grams / grams.sum(axis=0)) if languages else grams
    scores = logs - logs.mean(axis=1, keepdims=True) if languages else logs
    return LanguageModel(languages, scores.astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def word_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, ...]:
    """For each word: its text, start and end there, letters in scripts of no language, and a score for each language."""
    parts, before, foreign = [], 0, ~model.writes.any(axis=1)
    for chunk in chunks(texts):
        lengths = np.array([len(t) + 1 for t in chunk])
        starts = np.cumsum(lengths) - lengths
        at, buckets, scripts = letters_of(chunk)
        if len(at):
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            scores = np.add.reduceat(model.scores[buckets], first, axis=0)
            allowed = model.writes[scripts[first]]
            # A word in a script that no language writes says nothing.
            scores = np.where(allowed, scores, np.where(allowed.any(axis=1, keepdims=True), np.float32(-1000), np.float32(0)))
            owner = np.searchsorted(starts, at[first], side="right") - 1
            end = at[np.append(first[1:], len(at)) - 1] + 1
            parts.append((owner + before, at[first] - starts[owner], end - starts[owner], np.add.reduceat(foreign[scripts].astype(np.int64), first), scores))
        before += len(chunk)
    if not parts:
        return *(np.zeros(0, np.int64) for _ in range(4)), np.zeros((0, len(model.languages)), np.float32)
    return tuple(np.concatenate(column) for column in zip(*parts))


def best_labels(owner: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
    """Viterbi labels of the words of many texts, one step for all at a time."""
    lengths = np.bincount(owner, minlength=texts)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return np.zeros(0, np.int64)
    start, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    longer = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # texts with more than t words
    stays, source = np.zeros(scores.shape, np.bool_), np.zeros(len(owner), np.uint16)
    value, rows = scores[start], np.arange(len(start))
    for t in range(1, len(longer)):
        last, at = value[: longer[t]], start[: longer[t]] + t
        source[at] = best = last.argmax(axis=1)
        switched = last[rows[: longer[t]], best][:, None] - np.float32(SWITCH_PENALTY)
        stays[at] = last >= switched
        value[: longer[t]] = np.maximum(last, switched) + scores[at]
    label, labels = value.argmax(axis=1), np.zeros(len(owner), np.int64)
    for t in range(len(longer) - 1, -1, -1):
        at, own = start[: longer[t]] + t, label[: longer[t]]
        labels[at] = own
        label[: longer[t]] = np.where(stays[at, own], own, source[at])
    return labels


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


def identify(texts: list[str | None], model: LanguageModel) -> pa.StructArray:
    """Language, score, labelled spans and share of unwritten scripts of each text."""
    n, names = len(texts), np.array([*model.languages, UNKNOWN], object)
    owner, start, end, foreign, scores = word_scores([t or "" for t in texts], model) if model.languages else word_scores([], model)
    labels = best_labels(owner, scores, n)
    width = max(1, len(model.languages))
    letters = np.bincount(owner * width + labels, weights=end - start, minlength=n * width).reshape(n, width)
    total = letters.sum(axis=1)
    best = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
    opens = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    closes = np.append(opens[1:], len(owner))[: len(opens)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(start[opens].astype(np.int32)), pa.array(end[closes].astype(np.int32)), pa.array(names[labels[opens]], pa.string())], fields=list(SPAN))
    bounds = pa.array(np.searchsorted(owner[opens], np.arange(n + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(names[best], pa.string()), pa.array(letters.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(bounds, spans),
         pa.array(np.bincount(owner, weights=foreign, minlength=n) / np.maximum(total, 1))],
        ["lang", "score", "spans", "unwritten"])


def language_column(text: Column, model: LanguageModel, with_spans: bool = True) -> Column:
    """Column of ``struct<lang,score,spans,unwritten>`` for a column of texts; ``spans`` only if asked for."""
    kept = [k for k in (0, 1, 2, 3) if with_spans or k != 2]
    kinds = ("lang:string", "score:double", "spans:array<struct<start:int,end:int,lang:string>>", "unwritten:double")

    @F.arrow_udf(f"struct<{','.join(kinds[k] for k in kept)}>")
    def language(texts: pa.Array) -> pa.Array:
        # Word scores are held for one run of texts at a time.
        found = [identify(run, model) for run in chunks([text or "" for text in texts.to_pylist()])]
        parts = [pa.StructArray.from_arrays([own.field(k) for k in kept], [own.type[k].name for k in kept]) for own in found or [identify([], model)]]
        return pa.concat_arrays(parts)

    return language(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_table(spark, folder, "documents")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.spans").alias("spans"))
