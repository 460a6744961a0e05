"""Spelling variants against brute force, on words made up here."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from sessionfold.llm import spelling

ALPHABET = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]


def brute(texts):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    uses = collections.Counter(w.translate(lower) for text in texts for w in re.findall(f"[{spelling.LETTERS}]+", text or ""))
    uses = {w: n for w, n in uses.items() if n >= 5 and len(w) >= 6}
    near = {w: {w[:k] + new + w[k + cut :] for k in range(len(w) + 1) for new in ["", *ALPHABET] for cut in (0, 1)} & uses.keys() - {w} for w in uses}
    best = {w: min(own, key=lambda x: (-uses[x], x), default=None) for w, own in near.items()}
    forms = {w: f if f and uses[f] >= 5 * uses[w] else None for w, f in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), uses[w], len(near[w]), uses[forms[w]] if forms[w] else None) for w in uses}


@pytest.mark.parametrize("cell_letters", [spelling.CELL_LETTERS, 60])
def test_variants_equal_brute_force_however_small_the_cells(spark, monkeypatch, cell_letters):
    monkeypatch.setattr(spelling, "CELL_LETTERS", cell_letters)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 3)
    random.seed(6)
    words = ["".join(random.choices("aabcdeÉß", k=random.randint(5, 9))) for _ in range(60)]
    for _ in range(200):
        word = random.choice(words)
        at = random.randrange(len(word))
        words.append(word[:at] + random.choice(["", "a", "b", word[at] + "x"]) + word[at + 1 :])
    texts = [None, "", "short words"] + [" ".join([w.upper() if w.isascii() and k % 2 else w] * 3) for w in words for k in range(random.choice([1, 2, 12, 90]))]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").withColumn("n", F.lit(1))
    found = spelling.spelling_variants(docs).collect()
    wanted = brute(texts)
    assert {r.word: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)
    assert any(own[0] != own[1] for own in wanted.values() if own[0])


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
