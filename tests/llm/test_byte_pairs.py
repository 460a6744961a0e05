"""Byte-pair encoding against the tokenizers library, on texts made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionfold.llm import byte_pairs

PARTS = ["a", "e", "t", "th", " ", "  ", "\n", "'s", "'", "1", "é", "😀", "漢", "ب", "the", "ing", "<|endoftext|>", "\x1c", "\x85", "!", "a" * 7, "՘", "\U000107bb"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(byte_pairs.vocabulary_file(None))


def assert_same(library, texts):
    pairs = byte_pairs.byte_pairs(byte_pairs.vocabulary_file(None))
    ids, counts = pairs.encode(texts)
    wanted = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == list(map(len, wanted))
    assert ids.tolist() == [i for own in wanted for i in own]
    assert pairs.decode(ids, counts) == texts


def test_ids_equal_the_librarys_and_decode_back(library):
    random.seed(4)
    assert_same(library, ["".join(random.choices(PARTS, k=random.randint(0, 30))) for _ in range(3000)])


def test_very_long_words_merge_in_the_right_order(library):
    random.seed(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    assert_same(library, [
        "".join(random.choices(letters, k=20_000)), "a" * 30_001, "".join(random.choices("aab", k=9_000)), "ab" * 3_000 + "a" * 999 + "the" * 500,
        "=" * 999 + "-" * 777, "漢字" * 3_000])


def test_lowest_rank_nearby_looks_both_ways():
    ranks = np.array([5, 9, 9, 2, 9, 9, 9, 7], np.int32)
    assert byte_pairs.lowest_nearby(ranks, 2).tolist() == [5, 2, 2, 2, 2, 2, 7, 7]


def test_rows_and_bytes_without_text(spark):
    rows = [(1, None), (2, ""), (None, "same"), (3, "same"), (3, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x"))
    encoded = byte_pairs.encode_texts(docs)
    found = encoded.select("doc_id", F.size("ids").alias("n"), byte_pairs.text_column(F.col("ids")).alias("text")).collect()
    assert [(r.doc_id, r.n, r.text) for r in found] == [(1, 0, ""), (2, 0, ""), (None, 1, "same"), (3, 1, "same"), (3, 1, "same")]
    assert byte_pairs.encode_texts(docs.limit(0)).count() == 0
    half = int(byte_pairs.byte_pairs(byte_pairs.vocabulary_file(None)).byte_ids[0xC3])  # of a character
    broken = spark.createDataFrame([([half],), (None,)], "ids array<int>")
    assert [r[0] for r in broken.select(byte_pairs.text_column(F.col("ids"))).collect()] == ["�", ""]
