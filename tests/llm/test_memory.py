"""Many long texts in one partition: Python functions see them a few at a time."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionfold.llm import language, pieces
from sessionfold.llm.tables import BATCH_BYTES, bound_batches


@pytest.fixture(scope="module")
def long_texts(spark):
    text = F.concat(F.lit("the cat and the other house "), F.repeat(F.concat(F.lit("word"), F.col("id").cast("string"), F.lit(" ")), 20_000))
    return spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))


def test_batches_are_bounded_in_bytes(long_texts):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    assert max(r.n for r in bound_batches(long_texts).select("text").mapInArrow(sizes, "n long").collect()) < 2 * BATCH_BYTES


def test_language_scores_a_few_texts_at_a_time(long_texts, monkeypatch):
    model = language.train(long_texts.limit(2))
    found = long_texts.select("doc_id", language.language_column(F.col("text"), model, with_spans=False).alias("found")).select("doc_id", "found.*")
    assert found.columns == ["doc_id", "lang", "score", "unwritten"]
    assert found.where("lang = 'en' and score = 1").count() == 200


def test_pieces_are_handed_on_in_runs(monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK_CHARS", 10)
    texts = ["a" * 4, None, "b" * 6, "c" * 25, "", "d" * 10, "e"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [run["text"].to_pylist() for run in pieces.runs(iter([batch]))]
    assert parts == [texts[:3], texts[3:4], texts[4:6], texts[6:]]
