"""Language-model scores of texts: prediction by partial matching over bytes.

Training texts are counted into a trie of byte contexts, up to three bytes
long. A context predicts the bytes it has seen in proportion to their counts
and keeps a share, one count for each distinct byte, for an escape to the next
shorter context, in which the bytes already ruled out are excluded and the rest
scaled up. The shortest context gives all bytes and the end of the text equal
parts. A text's score is the log10 probability of its bytes and its end.

The trie holds every context of the training texts. Its part up to two bytes is
bounded and goes to all tasks; the three-byte contexts stay in a Spark table,
which gives each distinct gram (a context and its next byte) of any text its
probability.

Beside it stands a plain baseline: add-one word probabilities. Frequent words
and grams go to all tasks, in tables of bounded size; occurrences of the others
are joined with theirs.

Null texts count as empty: they consist of their end alone. Without training
texts all bytes are equally likely. Repeated rows are counted and scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.llm.shingles import word_hashes
from sessionfold.llm.tables import crc_fold, read_table, settle

SYMBOLS = 257  # all bytes, and the end of a text
END = 256
START = b"\0\0\0"
# Of these, tasks hold the most frequent; the others are joined.
MOST_GRAMS = 2_000_000
MOST_CONTEXTS = 30_000
MOST_WORDS = 400_000
# Bytes counted at once.
CHUNK_BYTES = 4_000_000


def grams(text: str | None) -> np.ndarray:
    """For each byte and the end: the three bytes before, then the symbol, as one number."""
    data = np.frombuffer(START + (text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    context = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return context << 9 | np.append(data[3:], END)


def counted(parts: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names)


def counts_of(docs: DataFrame, numbers, name: str) -> DataFrame:
    """How often each number that ``numbers(text)`` gives occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(numbers(text.as_py()))
                size += len(held[-1])
                if size >= CHUNK_BYTES:
                    yield counted(held, [name, "n"])
                    held, size = [], 0
        if held:
            yield counted(held, [name, "n"])

    return docs.select("text").mapInArrow(count, f"{name} long, n long").groupBy(name).agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """The rows from some power of two on in ``n``: as many as fit into ``most``."""
    sizes = sorted(((r["power"], r["count"]) for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()), reverse=True)
    total, least = 0, 0
    for power, rows in sizes:
        total += rows
        if total > most:
            least = 2 ** (power + 1)
            break
    return counts.where(F.col("n") >= least).toArrow()


class ContextTrie:
    """Probabilities of all symbols in each context of up to two bytes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        context, symbol = codes >> 9, codes & 511
        tables, below = [np.full((1, SYMBOLS), 1 / SYMBOLS)], np.zeros(1, np.int64)
        self.contexts = []
        for length in range(3):
            kept, of = np.unique(context & (1 << 8 * length) - 1, return_inverse=True)
            seen = np.zeros((len(kept), SYMBOLS))
            np.add.at(seen, (of, symbol), counts)
            tables.append(self.blended(seen, tables[-1], self.rows(kept & (1 << 8 * max(length - 1, 0)) - 1, below)))
            self.contexts.append(kept)
            below = kept
        self.tables = tables

    @staticmethod
    def rows(wanted: np.ndarray, kept: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(kept, wanted), max(len(kept) - 1, 0))

    @staticmethod
    def blended(seen: np.ndarray, shorter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Seen symbols by their counts; the escape's share to the others."""
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        rest = np.where(seen > 0, 0, shorter[row])
        left = rest.sum(axis=1, keepdims=True)
        # Where a context has seen every symbol there is nothing to escape to.
        escape = np.where(left > 0, kinds / (total + kinds), 0)
        return np.where(seen > 0, seen / total * (1 - escape), rest * escape / np.maximum(left, 1e-30))

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """All tables in one, and the row of the longest seen context for any two bytes."""
        row = np.zeros((256, 256), np.int32)
        first = 1
        for length, kept in enumerate(self.contexts):
            numbers = np.arange(first, first + len(kept), dtype=np.int32)
            if length == 0:
                row[:] = numbers[0] if len(kept) else 0
            elif length == 1:
                row[:, kept] = numbers
            else:
                row[kept >> 8, kept & 255] = numbers
            first += len(kept)
        return np.concatenate(self.tables), row.ravel()


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram``, ``n`` and the log10 probability ``score`` of its last symbol.

    ``grams`` has each distinct gram with its number in all texts, ``n``, and in
    the training texts, ``taught``.
    """
    short = F.col("gram").bitwiseAND((1 << 25) - 1)
    rows = grams.where("taught > 0").groupBy(short.alias("gram")).agg(F.sum("taught").alias("n")).toArrow()  # bounded: two bytes and a symbol
    shorter = grams.sparkSession.sparkContext.broadcast(ContextTrie(rows["gram"].to_numpy(), rows["n"].to_numpy()).lookup())

    def add_shorter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = shorter.value
        for batch in batches:
            gram = batch["gram"].to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(table[row[gram >> 9 & 0xFFFF], gram & 511])], [*batch.schema.names, "shorter"])

    same = Window.partitionBy(F.shiftright("gram", 9))
    seen = F.col("taught") > 0
    kinds, total = F.col("kinds"), F.col("total")
    escape = F.when(kinds < SYMBOLS, kinds / (total + kinds)).otherwise(0.0)
    chance = (
        F.when(seen, F.col("taught") / total * (1 - escape))
        .when(total > 0, F.col("shorter") * escape / F.greatest(1 - F.col("met"), F.col("shorter")))
        .otherwise(F.col("shorter"))
    )
    return grams.select("gram", "n", "taught").mapInArrow(add_shorter, "gram long, n long, taught long, shorter double").select(
        "*", F.sum("taught").over(same).alias("total"), F.count(F.when(seen, 1)).over(same).alias("kinds"),
        F.sum(F.when(seen, F.col("shorter")).otherwise(0.0)).over(same).alias("met"),
    ).select("gram", "n", F.log10(chance).alias("score"))


def frequent_scores(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Scores by context and symbol, NaN where none is held, and the row of any three bytes."""
    gram, n = rows["gram"].to_numpy(), rows["n"].to_numpy()
    contexts, of = np.unique(gram >> 9, return_inverse=True)
    top = np.argsort(-np.bincount(of, n, minlength=len(contexts)), kind="stable")[:MOST_CONTEXTS]
    number = np.zeros(len(contexts), np.uint16)
    number[top] = np.arange(1, len(top) + 1)
    table, row = np.full((len(top) + 1, SYMBOLS), np.nan, np.float32), np.zeros(1 << 24, np.uint16)
    table[number[of], gram & 511] = rows["score"].to_numpy()
    table[0] = np.nan
    row[contexts] = number
    return table, row


def words_of(text: str | None) -> np.ndarray:
    """Hashes of a text's words and of its end (0)."""
    return np.append(word_hashes(text), np.uint64(0)).view(np.int64)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, the baseline and the model's score of all rows.

    Rows that are ``held_out`` teach neither the model nor the baseline.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    spark = docs.sparkSession
    counts = settle(counts_of(training, words_of, "word"), "words")
    met_grams = counts_of(training, grams, "gram").withColumn("taught", F.col("n")).unionByName(
        counts_of(docs.where("coalesce(held_out, true)"), grams, "gram").withColumn("taught", F.lit(0).cast("long")))
    met_grams = settle(met_grams.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("taught").alias("taught")), "grams")
    scores = settle(gram_scores(met_grams), "gram_scores")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(counts, MOST_WORDS)
    order = np.argsort(frequent["word"].to_numpy())
    known, times = frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order]
    model = spark.sparkContext.broadcast((*frequent_scores(most_frequent(scores, MOST_GRAMS)), known, np.log10(times + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row, words, logs = model.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py()
                own = words_of(text)
                at = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
                met = words[at] == own if len(words) else np.zeros(len(own), np.bool_)
                passed = grams(text)
                held = table[row[passed >> 9], passed & 511]
                rare = np.isnan(held)
                rows.append((len(own), int(met.sum()), float(logs[at[met]].sum()), own[~met], float(held.sum(dtype=np.float64, where=~rare)), passed[rare]))
            size, met, total, rest, chances, rare = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["held_out"], pa.array(size, pa.int64()), pa.array(met, pa.int64()), pa.array(total, pa.float64()),
                pa.array(rest, pa.list_(pa.int64())), pa.array(chances, pa.float64()), pa.array(rare, pa.list_(pa.int64())),
            ], ["doc_id", "held_out", "n_tokens", "met", "logs", "rest", "held", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, met long, logs double, rest array<long>, held double, rare array<long>"
    scored = settle(docs.mapInArrow(score, schema).withColumn("row_no", F.monotonically_increasing_id()), "scores")
    late = (
        scored.select("row_no", F.explode("rest").alias("word")).join(counts, "word")
        .groupBy("row_no").agg(F.count("*").alias("late"), F.sum(F.log10(F.col("n") + 1.0)).alias("late_logs"))
    )
    rare = (
        scored.select("row_no", F.explode("rare").alias("gram")).join(scores, "gram")
        .groupBy("row_no").agg(F.sum("score").alias("rare_scores"))
    )
    n_known = F.col("met") + F.coalesce("late", F.lit(0))
    base = F.col("logs") + F.coalesce("late_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))
    return scored.drop("rest", "rare").join(late, "row_no", "left").join(rare, "row_no", "left").select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("held") + F.coalesce("rare_scores", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six of seven folds."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, crc_fold(F.col("doc_id"), 7) == 2)
