"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as written to the shared folder:

1. ``language``: documents without letters go, and those mostly in scripts that
   no learned language writes;
2. ``near_copies``: of documents that copy each other, the one with the
   smallest id stays;
3. ``secrets``: secrets that look live are masked in the text;
4. ``packing``: what is left becomes token sequences of one size.

Rows with a null id pass the second stage unless their text is null. Empty
tables give empty results. Columns beside ``doc_id``, ``text``, ``lang`` and
``source`` are passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.llm.language import UNKNOWN, language_column, train
from sessionfold.llm.ngram_join import linked_texts
from sessionfold.llm.packing import pack_documents
from sessionfold.llm.secrets import find_secrets, masked
from sessionfold.llm.tables import read_table, settle

COPY_WORDS = 5
COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; all, if none is labelled."""
    model = train(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), language_column(docs["text"], model, with_spans=False).alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.unwritten") <= 0.5)).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one of repeated rows."""
    links = settle(linked_texts(docs, COPY_WORDS, COPY_PERCENT), "copies")
    kept = docs.join(links.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = links.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the values of secrets that look live."""
    text = masked(F.col("row.text"), F.col("secrets"))
    changed = {"text": text} | ({"n_chars": F.when(F.col("row.n_chars").isNotNull(), F.length(text)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return find_secrets(docs).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_copy),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    rows = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        rows = settle(stage(spark, rows, sf_dir), name)
    return rows
