"""Exact Jaccard self-join of texts by their word shingles.

Two texts link when their shingle sets overlap by a given percentage, so either
set can miss only so many shingles of the other. That bounds the search:

* Shingles are counted in a fixed share of all hash values. A set with more
  shingles that no other text has than it may miss has no link at all, which
  settles most texts at once.
* All shingles of the other sets are counted. These sets take signatures from a
  prefix, in an order that all have in common: from lone shingles to the most
  frequent. A rare shingle is a signature by itself. Where these do not
  suffice, the prefix is extended: frequent shingles fall into classes by hash,
  and each two of one class are a signature, which far fewer sets share than
  either shingle.
* Sets that link share a signature. They are compared shingle by shingle.

Equal sets are one node from the start. Within a signature's group, nodes are
compared with pivots first, a few for all signatures, then one for each; only
nodes that this leaves in different components are then compared with each
other. So no link between components is lost, while groups of near copies need
no comparison of all pairs. Each node carries a short parity sketch of its set,
whose differing bits never outnumber the differing shingles: it rules out most
pairs that only share a passage before their sets are read.

Sets take more room than their texts, so they are never stored: only those to
compare are made anew, from texts that a hash of each text finds.

Bitmaps of bounded size tell tasks which shingles are shared, frequent or
wanted. A bit set too often costs time, never a link.

Texts without words, null ones included, have no shingles and link to nothing.
Repeated rows are returned each, in one component if they have words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.llm.components import components
from sessionfold.llm.shingles import MULTIPLIER, shingles
from sessionfold.llm.tables import bound_batches, read_table, settle

SHINGLE_WORDS = 4
PERCENT = 85
# Shingles with a hash below this are counted; enough of them to tell most texts apart.
COUNTED = np.uint64((1 << 64) // 4)
# Shingles in so many sets have the next class of frequency; those below the
# second bound are rare.
FREQUENCIES = (2, 6, 24, 96, 384, 1536, 6144, 24576, 98304)
# How many pivots a large group has, in each round.
PIVOTS = (2, 64)
SKETCH_WORDS = 8
SKETCH = [f"sketch_{k}" for k in range(SKETCH_WORDS)]
MOST_BITS = 28
PART_BITS = 32768  # of each bitmap that Spark aggregates


def bitmap(values: DataFrame, column: str) -> np.ndarray:
    """A column of 64-bit hashes as a bitmap of their low bits: 32 MB at most."""
    width = min(MOST_BITS, max(16, (8 * values.count()).bit_length()))
    low = F.col(column).bitwiseAND((1 << width) - 1)
    parts = values.groupBy(F.bitmap_bucket_number(low).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits"))
    # Spark numbers its bitmaps from 1 and has the value 0 alone in bitmap 0.
    out = np.zeros((1 << width) + PART_BITS >> 3, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[part * PART_BITS >> 3 : (part + 1) * PART_BITS >> 3] = np.frombuffer(bits, np.uint8)
    return out


def among(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    low = hashes & np.uint64(8 * len(bits) - PART_BITS - 1)
    at = np.where(low == 0, np.uint64(0), low + np.uint64(PART_BITS - 1))
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def node_of(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def can_miss(n: int, percent: int) -> int:
    """How many shingles of a set may lack in a set that it links to."""
    return n - -(-percent * n // 100)


def levels(n: int, percent: int) -> range:
    """Size classes (powers of two) that a set shares with all it may link to."""
    return range((-(-percent * n // 100)).bit_length(), n.bit_length() + 1)


def may_link(found: np.ndarray, shared: np.ndarray, percent: int) -> bool:
    """Whether a set has few enough lone shingles to link to another set."""
    n = len(found)
    if not n or 100 * n < percent * (n + 1):
        return False  # too small to link to any other set
    counted = found[: np.searchsorted(found, COUNTED)]
    return np.count_nonzero(among(shared, counted)) >= len(counted) - can_miss(n, percent)


def signatures(found: np.ndarray, frequencies: list[np.ndarray], percent: int) -> np.ndarray:
    """Signatures of a sorted shingle set; sets that link share at least one."""
    n, miss = len(found), can_miss(len(found), percent)
    frequency = sum(among(bits, found).astype(np.int64) for bits in frequencies)
    need = miss + 1 - np.count_nonzero(frequency == 0)
    if need <= 0:
        return found[:0]
    rare = found[frequency == 1][:need]
    need -= len(rare)
    if need == 0:
        return rare
    out, rest = [rare], found[np.argsort(frequency, kind="stable")][np.count_nonzero(frequency < 2) :]
    for level in levels(n, percent):
        classes = (rest * np.uint64(MULTIPLIER)) >> np.uint64(40) & np.uint64(max(1, 1 << level >> 2) - 1)
        order = np.argsort(classes, kind="stable")
        ranked = np.diff(classes[order], prepend=np.uint64(1 << 40)) == 0  # has an earlier one of its class
        # The shortest prefix that keeps two of some class, whatever is missing.
        end = np.sort(order[ranked])[need - 1] + 1
        own = order[order < end]
        of = classes[own]
        for apart in range(1, len(own)):
            same = of[apart:] == of[:-apart]
            if not same.any():
                break
            pair = rest[own[:-apart][same]] * np.uint64(MULTIPLIER) + rest[own[apart:][same]] + np.uint64(level)
            out.append((pair ^ (pair >> np.uint64(32))) * np.uint64(MULTIPLIER))
    return np.concatenate(out)


def shared_shingles(docs: DataFrame, words: int, counted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Of the shingles that ``counted`` takes from each set, those that come more than once, with their ``count``.

    Equal sets of one task count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            held = [np.zeros(0, np.uint64)]
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                if len(found) and (node := node_of(found)) not in seen:
                    seen.add(node)
                    held.append(counted(found))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(held).view(np.int64))], ["shingle"])

    counts = docs.select("text").mapInArrow(run, "shingle long").groupBy("shingle").count()
    return settle(counts.where("count > 1"), "shingles")


def set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """Size and node of each text's set, and the ``text_hash`` to find the text by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, found), pa.int64()), pa.array([node_of(x) if len(x) else None for x in found], pa.int64()), batch["text_hash"]],
                ["doc_id", "n_shingles", "node", "text_hash"])

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(run, "doc_id long, n_shingles long, node long, text_hash long")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The sets of texts that have words, with their nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for text in batch["text"] if len(found := shingles(text.as_py(), words))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(node_of, sets), pa.int64()), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["node", "found"])

    return docs.select("text").mapInArrow(run, "node long, found array<long>")


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """For 512 classes of shingles: whether the set has an odd number of them."""
    classes = (found * np.uint64(MULTIPLIER) >> np.uint64(64 - 9)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=64 * SKETCH_WORDS) & 1).view(np.int64)


def signature_rows(docs: DataFrame, words: int, percent: int, shared: np.ndarray, frequencies: list[np.ndarray]) -> DataFrame:
    """A row for each signature of each set that may link; equal sets of one task come once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                if not may_link(found, shared, percent) or (node := node_of(found)) in seen:
                    continue
                seen.add(node)
                own = np.unique(signatures(found, frequencies, percent))
                values = [node, len(found), *parity_sketch(found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), *[pa.array(np.full(len(own), x, np.int64)) for x in values]], ["signature", "node", "n", *SKETCH])

    return docs.select("text").mapInArrow(run, "signature long, node long, n long, " + ", ".join(f"{c} long" for c in SKETCH))


def alike(left: DataFrame, docs: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """Of candidate pairs ``a``, ``b``: those whose sets overlap enough."""
    # Written first, so that Spark knows their size and moves few sets for few pairs.
    left = settle(left, "candidates")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One text of each node is enough, and only these are made into sets again.
    wanted = settle(sizes.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_hash").alias("text_hash")).select("text_hash"), "candidates")
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash", "left_semi")
    sets = shingle_sets(texts, words).dropDuplicates(["node"])
    pairs = left.join(sets.select(F.col("node").alias("a"), F.col("found").alias("found_a")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("found").alias("found_b")), "b")
    common = F.size(F.array_intersect("found_a", "found_b"))
    return pairs.where(100 * common >= percent * (F.size("found_a") + F.size("found_b") - common)).select("a", "b")


def candidates(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of one signature, in different components, that may be alike.

    ``others`` has a node of each signature as a struct ``other``.
    """
    other = F.col("other")
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(other[c])) for c in SKETCH), F.lit(0))
    near = (100 + percent) * differing <= (100 - percent) * (F.col("n") + other["n"])
    return (
        members.join(others, "signature").where(F.col("root") != other["root"]).where(near)
        .select(F.least("node", other["node"]).alias("a"), F.greatest("node", other["node"]).alias("b")).distinct()
    )


def link_nodes(docs: DataFrame, sizes: DataFrame, words: int, percent: int, shared: np.ndarray, counts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all sets that link to another set; ``counts`` has their shared shingles."""
    frequencies = [bitmap(counts.where(F.col("count") >= least), "shingle") for least in FREQUENCIES]
    members = settle(signature_rows(docs, words, percent, shared, frequencies).distinct(), "members")

    whole = F.struct("node", "n", "root", *SKETCH)
    links, roots, placed = None, None, members.withColumn("root", F.col("node"))
    for pivots in PIVOTS:
        rank = F.xxhash64("node", F.pmod("signature", F.lit(pivots)))
        groups = placed.groupBy("signature").agg(F.min_by(whole, rank).alias("other"), F.min("root").alias("least"), F.max("root").alias("most"))
        found = settle(alike(candidates(placed, groups.where("least < most").select("signature", "other"), percent), docs, sizes, words, percent), "links")
        links = found if links is None else links.unionByName(found)
        roots = components(links)
        placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    # What pivots left apart; two nodes alone have met already.
    apart = placed.groupBy("signature").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("nodes"))
    left = settle(placed.join(apart.where("least < most and nodes > 2").select("signature"), "signature"), "apart")
    late = settle(alike(candidates(left, left.select("signature", whole.alias("other")), percent), docs, sizes, words, percent), "links")
    return roots if late.isEmpty() else components(links.unionByName(late))


def linked_texts(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach.
    """
    docs = bound_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    shared = bitmap(shared_shingles(docs, words, lambda found: found[: np.searchsorted(found, COUNTED)]), "shingle")
    counts = shared_shingles(docs, words, lambda found: found if may_link(found, shared, percent) else found[:0])
    sizes = settle(set_sizes(docs, words), "sizes")
    placed = sizes.join(link_nodes(docs, sizes, words, percent, shared, counts), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under its near copies."""
    return linked_texts(read_table(spark, folder, "documents"))
