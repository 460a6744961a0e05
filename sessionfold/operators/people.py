"""Groups of keys that share values, directly or through others.

Keys and values form a graph with two kinds of nodes. Every key starts as a group
of its own. In each round the values pass on the least group of their keys, and
groups that met a lesser one move there, with all that belongs to them. Distances
shrink by a factor each time, so long chains need few rounds. Only minima travel,
which Spark combines before it shuffles them: a value that very many keys share is
one row for each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionfold.sources.sinks import settled


def groups_by_shared_values(pairs: DataFrame) -> DataFrame:
    """``key`` and ``group``, the least key reachable, for all keys of ``pairs`` (``key``, ``value``) that share a value."""
    shared = pairs.groupBy("value").agg(F.min("key").alias("least"), F.max("key").alias("greatest")).where("least < greatest")
    pairs = settled(pairs.join(shared.select("value"), "value", "left_semi").select("key", "value").distinct(), "shared-values")
    groups = settled(pairs.select("key", F.col("key").alias("group")).distinct(), "groups")
    while True:
        # The group of a key's group, which may have moved on since.
        onward = groups.join(groups.select(F.col("key").alias("group"), F.col("group").alias("next")), "group").select("key", "group", "next")
        met = pairs.join(onward, "key").groupBy("value").agg(F.min("next").alias("met"))
        least = pairs.join(met, "value").groupBy("key").agg(F.min("met").alias("met"))
        moves = onward.join(least, "key").select("key", "group", F.least("next", "met").alias("to"))
        both = moves.select("key", "to").unionByName(moves.groupBy("group").agg(F.min("to").alias("to")).select(F.col("group").alias("key"), "to"))
        moved = settled(both.groupBy("key").agg(F.min("to").alias("group")), "groups")
        if moved.exceptAll(groups).isEmpty():
            return moved
        groups = moved
