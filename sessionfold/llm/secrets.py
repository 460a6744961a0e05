"""Secrets in texts, judged by how many owners hold the same value.

Candidates are assigned passwords and tokens, access keys and long hex
strings. A value that many owners hold is an example copied from some manual;
a value with a digit that few owners hold looks live. Values judged live are
then also found where nothing marks them as secret: such spans have the kind
``bare``.

All steps are Spark expressions. Texts without a candidate are neither written
nor shuffled. Values are compared by hash, and occurrences are reduced to
distinct owners and repositories before they are counted. The counts then go back
to every occurrence; where a third of all rows repeat one secret, Spark's
adaptive skew join divides its rows among tasks.

A null text counts as empty, null owners and repositories count as one each,
and repeated rows are each judged and returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.llm.tables import read_table, settle
from sessionfold.operators.barrier import materialize

# The first letters are looked at before the words: it halves the time.
NAMES = "(?i:(?=[psta])(password|passwd|secret|token|api_?key))"
# Kind: pattern, group that holds the value, shortest value.
BASE_KINDS = {
    "assign": (NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": ("AKIA[A-Z0-9]{12,}+", 0, 16),
    "hex": ("[0-9a-f]{32,}+", 0, 32),
}
BARE = "bare"
BARE_PATTERN = "[A-Za-z0-9+/_-]{16,}+"
KINDS = (*BASE_KINDS, BARE)
# Values held by more owners are examples.
MOST_OWNERS = 5
MASK = "[SECRET]"


def matches(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def parts(text: Column, kind: str, whole: Column, pattern: str, group: int) -> Column:
    """Matches as structs: length and value, and how much text lies before each since the last one.

    That text has its lengths from a split by the same pattern.
    """
    values = whole if group == 0 else matches(text, pattern, group)
    zipped = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), whole.alias("whole"), values.alias("value"))
    found = F.transform(zipped, lambda part: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), part["gap"].alias("gap"), F.length(part["whole"]).alias("length"), part["value"].alias("value")))
    return F.when(F.size(whole) > 0, F.filter(found, lambda part: part["length"].isNotNull())).otherwise(F.filter(found, lambda part: F.lit(False)))


def with_candidates(docs: DataFrame, text: str) -> DataFrame:
    """Each row as ``row`` beside its candidate spans as ``found``."""
    patterns = BASE_KINDS | {BARE: (BARE_PATTERN, 0, 16)}
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    # The barrier keeps later filters from running the patterns again.
    whole = {kind: matches(F.col("text"), p, 0) for kind, (p, _, _) in patterns.items()}
    # Long words are no candidates: a bare value has a digit.
    none = F.array().cast("array<string>")
    bare = F.when(F.col("text").rlike("[0-9]"), whole[BARE]).otherwise(none)
    whole[BARE] = F.when(F.exists(bare, lambda v: v.rlike("[0-9]")), bare).otherwise(none)
    rows = materialize(rows.select("*", *[found.alias(f"whole_{kind}") for kind, found in whole.items()]))
    found = F.flatten(F.array(*[parts(F.col("text"), kind, F.col(f"whole_{kind}"), pattern, group) for kind, (pattern, group, _) in patterns.items()]))
    return rows.select("row", found.alias("found"))


def placed(suspects: DataFrame) -> DataFrame:
    """Every span of every row in code points, without values that are too short.

    Starts are running sums over a row's matches of one kind, so the time grows with a text's length alone.
    """
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in BASE_KINDS.values()], F.lit(16)), F.col("kind") + 1)
    so_far = Window.partitionBy("row_no", "kind").orderBy("place")
    spans = suspects.select("row_no", "owner", "repository", F.posexplode("found").alias("place", "s")).select("row_no", "owner", "repository", "place", "s.*")
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")).withColumn("start", F.col("end") - F.col("length"))
    marked = F.col("kind") < KINDS.index(BARE)
    return spans.where((F.length("value") >= least) & (marked | F.col("value").rlike("[0-9]")))


def ownership(spans: DataFrame) -> DataFrame:
    """For each value: distinct owners and repositories, and whether a rule marks it anywhere."""
    return (
        spans.groupBy("hash", "owner", "repository").agg(F.min("kind").alias("kind"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.min("kind").alias("kind"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.min("kind").alias("kind"))
        .select("hash", "owners", "repositories", (F.col("kind") < KINDS.index(BARE)).alias("marked"))
    )


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Every row as ``row``, with its ``secrets``.

    ``secrets`` is an array by start, then kind, of ``start``, ``kind``,
    ``end``, ``hidden_from`` (where the value itself begins), ``live``,
    ``owners``, ``repositories`` and ``shown_from`` (where the live ones before it end).
    """
    marked = with_candidates(docs, text)
    suspects = settle(marked.where(F.size("found") > 0).withColumn("row_no", F.monotonically_increasing_id()), "secrets")
    spans = placed(suspects.select("row_no", "found", F.col(f"row.`{owner}`").alias("owner"), F.col(f"row.`{repository}`").alias("repository"))).select(
        "row_no", "owner", "repository", "kind", "start", "end", (F.col("end") - F.length("value")).alias("hidden_from"),
        F.sha2(F.rtrim(F.col("value"), F.lit(".=")), 256).alias("hash"), F.col("value").rlike("[0-9]").alias("digit"))
    judged = spans.join(ownership(spans), "hash").withColumn("live", F.col("digit") & (F.col("owners") <= MOST_OWNERS))
    # Bare spans count if they are live, marked elsewhere, and not within a marked span here.
    by_rule = F.col("kind") < KINDS.index(BARE)
    own = Window.partitionBy("row_no")
    covered = F.max(F.when(by_rule, F.col("end"))).over(own.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    judged = judged.where(by_rule | (F.col("marked") & F.col("live"))).withColumn("covered", covered).where(by_rule | F.col("covered").isNull() | (F.col("covered") < F.col("end")))
    before = own.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    judged = judged.withColumn("shown_from", F.coalesce(F.max(F.when(F.col("live"), F.col("end"))).over(before), F.lit(0)))
    secret = F.struct("start", "kind", "end", "hidden_from", "live", "owners", "repositories", "shown_from")
    judged = judged.groupBy("row_no").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast(judged.schema["secrets"].dataType)
    found = suspects.join(judged, "row_no", "left").select("row", F.coalesce("secrets", none).alias("secrets"))
    return found.unionByName(marked.where(F.size("found") == 0).select("row", none.alias("secrets")))


def masked(text: Column, secrets: Column) -> Column:
    """The text with the values of live secrets masked.

    It is cut in a form with four bytes for each character, where every place is found at once.
    """
    live = F.filter(secrets, lambda s: s["live"] & (s["end"] > s["shown_from"]))

    def shown(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))), "UTF-32")

    def without(wide: Column) -> Column:
        kept = F.transform(live, lambda s: F.concat(shown(wide, s["shown_from"], s["hidden_from"]), F.lit(MASK)))
        return F.concat(F.array_join(kept, ""), shown(wide, F.array_max(F.transform(live, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(live) > 0, F.get(F.transform(F.array(F.encode(text, "UTF-32")), without), F.lit(0))).otherwise(text)


def joined(secrets: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets for every document, with those that look live."""
    secrets = F.col("secrets")
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return find_secrets(docs).select(
        "row.doc_id", *[count_of(secrets, kind) for kind in BASE_KINDS],
        F.sha2(joined(F.filter(secrets, lambda s: s["kind"] < KINDS.index(BARE))), 256).alias("base_sha256"),
        joined(secrets).alias("spans"), F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"))
