"""What sessions tell over time: versions of a quote, its person, its steps, and late corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.functions import coerce
from sessionfold.functions.jsonvals import is_empty_for_merge, is_null_token, kind, value_text
from sessionfold.functions.text import trim_ws
from sessionfold.operators.barrier import materialize
from sessionfold.operators.conform import STAMP_ZONE
from sessionfold.operators.decode import decode_messages
from sessionfold.operators.people import groups_by_shared_values
from sessionfold.operators.sessions import DEFAULT_BUCKET_SECONDS, assign_sessions
from sessionfold.plans.common import SAMPLE_SETTINGS, read_table, sessions_of, stored_messages, targets, valid_once
from sessionfold.plans.job import quote_sessions_batch, resolve_protected, session_rows
from sessionfold.plans.reports import late_of, received_valid
from sessionfold.plans.sessions import valid_events
from sessionfold.sources.messages import first_receipts
from sessionfold.sources.sinks import settled
from sessionfold.sources.tables import CONTROL_FIELDS, STAMP_COLUMN

MICROS = 1_000_000
VERSIONED = ["names", "email", "age", "premium", "accepted", "birthDate", "channel"]
IDENTIFYING = ["documentNumber", "email", "cellPhone"]


def versions(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Validity intervals of the newest known values of ``columns``.

    A version starts where one of these values changes, and lasts until the next.
    ``rows`` holds one row per session, so the largest group is a key's sessions.
    """
    in_order = Window.partitionBy(key).orderBy(order)
    known = rows.select(key, order, *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in columns])
    changed = F.lag(F.lit(1)).over(in_order).isNull()
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(in_order))
    numbered = known.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(in_order).cast("int"))
    found = numbered.groupBy(key, "version").agg(
        F.min(order).alias("valid_from"), F.count(F.lit(1)).alias("n_sessions"), *[F.any_value(c).alias(c) for c in columns])
    return found.select(
        key, "version", "valid_from", F.lead("valid_from").over(Window.partitionBy(key).orderBy("version")).alias("valid_to"), "n_sessions", *columns)


def quote_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Which contact data, price and acceptance of each quote held from when to when."""
    return versions(quote_sessions_batch(spark, folder, only=["quoteId", *VERSIONED]), "quoteId", "session_start", VERSIONED)


def identifying_text(value: Column) -> Column:
    """The text by which a value tells a person: '' if it tells none, null if it is empty for the merge."""
    whole_number = (kind(value) == "number") & F.to_json(value).rlike(r"^-?\d+$")
    usable = ((kind(value) == "string") | whole_number) & ~is_null_token(value)
    text = F.translate(trim_ws(value_text(value)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(value.isNotNull() & ~is_empty_for_merge(value), F.when(usable, text).otherwise(""))


def identified_sessions(events: DataFrame) -> DataFrame:
    """One row per session: ``quote_key`` and ``found``, hashes of its latest identifying values.

    Messages carry only these few texts through the shuffles, and no personal data is stored.
    """
    # Each value is looked up once, then read.
    values = materialize(events.select("msg_id", "publish_time", "quote_key", *[F.col("obj").getItem(f).alias(f) for f in IDENTIFYING]))
    texts = values.withColumns({f: identifying_text(F.col(f)) for f in IDENTIFYING})
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), F.struct("_t", "msg_id"))).alias(f) for f in IDENTIFYING]
    merged = sessions_of(texts).groupBy("quote_key", "session_start").agg(*latest)
    # Values stay apart by field.
    hashes = [F.when(F.col(f) != "", F.sha2(F.concat_ws(":", F.lit(f), f), 256)) for f in IDENTIFYING]
    return merged.select("quote_key", F.array_compact(F.array(*hashes)).alias("found"))


def link_quotes_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of one person: those that share a document number, e-mail address or phone, at any distance."""
    sessions = settled(identified_sessions(valid_events(spark, folder)), "identified-sessions")
    groups = groups_by_shared_values(sessions.select(F.col("quote_key").alias("key"), F.explode("found").alias("value")).distinct())
    quotes = sessions.select("quote_key").distinct()
    people = quotes.join(groups.withColumnRenamed("key", "quote_key"), "quote_key", "left").select("quote_key", F.coalesce("group", "quote_key").alias("person_key"))
    sizes = people.groupBy("person_key").agg(F.count(F.lit(1)).alias("n_quotes"))
    return people.join(sizes, "person_key").select("quote_key", "person_key", "n_quotes")


def next_in_session(steps: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``next_step`` and ``next_t`` to messages with ``step``, ``_t`` and their session.

    Messages are ordered within parts of a session, and the parts by their first
    and last messages, so a session that never ends is no single task's work.
    """
    session = ["quote_key", "session_start"]
    steps = steps.withColumn("_part", F.floor(F.col("_t") / F.lit(bucket_seconds * MICROS)))
    here = F.struct("_t", "msg_id", "step")
    within = Window.partitionBy(*session, "_part").orderBy("_t", "msg_id")
    steps = steps.withColumn("_next", F.lead(here).over(within))
    firsts = steps.groupBy(*session, "_part").agg(F.min(here).alias("_first"))
    firsts = firsts.select(*session, "_part", F.lead("_first").over(Window.partitionBy(*session).orderBy("_part")).alias("_onward"))
    joined = steps.join(firsts, [*session, "_part"]).withColumn("_next", F.coalesce("_next", "_onward"))
    return joined.select(*session, "msg_id", "_t", "step", F.col("_next.step").alias("next_step"), F.col("_next._t").alias("next_t"))


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which step follows which within sessions, how often and how fast; null where a session ends."""
    event = F.col("obj").getItem("event")
    events = valid_events(spark, folder).select("msg_id", "publish_time", "quote_key", F.when(kind(event) == "string", event.cast("string")).alias("step"))
    followed = next_in_session(sessions_of(events).where(F.col("step").isNotNull()))
    return followed.groupBy(F.col("step").alias("from_event"), F.col("next_step").alias("to_event")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("quote_key").alias("quotes"),
        F.avg((F.col("next_t") - F.col("_t")) / F.lit(float(MICROS))).alias("avg_seconds"))


def late_session_corrections(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions that late messages belong to, rebuilt with them, and the streamed sessions that each replaces."""
    valid = settled(received_valid(spark, folder), "received")
    late = late_of(valid, gap_seconds=300, lateness_seconds=120).select("msg_id", F.lit(True).alias("late"))
    session = ["quote_key", "session_start"]
    assigned = sessions_of(valid.select("msg_id", "publish_time", "quote_key"), gap_seconds).join(late, "msg_id", "left")
    assigned = settled(assigned.select("msg_id", "publish_time", *session, "late"), "late-marks")
    hit = assigned.groupBy(*session).agg(F.count("late").alias("late_messages")).where("late_messages > 0")
    # Without its late messages a session can only fall into parts.
    rest = assigned.where(F.col("late").isNull()).join(hit, session, "left_semi").withColumnRenamed("session_start", "whole_start")
    parts = assign_sessions(rest, "quote_key", "publish_time", "msg_id", gap_seconds)
    replaced = parts.groupBy("quote_key", F.col("whole_start").alias("session_start")).agg(F.sort_array(F.collect_set("session_start")).alias("replaced_starts"))
    hit = hit.join(replaced, session, "left").withColumnRenamed("quote_key", "quoteId")
    none = F.array().cast("array<timestamp>")
    # Whole sessions are left out, so the others stay as they are.
    needed = assigned.join(hit.select(F.col("quoteId").alias("quote_key"), "session_start"), session, "left_semi").select("msg_id")
    messages = stored_messages(spark, folder).join(needed, "msg_id", "left_semi")
    rows = session_rows(messages, targets(spark, folder), SAMPLE_SETTINGS, resolve_protected(spark, folder, SAMPLE_SETTINGS))
    return rows.join(hit, ["quoteId", "session_start"]).select(
        *rows.columns, "late_messages", F.coalesce("replaced_starts", none).alias("replaced_starts"))


def late_events_by_trigger(spark: SparkSession, folder: str, trigger: str = "hour", gap_seconds: int = 300, lateness_seconds: int = 120) -> DataFrame:
    """Messages that a stream with a trigger each hour drops as too late.

    All messages of a trigger are judged by what earlier ones had seen.
    """
    valid = valid_once(spark, folder).select("msg_id", "quote_key", "publish_time", F.col("first_received_at").alias("received_at"))
    valid = valid.withColumn("trigger_start", F.date_trunc(trigger, "received_at"))
    # One row per trigger: small however many messages there are.
    earlier = Window.orderBy("trigger_start").rowsBetween(Window.unboundedPreceding, -1)
    seen = valid.groupBy("trigger_start").agg(F.max("publish_time").alias("greatest")).select("trigger_start", F.max("greatest").over(earlier).alias("seen_until"))
    behind = (F.unix_micros("seen_until") - F.unix_micros("publish_time")) / F.lit(float(MICROS))
    return valid.join(seen, "trigger_start").withColumn("behind_seconds", behind).where(F.col("behind_seconds") > gap_seconds + lateness_seconds).select(
        "msg_id", "quote_key", "publish_time", "received_at", "trigger_start", "seen_until", "behind_seconds")


def accepted_offers(messages: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each acceptance, the latest and the first offer of its quote so far.

    ``messages`` has ``msg_id``, ``quote_key``, ``publish_time``, ``premium``
    (null if none was offered) and ``accepted``. Offers are followed within time
    buckets and carried from bucket to bucket, so a quote with very many of them is
    no single task's work.
    """
    relevant = messages.where(F.col("premium").isNotNull() | F.col("accepted")).withColumn("_part", F.floor(F.unix_seconds("publish_time") / F.lit(bucket_seconds)))
    offer = F.when(F.col("premium").isNotNull(), F.struct("publish_time", "msg_id", "premium"))
    so_far = Window.partitionBy("quote_key", "_part").orderBy("publish_time", "msg_id")
    here = relevant.select("*", *[change(offer).over(so_far).alias(name) for name, change in (("_first", F.min), ("_last", F.max), ("_n", F.count))])
    before = Window.partitionBy("quote_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = relevant.groupBy("quote_key", "_part").agg(F.min(offer).alias("first"), F.max(offer).alias("last"), F.count(offer).alias("n"))
    parts = parts.select("quote_key", "_part", F.min("first").over(before).alias("_first_before"), F.max("last").over(before).alias("_last_before"), F.sum("n").over(before).alias("_n_before"))
    found = here.where("accepted").join(parts, ["quote_key", "_part"])
    last, first = F.coalesce("_last", "_last_before"), F.coalesce("_first_before", "_first")
    waited = (F.unix_micros("publish_time") - F.unix_micros(last["publish_time"])) / F.lit(float(MICROS))
    return found.select(
        "msg_id", "quote_key", F.col("publish_time").alias("accepted_at"), last["premium"].alias("premium"), last["publish_time"].alias("offered_at"),
        first["premium"].alias("first_premium"), (F.col("_n") + F.coalesce("_n_before", F.lit(0))).alias("n_offers"), waited.alias("wait_seconds"))


def accepted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Which price each customer accepted, how long after its offer, and after how many offers."""
    valid = decode_messages(stored_messages(spark, folder)).where(F.col("reason").isNull())
    fields = materialize(valid.select("msg_id", "received_at", "publish_time", "quote_key", F.col("obj").getItem("premium").alias("p"), F.col("obj").getItem("accepted").alias("a")))
    priced = coerce.converted(fields, "p", "NUMERIC", name="premium").drop("failed")
    answered = coerce.converted(priced, "a", "BOOLEAN", name="accepted").select(
        "msg_id", "received_at", "publish_time", "quote_key", "premium", F.coalesce("accepted", F.lit(False)).alias("accepted"))
    return accepted_offers(first_receipts(answered))


def last_before(rows: DataFrame, at: Column, events: DataFrame, ended: Column, key: str, value: Column) -> DataFrame:
    """Rows with ``found``: the ``value`` of the last event of the same key that had ended by then."""
    both = rows.select(key, at.alias("_at"), F.lit(1).alias("_kind"), F.struct("*").alias("row"), F.lit(None).cast(events.select(value).schema[0].dataType).alias("_value"))
    both = both.unionByName(events.select(key, ended.alias("_at"), F.lit(0).alias("_kind"), value.alias("_value")), allowMissingColumns=True)
    in_order = Window.partitionBy(key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("found", F.last("_value", ignorenulls=True).over(in_order)).where("_kind = 1").select("row.*", "found")


def backfill_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with the columns that the destination gained since, from the sessions they were written for."""
    rows, columns = read_table(spark, folder, "quote_rows"), targets(spark, folder)
    added = [c for c in columns if c.name not in rows.columns]
    # No message field fills a control column.
    filled = [c.name for c in added if c.name not in CONTROL_FIELDS]
    sessions = session_rows(stored_messages(spark, folder), columns, SAMPLE_SETTINGS, resolve_protected(spark, folder, SAMPLE_SETTINGS), keep=("session_start", "session_end"))
    written = F.to_utc_timestamp(F.col(STAMP_COLUMN).cast("timestamp"), STAMP_ZONE)
    found = last_before(rows, written, sessions, F.col("session_end"), "quoteId", F.struct("session_start", *filled))
    new = {c.name: (F.col(f"found.{c.name}") if c.name in filled else F.lit(None)).cast(c.spark_type).alias(c.name) for c in added}
    return settled(found.select(*[new.get(c.name, F.col(c.name)) for c in columns], F.col("found.session_start").alias("from_session")), "backfilled")
