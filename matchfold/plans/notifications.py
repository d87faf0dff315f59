"""Queue notifications: parse, classify, check against the listing, and report.

A queue delivery carries a JSON body announcing landed objects.  Instead of a loop
over messages, the jobs treat deliveries as a table: every body is parsed as a variant,
``posexplode`` yields one row per record, and joins against the object listing and
the rejected bets objects decide each record's fate.  Every record of a body is
used, and a bad message fails alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchfold.functions.objects import FEEDS, body_kind, body_records, decode_object_key, feed_route
from matchfold.plans.fold import ARR, positions

DEAD_LETTER_AFTER = 3  # deliveries before a failing message is set aside


def _records(messages: DataFrame) -> DataFrame:
    """Deliveries with their body kind and, for bodies with records, one row per record."""
    kinds = messages.withColumn("__kind", body_kind("body"))
    with_records = (
        kinds.where(F.col("__kind") == "records")
        .select("*", F.posexplode(body_records("body")).alias("record_no", "__rec"))
    )

    def field(path: str) -> Column:
        return F.try_variant_get("__rec", path, "string")

    return with_records.select(
        "message_id", "receive_count", "batch_id", "received_at",
        F.col("record_no").cast("int").alias("record_no"),
        field("$.s3.bucket.name").alias("bucket"),
        field("$.s3.object.key").alias("raw_key"),
        field("$.eventTime").alias("event_time"),
        field("$.eventName").alias("event_name"),
    )


def extract_event_fields(messages: DataFrame) -> DataFrame:
    """One row per record of every body that holds a non-empty ``Records`` array."""
    return _records(messages).select(
        "message_id", "receive_count", "record_no", "bucket",
        F.col("raw_key").alias("object_key"), "event_time", "event_name",
    )


def decode_keys(messages: DataFrame) -> DataFrame:
    """Distinct raw object keys of the notifications, with their decoded form."""
    return (
        extract_event_fields(messages).where(F.col("object_key").isNotNull())
        .select(F.col("object_key").alias("raw_key")).distinct()
        .withColumn("decoded_key", decode_object_key("raw_key"))
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def classified(messages: DataFrame) -> DataFrame:
    """``classify_notifications`` with the delivery time and event name kept."""
    cols = ["message_id", "receive_count", "batch_id", "received_at"]
    no_records = (
        messages.withColumn("__kind", body_kind("body"))
        .where(F.col("__kind") != "records")
        .select(
            *cols,
            F.lit(None).cast("int").alias("record_no"),
            F.lit(None).cast("string").alias("bucket"),
            F.lit(None).cast("string").alias("object_key"),
            F.lit(None).cast("string").alias("event_name"),
            F.col("__kind").alias("status"),
        )
    )
    recs = _records(messages).select(
        *cols, "record_no", "bucket",
        decode_object_key("raw_key").alias("object_key"),
        "event_name",
        F.when(_blank(F.col("bucket")) | _blank(F.col("raw_key")), F.lit("fail")).otherwise(F.lit("ok")).alias("status"),
    )
    return no_records.unionByName(recs)


def classify_notifications(messages: DataFrame) -> DataFrame:
    """Per delivery: one row per record ('ok' or 'fail'), or one 'skip' / 'fail' row."""
    return classified(messages).select(
        "message_id", "receive_count", "batch_id", "record_no", "bucket", "object_key", "status")


def record_checks(messages: DataFrame, objects: DataFrame, rejected_bets: DataFrame) -> DataFrame:
    """Classified rows with their route and the checks against the listing.

    ``record_failed`` is true for a 'fail' row, an 'ok' key with no '/', or a feed key
    whose object is not listed (bucket and key) or is a rejected bets object.
    ``applicable`` marks 'ok' feed records whose object can be applied.
    """
    rows = classified(messages).withColumn("route", feed_route("object_key"))
    listed = objects.select(
        F.col("bucket").alias("__lb"), F.col("file_key").alias("__lk"), F.lit(True).alias("__listed"))
    bad = rejected_bets.select(F.col("file_key").alias("__rk"), F.lit(True).alias("__rejected")).distinct()
    joined = (
        rows.join(listed, (F.col("bucket") == F.col("__lb")) & (F.col("object_key") == F.col("__lk")), "left")
        .join(bad, F.col("object_key") == F.col("__rk"), "left")
    )
    ok = F.col("status") == "ok"
    feed = F.col("route").isin(FEEDS)
    listed_ok = F.coalesce(F.col("__listed"), F.lit(False))
    rejected = (F.col("route") == "bets") & F.coalesce(F.col("__rejected"), F.lit(False))
    failed = (
        (F.col("status") == "fail")
        | (ok & (F.col("route") == "fail"))
        | (ok & feed & (~listed_ok | rejected))
    )
    return joined.withColumns({
        "record_failed": failed,
        "applicable": ok & feed & listed_ok & ~rejected,
    }).drop("__lb", "__lk", "__listed", "__rk", "__rejected")


def delivery_status(checks: DataFrame) -> DataFrame:
    """One row per delivery: whether it failed and how many 'ok' records it held."""
    return checks.groupBy("message_id", "receive_count", "batch_id", "received_at").agg(
        F.max(F.col("record_failed").cast("int")).cast("boolean").alias("failed"),
        F.count(F.when(F.col("status") == "ok", F.lit(1))).cast("int").alias("records_ok"),
    )


def isolate_failures(deliveries: DataFrame) -> DataFrame:
    """Per delivery batch: deliveries, failed deliveries and the sorted failed message ids.

    A batch holds at most a handful of deliveries, so the id list is bounded.
    """
    return deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.sum(F.col("failed").cast("int")).cast("int").alias("failed"),
        F.array_sort(F.collect_set(F.when(F.col("failed"), F.col("message_id")))).alias("failed_ids"),
    )


def retry_dead_letter(deliveries: DataFrame) -> DataFrame:
    """Per message: deliveries, highest receive count, and 'done', 'retry' or 'dead_letter'."""
    per_message = deliveries.groupBy("message_id").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.max("receive_count").cast("int").alias("last_receive_count"),
        F.max_by("failed", "receive_count").alias("__last_failed"),
    )
    state = (
        F.when(~F.col("__last_failed"), F.lit("done"))
        .when(F.col("last_receive_count") >= DEAD_LETTER_AFTER, F.lit("dead_letter"))
        .otherwise(F.lit("retry"))
    )
    return per_message.select("message_id", "deliveries", "last_receive_count", state.alias("state"))


def batch_metrics(deliveries: DataFrame) -> DataFrame:
    """Per delivery batch: deliveries, usable records, failures, new dead letters, alarm."""
    dead = F.col("failed") & (F.col("receive_count") >= DEAD_LETTER_AFTER)
    out = deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.sum("records_ok").cast("int").alias("records_ok"),
        F.sum(F.col("failed").cast("int")).cast("int").alias("failed"),
        F.sum(dead.cast("int")).cast("int").alias("dead_letters"),
    )
    return out.withColumn("alarm", F.col("dead_letters") > 0)


def ok_records(messages: DataFrame) -> DataFrame:
    return classified(messages).where(F.col("status") == "ok")


def duplicate_notifications(messages: DataFrame) -> DataFrame:
    """Objects announced by two or more distinct messages (redeliveries count once)."""
    return (
        ok_records(messages).groupBy("bucket", "object_key").agg(
            F.countDistinct("message_id").cast("int").alias("messages"),
            F.min("received_at").alias("first_received_at"),
        )
        .where(F.col("messages") >= 2)
    )


def unannounced_files(objects: DataFrame, messages: DataFrame) -> DataFrame:
    """Landed objects that no 'ok' notification record names (bucket and key, exactly)."""
    named = ok_records(messages).select(F.col("bucket").alias("__b"), F.col("object_key").alias("__k"))
    return (
        objects.join(named, (F.col("bucket") == F.col("__b")) & (F.col("file_key") == F.col("__k")), "left_anti")
        .select("file_key", "bucket", "landed_at", feed_route("file_key").alias("route"))
    )


def notifications_for_missing_objects(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """Notification records naming an object the listing does not hold, once per record."""
    per_record = ok_records(messages).groupBy("message_id", "record_no").agg(
        F.min(F.struct("bucket", "object_key", "event_name")).alias("__r"))
    listed = objects.select(F.col("bucket").alias("__b"), F.col("file_key").alias("__k"))
    return (
        per_record.join(listed, (F.col("__r.bucket") == F.col("__b")) & (F.col("__r.object_key") == F.col("__k")),
                        "left_anti")
        .select("message_id", "record_no", "__r.bucket", "__r.object_key", "__r.event_name")
    )


def first_applications(checks: DataFrame) -> DataFrame:
    """Checked records with ``applied``: the first applicable record naming each object.

    Later records naming an object already applied are skips.  The first record per
    object is found with a grouped ``min`` and joined back, so an object announced
    many times is never gathered into one task.
    """
    # Position in delivery order: received_at, then message_id, receive_count, record_no.
    ordered_rows = positions(checks, "received_at", ["message_id", "receive_count", "record_no"])
    ordered_rows = ordered_rows.withColumnRenamed(ARR, "__ord")
    firsts = (
        ordered_rows.where(F.col("applicable"))
        .groupBy("bucket", "object_key").agg(F.min("__ord").alias("__first"))
        .select(F.col("bucket").alias("__fb"), F.col("object_key").alias("__fk"), "__first")
    )
    joined = ordered_rows.join(
        firsts, (F.col("bucket") == F.col("__fb")) & (F.col("object_key") == F.col("__fk")), "left")
    return joined.withColumn(
        "applied", F.coalesce(F.col("applicable") & (F.col("__ord") == F.col("__first")), F.lit(False))
    ).drop("__fb", "__fk", "__first")


def delivery_outcomes(applications: DataFrame) -> DataFrame:
    """One row per delivery: 'failed', 'applied' (at least one object) or 'skipped'."""
    per = applications.groupBy("message_id", "receive_count", "batch_id").agg(
        F.max(F.col("record_failed").cast("int")).alias("__failed"),
        F.sum(F.col("applied").cast("int")).cast("int").alias("applied"),
    )
    outcome = (
        F.when(F.col("__failed") == 1, F.lit("failed"))
        .when(F.col("applied") > 0, F.lit("applied"))
        .otherwise(F.lit("skipped"))
    )
    return per.select("message_id", "receive_count", "batch_id", outcome.alias("outcome"), "applied")


def applied_objects(applications: DataFrame) -> DataFrame:
    """Objects applied, in application order: file_key, route, and position ``__arr``."""
    return applications.where(F.col("applied")).select(
        F.col("object_key").alias("file_key"), "route", F.col("__ord").alias("__arr"), "batch_id")
