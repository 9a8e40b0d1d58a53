"""From bus records to facts: one cleaned row per valid top-up notification.

A record becomes a fact when its value is a JSON object with serviceName
exactly ``reChargeNotifyReq``, a non-null bussinessRst, a requestId whose
first 17 characters are digits naming a real time, and an integer chargefee.
Bad notifications become rejects with a reason instead of failing the job;
other services are neither.

Work order, chosen for scale: parse only the needed fields, keep valid rows,
project to a narrow row, collapse redelivered copies (the only shuffle, keyed
by record identity so no key is hot), then decode the region with a broadcast
lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.timefmt import compact_date, compact_time_part, compact_timestamp, elapsed_ms
from topuplens.functions.values import parse_amount
from topuplens.operators.dims import decode_codes
from topuplens.operators.records import evaluate_once, is_json_object, parsed_log
from topuplens.schema import NOTIFY_SERVICE, RECORD_KEY, SUCCESS_CODE

# Log fields every fact needs.
FACT_FIELDS = ("serviceName", "bussinessRst", "requestId", "receiveNotifyTime", "chargefee", "provinceCode")

# Reject reasons, in the order the checks run.
REJECT_REASONS = ("bad_json", "no_service", "no_result", "bad_request_id", "bad_time", "bad_fee")

OTHER_SERVICE = "other_service"


def _status(log: Column) -> Column:
    """Null for a fact; a reject reason; or 'other_service'."""
    rid = log["requestId"]
    return (
        F.when(~is_json_object(log), F.lit("bad_json"))
        .when(log["serviceName"].isNull(), F.lit("no_service"))
        .when(log["serviceName"] != F.lit(NOTIFY_SERVICE), F.lit(OTHER_SERVICE))
        .when(log["bussinessRst"].isNull(), F.lit("no_result"))
        .when(rid.isNull() | ~F.substring(rid, 1, 17).rlike("^[0-9]{17}$"), F.lit("bad_request_id"))
        .when(compact_timestamp(rid).isNull(), F.lit("bad_time"))
        .when(parse_amount(log["chargefee"]).isNull(), F.lit("bad_fee"))
    )


def _carry_columns(carry) -> list[tuple[str, Column]]:
    """``carry`` items are record column names or (name, Column over the record) pairs."""
    out = []
    for item in carry:
        if isinstance(item, str):
            out.append((item, F.col(item)))
        else:
            name, col = item
            out.append((name, col))
    return out


def checked_records(records: DataFrame, extra_fields=(), carry=()) -> DataFrame:
    """Every record with its parsed fields and a ``status`` (null for facts).

    Each line is parsed once (see
    :func:`~topuplens.operators.records.evaluate_once`); a plain projection
    would be inlined into the pushed-down validity filter, parsing the line
    once per field reference.
    """
    fields = tuple(dict.fromkeys(FACT_FIELDS + tuple(extra_fields)))
    carried = [c.alias(n) for n, c in _carry_columns(carry)]
    parsed = evaluate_once(records, [*RECORD_KEY, *carried, F.col("value")],
                           log=parsed_log(F.col("value"), fields))
    return parsed.withColumn("status", _status(F.col("log")))


def _is_reject(status: Column) -> Column:
    return status.isNotNull() & (status != F.lit(OTHER_SERVICE))


def rejects_from_checked(checked: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rejects of already checked records (see :func:`checked_records`)."""
    out = checked.where(_is_reject(F.col("status"))).select(
        *RECORD_KEY, F.col("status").alias("reason"), F.col("value").alias("raw")
    )
    return out.dropDuplicates(list(RECORD_KEY)) if dedupe else out


def rejects(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that cannot become facts, one reason each; ``raw`` is the value unchanged.

    Records naming another service are not rejects.
    """
    return rejects_from_checked(checked_records(records), dedupe)


def narrow_checked(checked: DataFrame) -> DataFrame:
    """Checked records keeping the raw line only for rejects.

    Jobs that need both facts and rejects stage this (with a reliable
    checkpoint) so every line is parsed once and only the few rejected
    lines are carried whole.
    """
    raw = F.when(_is_reject(F.col("status")), F.col("value"))
    return checked.withColumn("value", raw)


def fact_rows(records: DataFrame, extra_fields=(), carry=(), checked: DataFrame | None = None) -> DataFrame:
    """Valid notifications as narrow rows, before copies collapse and regions decode.

    Columns: identity, event_time, date, hour, minute, provinceCode, success,
    requested_fee, fee, latency_ms, then ``carry`` columns and ``extra_fields``.
    ``checked`` reuses records already checked with the same fields.
    """
    if checked is None:
        checked = checked_records(records, extra_fields, carry)
    c = checked.where(F.col("status").isNull())
    log = F.col("log")
    rid = log["requestId"]
    event_time = compact_timestamp(rid)
    success = log["bussinessRst"] == F.lit(SUCCESS_CODE)
    requested = parse_amount(log["chargefee"])
    latency = elapsed_ms(event_time, compact_timestamp(log["receiveNotifyTime"]))
    return c.select(
        *RECORD_KEY,
        event_time.alias("event_time"),
        compact_date(rid).alias("date"),
        compact_time_part(rid, "hour").alias("hour"),
        compact_time_part(rid, "minute").alias("minute"),
        log["provinceCode"].alias("provinceCode"),
        success.alias("success"),
        requested.alias("requested_fee"),
        F.when(success, requested).otherwise(F.lit(0).cast("long")).alias("fee"),
        F.when(success, latency).otherwise(F.lit(0).cast("long")).alias("latency_ms"),
        *[F.col(n) for n, _ in _carry_columns(carry)],
        *[log[f].alias(f) for f in dict.fromkeys(extra_fields) if f != "provinceCode"],
    )


def build_facts(records: DataFrame | None, provinces: DataFrame, extra_fields=(), carry=(),
                dedupe: bool = True, checked: DataFrame | None = None) -> DataFrame:
    """The fact table: one row per distinct valid notification, region decoded.

    ``provinces`` maps code to name; unknown or absent codes become '未知'.
    ``extra_fields`` are further log fields to carry (as text) and ``carry``
    further record columns (such as ``arrival_time``).  Streaming callers pass
    ``dedupe=False`` and collapse copies in their own stateful step.
    ``checked`` passes records already run through :func:`checked_records`.
    """
    rows = fact_rows(records, extra_fields, carry, checked)
    if dedupe:
        rows = rows.dropDuplicates(list(RECORD_KEY))
    return decode_codes(rows, "provinceCode", provinces, "province").drop("provinceCode")


def filter_outcome(facts: DataFrame, success: bool) -> DataFrame:
    """Only successful facts, or only failed ones."""
    return facts.where(F.col("success") == F.lit(success))


def with_record_id(records: DataFrame, out: str = "record_id") -> DataFrame:
    """Records with their identity as 'topic:partition:offset' for display and lineage.

    The separator keeps partition 1 offset 11 apart from partition 11 offset 1;
    joins and deduplication use the three columns themselves.
    """
    ident = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.withColumn(out, ident)


def stream_facts(facts: DataFrame) -> DataFrame:
    """The fact columns in their published order."""
    return facts.select(
        *RECORD_KEY, "event_time", "date", "hour", "minute", "province", "success",
        "requested_fee", "fee", "latency_ms",
    )


def batch_facts(facts: DataFrame) -> DataFrame:
    """The batch view of facts: requested fee whatever the outcome and a failure flag."""
    return facts.select(
        *RECORD_KEY, "date", "hour", "minute", "province",
        F.col("requested_fee").alias("fee"), (~F.col("success")).alias("failed"),
    )


def request_time_fields(records: DataFrame) -> DataFrame:
    """Epoch ms, compact date, hour and minute of each distinct record's requestId."""
    log = parsed_log(F.col("value"), ("requestId",))
    rid = F.when(is_json_object(log), log["requestId"])
    rows = evaluate_once(records, RECORD_KEY, rid=rid).where(F.col("rid").isNotNull())
    ts = compact_timestamp(F.col("rid"))
    out = rows.select(
        *RECORD_KEY,
        ts.isNotNull().alias("valid"),
        F.unix_millis(ts).alias("epoch_ms"),
        compact_date(F.col("rid")).alias("date"),
        compact_time_part(F.col("rid"), "hour").alias("hour"),
        compact_time_part(F.col("rid"), "minute").alias("minute"),
    )
    return out.dropDuplicates(list(RECORD_KEY))


def notify_latency(records: DataFrame) -> DataFrame:
    """Latency of every notification with a valid request time, whatever its outcome.

    receiveNotifyTime minus request time in ms; negative values stay; null
    when the notification time is absent or invalid.
    """
    parsed = evaluate_once(records, RECORD_KEY,
                           log=parsed_log(F.col("value"), ("serviceName", "requestId", "receiveNotifyTime")))
    log = F.col("log")
    start = compact_timestamp(log["requestId"])
    keep = is_json_object(log) & (log["serviceName"] == F.lit(NOTIFY_SERVICE)) & start.isNotNull()
    out = parsed.where(keep).select(
        *RECORD_KEY, elapsed_ms(start, compact_timestamp(log["receiveNotifyTime"])).alias("latency_ms")
    )
    return out.dropDuplicates(list(RECORD_KEY))
