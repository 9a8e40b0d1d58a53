"""Bus records and the JSON log lines they carry.

A record is identified by (topic, partition, offset); redelivered copies share
it and are collapsed.  Parsing uses ``from_json`` with a declared string
schema, so only the fields a job reads are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.values import json_object, parse_amount
from topuplens.schema import LOG_FIELDS, NOTIFY_SERVICE, RECORD_KEY


def evaluate_once(df: DataFrame, keep, **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs`` computed exactly once per row.

    The expressions sit in a one-element ``inline``, which the optimizer
    treats as a barrier: a later filter on their results cannot be pushed
    below it and copied into one evaluation per reference.  Used for the
    JSON parses, the costliest step of every job.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity; copies of a redelivered record collapse."""
    return records.dropDuplicates(list(RECORD_KEY))


def parsed_log(value: Column, fields=LOG_FIELDS) -> Column:
    """The log line as a struct of the named fields; null unless it is a JSON object.

    A field holds its value where that is a JSON string; numbers, objects and
    JSON null give null.
    """
    def strings(found: Column) -> Column:
        return F.struct(*[
            F.when(F.schema_of_variant(found[f]) == "STRING", found[f].cast("string")).alias(f) for f in fields
        ])

    return json_object(value, f"struct<{','.join(f'{f}:variant' for f in fields)}>", strings)


def is_json_object(log: Column) -> Column:
    """True when the parsed text was a JSON object (false for null, '', '[]', 'null', '{bad', '{} x')."""
    return log.isNotNull()


def parse_logs(records: DataFrame, fields=LOG_FIELDS, keep=("topic", "partition", "offset")) -> DataFrame:
    """Records with the named log fields as columns and a ``corrupt`` flag.

    Fields of a line that is not a JSON object are all null.
    """
    parsed = evaluate_once(records, keep, log=parsed_log(F.col("value"), fields))
    obj = is_json_object(F.col("log"))
    cols = [F.col(c) for c in keep] + [(~obj).alias("corrupt")]
    cols += [F.when(obj, F.col("log")[f]).alias(f) for f in fields]
    return parsed.select(*cols)


def log_lines(records: DataFrame) -> DataFrame:
    """All 26 fields of every distinct record; nothing is dropped."""
    return parse_logs(distinct_records(records), LOG_FIELDS)


def filter_service(records: DataFrame, name: str = NOTIFY_SERVICE) -> DataFrame:
    """Records whose JSON object names exactly ``name`` as serviceName (case and spaces count)."""
    parsed = evaluate_once(records, [F.col(c) for c in records.columns],
                           __log=parsed_log(F.col("value"), ("serviceName",)))
    log = F.col("__log")
    keep = is_json_object(log) & (log["serviceName"] == F.lit(name))
    return parsed.where(keep).drop("__log")


def recharge_notifications(records: DataFrame) -> DataFrame:
    """Distinct records that are top-up notifications, identity and value unchanged."""
    return distinct_records(filter_service(records).select(*RECORD_KEY, "value"))


def classify_payment(value: Column) -> Column:
    """Payment kind from the keys a JSON object holds.

    3 (PC) without a ``gateway_id`` key; else 2 (mobile) without a
    ``rateoperateid`` key; else 1 (mobile with promotion).  A key holding JSON
    null counts as present.  Null when the text is not a JSON object.
    """
    return kind_from_keys(object_keys(value))


def object_keys(value: Column) -> Column:
    """The top-level keys of a JSON object; null when the text is not one."""
    return json_object(value, "map<string,string>", F.map_keys)


def kind_from_keys(keys: Column) -> Column:
    """Payment kind from an array of object keys (see :func:`classify_payment`)."""
    return (
        F.when(keys.isNull(), F.lit(None).cast("int"))
        .when(~F.array_contains(keys, "gateway_id"), F.lit(3))
        .when(~F.array_contains(keys, "rateoperateid"), F.lit(2))
        .otherwise(F.lit(1))
    )


def payment_kinds(records: DataFrame) -> DataFrame:
    """Kind of every distinct record whose value is a JSON object."""
    keyed = evaluate_once(records, RECORD_KEY, keys=object_keys(F.col("value")))
    kinds = keyed.where(F.col("keys").isNotNull()).select(*RECORD_KEY, kind_from_keys(F.col("keys")).alias("kind"))
    return distinct_records(kinds)


def json_field_values(records: DataFrame, fields) -> DataFrame:
    """Chosen top-level fields of each distinct record as text, null when absent.

    Fields are projected before copies collapse, so the shuffle carries only
    the identity and the chosen fields, never the whole line.
    """
    parsed = evaluate_once(records, RECORD_KEY, log=parsed_log(F.col("value"), tuple(fields)))
    obj = is_json_object(F.col("log"))
    return distinct_records(
        parsed.select(*RECORD_KEY, *[F.when(obj, F.col("log")[f]).alias(f) for f in fields])
    )


def amounts(records: DataFrame) -> DataFrame:
    """chargefee of each distinct record holding one: raw text and its 64-bit value."""
    log = parsed_log(F.col("value"), ("chargefee",))
    raw = F.when(is_json_object(log), log["chargefee"])
    present = (
        evaluate_once(records, RECORD_KEY, raw=raw)
        .where(F.col("raw").isNotNull())
        .select(*RECORD_KEY, "raw", parse_amount(F.col("raw")).alias("fee"))
    )
    return distinct_records(present)
