"""Declared schemas: bus records, the 26-field log line and the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 string fields a top-up log line may carry, in dictionary order.
LOG_FIELDS = (
    "bussinessRst", "channelCode", "chargefee", "clientIp", "endReqTime",
    "gateway_id", "idType", "interFacRst", "logOutTime", "orderId",
    "payPhoneNo", "phoneno", "prodCnt", "provinceCode", "rateoperateid",
    "receiveNotifyTime", "requestId", "resultTime", "retMsg", "serverIp",
    "serverPort", "serviceName", "shouldfee", "srcChannel", "startReqTime",
    "sysId",
)

# The interface name of a top-up notification; only these lines are analysed.
NOTIFY_SERVICE = "reChargeNotifyReq"

# Business result code of a successful top-up.
SUCCESS_CODE = "0000"

# Region name given to codes missing from the code table.
UNKNOWN = "未知"

CORRUPT_COLUMN = "_corrupt_record"

# Identity of a bus record: copies share it, different records never do.
RECORD_KEY = ("topic", "partition", "offset")

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("arrival_time", T.TimestampNTZType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("next_offset", T.LongType(), False),
])


def log_schema(fields=LOG_FIELDS, corrupt: bool = True) -> T.StructType:
    """String schema for the named log fields, plus the corrupt-record column."""
    cols = [T.StructField(f, T.StringType(), True) for f in fields]
    if corrupt:
        cols.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(cols)


# Columns of the fact table shared by batch and streaming reports.
FACT_COLUMNS = (
    "topic", "partition", "offset", "event_time", "date", "hour", "minute",
    "province", "success", "requested_fee", "fee", "latency_ms",
)
