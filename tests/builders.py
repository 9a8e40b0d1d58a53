"""Small hand-made inputs for golden tests."""

from __future__ import annotations

import datetime as dt
import json

from topuplens.schema import RECORD_SCHEMA

# The 31 region codes and names of the carrier's province table, in table order.
PROVINCES = [
    ("100", "北京"), ("200", "广东"), ("210", "上海"), ("220", "天津"), ("230", "重庆"),
    ("240", "辽宁"), ("250", "江苏"), ("270", "湖北"), ("280", "四川"), ("290", "陕西"),
    ("311", "河北"), ("351", "山西"), ("371", "河南"), ("431", "吉林"), ("451", "黑龙江"),
    ("471", "内蒙古"), ("531", "山东"), ("551", "安徽"), ("571", "浙江"), ("591", "福建"),
    ("731", "湖南"), ("771", "广西"), ("791", "江西"), ("851", "贵州"), ("871", "云南"),
    ("891", "西藏"), ("898", "海南"), ("931", "甘肃"), ("951", "宁夏"), ("971", "青海"),
    ("991", "新疆"),
]

ABSENT = object()

# The golden log, made up for the tests: request time, notify time, service, result, fee,
# region, gateway, promotion.
# ABSENT leaves the key out; None writes a JSON null.
GOLDEN = [
    ("20170412030020010", "20170412030039893", "reChargeNotifyReq", "0000", "1000", "280", "CMPAY", ABSENT),
    ("20170412030045500", "20170412030046000", "reChargeNotifyReq", "0000", "5000", "280", "WXPAY", "P01"),
    ("20170412030110000", "20170412030112000", "reChargeNotifyReq", "9999", "3000", "280", "CMPAY", ABSENT),
    ("20170412035959999", "20170412040001000", "reChargeNotifyReq", "0000", "2000", "100", ABSENT, ABSENT),
    ("20170412040000000", "20170412040005000", "reChargeNotifyReq", "0001", "2000", "100", "ALIPAY", ABSENT),
    ("20170412235959500", "20170413000000250", "reChargeNotifyReq", "0000", "10000", "999", None, ABSENT),
    ("20170413000000000", "20170413000003000", "reChargeNotifyReq", "0000", "3000", "200", "UNIPAY", ABSENT),
    ("20170412030500000", ABSENT, "sendRechargeReq", "0000", "1000", "280", ABSENT, "P01"),
]


def log_line(request_time, notify_time, service, result, fee, code, gateway=ABSENT, promo=ABSENT,
             serial="000000000000001", **extra) -> str:
    obj = {}
    for key, val in (
        ("requestId", None if request_time is None else (request_time + serial if request_time is not ABSENT else ABSENT)),
        ("receiveNotifyTime", notify_time), ("serviceName", service), ("bussinessRst", result),
        ("chargefee", fee), ("provinceCode", code), ("gateway_id", gateway), ("rateoperateid", promo),
    ):
        if val is not ABSENT:
            obj[key] = val
    obj.update(extra)
    return json.dumps(obj, ensure_ascii=False)


def records(spark, values, topic="topup-notify", partition=0, start=0, arrival=None):
    """Bus records holding ``values`` at consecutive offsets of one partition."""
    when = arrival or dt.datetime(2017, 4, 14)
    rows = [(topic, partition, start + i, v, when) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def provinces(spark):
    return spark.createDataFrame(PROVINCES, "code string, name string")


def golden_records(spark):
    return records(spark, [log_line(*row) for row in GOLDEN])
