"""Builders of small message tables for tests."""

import datetime as dt
import json

MESSAGE_SCHEMA = "msg_offset bigint, topic_partition int, msg_key string, msg_value binary, received_at timestamp_ntz"
RECEIVED = dt.datetime(2024, 1, 9, 8, 15, 1)


def payload(**overrides):
    """A clean payment payload (made-up values), with members replaced or removed (value ...)."""
    p = {
        "transaction_id": "TXN-00c0ffee", "user_id": "USER_000042", "name": "Wulan Contoh",
        "credit_card": "4999-0000-1111-2223", "amount": 12500000, "location": "Jakarta",
        "timestamp": "2024-01-09T08:15:00", "device_id": "device-7", "ip_address": "198.51.100.7",
        "merchant": "Warung Sebelah", "category": "retail", "is_fraud_simulated": False,
    }
    for k, v in overrides.items():
        if v is ...:
            p.pop(k, None)
        else:
            p[k] = v
    return p


def messages(spark, values, received=RECEIVED):
    """A message table; each value is a dict (JSON-encoded), bytes, str or None."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        rows.append((i, 0, "k", bytearray(v) if v is not None else None, received))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
