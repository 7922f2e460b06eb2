"""The ingest and enrichment rules against a plain-Python statement of them, on seeded
random dirty messages (one Spark job for all of them)."""

import datetime as dt
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from helpers import MESSAGE_SCHEMA
from txnlens.operators import enrich, ingest

AS_OF = dt.datetime(2024, 1, 30, 23, 59, 59)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$")


class Bad(Exception):
    pass


def _no_constants(_):
    raise Bad()


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise Bad()
        out[k] = v
    return out


def decode(raw):
    if raw is None:
        return None, "NULL_VALUE"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "INVALID_UTF8"
    try:
        value = json.loads(text, parse_constant=_no_constants, object_pairs_hook=_pairs, parse_float=Decimal)
    except (Bad, ValueError):
        return None, "INVALID_JSON"
    if not isinstance(value, dict):
        return None, "NOT_OBJECT"
    return value, None


def event_time(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace(" ", "T"))
    except ValueError:
        return None


def is_number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def flags(p):
    out = {k: "MISSING" for k in ("transaction_id", "user_id", "amount", "timestamp") if p.get(k) is None}
    a = p.get("amount", ...)
    if a is ... or a is False or (is_number(a) and a <= 0):
        out["amount"] = "INVALID_VALUE_NON_POSITIVE"
    t = event_time(p.get("timestamp"))
    if t is None:
        out["timestamp"] = "INVALID_FORMAT"
    elif t > AS_OF:
        out["timestamp"] = "FUTURE_DATE"
    return out


def raw_amount(a):
    if a is None:
        return None
    if isinstance(a, bool):
        return Decimal(int(a))
    if is_number(a):
        return Decimal(a)
    if isinstance(a, str):
        try:
            d = Decimal(a.strip())
            return d if d.is_finite() else "bad"
        except ArithmeticError:
            return "bad"
    return "bad"


def expected(raw):
    """(bronze flags or None, dead-letter reason or None, silver (is_fraud, score) or None)."""
    p, why = decode(raw)
    if why:
        return None, why, None
    f = flags(p)
    amount = raw_amount(p.get("amount"))
    if amount == "bad" or (amount is not None and abs(amount.quantize(Decimal("0.01"), ROUND_HALF_UP)) >= Decimal("1e13")):
        return f, "UNCASTABLE_AMOUNT", None
    if p.get("timestamp") is not None and event_time(p.get("timestamp")) is None:
        return f, "UNCASTABLE_TIMESTAMP", None
    if amount is None:
        return f, None, None
    whole = amount.quantize(Decimal(1), ROUND_HALF_UP)
    if whole <= 0:
        return f, None, None
    sim = p.get("is_fraud_simulated")
    sim = sim if isinstance(sim, bool) else str(sim).lower() == "true"
    score = 95 if whole > 50_000_000 else 70 if whole > 10_000_000 else 40 if whole > 5_000_000 else 10
    return f, None, (bool(whole > 50_000_000 or sim), score)


def random_message(rng):
    # Made-up payloads with the kinds of dirt seen in message logs.
    kind = rng.random()
    if kind < 0.04:
        return rng.choice([None, b"", b"\xff\xfe{}", b"{trunc", b"[1]", b"7", b"null", b'"s"',
                           b'{"amount": NaN}', b'{"amount": 1, "amount": 2}'])
    p = {}
    for field, values in [
        ("transaction_id", ["TXN-0000000A", "txn-0000000a", "", None, 5]),
        ("user_id", ["USER_000001", "user_000002", None]),
        ("amount", [15000.5, -3, 0, 0.49, 0.495, 0.5, 5_000_000, 50_000_000, 50_000_000.49, 50_000_000.5,
                    "120.75", "-5", "abc", True, False, None, 1e20, 60_000_000, {"x": 1}]),
        ("timestamp", ["2024-01-09T08:15:00", "2024-01-09 08:15", "2024-01-09", "2024", "soon",
                       "2024-01-09T08:15:00+07:00", "2024-03-20T00:00:00", "2024-01-30T23:59:59", None, 20240109,
                       "2024-02-30T00:00:00", "2024-01-09T08:15:00.1234567"]),
        ("location", ["Jakarta", "jakarta", " Bandung", "", None, "Kota Lama"]),
        ("is_fraud_simulated", [True, False, "TRUE", "yes", None, 1]),
    ]:
        if rng.random() < 0.9:
            p[field] = rng.choice(values)
    return json.dumps(p).encode()


def test_rules_match_plain_python(spark):
    rng = random.Random(11)
    raws = [random_message(rng) for _ in range(400)]
    received = dt.datetime(2024, 1, 20)
    df = spark.createDataFrame([(i, 1, None, bytearray(r) if r is not None else None, received)
                                for i, r in enumerate(raws)], MESSAGE_SCHEMA)
    parsed = ingest.parse_messages(df)
    bronze = {r["source_offset"]: dict(r["data_quality_flags"])
              for r in ingest.to_bronze(parsed, AS_OF).collect()}
    dead = {r["msg_offset"]: r["reason"] for r in ingest.dead_letters(parsed).collect()}
    silver = {r["source_offset"]: (r["is_fraud"], int(r["risk_score"]))
              for r in enrich.to_silver(ingest.to_bronze(parsed, AS_OF), AS_OF).collect()}
    for i, raw in enumerate(raws):
        want_flags, want_dead, want_silver = expected(raw)
        assert bronze.get(i) == want_flags, (raw, bronze.get(i))
        assert dead.get(i) == want_dead, (raw, dead.get(i))
        assert silver.get(i) == want_silver, (raw, silver.get(i))
