import hashlib
import heapq
import itertools
import re

import numpy as np
import pytest

from txnlens.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def plain_audit(codes):
    """Cheapest and then ASCII-least edits by a search over all states of the grammar."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(codes) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        if i < len(codes):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
        for role in after[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 2, audit + "I", i, role))
            if i < len(codes) and codes[i] != "-":
                more = codes[i].isupper()
                if codes[i].lower() == role:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(queue, (cost + more + 2, audit + "R", i + 1, role))


def test_audits_of_all_short_conversations():
    for n in range(5):
        for codes in itertools.product("suaxUA-", repeat=n):
            assert turns.cheapest_audit("".join(codes)) == plain_audit("".join(codes)), codes


def test_audits_of_long_conversations():
    rng = np.random.default_rng(3)
    for n in range(5, 60):
        for noise in (0.1, 0.4, 1):
            codes = np.array(list("ua" * n))[:n]
            codes = np.where(rng.random(n) < noise, rng.choice(list("suaxSUAX-"), n), codes)
            assert turns.cheapest_audit("".join(codes)) == plain_audit("".join(codes)), "".join(codes)


def plain(rows):
    """Summary and hash of one conversation, from ``(turn, role, text)``."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))
    seen, faults, codes = set(), [], ""
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        code = role[0] if role and role[0] in "sua" else "x"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    roles = ["x" if not r or r[0] not in "sua" else r[0] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = plain_audit(codes)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        role = "assistant" if last == "u" else "user"
        text = ""
        if edit != "I":
            _, own, text = next(left)
            role = own if edit == "K" else role
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role[0]
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    """Chat turns made up for this test, many of them broken on purpose."""
    rng = np.random.default_rng(5)
    texts = ["Hello.", "Why?", "no end", " ", "", None, "Tab\t!\n", "x" * 40 + ".", "x" * 40 + "?", "é ", " "]
    roles = ["user", "assistant", "system", "tool", "User", "", None]
    for conv in range(150):
        n = int(rng.integers(1, 14))
        for k in range(n):
            role = roles[k % 2] if rng.random() < 0.7 else roles[rng.integers(len(roles))]
            turn = None if rng.random() < 0.05 else int(k + rng.integers(0, 2))
            text = f"Answer {k}." if rng.random() < 0.5 else texts[rng.integers(len(texts))]
            yield conv, turn, role, text
    for k in range(3000):  # one long conversation
        yield None, k, roles[int(rng.integers(3))], f"Turn {k // 2}."


@pytest.mark.parametrize("partitions", [1, 7])
def test_repair(spark, partitions):
    rows = list(made_up_conversations())
    groups = {}
    for conv, *turn in rows:
        groups.setdefault(conv, []).append(tuple(turn))
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(partitions)
    ids = spark.createDataFrame([(c,) for c in groups] + [(900,), (900,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in turns.repair(table, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got.pop(900) == nothing
    assert got == {c: plain(g) for c, g in groups.items()}


def test_no_conversations(spark):
    assert turns.repair(spark.createDataFrame([], SCHEMA)).count() == 0
