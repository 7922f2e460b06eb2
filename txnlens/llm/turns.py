"""Repairs the turns of conversations so that user and assistant alternate.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn,
or nothing at all.  Its roles' initials form the string ``s?(ua)+`` or an empty one.  Each
conversation is aligned (Wagner-Fischer) to such strings of every length that its cheapest repair
so far leaves possible, within a band that the same cost limits (Ukkonen).  Turns are kept,
deleted, inserted or given another role.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.text import slices, written

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1  # for a truncated turn that stays

NONSPACE = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# What the last role was, hence which may follow.  The first and the last are sound ends.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_ENDS = (START, ASSISTANT)
BLOCK_TURNS = 8  # turns that are aligned at a time

NO_TURN = -(1 << 63)
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _align(turns: str, target: str, last: bool, limit: int) -> tuple[int, str] | None:
    """Cheapest edits of ``turns`` into ``target``, the ASCII-least of equals; None if dearer than ``limit``.

    ``turns`` are initials, in upper case if truncated, or ``-`` for one that must go.  Unless
    ``last``, the edits end with a turn, as insertions after it belong to the next block.
    """
    n, m = len(turns), len(target)

    def shift(d: int) -> int:  # least cost of d more target roles than turns
        return COST[INSERT] * d if d > 0 else -COST[DELETE] * d

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield DELETE, COST[DELETE], i + 1, j
        if j < m and target[j] != "s":
            yield INSERT, COST[INSERT], i, j + 1
        if i < n and j < m and turns[i] != "-":
            cost = TRUNCATED_COST if turns[i].isupper() else 0
            if turns[i].lower() == target[j]:
                yield KEEP, cost + COST[KEEP], i + 1, j + 1
            elif target[j] != "s":
                yield REROLE, cost + COST[REROLE], i + 1, j + 1

    left: dict[tuple[int, int], int] = {(n, m): 0}  # cost from each place in the band to the end
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) != (n, m) and shift(j - i) + shift(m - j - n + i) <= limit and (last or i < n):
                costs = [cost + left[a, b] for _, cost, a, b in edits(i, j) if (a, b) in left]
                if costs:
                    left[i, j] = min(costs)
    if left.get((0, 0), limit + 1) > limit:
        return None
    i, j, audit = 0, 0, []
    while (i, j) != (n, m):
        edit, _, i, j = min(e for e in edits(i, j) if (e[2], e[3]) in left and e[1] + left[e[2], e[3]] == left[i, j])
        audit.append(edit)
    return left[0, 0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def _block(turns: str, entry: int, last: bool) -> dict[int, tuple[int, str]]:
    """Cheapest edits of a block of turns for each state that it can end in, coming from ``entry``."""
    best: dict[int, tuple[int, str]] = {}
    n = len(turns)
    alternating = ("au" if entry == USER else "ua") * (2 * n + 3)
    for target in (alternating, "s" + alternating) if entry == START else (alternating,):
        # Lengths close to the number of turns come first: they give the low costs that rule out the rest.
        for length in sorted(range(3 * n + 3), key=lambda length: abs(length - n)):
            wanted = target[:length]
            if wanted == "" and target[0] == "s":
                continue
            end = AFTER[wanted[-1]] if wanted else entry
            if last and end not in SOUND_ENDS:
                continue
            limit = best[end][0] if end in best else COST[DELETE] * n + COST[INSERT] * 2
            if COST[INSERT] * (length - n) > limit or COST[DELETE] * (n - length) > limit:
                continue
            found = _align(turns, wanted, last, limit)
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def cheapest_audit(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation, the ASCII-least of equals.

    Long conversations are aligned block by block for each role that can come before; the
    cheapest way through the blocks is then put together from the end, in linear time.
    """
    blocks = [turns[i:i + BLOCK_TURNS] for i in range(0, len(turns), BLOCK_TURNS)] or [""]
    ahead = dict.fromkeys(SOUND_ENDS, 0)
    choices = []
    for k in range(len(blocks) - 1, -1, -1):
        chosen = {}
        for entry in (START, SYSTEM, USER, ASSISTANT) if k else (START,):
            options = _block(blocks[k], entry, k == len(blocks) - 1).items()
            ways = [(cost + ahead[end], audit, end) for end, (cost, audit) in options if end in ahead]
            if ways:
                chosen[entry] = min(ways)
        ahead = {entry: way[0] for entry, way in chosen.items()}
        choices.append(chosen)
    state, audits = START, []
    for chosen in reversed(choices):
        _, audit, state = chosen[state]
        audits.append(audit)
    return ahead[START], "".join(audits)


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with ``start`` and ``digest``, which put those with the same number in order."""
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                                F.col("text").cast("string").alias("text"))
    return rows.withColumns({"start": F.substring("text", 1, 32),
                             "digest": F.unhex(F.md5(F.to_json(F.struct("role", "text"))))})


ORDER = ("conv_id", "turn", "role", "start", "digest")


def _conversations(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, int, int]]:
    """Each run of rows of one conversation: its id as an array of one value, first row and end."""
    ids, start = batch.column("conv_id"), 0
    for end in pc.run_end_encode(ids).run_ends.to_pylist():
        yield ids.slice(start, 1), start, end
        start = end


def _summary(turn: np.ndarray, fault: np.ndarray, initials: str) -> tuple:
    known = turn[turn != NO_TURN]
    gaps = int(known[-1] - known[0] + 1 - len(np.unique(known))) if len(known) else 0
    codes = np.frombuffer(initials.encode(), np.uint8)
    codes = np.where(fault == TRUNCATED, codes - 32, codes)  # upper case
    codes = np.where((fault == BLANK) | (fault == DUPLICATE), ord("-"), codes).astype(np.uint8)
    legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
    return (gaps, *(int((fault == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), len(initials) - 1 - legal,
            *cheapest_audit(codes.tobytes().decode()))


def audits(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair, stored: all of :func:`repair` but the hash."""
    text = F.coalesce("text", F.lit(""))
    own = F.when(~text.rlike(NONSPACE), BLANK).when(~text.rlike(SENTENCE_END), TRUNCATED).otherwise(FINE)
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    # Whole texts stay behind: few bytes a turn are enough for its order, its fault and the alignment.
    light = _turns(conversations).select(*ORDER, own.alias("own"), initial.alias("initial")) \
        .withColumn("fault", F.when(again & (F.col("own") != BLANK), DUPLICATE).otherwise(F.col("own")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, ids, found = None, [], [], []

        def finish() -> None:
            turn, fault, initials = zip(*parts)
            ids.append(key)
            found.append(_summary(np.concatenate(turn), np.concatenate(fault), "".join(initials)))
            parts.clear()

        def out() -> pa.RecordBatch:
            columns = [pa.array(c, pa.string() if k == 6 else pa.int64()) for k, c in enumerate(zip(*found))]
            batch = pa.record_batch([pa.concat_arrays(ids), *columns], names)
            ids.clear()
            found.clear()
            return batch

        names = ["conv_id", *(c.split()[0] for c in SUMMARY.split(", "))]
        for batch in batches:
            turn = batch.column("turn").fill_null(NO_TURN).to_numpy(zero_copy_only=False)
            fault = batch.column("fault").to_numpy(zero_copy_only=False)
            initials = "".join(batch.column("initial").to_pylist())
            for conversation, start, end in _conversations(batch):
                if key is not None and conversation != key:
                    finish()
                key = conversation
                parts.append((turn[start:end], fault[start:end], initials[start:end]))
            if found:
                yield out()
        if key is not None:
            finish()
            yield out()

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return written(light.repartition("conv_id").sortWithinPartitions(*ORDER, F.col("fault") == DUPLICATE)
                   .select("conv_id", "turn", "fault", "initial").mapInArrow(run, f"conv_id {kind}, {SUMMARY}"), "turn-audits")


def repaired(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns ``(conv_id, position, role, text, edit)`` that the ``audits`` leave, in order.

    Turns pass one by one behind their conversation's audit, so a task never holds a whole conversation's texts.
    """
    first = audits.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    rows = first.unionByName(_turns(conversations).withColumn("part", F.lit(1)), allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, place, position, last = "", 0, 0, ""
        for batch in slices(batches):
            ids, took, out = batch.column("conv_id"), [], []

            def put(row: int, role: str | None, text: str | None, edit: str) -> None:
                nonlocal position, last
                role = role if edit == KEEP else "assistant" if last == "u" else "user"
                took.append(row)
                out.append((position, role, text or "", edit))
                position, last = position + 1, role[0]

            def insert(row: int) -> None:
                nonlocal place
                while edits[place:place + 1] == INSERT:
                    put(row, None, "", INSERT)
                    place += 1

            for row, (part, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "role", "text")))):
                if part == 0:
                    edits, place, position, last = text, 0, 0, ""
                else:
                    if edits[place] != DELETE:
                        put(row, role, text, edits[place])
                    place += 1
                insert(row)
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.string()))]
                yield pa.record_batch([ids.take(pa.array(took)), *columns], ["conv_id", "position", "role", "text", "edit"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER[1:]) \
        .select("conv_id", "part", "role", "text") \
        .mapInArrow(run, f"conv_id {kind}, position long, role string, text string, edit string")


def hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: hash of the lines ``role:text`` of each conversation of :func:`repaired`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in slices(batches):
            lines = [f"{role}:{text}".encode() for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            ids, found = [], []
            for conversation, start, end in _conversations(batch):
                if conversation != key:
                    if key is not None:
                        ids.append(key)
                        found.append(state.hexdigest())
                    key, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(b"\n".join(lines[start:end]))
            if found:
                yield pa.record_batch([pa.concat_arrays(ids), pa.array(found)], ["conv_id", "repaired_sha256"])
        if key is not None:
            yield pa.record_batch([key, pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and hash of the repaired text of each conversation.

    ``conversations`` has the columns conv_id, turn, role and text; others are ignored.  Turns
    count in the order of their number, those without one first, those with the same number by
    role and text.  A turn has at most one fault: no text (``blank``), role and text of an earlier turn
    (``duplicate``), or no end of a sentence (``truncated``).  Blank and duplicate turns are
    deleted.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow
    each other.  ``audit`` has one letter per edit: Delete, Insert, Keep or Rerole.  A null role is one that doesn't
    fit anywhere, a null text is blank, and turns without conv_id form one conversation.

    With ``ids``, a table whose conv_id column names all conversations, those without any turn get a row too.
    """
    found = audits(conversations)
    sums = hashes(repaired(conversations, found)).withColumnRenamed("conv_id", "_id")
    result = found.join(sums, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    if ids is not None:
        names = ids.select(F.col("conv_id").alias("_id")).distinct()
        result = names.join(result, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("conv_id").withColumnRenamed("_id", "conv_id")
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
               "repaired_sha256": hashlib.sha256().hexdigest()}
    return result.fillna(nothing)
